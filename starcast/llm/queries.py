"""Corpus operators configured with production settings, each reading from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    transform,
)

from starcast.llm.decontamination import find_contamination
from starcast.llm.embedding_duplicates import (
    EmbeddingDedupSettings,
    find_embedding_duplicates,
)
from starcast.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from starcast.llm.language_id import fit_language_identifier, identify_languages
from starcast.llm.language_model import fit_language_model, score_documents
from starcast.llm.mixing import mix_sources
from starcast.llm.near_duplicates import find_near_duplicates
from starcast.llm.odd_sketch import MinHashSettings
from starcast.llm.secret_scan import BASE_RULES, find_secrets
from starcast.llm.tables import read_corpus_table
from starcast.llm.toxicity import fit_toxicity_model, score_toxicity
from starcast.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold held out from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust and distrust scores."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.85 on three-word shingles, keeping one per group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHashSettings(shingle_words=3, threshold=0.85))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix in which no source dominates, with each document repeated as often as it is sampled."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages that have article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, span_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and cosine similarity of at least 0.93, keeping one per group."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"),
        EmbeddingDedupSettings(threshold=0.93),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, holding out a quarter of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_held_out(4)))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    evidence = array_join(col("evidence.doc_id").cast("array<string>"), ",").alias(
        "nearest_examples"
    )
    return scored.select("doc_id", is_held_out(4), "score", predicted, evidence)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out(7)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out(4)))
    )
    n_switches = greatest(size("segments") - 1, lit(0)).cast("long").alias("n_switches")
    return predictions.select(
        "doc_id", is_held_out(4), "lang_pred", "score", n_switches
    )

"""Test the named corpus queries on the shared tables against reference SQL or ground truth."""

import html
import re

import pytest

from starcast.llm import definitions, queries
from starcast.llm.__main__ import main
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import assert_matches_corpus_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.url_verdicts, definitions.URL_RULES_SQL, id="url rules"),
        pytest.param(
            queries.near_duplicate_groups,
            definitions.NEAR_DUPLICATE_GROUPS_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.benchmark_contamination,
            definitions.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
        pytest.param(
            queries.embedding_duplicate_groups,
            definitions.EMBEDDING_DUPLICATE_GROUPS_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.language_model_scores,
            definitions.UNIGRAM_SCORES_SQL,
            id="unigram scores",
        ),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_corpus_sql(query(spark, medium_dir), sql, medium_dir)


def test_page_texts_match_article_blocks(spark, medium_dir):
    pages_df = read_corpus_table(spark, medium_dir, "pages")
    rows = queries.page_texts(spark, medium_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, cleaned)),
            len(row.text),
        )


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_held_out_toxicity_predictions_beat_all_negative_baseline(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    n_misclassified, n_toxic = held_out_df.selectExpr(
        "count_if(predicted <> toxic)", "sum(toxic)"
    ).first()
    assert n_misclassified < n_toxic / 2


def test_cli_writes_secret_counts_and_digest_consistent_with_spans(
    spark, medium_dir, tmp_path
):
    main(["secret_findings", medium_dir, f"{tmp_path}/found"])
    findings = (
        spark.read.parquet(f"{tmp_path}/found")
        .selectExpr("*", "sha2(spans, 256) AS digest")
        .collect()
    )
    assert any(row.n_assign for row in findings)
    for row in findings:
        kinds = [span.partition(":")[0] for span in row.spans.split(",") if span]
        counts = [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (row.base_sha256 == row.digest) == (sum(counts) == len(kinds))

"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output, and the corpus table directory. Its output is
checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing an
executor only reruns tasks of the current stage. Every stage preserves extra columns and returns an
empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starcast.llm.decontamination import drop_contaminated
from starcast.llm.language_id import drop_unidentified, fit_language_identifier
from starcast.llm.mixing import mix_sources
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.secret_scan import redact_secrets
from starcast.llm.tables import read_corpus_table
from starcast.sources.scratch import materialize_with_cleanup, release_tables


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering half of its words.

    The identifier is fitted on documents with a ``lang`` label and applied to all documents.
    """
    return drop_unidentified(docs, fit_language_identifier(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Duplicate ids are reduced to one row. Rows with blank text or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix, adding ``n_tokens``, ``weight``, ``epoch`` and ``position``.

    A null source is treated as a separate source. Documents with no tokens are never sampled.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Once a stage is materialized, its intermediate tables and the previous checkpoint are released, so
    the shared directory never holds more than two stage outputs.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
        release_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs

"""Schemas and reader for the corpus tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``CORPUS_SCHEMAS``, preserving any wider types and extra columns in the files."""
    if name not in CORPUS_SCHEMAS:
        raise ValueError(f"no corpus table is called {name!r}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

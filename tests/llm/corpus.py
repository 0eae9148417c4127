"""Helpers for small synthetic test corpora. All text is generated from random syllables."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.llm.tables import CORPUS_SCHEMAS
from tests.compare import assert_same_rows, create_df

SYLLABLES = {
    "aa": "ta ko mi na su re yo ka shi no".split(),
    "bb": "brü sch ach ein ung pf ör zw eit ß".split(),
    "cc": "жи ло ва ск ий пр ст до мы ть".split(),
}

# Names that the operators use for their intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "_salt",
    "a",
    "b",
    "digest",
    "block",
    "place",
    "unit",
    "items",
    "first",
    "count",
    "Score",
)


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_texts_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, "doc_id LONG, text STRING")


def add_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit(name)
            for name in (*COLLIDING_COLUMN_NAMES, "dotted.name", *extra_names)
        }
    )


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``result`` match the output of the DuckDB query."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    actual = result.toArrow().select(range(expected.num_columns))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)

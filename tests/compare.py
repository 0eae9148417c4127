"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.scratch import materialize
from starcast.sources.tables import SCHEMAS


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a materialized DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return materialize(spark.createDataFrame(table, spark_schema), "test-rows")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Use tables, not views, or DuckDB would rely on Parquet min/max statistics, which exclude NaN.
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type.id == expected_field.type.id, f"{field} != {expected_field}"
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), f"{value + 1e-7:.5f}")
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

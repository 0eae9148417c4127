"""Readers for the ten input tables, stored as ``<name>.parquet`` in one directory. Only listed columns are read."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.profiles import COMPLIMENT_FIELDS
from starcast.operators.features import SideInputs

SCHEMAS = {
    "ratings": "user_id STRING, business_id STRING, stars DOUBLE",
    "score_pairs": "row_id BIGINT, user_id STRING, business_id STRING, stars DOUBLE",
    "user_profiles": (
        "line_no BIGINT, user_id STRING, average_stars DOUBLE, review_count BIGINT, fans BIGINT, "
        "useful BIGINT, funny BIGINT, cool BIGINT, "
        + ", ".join(f"{name} BIGINT" for name in COMPLIMENT_FIELDS)
    ),
    "business_profiles": (
        "line_no BIGINT, business_id STRING, city STRING, stars DOUBLE, review_count BIGINT, "
        "attributes MAP<STRING, STRING>, longitude DOUBLE, latitude DOUBLE, is_open BIGINT"
    ),
    "checkins": "business_id STRING, time_slots MAP<STRING, BIGINT>",
    "photos": "photo_id STRING, business_id STRING",
    "tips": "business_id STRING, user_id STRING, likes BIGINT, posted_at TIMESTAMP",
    "rating_feed": (
        "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "csv_lines": "line_id BIGINT, file_name STRING, file_kind STRING, raw_line STRING",
    "json_lines": "line_id BIGINT, file_name STRING, file_kind STRING, raw_line STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_side_inputs(spark: SparkSession, data_dir: str) -> SideInputs:
    return SideInputs(
        *read_tables(
            spark,
            data_dir,
            "user_profiles",
            "business_profiles",
            "checkins",
            "photos",
            "tips",
        )
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs to score, dropping the held-out ``stars`` column to prevent label leakage."""
    return read_table(spark, data_dir, "score_pairs").drop("stars")

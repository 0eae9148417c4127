"""Queries that ingest raw files into a new warehouse and read back the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from starcast.functions.profiles import (
    ATTRIBUTES,
    BUSINESS_NUMERIC_FIELDS,
    COMPLIMENT_FIELDS,
    USER_NUMERIC_FIELDS,
    count_checkin_slots,
    compliment_total,
)
from starcast.jobs.ingest import Warehouse
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table

_ATTRIBUTES_BY_TEXT_COLUMN = dict(
    zip(("tv_text", "noise_text", "groups_text", "price_text", "wifi_text"), ATTRIBUTES)
)

_CSV_FIELDS_SQL = r"""
SELECT *, string_split(raw_line, ',') AS f,
       if(regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND try_cast(f[3] AS DOUBLE) BETWEEN 1 AND 5, try_cast(f[3] AS DOUBLE), NULL) AS number
FROM csv_lines QUALIFY raw_line <> first(raw_line) OVER (PARTITION BY file_kind, file_name ORDER BY line_id)"""

_JSON_OBJECTS_SQL = "SELECT line_id, file_kind, if(json_valid(raw_line), raw_line, NULL)::JSON AS j FROM json_lines"


def _json_text_sql(path: str) -> str:
    return f"if(json_type(j, '$.{path}') = 'VARCHAR', json_extract_string(j, '$.{path}'), NULL)"


def _json_number_sql(key: str) -> str:
    text_sql = f"json_extract_string(j, '$.{key}')"
    return rf"if(accepted AND regexp_matches({text_sql}, '\d') AND '_' NOT IN {text_sql}, try_cast({text_sql} AS DOUBLE), NULL)"


def _load_warehouse(
    spark: SparkSession, data_dir: str, table_name: str, *file_kinds: str
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(read_table(spark, data_dir, table_name), *file_kinds)
    return warehouse


def _get_json_outcomes(warehouse: Warehouse, file_kind: str) -> DataFrame:
    return warehouse.outcomes(file_kind).withColumns(
        {"accepted": col("outcome") == "ok", "file_kind": lit(file_kind)}
    )


def ingest_rating_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating CSV files and return the validation outcome of each non-header line."""
    outcomes = _load_warehouse(spark, data_dir, "csv_lines", "train").outcomes("train")
    return outcomes.select(
        "line_id", "file_name", "outcome", "user_id", "business_id", "stars"
    )


INGEST_RATING_CSV_SQL = f"""
SELECT line_id, file_name,
       CASE WHEN len(f) <> 3 THEN 'bad_fields' WHEN f[1] = '' OR f[2] = '' THEN 'missing_id'
            WHEN number IS NULL THEN 'bad_stars' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', f[1], NULL) AS user_id, if(outcome = 'ok', f[2], NULL) AS business_id,
       if(outcome = 'ok', number, NULL) AS stars
FROM ({_CSV_FIELDS_SQL}) WHERE file_kind = 'train'"""


def ingest_pair_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files of pairs to score, preserving duplicates and each pair's position in its file."""
    pairs = _load_warehouse(spark, data_dir, "csv_lines", "pairs").records("pairs")
    return pairs.select("file_name", "pair_no", "user_id", "business_id", "stars")


INGEST_PAIR_CSV_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS pair_no,
       f[1] AS user_id, f[2] AS business_id, number AS stars
FROM ({_CSV_FIELDS_SQL}) WHERE file_kind = 'pairs' AND len(f) IN (2, 3) AND f[1] <> '' AND f[2] <> ''"""


def ingest_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest user profiles and return each line's validation status and numeric fields."""
    outcomes = _get_json_outcomes(
        _load_warehouse(spark, data_dir, "json_lines", "user"), "user"
    )
    return outcomes.select(
        "line_id",
        "accepted",
        "user_id",
        *USER_NUMERIC_FIELDS,
        compliment_total().alias("compliment_total"),
    )


INGEST_USER_JSON_SQL = f"""
SELECT line_id, {_json_text_sql("user_id")} IS NOT NULL AS accepted, {_json_text_sql("user_id")} AS user_id,
       {", ".join(f"{_json_number_sql(name)} AS {name}" for name in USER_NUMERIC_FIELDS)},
       {" + ".join(map(_json_number_sql, COMPLIMENT_FIELDS))} AS compliment_total
FROM ({_JSON_OBJECTS_SQL}) WHERE file_kind = 'user'"""


def ingest_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest business profiles and return each line's validation status, numeric fields and attributes."""
    outcomes = _get_json_outcomes(
        _load_warehouse(spark, data_dir, "json_lines", "business"), "business"
    )
    attribute_columns = (
        attribute.text().alias(name)
        for name, attribute in _ATTRIBUTES_BY_TEXT_COLUMN.items()
    )
    return outcomes.select(
        "line_id",
        "accepted",
        "business_id",
        *BUSINESS_NUMERIC_FIELDS,
        *attribute_columns,
    )


_ATTRIBUTE_TEXTS_SQL = ", ".join(
    f"if(accepted, {_json_text_sql('attributes.' + attribute.key)}, NULL) AS {name}"
    for name, attribute in _ATTRIBUTES_BY_TEXT_COLUMN.items()
)

INGEST_BUSINESS_JSON_SQL = f"""
SELECT line_id, {_json_text_sql("business_id")} IS NOT NULL AS accepted, {_json_text_sql("business_id")} AS business_id,
       {", ".join(f"{_json_number_sql(name)} AS {name}" for name in BUSINESS_NUMERIC_FIELDS)}, {_ATTRIBUTE_TEXTS_SQL}
FROM ({_JSON_OBJECTS_SQL}) WHERE file_kind = 'business'"""


def ingest_activity_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest check-ins, photos and tips, and return each line's contribution to its feature."""
    amounts_by_kind = {
        "checkin": count_checkin_slots(),
        "photo": expr("1L"),
        "tip": expr("coalesce(likes, 0)"),
    }
    warehouse = _load_warehouse(spark, data_dir, "json_lines", *amounts_by_kind)
    outcome_dfs = (
        _get_json_outcomes(warehouse, file_kind).withColumn(
            "amount", when(col("accepted"), amount)
        )
        for file_kind, amount in amounts_by_kind.items()
    )
    outcomes = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        outcome_dfs,
    )
    return outcomes.select(
        "line_id", "file_kind", "accepted", "business_id", "user_id", "amount"
    )


INGEST_ACTIVITY_JSON_SQL = f"""
WITH lines AS (
    SELECT *, {_json_text_sql("business_id")} AS b, if(file_kind = 'tip', {_json_text_sql("user_id")}, NULL) AS u,
           CASE json_type(j, '$.time') WHEN 'OBJECT' THEN len(json_keys(j, '$.time'))
                WHEN 'ARRAY' THEN json_array_length(j, '$.time') END AS slots,
           try_cast(json_extract_string(j, '$.likes') AS DOUBLE) AS likes,
           b IS NOT NULL AND (file_kind <> 'tip' OR u IS NOT NULL) AND (file_kind <> 'checkin' OR slots IS NOT NULL)
               AS accepted
    FROM ({_JSON_OBJECTS_SQL}) WHERE file_kind IN ('checkin', 'photo', 'tip'))
SELECT line_id, file_kind, accepted, if(accepted, b, NULL) AS business_id, if(accepted, u, NULL) AS user_id,
       (CASE WHEN NOT accepted THEN NULL WHEN file_kind = 'checkin' THEN slots WHEN file_kind = 'photo' THEN 1
             WHEN isfinite(likes) AND likes = floor(likes) THEN likes ELSE 0 END)::BIGINT AS amount
FROM lines"""

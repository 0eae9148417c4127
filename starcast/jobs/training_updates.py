"""A training table updated incrementally from delivered ratings, profiles and activity."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from starcast.jobs.ingest import Warehouse
from starcast.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    FeatureTables,
    SideInputs,
    business_activity_counts,
    business_feature_columns,
    tip_likes_by_pair,
    user_feature_columns,
)
from starcast.operators.ordering import get_latest_records
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import fits_broadcast
from starcast.session import run_concurrently
from starcast.sources import json_files
from starcast.sources.lines import with_delivery
from starcast.sources.scratch import materialize
from starcast.sources.versions import KeyedTable, SnapshotTable

_LINE_KEY = ["file_name", "line_id"]
_RATING_COLUMNS = [*_LINE_KEY, *PAIR_KEY, "stars"]

# xxhash64 skips nulls, so also hash a null indicator for each feature.
_FEATURE_HASH_SQL = (
    f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in FEATURES)})"
)


class TrainingTable:
    """Stores every rating with the current values of its twenty features.

    Updates are idempotent and independent of how files are batched into deliveries, because features
    are always derived from the initial snapshot and all records loaded so far.

    Change detection uses a 64-bit hash of each row's features, so stored features never enter a join.
    While a row's features differ from their initial values, ``original`` holds the initial hash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = KeyedTable(spark, f"{path}/rows", _LINE_KEY)
        self._delivered = Warehouse(spark, f"{path}/delivered")
        self._at_start = {
            name: SnapshotTable(spark, f"{path}/start/{name}")
            for name in ("users", "businesses", "tips")
        }

    def create(self, ratings: DataFrame, side_inputs: SideInputs) -> None:
        """Write the initial table, before any delivery is applied. Its rows have an empty ``file_name``."""
        features = FeatureTables.build(side_inputs)
        line_key_cols = {"file_name": lit(""), "line_id": monotonically_increasing_id()}
        rows = features.training_rows(ratings).withColumns(line_key_cols)
        write_tasks = (
            partial(table.replace, getattr(features, name))
            for name, table in self._at_start.items()
        )
        run_concurrently(self._spark, *write_tasks)
        self._rows.replace_unshuffled(
            rows.selectExpr(*_RATING_COLUMNS, *FEATURES, "bigint(NULL) AS original")
        )

    def apply(self, lines: DataFrame) -> None:
        """Load complete delivered files and write the rows that are new or have changed features.

        A small delivery upserts only those rows. A large one rewrites the table, which is cheaper than
        merging that many changes on every read.
        """
        self._delivered.load(lines, "train", *json_files.SCHEMAS)
        ratings = self._delivered.records("train").select(*_RATING_COLUMNS)
        new_ratings = ratings.join(self._rows.matching(ratings), _LINE_KEY, "left_anti")
        stored = self._rows.read().selectExpr(
            *_RATING_COLUMNS, "original", f"{_FEATURE_HASH_SQL} AS held"
        )
        rows = self._current_features().attach(
            stored.unionByName(new_ratings, allowMissingColumns=True)
        )
        rows = rows.withColumn("current", expr(_FEATURE_HASH_SQL))
        columns = (
            *_RATING_COLUMNS,
            *FEATURES,
            "nullif(coalesce(original, held), current) AS original",
        )
        if fits_broadcast(lines):
            self._rows.upsert(rows.filter("NOT current <=> held").selectExpr(*columns))
        else:
            self._rows.replace_unshuffled(rows.selectExpr(*columns))

    def read(self) -> DataFrame:
        """Return the training rows with a ``change_kind`` relative to the initial table."""
        change_kind = "CASE WHEN file_name <> '' THEN 'inserted' WHEN original IS NULL THEN 'kept' ELSE 'updated' END"
        return self._rows.read().selectExpr(
            *PAIR_KEY, "stars", *FEATURES, f"{change_kind} AS change_kind"
        )

    def _current_features(self) -> FeatureTables:
        users, businesses, tips = (table.read() for table in self._at_start.values())
        read_records = self._delivered.records
        profiles = businesses.select("business_id", *BUSINESS_FEATURES)
        profiles = self._with_profiles(profiles, "business", business_feature_columns())
        activity = _merge_totals(
            businesses,
            business_activity_counts(read_records("checkin"), read_records("photo")),
            "business_id",
        )
        tables = (
            self._with_profiles(users, "user", user_feature_columns()),
            profiles.join(activity, "business_id", "full"),
            _merge_totals(
                tips, tip_likes_by_pair(read_records("tip")).drop("n_tips"), *PAIR_KEY
            ),
        )
        return FeatureTables(
            *run_concurrently(
                self._spark, *(partial(materialize, df, "features") for df in tables)
            )
        )

    def _with_profiles(
        self, stored: DataFrame, kind: str, feature_cols: list[Column]
    ) -> DataFrame:
        key_col = f"{kind}_id"
        order_cols = ["delivery", "line_id"]
        encoded = with_delivery(self._delivered.records(kind)).select(
            key_col, *order_cols, *feature_cols
        )
        latest = get_latest_records(encoded, [key_col], order_cols).drop(*order_cols)
        return stored.join(latest, key_col, "left_anti").unionByName(latest)


def _merge_totals(
    stored: DataFrame, increments: DataFrame, *key_cols: str
) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in increments.columns if name not in key_cols
    )
    return (
        stored.select(*increments.columns)
        .union(increments)
        .groupBy(*key_cols)
        .agg(*sums)
    )

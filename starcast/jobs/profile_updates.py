"""Feature tables updated incrementally from delivered profiles. All updates are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, struct

from starcast.operators.features import (
    USER_FEATURES,
    business_feature_columns,
    user_feature_columns,
    user_features,
)
from starcast.operators.ordering import OrderedGroups, get_latest_records
from starcast.operators.skew import lookup
from starcast.sources.lines import with_delivery
from starcast.sources.scratch import materialize
from starcast.sources.versions import KeyedTable


class UserFeatureStore:
    """Stores seven features per user. An incoming record overwrites all of them, even with nulls (SCD Type 1)."""

    def __init__(self, spark: SparkSession, path: str):
        self._users = KeyedTable(spark, path, ["user_id"])

    def reset(self, profiles: DataFrame) -> None:
        features = struct(*USER_FEATURES)
        null_position = lit(None).cast("STRUCT<delivery: STRING, line_no: BIGINT>")
        columns = {
            "features": features,
            "position": null_position,
            "original": features,
        }
        self._users.replace(
            user_features(profiles).withColumns(columns).select("user_id", *columns)
        )

    def apply(self, profiles: DataFrame) -> None:
        """Upsert each user's latest incoming record, unless a newer one has already been applied."""
        records = with_delivery(profiles).select(
            "user_id",
            struct(*user_feature_columns()).alias("features"),
            struct("delivery", "line_no").alias("position"),
        )
        latest = materialize(
            get_latest_records(records, ["user_id"], ["position"]), "delivered"
        )
        stored = self._users.matching(latest).selectExpr(
            "user_id", "position AS applied", "original"
        )
        updates = latest.join(stored, "user_id", "left").filter(
            "applied IS NULL OR position > applied"
        )
        self._users.upsert(updates.drop("applied"))

    def read(self) -> DataFrame:
        """Return the features with a ``change_kind`` relative to the last reset."""
        change_kind = "CASE WHEN original IS NULL THEN 'inserted' WHEN original = features THEN 'kept' ELSE 'updated' END"
        return self._users.read().selectExpr(
            "user_id", "features.*", f"{change_kind} AS change_kind"
        )


class BusinessFeatureHistory:
    """SCD Type 2 history of business features: a record creates a numbered version if it changes a feature.

    ``sources`` lists the record sources, earliest first. Within a source, records are ordered by
    ``delivery`` (if present) and ``line_no``. A separate table tracks each business's head: the latest
    record processed, whether or not it changed a feature.
    """

    def __init__(self, spark: SparkSession, path: str, sources: tuple[str, ...]):
        self._sources = sources
        self._versions = KeyedTable(
            spark, f"{path}/versions", ["business_id", "version_no"]
        )
        self._heads = KeyedTable(spark, f"{path}/heads", ["business_id"])

    def merge(self, profiles: DataFrame, source: str) -> None:
        """Add a version for each record that is newer than its business's head and changes a feature."""
        records = with_delivery(profiles.dropna(subset="business_id")).select(
            "business_id",
            struct(
                lit(self._sources.index(source)).alias("source_no"),
                "delivery",
                "line_no",
            ).alias("position"),
            struct(*business_feature_columns()).alias("features"),
            expr("bigint(NULL) AS n_versions"),
        )
        if self._heads.exists():
            records = self._after_heads(materialize(records, "delivered"))

        # A head seeds the running version count; any other record adds 1 if it differs from the previous one.
        increment = expr("coalesce(n_versions, if(features <=> previous, 0, 1))")
        ordered = OrderedGroups.of(
            records, ["business_id"], ["position"]
        ).with_previous("features", "previous")
        versioned = materialize(
            ordered.running_totals(version_no=increment).filter("n_versions IS NULL"),
            "history",
        )

        # Write versions first: if the heads write then fails, the next merge upserts the same versions.
        self._versions.upsert(
            versioned.filter(increment == 1).select(
                "business_id", "version_no", "position", "features"
            )
        )
        heads = get_latest_records(versioned, ["business_id"], ["position"])
        self._heads.upsert(
            heads.selectExpr(
                "business_id", "position", "features", "version_no AS n_versions"
            )
        )

    def read(self) -> DataFrame:
        versions = lookup(
            self._versions.read(),
            self._heads.read().select("business_id", "n_versions"),
            "business_id",
        )
        return versions.select(
            "business_id",
            col("version_no").cast("int"),
            get(lit(list(self._sources)), "position.source_no").alias("source_table"),
            col("position.line_no").alias("source_line"),
            expr("version_no = n_versions AS is_current"),
            "features.*",
        )

    def _after_heads(self, records: DataFrame) -> DataFrame:
        """Return the unprocessed records, unioned with the stored heads of the incoming businesses."""
        heads = self._heads.matching(records)
        joined = lookup(
            records, heads.selectExpr("business_id", "position AS seen"), "business_id"
        )
        return (
            joined.filter("seen IS NULL OR position > seen")
            .drop("seen")
            .unionByName(heads)
        )

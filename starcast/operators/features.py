"""Build the 20 features of a user-business pair from five side inputs. Missing values stay null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from starcast.functions.profiles import (
    ATTRIBUTES,
    USER_NUMERIC_FIELDS,
    count_checkin_slots,
    compliment_total,
    scale_latitude,
    scale_longitude,
)
from starcast.operators.ordering import get_latest_records
from starcast.operators.ratings import PAIR_KEY, filter_valid_ratings
from starcast.operators.skew import (
    TILE_ROWS,
    fits_broadcast,
    join_grouped,
    lookup,
    ensure_parallelism,
)
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize

USER_FEATURES = (
    *(f"user_{field}" for field in USER_NUMERIC_FIELDS),
    "user_compliments",
)
BUSINESS_FEATURES = (
    "business_stars",
    "business_review_count",
    *(attribute.feature for attribute in ATTRIBUTES),
    "longitude_scaled",
    "latitude_scaled",
    "is_open",
)

# Features grouped by side input, in the order the model expects.
FEATURE_GROUPS = {
    "user": USER_FEATURES,
    "business": BUSINESS_FEATURES,
    "checkin": ("checkin_count",),
    "photo": ("photo_count",),
    "tip": ("tip_likes",),
}
FEATURES = tuple(feature for group in FEATURE_GROUPS.values() for feature in group)


@dataclass(frozen=True)
class SideInputs:
    """Profile and activity inputs. For duplicate profile ids, the record with the highest ``line_no`` is used."""

    user_profiles: DataFrame
    business_profiles: DataFrame
    checkins: DataFrame
    photos: DataFrame
    tips: DataFrame


def get_latest_profiles(profiles: DataFrame, key: str) -> DataFrame:
    return get_latest_records(profiles, [key], ["line_no"])


def user_feature_columns() -> list[Column]:
    numeric_cols = [
        expr(f"double({field}) AS user_{field}") for field in USER_NUMERIC_FIELDS
    ]
    return [*numeric_cols, compliment_total().alias("user_compliments")]


def business_feature_columns() -> list[Column]:
    attr_cols = [attribute.encode(attribute.text()) for attribute in ATTRIBUTES]
    columns = [
        col("stars"),
        col("review_count"),
        *attr_cols,
        scale_longitude(),
        scale_latitude(),
        col("is_open"),
    ]
    return [
        column.cast("double").alias(name)
        for name, column in zip(BUSINESS_FEATURES, columns, strict=True)
    ]


def user_features(profiles: DataFrame) -> DataFrame:
    encoded = profiles.select("user_id", "line_no", *user_feature_columns())
    return get_latest_profiles(encoded, "user_id").drop("line_no")


def business_features(profiles: DataFrame) -> DataFrame:
    encoded = profiles.select("business_id", "line_no", *business_feature_columns())
    return get_latest_profiles(encoded, "business_id").drop("line_no")


def business_activity_counts(checkins: DataFrame, photos: DataFrame) -> DataFrame:
    """Count check-in slots and photos per business. A count is null, not 0, if the business is not in that input."""
    slot_counts = checkins.select("business_id", count_checkin_slots().alias("slots"))
    photo_counts = photos.selectExpr("business_id", "1L AS pictures")
    return (
        slot_counts.unionByName(photo_counts, allowMissingColumns=True)
        .filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            F.sum("slots").alias("checkin_count"),
            F.sum("pictures").alias("photo_count"),
        )
    )


def tip_likes_by_pair(tips: DataFrame) -> DataFrame:
    return (
        tips.dropna(subset=PAIR_KEY)
        .groupBy("business_id", "user_id")
        .agg(count("*").alias("n_tips"), expr("sum(coalesce(likes, 0)) AS tip_likes"))
    )


@dataclass(frozen=True)
class FeatureTables:
    """Feature tables with one row per user, per business and per user-business pair.

    Training and scoring both use :meth:`attach`, which prevents training-serving skew.
    """

    users: DataFrame
    businesses: DataFrame
    tips: DataFrame

    @classmethod
    def build(cls, side_inputs: SideInputs) -> "FeatureTables":
        activity = business_activity_counts(side_inputs.checkins, side_inputs.photos)
        businesses = business_features(side_inputs.business_profiles).join(
            activity, "business_id", "full"
        )
        tables = run_concurrently(
            activity.sparkSession,
            lambda: materialize(
                user_features(side_inputs.user_profiles), "user-features"
            ),
            lambda: materialize(businesses, "business-features"),
            lambda: materialize(
                tip_likes_by_pair(side_inputs.tips).drop("n_tips"), "tip-features"
            ),
        )
        return cls(*tables)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Join the 20 features onto ``pairs`` without dropping or duplicating rows."""
        if any(fits_broadcast(table) for table in (pairs, self.users, self.tips)):
            with_users = lookup(
                lookup(ensure_parallelism(pairs), self.tips, PAIR_KEY, like=pairs),
                self.users,
                "user_id",
                like=pairs,
            )
        else:
            with_users = self._with_users_and_tips(pairs)
        joined = lookup(with_users, self.businesses, "business_id", like=pairs)
        return joined.selectExpr(
            *pairs.columns, *(f"double({name}) AS {name}" for name in FEATURES)
        )

    def training_rows(self, ratings: DataFrame) -> DataFrame:
        """Return all valid ratings, including duplicates, with their features."""
        return self.attach(filter_valid_ratings(ratings))

    def _with_users_and_tips(self, pairs: DataFrame) -> DataFrame:
        """Join user and tip features in a single shuffle of ``pairs`` by nesting tips in each user's row.

        Users with too many tips for one row have their tips joined separately on the pair key.
        """
        tips = self.tips.withColumn("tipper", xxhash64("user_id"))
        hot_users = materialize(
            tips.groupBy("tipper").count().filter(col("count") > TILE_ROWS),
            "busy-tippers",
        )
        if hot_users.isEmpty():
            regular_tips = self.tips
            with_hot_tips = pairs.selectExpr("*", "bigint(NULL) AS tip_likes")
        else:
            regular_tips, hot_tips = (
                lookup(tips, hot_users, "tipper", how).drop("tipper")
                for how in ("left_anti", "left_semi")
            )
            with_hot_tips = lookup(pairs, materialize(hot_tips, "busy-tips"), PAIR_KEY)
        user_aggs = ", ".join(f"max({name}) AS {name}" for name in USER_FEATURES)
        likes = "map_from_entries(collect_list(struct(business_id, tip_likes)) FILTER (WHERE business_id IS NOT NULL))"
        user_struct = expr(f"struct({user_aggs}, {likes} AS likes) AS _user")
        users_and_tips = self.users.unionByName(regular_tips, allowMissingColumns=True)
        return join_grouped(
            with_hot_tips, users_and_tips, ["user_id"], user_struct, "left", like=pairs
        ).selectExpr(
            *pairs.columns,
            *(f"_user.{name} AS {name}" for name in USER_FEATURES),
            "coalesce(tip_likes, try_element_at(_user.likes, business_id)) AS tip_likes",
        )

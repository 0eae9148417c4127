"""Time-ordered operators over reviews that avoid putting all rows of a user or business in one task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lag,
    unix_micros,
    when,
)

from starcast.functions.stars import NEUTRAL_STARS
from starcast.functions.time import to_microseconds, time_bucket
from starcast.operators.ordering import OrderedGroups
from starcast.operators.ratings import (
    PAIR_KEY,
    filter_valid_ratings,
    deduplicate_valid_reviews,
)
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

_UNPIVOT_IDS_EXPR = "stack(2, 'user', user_id, 'business', business_id) AS (kind, id)"


def backtest_running_means(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict each review from the point-in-time user and business means as of its ``rated_at``.

    Training ratings are available from the start, and a review from the later of ``rated_at`` and ``received_at``.
    """
    initial_totals = (
        filter_valid_ratings(ratings)
        .selectExpr(_UNPIVOT_IDS_EXPR, "stars")
        .groupBy("kind", "id")
        .agg(count("*").alias("n"), F.sum("stars").alias("total"))
    )
    # Each review emits a query event (n = 0) and an update event (n = 1), so queries sort first on timestamp ties.
    events = (
        deduplicate_valid_reviews(feed)
        .selectExpr("*", _UNPIVOT_IDS_EXPR)
        .selectExpr(
            "*",
            "stack(2, rated_at, 0L, greatest(rated_at, received_at), 1L) AS (at, n)",
        )
        .selectExpr("kind", "id", "review_id", "stars", "at", "n", "n * stars AS total")
        .unionByName(initial_totals, allowMissingColumns=True)
    )
    cumulative = OrderedGroups.of(
        events, ["kind", "id"], ["at", "n", "review_id"]
    ).running_totals(n_known=col("n"), known_total=col("total"))
    agg_exprs = (
        expr(f"max({stat_sql}) FILTER (WHERE kind = '{entity_type}') AS {alias}")
        for entity_type in ("user", "business")
        for alias, stat_sql in (
            (f"n_{entity_type}", "n_known"),
            (f"{entity_type}_mean", "try_divide(known_total, n_known)"),
        )
    )
    prediction = expr(
        f"coalesce((user_mean + business_mean) / 2, user_mean, business_mean, {NEUTRAL_STARS}D)"
    )
    return (
        cumulative.filter("n = 0")
        .groupBy("review_id", "stars")
        .agg(*agg_exprs)
        .withColumn("prediction", prediction)
    )


def sessionize_reviews(reviews: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each user's reviews into sessions with at most ``gap`` between consecutive reviews.

    Reviews in the same time bucket of length ``gap`` always share a session, so the window runs over
    buckets, whose number per user is bounded by the time range.
    """
    bucketed = reviews.withColumn("slot", time_bucket("rated_at", gap))
    buckets = bucketed.groupBy("user_id", "slot").agg(
        F.min("rated_at").alias("starts"), F.max("rated_at").alias("ends")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = unix_micros("starts") - unix_micros(
        lag("ends").over(user_window)
    ) <= to_microseconds(gap)
    session_starts = buckets.withColumn(
        "opening", when(is_same_session, None).otherwise(col("starts"))
    )
    sessions = session_starts.select(
        "user_id", "slot", F.max("opening").over(user_window).alias("first_at")
    )
    return (
        lookup(
            bucketed, materialize(sessions, "sittings"), ["user_id", "slot"], "inner"
        )
        .groupBy("user_id", "first_at")
        .agg(
            F.max("rated_at").alias("last_at"),
            count("*").alias("n_reviews"),
            count_distinct("business_id").alias("n_businesses"),
            avg("stars").alias("mean_stars"),
        )
    )


def aggregate_tips_near_reviews(
    reviews: DataFrame, tips: DataFrame, tolerance: timedelta
) -> DataFrame:
    """For each review, count tips by the same user on the same business within ``tolerance`` and sum their likes.

    Uses the difference of two running totals to avoid a range join between reviews and tips.
    """
    tip_events = tips.groupBy(*PAIR_KEY, unix_micros("posted_at").alias("at")).agg(
        expr("count(*) AS n"),
        expr("sum(coalesce(likes, 0)) AS likes"),
        expr("0 AS edge"),
    )
    window_bounds = reviews.selectExpr("*", "explode(array(-1, 1)) AS edge").selectExpr(
        *PAIR_KEY,
        "review_id",
        f"unix_micros(rated_at) + edge * {to_microseconds(tolerance)}L AS at",
        "0L AS n",
        "0L AS likes",
        "edge",
    )
    timeline = OrderedGroups.of(
        window_bounds.unionByName(tip_events, allowMissingColumns=True),
        PAIR_KEY,
        ["at", "edge", "review_id"],
    )
    return (
        timeline.running_totals(n_so_far=col("n"), likes_so_far=col("likes"))
        .filter("edge <> 0")
        .groupBy("review_id", *PAIR_KEY)
        .agg(
            expr("sum(edge * n_so_far) AS n_tips"),
            expr("sum(edge * likes_so_far) AS tip_likes"),
        )
        .withColumn("tip_likes", expr("if(n_tips > 0, tip_likes, NULL)"))
    )

"""Queries that backfill the streaming jobs from the input tables, stopping and restarting midway."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.item_cf import NeighborModel
from starcast.plans.features import (
    BUSINESS_ACTIVITY_COUNTS_SQL,
    business_activity_counts,
)
from starcast.plans.ingest import INGEST_ACTIVITY_JSON_SQL
from starcast.plans.models import fit_and_save_predictor
from starcast.plans.neighbors import ITEM_CF_STEPS_SQL, build_rating_index
from starcast.plans.ratings import VALID_RATINGS_SQL, VALID_REVIEWS_SQL
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_requests, read_table
from starcast.streaming.businesses import (
    ActivityCounts,
    BusinessMeans,
    TrendingBusinesses,
)
from starcast.streaming.replay import replay
from starcast.streaming.scoring import ErrorMonitor, HybridScoring
from starcast.streaming.users import RatingSessions, ReviewTipMatch

_UTC_DAY_SQL = "make_timestamp(epoch_us(rated_at))::DATE"


def _read_feed_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, data_dir, "rating_feed"), "received_at"


def stream_hybrid_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with a saved hybrid predictor, appending each prediction exactly once."""
    job = HybridScoring(
        spark,
        new_scratch_path(spark, "hybrid-scoring"),
        fit_and_save_predictor(spark, data_dir),
    )
    return replay(job, (read_requests(spark, data_dir), "row_id"))


def stream_cf_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the neighbour predictor's daily accuracy against incoming reviews."""
    job = ErrorMonitor(
        spark,
        new_scratch_path(spark, "error-monitor"),
        NeighborModel.fit(build_rating_index(spark, data_dir)),
    )
    return replay(job, _read_feed_source(spark, data_dir))


DAILY_CF_ERROR_SQL = f"""
WITH r AS ({VALID_RATINGS_SQL}), p AS ({VALID_REVIEWS_SQL}), {ITEM_CF_STEPS_SQL}
SELECT {_UTC_DAY_SQL} AS rated_on, count(*) AS n_rows, count(*) FILTER (route <> 'warm') AS n_cold,
       sqrt(avg((cf_prediction - stars) ^ 2)) AS rmse,
       count(*) FILTER (round(abs(cf_prediction - stars), 9) <= 1) AS n_within_one
FROM scored GROUP BY ALL"""


def stream_business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each business's running mean rating and compare new reviews with its training mean."""
    job = BusinessMeans(
        spark,
        new_scratch_path(spark, "business-means"),
        read_table(spark, data_dir, "ratings"),
    )
    return replay(job, _read_feed_source(spark, data_dir))


BUSINESS_MEANS_SQL = f"""
SELECT business_id, count(*) - count(review_id) AS n_ratings, count(review_id) AS n_reviews,
       avg(stars) FILTER (review_id IS NULL) AS old_mean, avg(stars) FILTER (review_id IS NOT NULL) AS new_mean,
       avg(stars) AS mean_stars
FROM (({VALID_RATINGS_SQL}) UNION ALL BY NAME ({VALID_REVIEWS_SQL})) GROUP BY ALL"""


def stream_trending_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews per business over a seven-day sliding window, excluding those more than a week late."""
    return replay(
        TrendingBusinesses(spark, new_scratch_path(spark, "trending")),
        _read_feed_source(spark, data_dir),
    )


TRENDING_BUSINESSES_SQL = f"""
SELECT business_id, {_UTC_DAY_SQL} - back::INT AS window_start, count(*) AS n_reviews, avg(stars) AS mean_stars,
       count(*) FILTER (stars <= 2) AS n_low
FROM ({VALID_REVIEWS_SQL}), range(7) days(back)
WHERE epoch_us(received_at) - epoch_us(rated_at) <= 168 * 3600e6 GROUP BY ALL"""


def stream_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the check-in and photo features as JSON lines arrive."""
    job = ActivityCounts(
        spark,
        new_scratch_path(spark, "activity-counts"),
        business_activity_counts(spark, data_dir),
    )
    return replay(job, (read_table(spark, data_dir, "json_lines"), "line_id"))


CURRENT_ACTIVITY_COUNTS_SQL = f"""
SELECT business_id, sum(checkin_count)::BIGINT AS checkin_count, sum(photo_count)::BIGINT AS photo_count
FROM (({BUSINESS_ACTIVITY_COUNTS_SQL}) UNION ALL
      SELECT business_id, if(file_kind = 'checkin', amount, NULL), if(file_kind = 'photo', amount, NULL)
      FROM ({INGEST_ACTIVITY_JSON_SQL}) WHERE accepted AND file_kind <> 'tip')
GROUP BY business_id"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's reviews to detect bulk rating that would distort similarities."""
    return replay(
        RatingSessions(spark, new_scratch_path(spark, "sessions")),
        _read_feed_source(spark, data_dir),
    )


RATING_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
    FROM ({VALID_REVIEWS_SQL}))
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_reviews,
       count(DISTINCT business_id) AS n_businesses, avg(stars) AS mean_stars
FROM (SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM gaps)
GROUP BY user_id, sitting"""


def stream_review_tip_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to tips for the same user and business posted within 24 hours of it."""
    job = ReviewTipMatch(spark, new_scratch_path(spark, "review-tips"))
    return replay(
        job,
        _read_feed_source(spark, data_dir),
        (read_table(spark, data_dir, "tips"), "posted_at"),
    )


REVIEW_TIP_MATCH_SQL = f"""
SELECT review_id, r.user_id, r.business_id, count(posted_at) AS n_tips,
       (sum(coalesce(likes, 0)) FILTER (posted_at IS NOT NULL))::BIGINT AS tip_likes
FROM ({VALID_REVIEWS_SQL}) r LEFT JOIN tips t ON t.user_id = r.user_id AND t.business_id = r.business_id
    AND abs(epoch_us(posted_at) - epoch_us(rated_at)) <= 24 * 3600e6
GROUP BY ALL"""

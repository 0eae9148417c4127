"""Streaming jobs that reconstruct user activity from out-of-order events.

Spark's session windows and stream-stream outer joins require a watermark, which drops late rows,
and they keep all of a key's state in one task. These jobs instead log incoming events and recompute
only the users or user-business pairs affected by each micro-batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.ratings import PAIR_KEY, deduplicate_valid_reviews
from starcast.operators.timeline import sessionize_reviews, aggregate_tips_near_reviews
from starcast.sources.versions import BatchLog, KeyedTable
from starcast.streaming.base import StreamJob


class RatingSessions(StreamJob):
    """Sessionizes each user's reviews. A late review may extend a session or merge two."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        **options,
    ):
        super().__init__(spark, folder, **options)
        self._gap = gap
        self._reviews = BatchLog(spark, f"{folder}/reviews", ["user_id"])
        self._sessions = KeyedTable(spark, f"{folder}/sessions", ["user_id"])

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                deduplicate_valid_reviews(feed).select(*PAIR_KEY, "stars", "rated_at"),
                self._regroup,
            )
        ]

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _regroup(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reviews.append(batch_df, batch_id)
        self._sessions.upsert(
            sessionize_reviews(self._reviews.matching(batch_df), self._gap)
        )


class ReviewTipMatch(StreamJob):
    """Joins each review to tips for the same user and business posted within ``time_tolerance`` of it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_tolerance: timedelta = timedelta(hours=24),
        **options,
    ):
        super().__init__(spark, folder, **options)
        self._reach = time_tolerance
        self._events = BatchLog(spark, f"{folder}/events", PAIR_KEY)
        self._matches = KeyedTable(spark, f"{folder}/matches", ["review_id"])

    def start(self, feed: DataFrame, tips: DataFrame) -> list[StreamingQuery]:
        reviews = deduplicate_valid_reviews(feed).select(
            *PAIR_KEY, "review_id", "rated_at"
        )
        valid_tips = tips.dropna(subset=[*PAIR_KEY, "posted_at"]).select(
            *PAIR_KEY, "likes", "posted_at"
        )
        return [
            self._for_each_batch(
                reviews.unionByName(valid_tips, allowMissingColumns=True), self._match
            )
        ]

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(batch_df, batch_id)
        affected_events = self._events.matching(batch_df)
        reviews = affected_events.filter("review_id IS NOT NULL")
        tips = affected_events.filter("review_id IS NULL")
        self._matches.upsert(aggregate_tips_near_reviews(reviews, tips, self._reach))

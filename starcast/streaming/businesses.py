"""Streaming jobs that maintain per-business metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.profiles import count_checkin_slots
from starcast.functions.time import to_microseconds, utc_day
from starcast.operators.ratings import filter_valid_ratings, deduplicate_valid_reviews
from starcast.sources.json_files import accepted_records
from starcast.streaming.base import RunningTotals, StreamJob


class BusinessMeans(StreamJob):
    """Maintains each business's mean stars over the training ``ratings``, the streamed reviews, and both combined."""

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame, **options):
        super().__init__(spark, folder, **options)
        self._ratings = ratings
        self._totals = RunningTotals(spark, f"{folder}/totals", "business_id")

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        ratings_by_business = filter_valid_ratings(self._ratings).groupBy("business_id")
        totals_df = ratings_by_business.agg(
            count("*").alias("n_ratings"), F.sum("stars").alias("rating_stars")
        )
        self._totals.seed(
            totals_df.selectExpr("*", "0L AS n_reviews", "0D AS review_stars")
        )
        increments_df = deduplicate_valid_reviews(feed).selectExpr(
            "business_id",
            "0L AS n_ratings",
            "0D AS rating_stars",
            "1L AS n_reviews",
            "stars AS review_stars",
        )
        return [self._for_each_batch(increments_df, self._totals.add)]

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "business_id",
            "n_ratings",
            "n_reviews",
            "try_divide(rating_stars, n_ratings) AS old_mean",
            "try_divide(review_stars, n_reviews) AS new_mean",
            "(rating_stars + review_stars) / (n_ratings + n_reviews) AS mean_stars",
        )


class ActivityCounts(StreamJob):
    """Maintains the check-in and photo count features, seeded from ``counts`` and updated from incoming JSON lines."""

    def __init__(self, spark: SparkSession, folder: str, counts: DataFrame, **options):
        super().__init__(spark, folder, **options)
        self._counts = counts
        self._totals = RunningTotals(spark, f"{folder}/counts", "business_id")

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        self._totals.seed(self._counts)
        checkins = (
            accepted_records(lines, "checkin")
            .withColumn("checkin_count", count_checkin_slots())
            .drop("time_slots")
        )
        photos = accepted_records(lines, "photo").selectExpr("*", "1L AS photo_count")
        dedup_key = ["delivery", "line_no"]
        increments_df = (
            checkins.unionByName(photos, allowMissingColumns=True)
            .dropDuplicates(dedup_key)
            .drop(*dedup_key)
        )
        return [self._for_each_batch(increments_df, self._totals.add)]

    def read(self) -> DataFrame:
        return self._totals.read()


class TrendingBusinesses(StreamJob):
    """Aggregates each business's reviews over 7-day sliding windows that start at every UTC midnight.

    Lateness is determined by a review's own event and arrival times rather than a watermark, so the
    result does not depend on arrival order. Each micro-batch increments the stored window totals, so
    the stream keeps no window state.
    """

    LOW_STARS = 2

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(days=7),
        **options,
    ):
        super().__init__(spark, folder, **options)
        self._max_delay = max_delay
        self._windows = RunningTotals(
            spark, f"{folder}/windows", "business_id", "window_start"
        )

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        is_late = unix_micros("received_at") - unix_micros(
            "rated_at"
        ) > to_microseconds(self._max_delay)
        increments_df = (
            deduplicate_valid_reviews(feed.filter(~is_late))
            .select("business_id", "stars", window("rated_at", "7 days", "1 day"))
            .withColumn("window_start", utc_day("window.start"))
            .selectExpr(
                "*", "1L AS n_reviews", f"bigint(stars <= {self.LOW_STARS}) AS n_low"
            )
            .drop("window")
        )
        late_writer = deduplicate_valid_reviews(
            feed.filter(is_late)
        ).writeStream.format("parquet")
        return [
            self._for_each_batch(increments_df, self._windows.add),
            self._launch(late_writer.option("path", f"{self.folder}/late"), "late"),
        ]

    def read(self) -> DataFrame:
        metrics = ("n_reviews", "stars / n_reviews AS mean_stars", "n_low")
        return self._windows.read().selectExpr("business_id", "window_start", *metrics)

    def late_reviews(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/late")

"""Tables updated incrementally from the review feed. All updates are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.stars import TOLERANCE, is_valid_review
from starcast.operators.index import RatingIndex
from starcast.operators.item_cf import item_cf_predict
from starcast.operators.ratings import (
    PAIR_KEY,
    latest_reviews,
    rating_matrix,
    filter_valid_ratings,
)
from starcast.operators.similarity import corated_similarity
from starcast.operators.skew import fits_broadcast, lookup, split_by_bloom_filter
from starcast.sources.scratch import materialize
from starcast.sources.versions import KeyedTable


def upsert_reviews(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the valid ratings, with each reviewed pair's rows replaced by its latest review."""
    reviews = materialize(
        latest_reviews(feed).select(*PAIR_KEY, "stars"), "latest-reviews"
    )
    candidates = filter_valid_ratings(ratings)
    resolved = reviews
    review_keys = reviews.select(*PAIR_KEY)
    if not fits_broadcast(candidates):
        # Most ratings have no matching review; a Bloom filter avoids shuffling or materializing them.
        candidates, unmatched = split_by_bloom_filter(candidates, review_keys, PAIR_KEY)
        resolved = unmatched.unionByName(reviews)
    unreviewed = lookup(candidates, review_keys, PAIR_KEY, "left_anti")
    return materialize(unreviewed, "unreviewed", compact=True).unionByName(resolved)


class MatrixStore:
    """Persisted rating matrix that keeps the latest review per user and business, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._matrix = KeyedTable(spark, f"{path}/matrix", PAIR_KEY)
        self._quarantine = KeyedTable(spark, f"{path}/quarantine", ["review_id"])

    def reset(self, ratings: DataFrame) -> None:
        default_exprs = (
            "string(NULL) AS review_id",
            "timestamp(NULL) AS rated_at",
            "'kept' AS change_kind",
        )
        self._matrix.replace(
            rating_matrix(ratings).selectExpr(*PAIR_KEY, "stars", *default_exprs)
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert any subset of the feed and quarantine its invalid reviews."""
        self._quarantine.upsert(
            feed.filter(~is_valid_review()).dropDuplicates(["review_id"])
        )
        reviews = materialize(latest_reviews(feed), "latest-reviews")
        stored = self._matrix.matching(reviews)
        stored_state = stored.selectExpr(
            *PAIR_KEY, "change_kind AS was", "struct(rated_at, review_id) AS held"
        )
        is_newer = "held.review_id IS NULL OR struct(rated_at, review_id) > held"
        updates = reviews.join(stored_state, list(PAIR_KEY), "left").filter(is_newer)
        change_kind = (
            "if(was IN ('kept', 'updated'), 'updated', 'inserted') AS change_kind"
        )
        self._matrix.upsert(
            updates.selectExpr(*PAIR_KEY, "stars", "review_id", "rated_at", change_kind)
        )

    def read(self) -> DataFrame:
        """Return every pair with its source review and its ``change_kind`` since the last reset."""
        return self._matrix.read().select(
            "business_id", "user_id", "stars", "review_id", "change_kind"
        )

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()


class SimilarityStore:
    """Persisted similarity weights for all business pairs with at least two common raters.

    ``NeighborModel.from_similarities`` uses them to score without recomputing the rating pairs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._pairs = KeyedTable(spark, path, ["business_a", "business_b"])

    def reset(self, ratings: DataFrame) -> None:
        self._pairs.replace(corated_similarity(RatingIndex.build(ratings)))

    def refresh(self, ratings: DataFrame, feed: DataFrame) -> DataFrame:
        """Apply ``feed`` to the table's base ``ratings`` and upsert the changed pairs.

        Returns pairs that are new or whose weight or common rater count changed. A pair depends only on
        its two businesses, so only pairs with a reviewed business are recomputed. ``feed`` must contain
        all reviews since ``ratings``, including those from earlier refreshes.
        """
        index = RatingIndex.build(upsert_reviews(ratings, feed))
        reviewed_ids = feed.filter(is_valid_review()).select("business_id").distinct()
        affected_businesses = index.businesses.join(
            reviewed_ids, "business_id", "left_semi"
        )
        recomputed = materialize(
            corated_similarity(index, affected_businesses), "fresh-pairs", compact=True
        )
        key_cols = self._pairs.key
        stored = self._pairs.buckets_of(recomputed).toDF(
            *key_cols, "n_old", "mean_a_old", "mean_b_old", "weight_old"
        )
        similarity_changed = f"n_corated IS DISTINCT FROM n_old OR abs(weight - weight_old) > {TOLERANCE}"
        means_changed = (
            f"abs(mean_a - mean_a_old) + abs(mean_b - mean_b_old) > {TOLERANCE}"
        )
        diff = lookup(recomputed, stored, key_cols).filter(
            f"{similarity_changed} OR {means_changed}"
        )
        updates = materialize(diff, "changed-pairs", compact=True)
        self._pairs.upsert(updates.select(*recomputed.columns))
        return updates.filter(similarity_changed).selectExpr(
            *key_cols,
            "n_old",
            "weight_old",
            "n_corated AS n_new",
            "weight AS weight_new",
        )

    def read(self) -> DataFrame:
        return self._pairs.read()


class PredictionStore:
    """Persisted item-based CF predictions for a fixed set of requests, keyed by ``row_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._predictions = KeyedTable(spark, path, ["row_id"])

    def reset(self, ratings: DataFrame, pairs: DataFrame) -> None:
        self._predictions.replace(
            item_cf_predict(ratings, pairs).select("row_id", *PAIR_KEY, "cf_prediction")
        )

    def refresh(self, ratings: DataFrame, feed: DataFrame) -> DataFrame:
        """Rescore with ``feed`` applied to ``ratings``, then upsert and return the changed predictions.

        A single review changes its business's mean, and so that business's similarity to every other one,
        which means any prediction may change. ``feed`` must contain all reviews since ``ratings``.
        """
        stored = self.read().withColumnRenamed("cf_prediction", "old_prediction")
        rescored = item_cf_predict(upsert_reviews(ratings, feed), stored)
        diff = rescored.filter(f"abs(cf_prediction - old_prediction) > {TOLERANCE}")
        updates = materialize(
            diff.select(*stored.columns, "cf_prediction"), "moved", compact=True
        )
        self._predictions.upsert(updates.select("row_id", *PAIR_KEY, "cf_prediction"))
        return updates.select(
            *stored.columns, col("cf_prediction").alias("new_prediction")
        )

    def read(self) -> DataFrame:
        return self._predictions.read()

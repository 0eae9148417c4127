"""Views of the training ratings. Invalid ratings are excluded, and means include duplicate ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_list, expr, sort_array

from starcast.functions.stars import NEUTRAL_STARS, is_valid_rating, is_valid_review
from starcast.operators.ordering import get_latest_records, add_row_number

PAIR_KEY = ("user_id", "business_id")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_rating()).select(*PAIR_KEY, "stars")


def deduplicate_valid_reviews(feed: DataFrame) -> DataFrame:
    """Deduplicate the valid reviews of an at-least-once feed. Supports batch and streaming input."""
    return feed.filter(is_valid_review()).dropDuplicates(["review_id"])


def latest_reviews(feed: DataFrame) -> DataFrame:
    """Return the latest valid review per user and business, breaking ties by highest review id."""
    reviews = feed.filter(is_valid_review()).select(
        *PAIR_KEY, "stars", "review_id", "rated_at"
    )
    return get_latest_records(reviews, PAIR_KEY, ["rated_at", "review_id"])


def compute_global_mean(ratings: DataFrame) -> float:
    """Return the mean of all valid ratings, or the neutral rating if there are none."""
    mean = filter_valid_ratings(ratings).agg(avg("stars")).first()[0]
    return NEUTRAL_STARS if mean is None else mean


def compute_mean_ratings(ratings: DataFrame, entity_type: str) -> DataFrame:
    """Compute ``user_mean`` per ``user_id`` or ``business_mean`` per ``business_id``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(f"{entity_type}_id")
        .agg(avg("stars").alias(f"{entity_type}_mean"))
    )


def rating_matrix(ratings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Aggregate to one row per business and user, with the maximum stars and duplicate statistics.

    ``passthrough_cols`` are preserved and must be constant within each pair.
    """
    return (
        ratings.filter(is_valid_rating())
        .groupBy("business_id", "user_id", *passthrough_cols)
        .agg(
            expr("max(stars) AS stars"),
            expr("count(*) AS n_ratings"),
            expr("min(stars) < max(stars) AS conflicting"),
            expr("sum(stars) AS total_stars"),
        )
    )


def business_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, distinct rater count and mean rating per business."""
    return (
        rating_matrix(ratings)
        .groupBy("business_id")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr("count(*) AS n_raters"),
            expr("sum(total_stars) / sum(n_ratings) AS mean_stars"),
        )
    )


def user_rating_history(ratings: DataFrame) -> DataFrame:
    """Return one row per user with the rating count, mean rating and sorted distinct business ids.

    Pairs are deduplicated first, so the array size is bounded by the number of businesses. If that is
    too large for one row, use :func:`paginate_partners` to get the same lists in pages.
    """
    return (
        rating_matrix(ratings)
        .groupBy("user_id")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr("sum(total_stars) / sum(n_ratings) AS mean_stars"),
            expr("sort_array(collect_list(business_id)) AS business_ids"),
        )
    )


def paginate_partners(
    ratings: DataFrame, key_col: str, partner_col: str, page_size: int = 1000
) -> DataFrame:
    """Return the sorted distinct ``partner_col`` ids per ``key_col``, in pages numbered from 1."""
    numbered = add_row_number(
        filter_valid_ratings(ratings).select(key_col, partner_col).distinct(),
        [key_col],
        [partner_col],
        "place",
    )
    return numbered.groupBy(
        key_col, expr(f"int((place - 1) DIV {page_size} + 1) AS page_no")
    ).agg(sort_array(collect_list(partner_col)).alias(f"{partner_col}s"))

"""Data quality checks to run on the input tables before trusting a model built from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from starcast.functions.profiles import ATTRIBUTES, normalize_city
from starcast.functions.stars import is_valid_review, is_valid_stars
from starcast.operators.evaluation import filter_labelled
from starcast.operators.features import get_latest_profiles
from starcast.operators.ratings import PAIR_KEY, filter_valid_ratings
from starcast.operators.skew import lookup


def input_quality(
    tables: Mapping[str, DataFrame],
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> DataFrame:
    """Count each table's rows with null ids, duplicate ids, invalid stars, or ids that have no profile.

    A check returns null if the table lacks the column it needs.
    """
    profile_ids = {
        kind: profiles.selectExpr(f"{kind}_id", f"true AS has_{kind}").distinct()
        for kind, profiles in (("user", user_profiles), ("business", business_profiles))
    }

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        kinds = [kind for kind in profile_ids if f"{kind}_id" in table.columns]
        stars_col = next(
            (
                column
                for column in ("stars", "average_stars")
                if column in table.columns
            ),
            None,
        )
        n_invalid = (
            count("*") - count_if(is_valid_stars(stars_col)) if stars_col else lit(0)
        )
        key_counts = table.groupBy(*(f"{kind}_id" for kind in kinds)).agg(
            count("*").alias("n"), n_invalid.alias("n_bad")
        )
        for kind in kinds:
            key_counts = lookup(key_counts, profile_ids[kind], f"{kind}_id", like=table)

        def sum_metric(expr: str, applicable: bool = True) -> Column:
            return F.expr(f"coalesce(sum({expr}), 0)" if applicable else "bigint(NULL)")

        def count_unmatched(kind: str) -> Column:
            return sum_metric(
                f"if({kind}_id IS NULL OR has_{kind}, 0, n)", applicable=kind in kinds
            )

        has_ids = " AND ".join(f"{kind}_id IS NOT NULL" for kind in kinds)
        return key_counts.select(
            lit(name).alias("table_name"),
            sum_metric("n").alias("n_rows"),
            sum_metric(f"if({has_ids}, 0, n)").alias("n_null_id"),
            sum_metric(f"if({has_ids}, n - 1, 0)").alias("n_repeats"),
            sum_metric("n_bad", applicable=stars_col is not None).alias("n_bad_stars"),
            count_unmatched("user").alias("n_unknown_user"),
            count_unmatched("business").alias("n_unknown_business"),
        )

    return reduce(
        DataFrame.union, (audit_table(name, table) for name, table in tables.items())
    )


def attribute_values(business_profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each distinct raw value of the five attributes with its code and its business and rating counts."""
    attribute_structs = [
        struct(
            lit(attribute.key).alias("attribute_key"),
            attribute.text().alias("raw_value"),
            attribute.encode(attribute.text()).alias("code"),
            attribute.text().isin(*attribute.codes).alias("recognised"),
        )
        for attribute in ATTRIBUTES
    ]
    rating_totals = (
        filter_valid_ratings(ratings)
        .groupBy("business_id")
        .agg(count("*").alias("n"), F.sum("stars").alias("total"))
    )
    return (
        get_latest_profiles(business_profiles, "business_id")
        .join(rating_totals, "business_id", "left")
        .select(inline(array(*attribute_structs)), "n", "total")
        .filter("raw_value IS NOT NULL")
        .groupBy("attribute_key", "raw_value", "code", "recognised")
        .agg(
            F.expr("count(*) AS n_businesses"),
            F.expr("coalesce(sum(n), 0) AS n_ratings"),
            F.expr("sum(total) / sum(n) AS mean_stars"),
        )
    )


def profile_leakage(
    ratings: DataFrame, pairs: DataFrame, user_profiles: DataFrame
) -> DataFrame:
    """Measure how much each user's profile average leaks about their ratings outside the training set.

    A user is ``exposed`` if the profile covers exactly their training and held-out ratings, so that
    ``implied_mean`` reveals the held-out mean.
    """
    train = filter_valid_ratings(ratings).selectExpr("user_id", "stars AS train")
    held_out = filter_labelled(pairs).selectExpr("user_id", "stars AS held")
    user_stats = (
        train.unionByName(held_out, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.expr("count(train) AS n_train"),
            F.expr("coalesce(sum(train), 0) AS train_total"),
            F.expr("count(held) AS n_held"),
            F.expr("avg(held) AS held_mean"),
        )
        .filter("n_held > 0")
    )
    profiles = get_latest_profiles(user_profiles, "user_id").filter(
        "abs(average_stars) < double('inf') AND review_count IS NOT NULL"
    )
    return user_stats.join(profiles, "user_id").selectExpr(
        "user_id",
        "n_train",
        "n_held",
        "held_mean",
        """CASE WHEN review_count > n_train
                THEN (average_stars * review_count - train_total) / (review_count - n_train) END AS implied_mean""",
        "review_count = n_train + n_held AS exposed",
    )


def distinct_raters_by_city(
    ratings: DataFrame,
    feed: DataFrame,
    business_profiles: DataFrame,
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate the distinct raters per city in the ratings, in the feed, and in their union.

    HyperLogLog sketches are partially aggregated before the shuffle, so large cities cause no skew.
    At 14 bits the standard error is under 1%, and small counts are nearly exact.
    """
    reviews = feed.filter(is_valid_review()).selectExpr(*PAIR_KEY, "true AS in_feed")
    raters = (
        filter_valid_ratings(ratings)
        .selectExpr(*PAIR_KEY, "false AS in_feed")
        .union(reviews)
    )
    cities = get_latest_profiles(business_profiles, "business_id").select(
        "business_id", normalize_city().alias("city")
    )

    # Ids are hashed first because a sketch would skip the empty string.
    def build_sketch_sql(condition: str) -> str:
        return f"hll_sketch_agg(xxhash64(user_id), {sketch_bits}) FILTER (WHERE {condition})"

    return (
        lookup(raters, cities, "business_id")
        .fillna("", "city")
        .groupBy("city")
        .agg(
            F.expr(f"{build_sketch_sql('NOT in_feed')} AS rated"),
            F.expr(f"{build_sketch_sql('in_feed')} AS reviewed"),
        )
        .selectExpr(
            "city",
            "hll_sketch_estimate(rated) AS rating_users",
            "hll_sketch_estimate(reviewed) AS feed_users",
            "hll_sketch_estimate(hll_union(rated, reviewed)) AS all_users",
        )
    )

"""Data quality and profiling reports for the input tables and derived features."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits, feature_stats
from starcast.operators.features import FEATURES
from starcast.plans.features import (
    BUSINESS_ENCODING_SQL,
    SCORING_FEATURES_SQL,
    TRAINING_FEATURES_SQL,
    build_feature_tables,
    training_features,
)
from starcast.plans.ratings import (
    LABELLED_PAIRS_SQL,
    LAST_BUSINESS_PROFILES_SQL,
    LAST_USER_PROFILES_SQL,
    VALID_RATINGS_SQL,
)
from starcast.sources.tables import read_table, read_tables


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the seven input tables for null ids, duplicate keys, invalid stars and ids without a profile."""
    table_names = (
        "ratings",
        "score_pairs",
        "user_profiles",
        "business_profiles",
        "checkins",
        "photos",
        "tips",
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return audits.input_quality(
        tables, tables["user_profiles"], tables["business_profiles"]
    )


def _table_audit_sql(table: str, entity_types: list[str], stars_col: str | None) -> str:
    has_ids = " AND ".join(f"{entity}_id IS NOT NULL" for entity in entity_types)
    orphan_counts = {
        entity: f"""count({entity}_id) FILTER (NOT EXISTS (FROM {entity}_profiles p WHERE p.{entity}_id = t.{entity}_id))"""
        for entity in entity_types
    }
    invalid_stars_count = (
        f"count(*) FILTER (({stars_col} BETWEEN 1 AND 5) IS NOT TRUE)"
        if stars_col
        else "NULL"
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (NOT ({has_ids})) AS n_null_id,
       count(*) FILTER ({has_ids}) - count(DISTINCT [{"_id, ".join(entity_types)}_id]) FILTER ({has_ids}) AS n_repeats,
       {invalid_stars_count} AS n_bad_stars,
       {orphan_counts.get("user", "NULL")} AS n_unknown_user, {orphan_counts.get("business", "NULL")} AS n_unknown_business
FROM {table} t"""


INPUT_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    [
        _table_audit_sql("ratings", ["user", "business"], "stars"),
        _table_audit_sql("score_pairs", ["user", "business"], "stars"),
        _table_audit_sql("user_profiles", ["user"], "average_stars"),
        _table_audit_sql("business_profiles", ["business"], "stars"),
        _table_audit_sql("checkins", ["business"], None),
        _table_audit_sql("photos", ["business"], None),
        _table_audit_sql("tips", ["user", "business"], None),
    ]
)


def attribute_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw values of the five attributes get the default encoding, and how many ratings they affect."""
    return audits.attribute_values(
        *read_tables(spark, data_dir, "business_profiles", "ratings")
    )


ATTRIBUTE_VALUE_AUDIT_SQL = f"""
WITH entries AS (
    SELECT business_id, attributes,
           unnest(['HasTV', 'NoiseLevel', 'RestaurantsGoodForGroups', 'RestaurantsPriceRange2', 'WiFi']) AS key,
           unnest([has_tv, noise_level, good_for_groups, price_range, wifi])::INT AS code,
           unnest(['True|False', 'quiet|average|loud|very_loud', 'True|False', '[1-4]', 'free|no']) AS listed
    FROM (SELECT business_id, attributes, {BUSINESS_ENCODING_SQL} FROM ({LAST_BUSINESS_PROFILES_SQL})))
SELECT key AS attribute_key, attributes[key] AS raw_value, code,
       regexp_full_match(attributes[key], listed) AS recognised,
       count(DISTINCT business_id) AS n_businesses, count(stars) AS n_ratings, avg(stars) AS mean_stars
FROM entries LEFT JOIN ({VALID_RATINGS_SQL}) USING (business_id)
WHERE attributes[key] IS NOT NULL GROUP BY ALL"""


def profile_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users whose profile average may leak their held-out ratings and inflate the measured accuracy."""
    return audits.profile_leakage(
        *read_tables(spark, data_dir, "ratings", "score_pairs", "user_profiles")
    )


PROFILE_LEAKAGE_CHECK_SQL = f"""
SELECT user_id, coalesce(n, 0) AS n_train, n_held, held_mean,
       if(review_count > n_train, (average_stars * review_count - coalesce(total, 0)) / (review_count - n_train), NULL)
           AS implied_mean,
       review_count = n_train + n_held AS exposed
FROM (SELECT user_id, count(*) AS n_held, avg(stars) AS held_mean FROM ({LABELLED_PAIRS_SQL}) GROUP BY ALL)
JOIN ({LAST_USER_PROFILES_SQL}) USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n, sum(stars) AS total FROM ({VALID_RATINGS_SQL}) GROUP BY ALL) USING (user_id)
WHERE isfinite(average_stars) AND review_count IS NOT NULL"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's coverage and distribution between the training and scoring sets."""
    feature_tables = build_feature_tables(spark, data_dir)
    ratings, pairs = read_tables(spark, data_dir, "ratings", "score_pairs")
    return feature_stats.drift_report(
        feature_tables.training_rows(ratings), feature_tables.attach(pairs), FEATURES
    )


FEATURE_DRIFT_REPORT_SQL = f"""
WITH sides AS (SELECT *, true AS train FROM ({TRAINING_FEATURES_SQL})
               UNION ALL BY NAME SELECT *, false AS train FROM ({SCORING_FEATURES_SQL})),
long AS (SELECT train, feature, if(isfinite(v), v, NULL) AS x
         FROM (SELECT train, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS v FROM sides)),
shares AS (
    SELECT *, count(x) FILTER (train) OVER upto / nullif(count(x) FILTER (train) OVER whole, 0)
            - count(x) FILTER (NOT train) OVER upto / nullif(count(x) FILTER (NOT train) OVER whole, 0) AS gap
    FROM long WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x))
SELECT feature, avg((x IS NULL)::INT) FILTER (train) AS train_missing,
       avg((x IS NULL)::INT) FILTER (NOT train) AS score_missing,
       avg(x) FILTER (train) AS train_mean, avg(x) FILTER (NOT train) AS score_mean, max(abs(gap)) AS max_gap
FROM unnest({list(FEATURES)}) names(feature) LEFT JOIN shares USING (feature) GROUP BY ALL"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the rating to find predictive and redundant features."""
    return feature_stats.correlations(
        training_features(spark, data_dir), [*FEATURES, "stars"]
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH long AS MATERIALIZED (
    SELECT i, unnest({[*FEATURES, "stars"]}) AS name, unnest([{", ".join(FEATURES)}, stars]) AS x
    FROM (SELECT *, row_number() OVER () AS i FROM ({TRAINING_FEATURES_SQL}))),
names AS (SELECT unnest({[*FEATURES, "stars"]}) AS name),
found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM long a JOIN long b USING (i) WHERE a.name < b.name AND isfinite(a.x) AND isfinite(b.x) GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS n_rows, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN found USING (column_a, column_b)"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of all twenty features to reveal long tails."""
    return feature_stats.percentiles(training_features(spark, data_dir), FEATURES)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct raters per city in the training set, the feed and their union."""
    return audits.distinct_raters_by_city(
        *read_tables(spark, data_dir, "ratings", "rating_feed", "business_profiles")
    )

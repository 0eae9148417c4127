"""Queries that initialize stored tables from the training data and then apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.feed_updates import MatrixStore, PredictionStore, SimilarityStore
from starcast.jobs.profile_updates import BusinessFeatureHistory, UserFeatureStore
from starcast.jobs.training_updates import TrainingTable
from starcast.operators.features import BUSINESS_FEATURES, FEATURES, USER_FEATURES
from starcast.plans.features import (
    BUSINESS_ENCODING_SQL,
    TIP_LIKES_BY_PAIR_SQL,
    TRAINING_FEATURES_SQL,
    USER_FEATURES_SQL,
)
from starcast.plans.ingest import (
    INGEST_ACTIVITY_JSON_SQL,
    INGEST_BUSINESS_JSON_SQL,
    INGEST_RATING_CSV_SQL,
    INGEST_USER_JSON_SQL,
)
from starcast.plans.neighbors import (
    CORATED_PAIR_SIMILARITY_SQL,
    CORATED_PAIRS_SQL,
    ITEM_CF_PREDICT_SQL,
    ITEM_CF_STEPS_SQL,
)
from starcast.plans.ratings import (
    RATING_MATRIX_SQL,
    VALID_RATINGS_SQL,
    VALID_REVIEWS_SQL,
)
from starcast.plans.streams import CURRENT_ACTIVITY_COUNTS_SQL
from starcast.sources.json_files import accepted_records
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import (
    read_requests,
    read_side_inputs,
    read_table,
    read_tables,
)

LATEST_REVIEWS_SQL = f"""
SELECT user_id, business_id, stars, review_id FROM ({VALID_REVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, review_id DESC) = 1"""

_WITH_UPDATED_CF_SQL = f"""
WITH newest AS (SELECT user_id, business_id, stars FROM ({LATEST_REVIEWS_SQL})),
r AS (FROM newest UNION ALL FROM ({VALID_RATINGS_SQL}) ANTI JOIN newest USING (user_id, business_id)),
p AS (FROM score_pairs), {ITEM_CF_STEPS_SQL}"""


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review feed into the stored rating matrix, keeping the latest review per user and business."""
    store = MatrixStore(spark, new_scratch_path(spark, "matrix-store"))
    store.reset(read_table(spark, data_dir, "ratings"))
    store.merge(read_table(spark, data_dir, "rating_feed"))
    return store.read()


MERGE_RATING_FEED_SQL = f"""
SELECT business_id, user_id, coalesce(f.stars, m.stars) AS stars, review_id,
       CASE WHEN f.stars IS NULL THEN 'kept' WHEN m.stars IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
FROM ({RATING_MATRIX_SQL}) m FULL JOIN ({LATEST_REVIEWS_SQL}) f USING (business_id, user_id)"""


def refresh_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored similarities with the review feed and return the pairs that changed."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    store = SimilarityStore(spark, new_scratch_path(spark, "similarity"))
    store.reset(ratings)
    return store.refresh(ratings, feed)


REFRESH_PAIR_SIMILARITY_SQL = f"""
SELECT business_a, business_b, was.n_corated AS n_old, was.weight AS weight_old,
       now.n_corated AS n_new, now.weight AS weight_new
FROM ({_WITH_UPDATED_CF_SQL} {CORATED_PAIRS_SQL}) now
LEFT JOIN ({CORATED_PAIR_SIMILARITY_SQL}) was USING (business_a, business_b)
WHERE n_old IS DISTINCT FROM n_new OR abs(weight_new - weight_old) > 1e-9"""


def rescore_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored neighbour predictions with the review feed and return those that changed."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    store = PredictionStore(spark, new_scratch_path(spark, "prediction-store"))
    store.reset(ratings, read_requests(spark, data_dir))
    return store.refresh(ratings, feed)


RESCORE_AFTER_FEED_SQL = f"""
SELECT row_id, user_id, business_id, cf_prediction AS old_prediction, new_prediction
FROM ({ITEM_CF_PREDICT_SQL})
JOIN ({_WITH_UPDATED_CF_SQL} SELECT row_id, cf_prediction AS new_prediction FROM scored) USING (row_id)
WHERE abs(new_prediction - old_prediction) > 1e-9"""


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming user profiles into the feature store, keeping the latest record per user."""
    store = UserFeatureStore(spark, new_scratch_path(spark, "user-feature-store"))
    store.reset(read_table(spark, data_dir, "user_profiles"))
    store.apply(accepted_records(read_table(spark, data_dir, "json_lines"), "user"))
    return store.read()


UPSERT_USER_FEATURES_SQL = f"""
WITH stored AS ({USER_FEATURES_SQL}),
delivered(user_id, {", ".join(USER_FEATURES)}) AS (
    SELECT * EXCLUDE (line_id, accepted) FROM ({INGEST_USER_JSON_SQL})
    WHERE accepted QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)),
changed AS (FROM delivered EXCEPT FROM stored)
SELECT *, if(user_id IN (SELECT user_id FROM stored), 'updated', 'inserted') AS change_kind FROM changed
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN changed USING (user_id)"""


def business_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history (SCD Type 2) of business features so that past predictions can be traced."""
    source_tables = ("business_profiles", "json_lines")
    history = BusinessFeatureHistory(
        spark, new_scratch_path(spark, "business-history"), source_tables
    )
    history.merge(read_table(spark, data_dir, "business_profiles"), "business_profiles")
    history.merge(
        accepted_records(read_table(spark, data_dir, "json_lines"), "business"),
        "json_lines",
    )
    return history.read()


BUSINESS_FEATURE_HISTORY_SQL = f"""
WITH records AS (
    SELECT *, 'business_profiles' AS source_table, line_no AS source_line FROM business_profiles
    UNION ALL BY NAME
    SELECT *, 'json_lines' AS source_table, line_id AS source_line,
           MAP {{'HasTV': tv_text, 'NoiseLevel': noise_text, 'RestaurantsGoodForGroups': groups_text,
                'RestaurantsPriceRange2': price_text, 'WiFi': wifi_text}} AS attributes
    FROM ({INGEST_BUSINESS_JSON_SQL})),
openers AS (
    FROM (SELECT business_id, source_table, source_line, {BUSINESS_ENCODING_SQL} FROM records)
    WHERE business_id IS NOT NULL
    QUALIFY [{", ".join(BUSINESS_FEATURES)}] IS DISTINCT FROM lag([{", ".join(BUSINESS_FEATURES)}])
            OVER (PARTITION BY business_id ORDER BY source_table, source_line))
SELECT business_id, row_number() OVER in_order::INT AS version_no, source_table, source_line,
       lead(source_line) OVER in_order IS NULL AS is_current, {", ".join(BUSINESS_FEATURES)}
FROM openers WINDOW in_order AS (PARTITION BY business_id ORDER BY source_table, source_line)"""


def refresh_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored training table from incoming files and flag inserted and updated rows."""
    ratings, csv_lines, json_lines = read_tables(
        spark, data_dir, "ratings", "csv_lines", "json_lines"
    )
    table = TrainingTable(spark, new_scratch_path(spark, "training-table"))
    table.create(ratings, read_side_inputs(spark, data_dir))
    table.apply(csv_lines.unionByName(json_lines))
    return table.read()


REFRESH_TRAINING_FEATURES_SQL = f"""
WITH rated AS (
    SELECT user_id, business_id, stars, [{", ".join(FEATURES)}] AS original FROM ({TRAINING_FEATURES_SQL})
    UNION ALL SELECT user_id, business_id, stars, NULL FROM ({INGEST_RATING_CSV_SQL}) WHERE outcome = 'ok'),
liked AS (
    SELECT user_id, business_id, sum(tip_likes) AS tip_likes
    FROM (SELECT user_id, business_id, tip_likes FROM ({TIP_LIKES_BY_PAIR_SQL})
          UNION ALL SELECT user_id, business_id, amount FROM ({INGEST_ACTIVITY_JSON_SQL}) WHERE file_kind = 'tip')
    GROUP BY ALL)
SELECT user_id, business_id, stars, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)},
       CASE WHEN original IS NULL THEN 'inserted'
            WHEN original IS DISTINCT FROM [{", ".join(FEATURES)}] THEN 'updated' ELSE 'kept' END AS change_kind
FROM rated
LEFT JOIN ({UPSERT_USER_FEATURES_SQL}) USING (user_id)
LEFT JOIN (FROM ({BUSINESS_FEATURE_HISTORY_SQL}) WHERE is_current) USING (business_id)
LEFT JOIN ({CURRENT_ACTIVITY_COUNTS_SQL}) USING (business_id)
LEFT JOIN liked USING (user_id, business_id)"""

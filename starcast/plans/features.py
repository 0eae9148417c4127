"""Feature queries for each side input, and the joined training and scoring tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import features
from starcast.operators.features import FeatureTables
from starcast.plans.ratings import (
    LAST_BUSINESS_PROFILES_SQL,
    LAST_USER_PROFILES_SQL,
    VALID_RATINGS_SQL,
)
from starcast.sources.tables import (
    read_requests,
    read_side_inputs,
    read_table,
    read_tables,
)


def build_feature_tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    return FeatureTables.build(read_side_inputs(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven user features from each user's latest profile record."""
    return features.user_features(read_table(spark, data_dir, "user_profiles"))


USER_FEATURES_SQL = f"""
SELECT user_id, average_stars AS user_average_stars, review_count::DOUBLE AS user_review_count,
       fans::DOUBLE AS user_fans, useful::DOUBLE AS user_useful, funny::DOUBLE AS user_funny, cool::DOUBLE AS user_cool,
       compliment_hot::DOUBLE + compliment_more + compliment_profile + compliment_cute + compliment_list
         + compliment_note + compliment_plain + compliment_cool + compliment_funny + compliment_writer
         + compliment_photos AS user_compliments
FROM ({LAST_USER_PROFILES_SQL})"""


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten business features: profile statistics, encoded attributes and scaled coordinates."""
    return features.business_features(read_table(spark, data_dir, "business_profiles"))


BUSINESS_ENCODING_SQL = """
stars AS business_stars, review_count::DOUBLE AS business_review_count,
(CASE attributes['HasTV'] WHEN 'True' THEN 1 WHEN 'False' THEN -1 ELSE 0 END)::DOUBLE AS has_tv,
coalesce(list_position(['quiet', 'average', 'loud', 'very_loud'], attributes['NoiseLevel']), 2)::DOUBLE AS noise_level,
(CASE attributes['RestaurantsGoodForGroups'] WHEN 'True' THEN 1 WHEN 'False' THEN -1 ELSE 0 END)::DOUBLE
    AS good_for_groups,
coalesce(list_position(['1', '2', '3', '4'], attributes['RestaurantsPriceRange2']), 2)::DOUBLE AS price_range,
(CASE attributes['WiFi'] WHEN 'free' THEN 1 WHEN 'no' THEN -1 ELSE 0 END)::DOUBLE AS wifi,
coalesce((longitude + 180) / 360, 0.5) AS longitude_scaled, coalesce((latitude + 90) / 180, 0.5) AS latitude_scaled,
is_open::DOUBLE AS is_open"""

BUSINESS_FEATURES_SQL = (
    f"SELECT business_id, {BUSINESS_ENCODING_SQL} FROM ({LAST_BUSINESS_PROFILES_SQL})"
)


def business_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-in slots and photos per business, distinguishing missing activity (null) from zero."""
    return features.business_activity_counts(
        *read_tables(spark, data_dir, "checkins", "photos")
    )


BUSINESS_ACTIVITY_COUNTS_SQL = """
SELECT * FROM (SELECT business_id, sum(coalesce(cardinality(time_slots), 0))::BIGINT AS checkin_count
               FROM checkins GROUP BY ALL)
FULL JOIN (SELECT business_id, count(*) AS photo_count FROM photos GROUP BY ALL) USING (business_id)
WHERE business_id IS NOT NULL"""


def tip_likes_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips and sum their likes per user and business."""
    return features.tip_likes_by_pair(read_table(spark, data_dir, "tips"))


TIP_LIKES_BY_PAIR_SQL = """
SELECT business_id, user_id, count(*) AS n_tips, coalesce(sum(likes), 0)::BIGINT AS tip_likes
FROM tips WHERE business_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

_WITH_FEATURES_SQL = f"""
SELECT p.*, u.* EXCLUDE (user_id), b.* EXCLUDE (business_id),
       checkin_count::DOUBLE AS checkin_count, photo_count::DOUBLE AS photo_count, tip_likes::DOUBLE AS tip_likes
FROM pairs p
LEFT JOIN ({USER_FEATURES_SQL}) u USING (user_id)
LEFT JOIN ({BUSINESS_FEATURES_SQL}) b USING (business_id)
LEFT JOIN ({BUSINESS_ACTIVITY_COUNTS_SQL}) USING (business_id)
LEFT JOIN ({TIP_LIKES_BY_PAIR_SQL}) USING (business_id, user_id)"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by joining the twenty features to every valid rating."""
    return build_feature_tables(spark, data_dir).training_rows(
        read_table(spark, data_dir, "ratings")
    )


TRAINING_FEATURES_SQL = f"WITH pairs AS ({VALID_RATINGS_SQL}) {_WITH_FEATURES_SQL}"


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the same twenty features to every scoring pair, without the label."""
    return build_feature_tables(spark, data_dir).attach(read_requests(spark, data_dir))


SCORING_FEATURES_SQL = f"WITH pairs AS (SELECT row_id, user_id, business_id FROM score_pairs) {_WITH_FEATURES_SQL}"

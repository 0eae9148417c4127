"""Queries for training rating aggregates and mean-based baseline predictors."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import baselines, ratings, timeline
from starcast.sources.tables import read_requests, read_table, read_tables

VALID_RATINGS_SQL = """
SELECT user_id, business_id, stars FROM ratings
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5"""

VALID_REVIEWS_SQL = """
SELECT DISTINCT * FROM rating_feed
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rated_at IS NOT NULL AND stars BETWEEN 1 AND 5"""

LABELLED_PAIRS_SQL = "SELECT * FROM score_pairs WHERE stars BETWEEN 1 AND 5"

LAST_USER_PROFILES_SQL = """
SELECT * FROM user_profiles WHERE user_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"""

LAST_BUSINESS_PROFILES_SQL = """
SELECT * FROM business_profiles WHERE business_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)"""


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the highest rating per business and user, with a rating count and a conflict flag."""
    return ratings.rating_matrix(read_table(spark, data_dir, "ratings")).drop(
        "total_stars"
    )


RATING_MATRIX_SQL = f"""
SELECT business_id, user_id, max(stars) AS stars, count(*) AS n_ratings, count(DISTINCT stars) > 1 AS conflicting
FROM ({VALID_RATINGS_SQL}) GROUP BY ALL"""


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's mean training rating, rating count and distinct rater count."""
    return ratings.business_rating_stats(read_table(spark, data_dir, "ratings"))


BUSINESS_RATING_STATS_SQL = f"""
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(stars) AS mean_stars
FROM ({VALID_RATINGS_SQL}) GROUP BY ALL"""


def business_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's sorted rater IDs, in pages of 1,000 to bound row size for popular businesses."""
    return ratings.paginate_partners(
        read_table(spark, data_dir, "ratings"), "business_id", "user_id"
    )


BUSINESS_RATER_LISTS_SQL = f"""
SELECT business_id, page_no::INT AS page_no, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 + 1 AS page_no
      FROM ({RATING_MATRIX_SQL}))
GROUP BY ALL"""


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean training rating and the businesses they rated."""
    return ratings.user_rating_history(read_table(spark, data_dir, "ratings"))


USER_RATING_HISTORY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars, list_sort(list(DISTINCT business_id)) AS business_ids
FROM ({VALID_RATINGS_SQL}) GROUP BY ALL"""


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted business IDs each user rated, in pages of 1,000 to bound row size for high-volume users."""
    return ratings.paginate_partners(
        read_table(spark, data_dir, "ratings"), "user_id", "business_id"
    )


USER_HISTORY_PAGES_SQL = f"""
SELECT user_id, (skipped // 1000 + 1)::INT AS page_no, business_ids[skipped + 1 : skipped + 1000] AS business_ids
FROM (SELECT *, unnest(range(0, len(business_ids), 1000)) AS skipped FROM ({USER_RATING_HISTORY_SQL}))"""


def baseline_rmse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out RMSE and MAE of the five baseline predictors."""
    return baselines.compare_baselines(
        *read_tables(
            spark,
            data_dir,
            "ratings",
            "score_pairs",
            "user_profiles",
            "business_profiles",
        )
    )


BASELINE_RMSE_COMPARISON_SQL = f"""
WITH known AS (
    SELECT p.stars, (SELECT coalesce(avg(stars), 3) FROM ({VALID_RATINGS_SQL})) AS g,
           u.mean_stars AS user_mean, b.mean_stars AS business_mean, up.average_stars, bp.stars AS listed
    FROM ({LABELLED_PAIRS_SQL}) p
    LEFT JOIN ({USER_RATING_HISTORY_SQL}) u USING (user_id)
    LEFT JOIN ({BUSINESS_RATING_STATS_SQL}) b USING (business_id)
    LEFT JOIN ({LAST_USER_PROFILES_SQL}) up USING (user_id)
    LEFT JOIN ({LAST_BUSINESS_PROFILES_SQL}) bp USING (business_id)),
errors AS (
    SELECT predictor, stars - CASE predictor
        WHEN 'constant' THEN 3
        WHEN 'global_mean' THEN g
        WHEN 'user_mean' THEN coalesce(user_mean, g)
        WHEN 'business_mean' THEN coalesce(business_mean, g)
        ELSE (if(average_stars BETWEEN 1 AND 5, average_stars, g) + if(listed BETWEEN 1 AND 5, listed, g)) / 2
        END AS e
    FROM unnest(['constant', 'global_mean', 'user_mean', 'business_mean', 'profile_mean']) t(predictor)
    LEFT JOIN known ON true)
SELECT predictor, count(e) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae FROM errors GROUP BY ALL"""


def bias_baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating as the global mean plus the user and business biases."""
    biases = baselines.Biases.fit(read_table(spark, data_dir, "ratings"))
    return biases.predict(read_requests(spark, data_dir))


_BIAS_ITERATION_SQL = """
b{1} AS MATERIALIZED (
    SELECT business_id, sum(stars - g - bias) / (count(*) + 5) AS bias FROM r JOIN u{0} USING (user_id) GROUP BY 1),
u{1} AS MATERIALIZED (
    SELECT user_id, sum(stars - g - bias) / (count(*) + 5) AS bias FROM r JOIN b{1} USING (business_id) GROUP BY 1)"""

BIAS_BASELINE_PREDICT_SQL = f"""
WITH r AS MATERIALIZED (SELECT *, avg(stars) OVER () AS g FROM ({VALID_RATINGS_SQL})),
u0 AS (SELECT DISTINCT user_id, 0 AS bias FROM r),
{",".join(_BIAS_ITERATION_SQL.format(iteration, iteration + 1) for iteration in range(10))}
SELECT row_id, user_id, business_id, coalesce(u10.bias, 0) AS user_bias, coalesce(b10.bias, 0) AS business_bias,
       (SELECT coalesce(max(g), 3) FROM r) + user_bias + business_bias AS prediction
FROM score_pairs LEFT JOIN u10 USING (user_id) LEFT JOIN b10 USING (business_id)"""


def backtest_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest running means on the review feed, using only data available before each review's event time."""
    return timeline.backtest_running_means(
        *read_tables(spark, data_dir, "ratings", "rating_feed")
    )


BACKTEST_RUNNING_MEANS_SQL = f"""
WITH reviews AS ({VALID_REVIEWS_SQL}),
known AS (SELECT *, '-infinity'::TIMESTAMPTZ AS since FROM ({VALID_RATINGS_SQL})
          UNION ALL SELECT user_id, business_id, stars, greatest(rated_at, received_at) FROM reviews),
by_user AS (SELECT review_id, r.stars, count(k.stars) AS n_user, avg(k.stars) AS user_mean
            FROM reviews r LEFT JOIN known k ON k.user_id = r.user_id AND since < rated_at GROUP BY ALL),
by_business AS (SELECT review_id, count(k.stars) AS n_business, avg(k.stars) AS business_mean
                FROM reviews r LEFT JOIN known k ON k.business_id = r.business_id AND since < rated_at GROUP BY ALL)
SELECT *, coalesce((user_mean + business_mean) / 2, user_mean, business_mean, 3) AS prediction
FROM by_user JOIN by_business USING (review_id)"""

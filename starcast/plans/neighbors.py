"""Collaborative filtering queries: predictions, similarities and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.feed_updates import SimilarityStore
from starcast.operators import item_cf, routing, user_cf
from starcast.operators.index import RatingIndex
from starcast.plans.ratings import VALID_RATINGS_SQL
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_requests, read_table

PEARSON_SQL = """coalesce(
    (count(*) * sum(x * y) - sum(x) * sum(y)) / if(min(x) = max(x) OR min(y) = max(y), NULL,
        sqrt((count(*) * sum(x * x) - sum(x) ^ 2) * (count(*) * sum(y * y) - sum(y) ^ 2))), 0)"""

# CTEs for item-based collaborative filtering. They require valid ratings ``r`` and requested pairs ``p``.
ITEM_CF_STEPS_SQL = f"""
cells AS (SELECT user_id, business_id, max(stars) AS stars FROM r GROUP BY ALL),
user_means AS (SELECT user_id, avg(stars) AS user_mean, count(DISTINCT business_id) AS n_rated FROM r GROUP BY ALL),
means AS (SELECT business_id, avg(stars) AS mean FROM r GROUP BY ALL),
common AS (
    SELECT business_id, neighbor_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(*) = 2, avg((5 - abs(x - y)) / 5), {PEARSON_SQL}) AS w
    FROM (SELECT a.business_id, b.business_id AS neighbor_id, a.stars AS x, b.stars AS y
          FROM cells a JOIN cells b USING (user_id))
    GROUP BY ALL),
weighed AS (
    SELECT q.user_id, q.business_id, h.business_id AS neighbor_id, coalesce(n, 0) AS n_corated,
           if(n >= 2, w, (5 - abs(own.mean - other.mean)) / 5) AS weight, h.stars
    FROM (SELECT DISTINCT user_id, business_id FROM p) q
    JOIN means own ON own.business_id = q.business_id
    JOIN cells h ON h.user_id = q.user_id
    JOIN means other ON other.business_id = h.business_id
    LEFT JOIN common c ON c.business_id = q.business_id AND c.neighbor_id = h.business_id),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, neighbor_id)::INT AS neighbor_rank
    FROM weighed),
routed AS (
    SELECT p.*, coalesce(n_rated, 0) AS n_rated,
           CASE WHEN mean IS NULL AND user_mean IS NULL THEN 'both_new' WHEN mean IS NULL THEN 'new_business'
                WHEN user_mean IS NULL THEN 'new_user' ELSE 'warm' END AS route,
           CASE route WHEN 'warm' THEN NULL WHEN 'new_business' THEN user_mean ELSE 3 END AS fallback
    FROM p LEFT JOIN user_means USING (user_id) LEFT JOIN means USING (business_id)),
scored AS (
    SELECT routed.*, coalesce(fallback, warm, 3) AS cf_prediction
    FROM routed LEFT JOIN (SELECT user_id, business_id, sum(weight * stars) / nullif(sum(abs(weight)), 0) AS warm
                           FROM ranked WHERE neighbor_rank <= 10 GROUP BY ALL) USING (user_id, business_id))"""

WITH_ITEM_CF_SQL = (
    f"WITH r AS ({VALID_RATINGS_SQL}), p AS (FROM score_pairs), {ITEM_CF_STEPS_SQL}"
)


def build_rating_index(spark: SparkSession, data_dir: str) -> RatingIndex:
    return RatingIndex.build(read_table(spark, data_dir, "ratings"))


def item_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating from the ten most similar businesses the user has rated."""
    requests = read_requests(spark, data_dir)
    predictions = item_cf.item_cf_predict(
        read_table(spark, data_dir, "ratings"), requests
    )
    return predictions.select(*requests.columns, "cf_prediction")


ITEM_CF_PREDICT_SQL = (
    f"{WITH_ITEM_CF_SQL} SELECT row_id, user_id, business_id, cf_prediction FROM scored"
)


def approx_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the item-based predictions at lower cost by sampling ratings of high-volume users and businesses."""
    return item_cf.sampled_cf_predict(
        read_table(spark, data_dir, "ratings"), read_requests(spark, data_dir)
    )


def cold_start_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify cold-start requests (new user or new business) and assign their fallback rating."""
    return routing.cold_start_routing(
        read_table(spark, data_dir, "ratings"), read_requests(spark, data_dir)
    )


COLD_START_ROUTING_SQL = f"{WITH_ITEM_CF_SQL} SELECT row_id, user_id, business_id, route, fallback FROM routed"


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each business pair needed for scoring, with or without common raters."""
    return item_cf.compute_required_similarities(
        read_table(spark, data_dir, "ratings"), read_requests(spark, data_dir)
    )


ITEM_SIMILARITY_SQL = f"""{WITH_ITEM_CF_SQL}
SELECT least(business_id, neighbor_id) AS business_a, greatest(business_id, neighbor_id) AS business_b,
       max(n_corated) AS n_corated, max(weight) AS weight
FROM weighed GROUP BY ALL"""


def corated_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the similarities of all business pairs with at least two common raters."""
    store = SimilarityStore(spark, new_scratch_path(spark, "similarity"))
    store.reset(read_table(spark, data_dir, "ratings"))
    return store.read()


CORATED_PAIRS_SQL = """
SELECT business_id AS business_a, neighbor_id AS business_b, n AS n_corated, mean_x AS mean_a, mean_y AS mean_b,
       w AS weight
FROM common WHERE n >= 2 AND business_id < neighbor_id"""

CORATED_PAIR_SIMILARITY_SQL = f"{WITH_ITEM_CF_SQL} {CORATED_PAIRS_SQL}"


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each item-based prediction by listing the nearest neighbours used to compute it."""
    return item_cf.explain_neighbors(
        read_table(spark, data_dir, "ratings"), read_requests(spark, data_dir)
    )


TOP_NEIGHBORS_SQL = f"""{WITH_ITEM_CF_SQL}
SELECT user_id, business_id, neighbor_rank, neighbor_id, n_corated, weight, stars
FROM ranked WHERE neighbor_rank <= 10"""


def user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating from the ten most similar users who rated the business."""
    return user_cf.user_cf_predict(
        read_table(spark, data_dir, "ratings"), read_requests(spark, data_dir)
    )


USER_CF_PREDICT_SQL = f"""{WITH_ITEM_CF_SQL},
peers AS (
    SELECT user_id, peer, {PEARSON_SQL} AS weight
    FROM (SELECT a.user_id, b.user_id AS peer, a.stars AS x, b.stars AS y FROM cells a JOIN cells b USING (business_id))
    WHERE user_id <> peer GROUP BY ALL HAVING count(*) >= 3),
kept AS (
    SELECT q.*, weight, stars - user_mean AS departure
    FROM (SELECT DISTINCT user_id, business_id FROM p) q
    JOIN peers ON peers.user_id = q.user_id
    JOIN cells ON cells.user_id = peer AND cells.business_id = q.business_id
    JOIN user_means ON user_means.user_id = peer
    WHERE round(weight, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY q.user_id, q.business_id ORDER BY round(weight, 9) DESC, peer) <= 10)
SELECT row_id, user_id, business_id, count(weight)::INT AS n_neighbors,
       coalesce(max(user_mean) + coalesce(sum(weight * departure) / sum(weight), 0), 3) AS prediction
FROM p LEFT JOIN user_means USING (user_id) LEFT JOIN kept USING (user_id, business_id) GROUP BY ALL"""

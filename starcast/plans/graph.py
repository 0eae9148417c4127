"""Graph analytics on the bipartite user-business rating graph."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import communities, graph, similarity
from starcast.plans.neighbors import WITH_ITEM_CF_SQL, build_rating_index
from starcast.plans.ratings import RATING_MATRIX_SQL
from starcast.sources.tables import read_table


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Similarity across components relies on means alone."""
    return graph.connected_components(build_rating_index(spark, data_dir))


def rating_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the rating graph, where neighbour-based predictions have enough support."""
    return graph.k_core(build_rating_index(spark, data_dir))


def business_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of businesses that share raters and could be modelled and served separately."""
    return communities.business_communities(build_rating_index(spark, data_dir))


def business_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank businesses by PageRank over positive ratings, which requires no history for the target user."""
    return graph.pagerank(read_table(spark, data_dir, "ratings"))


_WALK_STEP_SQL = """
s{1} AS MATERIALIZED (
    SELECT business_id, max(even) * 0.15 + 0.85 * sum(held / n_liked) AS score
    FROM likes JOIN (SELECT user_id, sum(score / n_fans) AS held FROM likes JOIN s{0} USING (business_id) GROUP BY 1)
    USING (user_id) GROUP BY 1)"""

BUSINESS_WALK_RANK_SQL = f"""
WITH likes AS MATERIALIZED (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY business_id) AS n_fans,
           count(*) OVER (PARTITION BY user_id) AS n_liked, 1 / count(DISTINCT business_id) OVER () AS even
    FROM ({RATING_MATRIX_SQL}) WHERE stars >= 4),
s0 AS (SELECT DISTINCT business_id, even AS score FROM likes),
{",".join(_WALK_STEP_SQL.format(step, step + 1) for step in range(20))}
SELECT DISTINCT business_id, n_fans, score FROM likes JOIN s20 USING (business_id)"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose rater sets have a high Jaccard similarity.

    These may be affiliated businesses, duplicate listings or rating rings. Candidate filtering limits
    the comparison to a small fraction of all pairs, with no false negatives.
    """
    return similarity.audience_overlap(build_rating_index(spark, data_dir))


AUDIENCE_OVERLAP_SQL = f"""{WITH_ITEM_CF_SQL},
sizes AS (SELECT business_id AS id, count(*) AS size FROM cells GROUP BY ALL HAVING count(*) >= 5)
SELECT business_id AS business_a, neighbor_id AS business_b, n AS n_common, n / (a.size + b.size - n) AS overlap
FROM common JOIN sizes a ON a.id = business_id JOIN sizes b ON b.id = neighbor_id
WHERE business_id < neighbor_id AND overlap >= 0.5"""

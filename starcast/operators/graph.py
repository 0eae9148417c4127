"""Algorithms on the bipartite user-business graph, whose edges are ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from starcast.functions.stars import LIKED_STARS
from starcast.operators.corating import symmetrize_pairs
from starcast.operators.index import RatingIndex
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.skew import PinnedRows, lookup
from starcast.sources.scratch import materialize, release_tables, repeat

_PEELS_PER_ROUND = 3


def connected_components(index: RatingIndex) -> DataFrame:
    """Label each user and business with its component's id (the lowest business id in it) and size."""
    # Contract each user into one of their businesses to get a much smaller, business-only graph.
    representatives = materialize(
        index.cells.groupBy("user").agg(F.min("business").alias("home")), "homes"
    )
    edges = lookup(
        index.cells.select("user", "business"), representatives, "user"
    ).selectExpr("home AS a", "business AS b")
    roots = _find_component_roots(edges).withColumnRenamed("node", "home")

    joined = index.nodes.join(
        representatives.withColumnRenamed("user", "node"), "node", "left"
    )
    nodes = materialize(
        joined.selectExpr("kind", "id", "coalesce(home, node) AS home"), "housed"
    )
    with_roots = lookup(nodes, roots, "home").selectExpr(
        "kind", "id", "coalesce(root, home) AS root"
    )
    labeled_nodes = materialize(with_roots, "roots")
    components = labeled_nodes.groupBy("root").agg(
        expr("min(id) FILTER (WHERE kind = 'business') AS component"),
        expr("count_if(kind = 'user') AS n_users"),
        expr("count_if(kind = 'business') AS n_businesses"),
    )
    return lookup(labeled_nodes, components, "root").selectExpr(
        "kind AS node_kind", "id AS node_id", "component", "n_users", "n_businesses"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root`` that uniquely identifies its connected component.

    Each iteration maps a node to the lowest-hashed node among itself and its neighbours, then merges nodes
    with the same target. This contracts the graph by a constant factor, so even a long path converges
    in a logarithmic number of iterations (Boegeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    while True:
        distinct_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        remaining = materialize(distinct_edges, "links")
        if remaining.isEmpty():
            break
        candidates = symmetrize_pairs(remaining, "node", "other").selectExpr(
            "node", "explode(array(node, other)) AS choice"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                expr("min_by(choice, xxhash64(choice)) AS root")
            ),
            "moves",
        )
        mappings.append(mapping)
        edges = remaining
        for endpoint in "ab":
            edges = lookup(
                edges,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                like=remaining,
            )
        edges = edges.selectExpr("new_a AS a", "new_b AS b")

    roots = mappings.pop() if mappings else remaining.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = lookup(mapping, roots.toDF("root", "further"), "root")
        roots = materialize(
            joined.selectExpr("node", "coalesce(further, root) AS root"), "moves"
        )
    return roots


def k_core(index: RatingIndex, min_degree: int = 5) -> DataFrame:
    """Return the nodes of the maximal subgraph in which every node has at least ``min_degree`` edges.

    Low-degree nodes are peeled iteratively until none remain. Each round peels several times and materializes
    only the degrees. Edges stay pinned in place and are pruned whenever half of their nodes have been removed.
    """
    edges = symmetrize_pairs(
        index.cells.selectExpr("user AS a", "business AS b"), "node", "other"
    )
    degrees = materialize(
        index.nodes.selectExpr("node", "degree AS n_links"), "link-counts"
    )
    is_low_degree = col("n_links") < min_degree

    def peel(current_degrees: DataFrame) -> DataFrame:
        decrements = pinned_edges.lookup(
            current_degrees.filter(is_low_degree).select("node")
        ).selectExpr("other AS node", "-1L AS n_links")
        # Previously removed nodes have only decrements, so their sum is negative and they are filtered out.
        grouped = (
            current_degrees.filter(~is_low_degree).union(decrements).groupBy("node")
        )
        return grouped.agg(F.sum("n_links").alias("n_links")).filter("n_links > 0")

    def count_nodes() -> tuple[int, int]:
        return degrees.agg(count("*"), count_if(is_low_degree)).first()

    n_nodes, n_low_degree = count_nodes()
    while n_low_degree:
        n_pinned_nodes = n_nodes
        with PinnedRows(edges, "node") as pinned_edges:
            while n_low_degree and 2 * n_nodes > n_pinned_nodes:
                previous_degrees, degrees = degrees, repeat(
                    peel, degrees, _PEELS_PER_ROUND, "link-counts"
                )
                release_tables(previous_degrees)
                n_nodes, n_low_degree = count_nodes()
        if n_low_degree:
            pruned = edges
            for endpoint in edges.columns:
                pruned = lookup(
                    pruned,
                    degrees.selectExpr(f"node AS {endpoint}"),
                    endpoint,
                    "left_semi",
                    like=edges,
                )
            edges = materialize(pruned, "links")
    return degrees.join(index.nodes, "node").selectExpr(
        "kind AS node_kind", "id AS node_id", "n_links"
    )


def pagerank(
    ratings: DataFrame, n_iterations: int = 20, reset_prob: float = 0.15
) -> DataFrame:
    """Compute PageRank for businesses, using ratings of at least ``LIKED_STARS`` as edges.

    Each iteration is a two-hop random walk (business -> user -> business). Scores sum to 1.
    """
    index = RatingIndex.build(
        filter_valid_ratings(ratings).filter(col("stars") >= LIKED_STARS)
    )
    uniform_score = 1 / max(index.businesses.count(), 1)
    business_edges = index.cells.select("business", "user", "business_degree")
    user_edges = index.cells.select("user", "business", "user_degree")

    with PinnedRows(business_edges, "business") as edges_by_business, PinnedRows(
        user_edges, "user"
    ) as edges_by_user:

        def update_scores(scores: DataFrame) -> DataFrame:
            user_scores = (
                edges_by_business.lookup(scores)
                .groupBy("user")
                .agg(expr("sum(score / business_degree) AS held"))
            )
            score_sql = f"{reset_prob * uniform_score}D + {1 - reset_prob}D * sum(held / user_degree) AS score"
            return (
                edges_by_user.lookup(user_scores)
                .groupBy("business")
                .agg(expr(score_sql))
            )

        initial_scores = index.businesses.select(
            "business", lit(uniform_score).alias("score")
        )
        scores = repeat(update_scores, initial_scores, n_iterations, "walk-scores")
    return index.businesses.join(scores, "business").selectExpr(
        "business_id", "business_degree AS n_fans", "score"
    )

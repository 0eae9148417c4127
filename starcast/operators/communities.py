"""Community detection: find markets, groups of businesses whose raters mostly rate within the group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starcast.operators.index import RatingIndex
from starcast.operators.skew import PinnedRows, lookup
from starcast.sources.scratch import materialize, release_tables


def business_communities(index: RatingIndex, n_iterations: int = 5) -> DataFrame:
    """Assign each rated business to a ``community``, identified by its lowest business id.

    ``n_businesses`` and ``n_users`` give the community's size. ``inside_share`` is the fraction of the
    business's raters in the same community: near 1, the business can be served from its market alone.

    Label propagation alternates between users and businesses, assigning each to the community where its
    edge count most exceeds that expected from the community's size (Barber and Clark, Physical Review E,
    2009). This modularity criterion keeps a business rated by everyone from merging all communities.
    """
    n_edges = max(index.cells.count(), 1)
    cells = index.cells.select("user", "business", "user_degree", "business_degree")
    business_labels = index.businesses.selectExpr(
        "business", "business AS label", "business_degree AS degree"
    )
    previous_labels: list[DataFrame] = []
    with PinnedRows(cells, "business") as by_business, PinnedRows(
        cells, "user"
    ) as by_user:
        for _ in range(max(n_iterations, 1)):
            user_labels = _assign_best_community(
                by_business, business_labels, "business", "user", n_edges
            )
            business_labels = _assign_best_community(
                by_user, user_labels, "user", "business", n_edges
            )
            release_tables(*previous_labels)
            previous_labels = [user_labels, business_labels]

    members = business_labels.join(
        index.businesses.select("business", "business_id"), "business"
    )
    communities = (
        members.unionByName(user_labels, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.min("business_id").alias("community"),
            count("business").alias("n_businesses"),
            count("user").alias("n_users"),
        )
    )
    return lookup(members, communities, "label", like=business_labels).selectExpr(
        "business_id",
        "community",
        "n_businesses",
        "n_users",
        "degree AS n_raters",
        "n_inside / degree AS inside_share",
    )


def _assign_best_community(
    edges: PinnedRows,
    source_labels: DataFrame,
    source_kind: str,
    target_kind: str,
    n_edges: int,
) -> DataFrame:
    volumes = source_labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    candidate_labels = lookup(
        source_labels.select(source_kind, "label"), volumes, "label"
    )
    label_counts = (
        edges.lookup(candidate_labels)
        .groupBy(
            target_kind, col(f"{target_kind}_degree").alias("degree"), "label", "volume"
        )
        .agg(count("*").alias("n_inside"))
    )
    # Round to half an edge so near ties go to the larger community; exact comparison would keep them all tiny.
    modularity_gain = f"rint(2 * (n_inside - double(degree) * volume / {n_edges}))"
    best_labels = label_counts.groupBy(target_kind, "degree").agg(
        expr(f"max(struct({modularity_gain}, volume, label, n_inside)) AS best")
    )
    return materialize(
        best_labels.select(target_kind, "degree", "best.label", "best.n_inside"),
        "labels",
    )

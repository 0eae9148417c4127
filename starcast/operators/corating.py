"""Co-rating moments: aggregates over the ratings that two businesses, or two users, have in common.

Both cases use the same *edge* schema: a ``node`` to be compared, a ``via`` that connects it to other
nodes (the join key), the ``stars`` between them, the degrees of both, and a ``wanted`` flag.

When edges have few partners on average, ``partner_lists`` aggregates all pairs. The rest handles high fan-out.

A self-join on the via would emit every pair of nodes of a hub (a high-degree via), although very few of
those pairs share a second via. So each node excludes its ``min_shared - 1`` highest-degree hubs: a pair with
``min_shared`` common vias still matches on one of the rest, and the excluded hubs are then
looked up for the matched pairs only. This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE
2006), and it is exact. The remaining join is tiled. Low-degree nodes carry their vias as an array,
so that a pair with too little overlap is filtered out at the join, before any further shuffle.

Where several hubs overlap, their nodes really do share them, and only the requests determine which
pairs matter. In that case the required pairs are enumerated first, and the hubs are looked up for each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, lit

from starcast.functions.similarity import MOMENTS, moments, increment_moments
from starcast.operators.ordering import top_k
from starcast.operators.partner_lists import BUSY_DEGREE, PartnerLists
from starcast.operators.skew import fits_broadcast, lookup, tiled_join
from starcast.sources.scratch import materialize

HUB_DEGREE = 128

# Enumerating pairs takes several passes over the edges, so it must save more join rows per edge than this.
_LISTING_ROWS_PER_LINK = 16

# Above this fraction of wanted edges, too few pairs are pruned to justify the cost of flagging the edges.
_MAX_FOCUS_SHARE = 0.75
_CANONICAL_PAIR_EXPRS = (
    "least(node, other) AS a",
    "greatest(node, other) AS b",
    "if(node < other, stars, other_stars) AS x",
    "if(node < other, other_stars, stars) AS y",
)


def build_edges(
    cells: DataFrame, kind: str, wanted_sql: str = "true", n_asked: str = "0"
) -> DataFrame:
    """Build the edges for comparing nodes of one ``kind``. ``wanted_sql`` is a SQL predicate on the cells.

    ``n_asked`` is a SQL expression for a node's request count, which is added to its degree to give ``node_load``.
    """
    via_kind = "user" if kind == "business" else "business"
    endpoint_exprs = (
        f"{kind} AS node",
        f"{via_kind} AS via",
        f"{kind}_degree AS node_degree",
        f"{via_kind}_degree AS via_degree",
    )
    return cells.selectExpr(
        *endpoint_exprs,
        "stars",
        f"{wanted_sql} AS wanted",
        f"{kind}_degree + {n_asked} AS node_load",
    )


def focused_links(cells: DataFrame, kind: str, focus: DataFrame) -> DataFrame:
    """Build the edges for comparing only the nodes in ``focus`` with all others of their ``kind``."""
    cells_with_counts = lookup(
        cells, focus.groupBy(kind).agg(count("*").alias("n_asked")), kind
    )
    return materialize(
        build_edges(
            cells_with_counts, kind, "n_asked IS NOT NULL", "coalesce(n_asked, 0)"
        ),
        "links",
    )


def covering_links(cells: DataFrame, kind: str, focus: DataFrame) -> DataFrame:
    """Return :func:`focused_links`, or all edges as wanted if nearly all are and flagging them needs a shuffle.

    ``focus`` must include the degrees of its nodes.
    """
    if fits_broadcast(focus) or not (
        partner_lists := PartnerLists.of(build_edges(cells, kind))
    ).are_short(HUB_DEGREE):
        return focused_links(cells, kind, focus)
    node_loads = focus.groupBy(kind).agg(
        count("*").alias("n_asked"), F.max(f"{kind}_degree").alias("n_links")
    )
    requested_nodes = materialize(node_loads, "asked-nodes")
    if (
        requested_nodes.agg(F.sum("n_links")).first()[0] or 0
    ) <= _MAX_FOCUS_SHARE * partner_lists.n_links:
        return focused_links(cells, kind, focus)
    hot_nodes = materialize(
        requested_nodes.filter(f"n_asked + n_links > {BUSY_DEGREE}"), "busy-nodes"
    )
    return build_edges(
        lookup(cells, hot_nodes, kind), kind, n_asked="coalesce(n_asked, 0)"
    )


def is_join_skewed(df: DataFrame, degree: str, hub_degree: int = HUB_DEGREE) -> bool:
    """Return whether most of a join's output comes from hubs, given that each row has ``degree`` matches.

    If not, the join emits under ``2 * hub_degree`` rows per input row and needs no skew handling.
    """
    excess_hub_rows = df.agg(
        expr(f"sum(double(if({degree} > {hub_degree}, {degree}, -{degree})))")
    ).first()[0]
    return excess_hub_rows is not None and excess_hub_rows > 0


def compute_shared_moments(
    edges: DataFrame, min_shared: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return ``a``, ``b`` and their moments, once per unordered pair with at least ``min_shared`` common vias.

    ``x`` stands for the stars of ``a`` and ``y`` for those of ``b``. A common via counts if at
    least one of its two edges is wanted.
    """
    if (partner_lists := PartnerLists.of(edges)).are_short(hub_degree):
        return partner_lists.moments().filter(f"n_shared >= {min_shared}")
    split_join = _HubSplitJoin(edges, min_shared - 1, hub_degree)
    partial_moments = (
        split_join.meetings().groupBy(*split_join.pair_columns).agg(*moments())
    )
    return split_join.with_hubs(partial_moments, min_shared)


def compute_requested_moments(
    edges: DataFrame, requests: DataFrame, min_shared: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return a subset of :func:`compute_shared_moments` that contains every requested pair.

    A row of ``requests`` compares a ``node``, all of whose edges are wanted, with the nodes adjacent to its
    ``via``, and includes ``via_degree``. Each node uses the cheaper strategy: self-join or pair enumeration.
    """
    hub_edges = edges.filter(f"wanted AND via_degree > {hub_degree}")
    top_retained_hubs = top_k(
        hub_edges, ["node"], [desc("via_degree")], min_shared, "place"
    ).filter(f"place = {min_shared}")
    costs = top_retained_hubs.selectExpr("node", "via_degree AS saving").union(
        requests.selectExpr("node", "-via_degree")
    )
    savings = (
        costs.groupBy("node").agg(F.sum("saving").alias("saving")).filter("saving > 0")
    )
    net_savings = (
        savings.select("saving")
        .union(edges.select(lit(-_LISTING_ROWS_PER_LINK)))
        .agg(F.sum("saving"))
    )
    if (net_savings.first()[0] or 0) <= 0:
        return compute_shared_moments(edges, min_shared, hub_degree)

    enumerated_nodes = materialize(savings, "listed-nodes")
    flagged_edges = materialize(lookup(edges, enumerated_nodes, "node"), "links")
    join_edges = flagged_edges.withColumn("wanted", expr("wanted AND saving IS NULL"))
    enumeration_edges = flagged_edges.withColumn("wanted", expr("saving IS NOT NULL"))
    enumerated_requests = lookup(
        requests, enumerated_nodes, "node", "left_semi"
    ).selectExpr("node AS a", "via")
    pairs = tiled_join(
        enumerated_requests,
        join_edges.filter("NOT wanted").selectExpr("node AS b", "via"),
        "via",
    ).filter("a <> b")
    enumerated_moments = compute_moments_for_pairs(
        enumeration_edges, pairs, hub_degree
    ).filter(f"n_shared >= {min_shared}")
    return compute_shared_moments(join_edges, min_shared, hub_degree).unionByName(
        enumerated_moments
    )


def compute_moments_for_pairs(
    edges: DataFrame,
    pairs: DataFrame,
    hub_degree: int = HUB_DEGREE,
    hub_sample: int | None = None,
) -> DataFrame:
    """Compute the moments of each distinct unordered pair in ``pairs``, even if it has no common via.

    All edges of ``a`` must be wanted. Self-pairs are passed through, and their moments are
    meaningless. Only non-hub vias are joined. For each pair, the hubs of the node that has fewer are then
    looked up for the other: all of them, or for an estimate the ``hub_sample`` with the lowest degree.
    """
    is_skewed = is_join_skewed(edges.filter("wanted"), "via_degree", hub_degree)
    if (partner_lists := PartnerLists.of(edges)).are_short(hub_degree):
        if not (
            is_skewed
            and hub_sample
            and _exceeds_hub_count(edges, hub_degree, hub_sample)
        ):
            return partner_lists.moments_of(pairs)
    requested_pairs = pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "true AS listed"
    )
    if is_skewed:
        requested_pairs = materialize(requested_pairs.distinct(), "listed-pairs")
        hub_coratings = _lookup_hub_coratings(
            edges.filter(f"via_degree > {hub_degree}"),
            requested_pairs.filter("a < b"),
            hub_sample,
        )
        coratings = _self_join_edges(
            edges.filter(f"via_degree <= {hub_degree}")
        ).unionByName(hub_coratings)
    else:
        coratings = _self_join_edges(edges)
    grouped = coratings.unionByName(requested_pairs, allowMissingColumns=True).groupBy(
        "a", "b"
    )
    return (
        grouped.agg(expr("max(listed) AS listed"), *moments())
        .filter("listed")
        .select("a", "b", *MOMENTS)
    )


def _exceeds_hub_count(edges: DataFrame, hub_degree: int, n_hubs: int) -> bool:
    hub_counts = (
        edges.filter(f"via_degree > {hub_degree} AND node_degree > {n_hubs}")
        .groupBy("node")
        .count()
    )
    # A pair probes the hubs of the node that has fewer, so at least two nodes must exceed the limit.
    return hub_counts.filter(col("count") > n_hubs).count() > 1


def _self_join_edges(edges: DataFrame) -> DataFrame:
    other_edges = edges.selectExpr(
        "via", "node AS other", "stars AS other_stars", "wanted AS other_wanted"
    )
    coratings = tiled_join(
        edges.filter("wanted").select("via", "node", "stars"), other_edges, "via"
    )
    return coratings.filter("node < other OR NOT other_wanted").selectExpr(
        *_CANONICAL_PAIR_EXPRS
    )


def _lookup_hub_coratings(
    hub_edges: DataFrame, pairs: DataFrame, hub_sample: int | None
) -> DataFrame:
    hub_counts = materialize(hub_edges.groupBy("node").count(), "hub-counts")
    pairs_with_counts = pairs
    for side in "ab":
        pairs_with_counts = lookup(
            pairs_with_counts,
            hub_counts.toDF(side, f"hubs_{side}"),
            side,
            "inner",
            like=pairs,
        )
    oriented_pairs = pairs_with_counts.selectExpr(
        "if(hubs_a <= hubs_b, a, b) AS node", "if(hubs_a <= hubs_b, b, a) AS other"
    )
    oriented_pairs = materialize(oriented_pairs, "hub-pairs")
    probe_edges = (
        top_k(hub_edges, ["node"], ["via_degree", "via"], hub_sample, "place")
        if hub_sample
        else hub_edges
    )
    probes = tiled_join(
        oriented_pairs, probe_edges.select("node", "via", "stars"), "node"
    )
    other_edges = hub_edges.selectExpr("node AS other", "via", "stars AS other_stars")
    coratings = lookup(
        probes,
        other_edges,
        ["other", "via"],
        "inner",
        like={"other": oriented_pairs, "via": hub_edges},
    )
    return coratings.selectExpr(*_CANONICAL_PAIR_EXPRS)


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each pair in both directions, renaming ``a`` and ``b`` to ``first`` and ``second``.

    All columns pass through the generator, so a downstream filter reads them instead of recomputing them.
    """
    extra_columns = "".join(
        f", {name}" for name in pairs.columns if name not in ("a", "b")
    )
    return pairs.selectExpr(
        f"stack(2, a, b{extra_columns}, b, a{extra_columns}) AS ({first}, {second}{extra_columns})"
    )


class _HubSplitJoin:
    """Prefix-filtered self-join that excludes each node's hubs: the vias with a degree above its ``cut``.

    In a pair, ``a`` is the node with the lower cutoff. A common via is then either joined on both
    sides or one of ``a``'s hubs, so only those need to be looked up, and none is counted twice.
    """

    def __init__(self, edges: DataFrame, max_hubs: int, hub_degree: int):
        self._links = edges
        self._max_hubs = max_hubs
        self._hub_degree = hub_degree
        self._hub_links = edges.filter(f"via_degree > {hub_degree}")
        self._slots = (
            range(1, max_hubs + 1)
            if is_join_skewed(edges, "via_degree", hub_degree)
            else range(0)
        )
        self._hub_columns = [
            f"{name}_{slot}"
            for slot in self._slots
            for name in ("via", "stars", "wanted")
        ]
        self._hubs = materialize(self._busiest_hubs(), "hubs") if self._slots else None
        self._is_kept = "via_degree <= cut" if self._slots else "true"
        self.pair_columns = ["a", "b", *self._hub_columns]

    def meetings(self) -> DataFrame:
        """Return one row per pair and common via that neither node excludes, pruning pairs known to share too few."""
        retained_edges = materialize(
            self._with_vias(self._with_cuts(self._links)).filter(self._is_kept),
            "kept-links",
        )
        edge_columns = ["node", "cut", "stars", "wanted", "vias", *self._hub_columns]
        other_edges = retained_edges.selectExpr(
            "via", *(f"{name} AS other_{name}" for name in edge_columns)
        )
        coratings = tiled_join(
            retained_edges.filter("wanted").select("via", *edge_columns),
            other_edges,
            "via",
        )
        node_is_a = "cut < other_cut OR cut = other_cut AND node < other_node"
        a_columns = {"a": "node", "x": "stars"} | {
            name: name for name in self._hub_columns
        }
        overlap_filter = f"vias IS NULL OR other_vias IS NULL OR size(array_intersect(vias, other_vias)) > {self._max_hubs}"
        return coratings.filter(
            f"(node < other_node OR NOT other_wanted) AND ({overlap_filter})"
        ).selectExpr(
            *(
                f"if({node_is_a}, {name}, other_{name}) AS {alias}"
                for alias, name in a_columns.items()
            ),
            f"if({node_is_a}, other_node, node) AS b",
            f"if({node_is_a}, other_stars, stars) AS y",
        )

    def with_hubs(self, pair_moments: DataFrame, min_shared: int) -> DataFrame:
        """Update each pair's moments with the hubs of ``a`` that are also adjacent to ``b``.

        The lowest-degree hub is looked up first: it is the most selective, so most pairs are pruned early.
        """
        hub_ratings = self._hub_links.selectExpr(
            "node AS b", "via", "stars AS hub_stars", "wanted"
        )
        skew_sources = {"b": self._links.selectExpr("node AS b"), "via": self._links}
        for slot in reversed(self._slots):
            n_remaining_hubs = " + ".join(
                f"int(via_{rank} IS NOT NULL)" for rank in range(1, slot + 1)
            )
            # A node is never a via, so using it as the key of an empty slot matches nothing and avoids null-key skew.
            probes = pair_moments.filter(
                f"n_shared + {n_remaining_hubs} >= {min_shared}"
            ).selectExpr("*", f"coalesce(via_{slot}, a) AS via", f"stars_{slot} AS x")
            joined = lookup(probes, hub_ratings, ["b", "via"], like=skew_sources)
            coratings = joined.selectExpr(
                "*", f"if(wanted OR wanted_{slot}, hub_stars, NULL) AS y"
            )
            pair_moments = coratings.withColumns(increment_moments()).select(
                *pair_moments.columns
            )
        return pair_moments.filter(f"n_shared >= {min_shared}").select(
            "a", "b", *MOMENTS
        )

    def _with_vias(self, df: DataFrame) -> DataFrame:
        """Add each node's adjacency list as ``vias``; null if the node's degree exceeds the hub threshold."""
        low_degree_edges = self._links.filter(f"node_degree <= {self._hub_degree}")
        return lookup(
            df,
            low_degree_edges.groupBy("node").agg(collect_list("via").alias("vias")),
            "node",
            like=self._links,
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        if self._hubs is None:
            return df.withColumn("cut", lit(self._hub_degree))
        return lookup(df, self._hubs, "node", like=self._links).fillna(
            self._hub_degree, "cut"
        )

    def _busiest_hubs(self) -> DataFrame:
        def value_at_rank(rank: int, column: str) -> str:
            return f"max({column}) FILTER (WHERE place = {rank})"

        cutoff_rank = len(self._slots) + 1
        cutoff = (
            f"coalesce({value_at_rank(cutoff_rank, 'via_degree')}, {self._hub_degree})"
        )
        hub_aggs = [
            expr(
                f"if({value_at_rank(slot, 'via_degree')} > {cutoff}, {value_at_rank(slot, name)}, NULL) AS {name}_{slot}"
            )
            for slot in self._slots
            for name in ("via", "stars", "wanted")
        ]
        top_hubs = top_k(
            self._hub_links, ["node"], [desc("via_degree"), "via"], cutoff_rank, "place"
        )
        return top_hubs.groupBy("node").agg(expr(f"{cutoff} AS cut"), *hub_aggs)

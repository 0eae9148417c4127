"""Compute moments for all co-occurring pairs without shuffling one row per co-occurrence.

Most pairs co-occur only once, so map-side aggregation widens rows without reducing their number. Instead,
each edge is shuffled to its node's partition with a list of co-occurring partners. Pairs are exploded
and aggregated there, and most are filtered out in the same task. Edges use the ``corating`` schema.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from starcast.functions.packing import PackedEntryCodec
from starcast.functions.similarity import MOMENTS, moments
from starcast.operators.skew import TILE_ROWS, lookup, estimate_partition_count
from starcast.sources.scratch import materialize

BUSY_DEGREE = 10_000

_PAIRED_COLUMNS = {
    "a": "b",
    "sum_x": "sum_y",
    "sum_xx": "sum_yy",
    "min_x": "min_y",
    "max_x": "max_y",
}
_SWAPPED_COLUMNS = _PAIRED_COLUMNS | {
    right: left for left, right in _PAIRED_COLUMNS.items()
}


@dataclass(frozen=True)
class PartnerLists:
    """Aggregates each pair in its lower node's partition, or the higher node's if only the lower is a hot key.

    Pairs of two hot nodes are few and co-occur often, so they do use map-side aggregation.
    """

    links: DataFrame
    n_links: int
    n_meetings: float
    n_busy: int
    packing: PackedEntryCodec

    @classmethod
    def of(cls, edges: DataFrame) -> "PartnerLists":
        *counts, codec_kind = edges.selectExpr(
            "count(*)",
            "coalesce(sum((via_degree - 1) / 2), 0)",
            f"int(round(coalesce(sum(1 / node_degree) FILTER (WHERE node_load > {BUSY_DEGREE}), 0)))",
            PackedEntryCodec.narrowest("node"),
        ).first()
        return cls(edges, *counts, PackedEntryCodec(codec_kind))

    def are_short(self, max_length: int) -> bool:
        """Return whether edges average at most ``max_length`` partners, keeping the work linear in the edge count."""
        return 2 * self.n_meetings <= max_length * self.n_links

    def moments(self) -> DataFrame:
        """Return ``a``, ``b`` and their moments for every pair sharing a ``via``, once per pair in either order."""
        regular_pairs = self._spelled_out(
            self._placed(
                _build_partner_lists(self.links, self.packing).filter("NOT busy")
            )
        )
        pair_moments = regular_pairs.groupBy("a", "b").agg(*moments())
        if self.n_busy < 2:
            return pair_moments
        return pair_moments.unionByName(
            self._among_busy().groupBy("a", "b").agg(*moments())
        )

    def moments_of(self, pairs: DataFrame) -> DataFrame:
        """Return moments for each distinct unordered pair in ``pairs``, with ``a <= b``, even if it never co-occurs."""
        hot_nodes = materialize(
            self.links.filter(f"node_load > {BUSY_DEGREE}").select("node").distinct(),
            "busy-nodes",
        )
        flagged = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        for side in "ab":
            flagged = lookup(
                flagged,
                hot_nodes.selectExpr(f"node AS {side}", f"true AS busy_{side}"),
                side,
            )
        needs_swap = "busy_a IS NOT NULL AND busy_b IS NULL"
        requested = flagged.selectExpr(
            f"if({needs_swap}, b, a) AS a",
            f"if({needs_swap}, a, b) AS listed",
            "(busy_a AND busy_b) <=> true AS busy",
        )
        combined = _build_partner_lists(self.links, self.packing).unionByName(
            requested, allowMissingColumns=True
        )
        pair_moments = _aggregate_listed_pairs(
            self._spelled_out(self._placed(combined.filter("NOT busy")), "inline_outer")
        )
        if not self.n_busy:
            return pair_moments
        hot_pairs = self._among_busy().unionByName(
            requested.filter("busy"), allowMissingColumns=True
        )
        return pair_moments.unionByName(_aggregate_listed_pairs(hot_pairs))

    def _among_busy(self) -> DataFrame:
        return self._spelled_out(
            _build_partner_lists(
                self.links.filter(f"node_load > {BUSY_DEGREE}"), self.packing
            )
        )

    def _spelled_out(
        self, partner_lists: DataFrame, generator: str = "inline"
    ) -> DataFrame:
        exploded = partner_lists.selectExpr(
            "*", f"{generator}(arrays_zip(partners)) AS (entry)"
        )
        return exploded.selectExpr(
            "*",
            f"{self.packing.node('entry')} AS b",
            f"{self.packing.stars('entry')} AS y",
        )

    def _placed(self, partner_lists: DataFrame) -> DataFrame:
        """Repartition and sort by node so that each node's pairs are contiguous and compress well."""
        return partner_lists.repartition(
            estimate_partition_count(partner_lists.sparkSession, self.n_meetings), "a"
        ).sortWithinPartitions("a")


def _build_partner_lists(edges: DataFrame, codec: PackedEntryCodec) -> DataFrame:
    """For each edge of node ``a`` with rating ``x``, list the ``partners`` assigned to it, packed with their ratings.

    A high-degree ``via`` is hashed into buckets, with one tile per pair of buckets. Edges with the same bucket and
    ``wanted`` flag share their partners, so the list is built once and each edge takes the entries sorted after it.
    """
    n_buckets = f"int(ceil(via_degree / {TILE_ROWS}))"
    bucketed = edges.filter("via_degree > 1").selectExpr(
        "*",
        f"pmod(hash(node), {n_buckets}) AS page",
        f"explode(sequence(0, {n_buckets} - 1)) AS facing",
    )
    entries = bucketed.selectExpr(
        "via",
        "least(page, facing) AS low",
        "greatest(page, facing) AS high",
        f"node_load > {BUSY_DEGREE} AS busy",
        "wanted <=> true AS wanted",
        "page",
        f"{codec.entry('node')} AS entry",
    )
    tile_key = ("via", "low", "high")
    sorted_entries = expr(
        "sort_array(collect_list(struct(busy, entry, wanted, page))) AS members"
    )
    tiles = (
        entries.repartition(estimate_partition_count(edges.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .agg(sorted_entries)
    )
    groups_sql = "inline(array_distinct(arrays_zip(members.wanted, members.page))) AS (wanted, page)"
    is_same_group = "wanted = other.wanted AND page = other.page"
    is_partner = "(wanted OR other.wanted) AND (low = high OR page <> other.page)"
    groups = tiles.selectExpr("*", groups_sql).selectExpr(
        f"filter(members, other -> {is_same_group}) AS alike",
        f"filter(members, other -> {is_partner}).entry AS met",
        f"filter(members, other -> {is_same_group} OR {is_partner}).entry AS either",
        "wanted AND low = high AS meet_each_other",
    )
    start_pos = (
        "int(array_position(either, own.entry)) + if(meet_each_other, 1, -place)"
    )
    return (
        groups.selectExpr("*", "posexplode(alike) AS (place, own)")
        .filter(f"{start_pos} <= size(met)")
        .selectExpr(
            "own.busy",
            f"{codec.stars('own.entry')} AS x",
            f"{codec.node('own.entry')} AS a",
            f"slice(met, {start_pos}, size(met)) AS partners",
        )
    )


def _aggregate_listed_pairs(df: DataFrame) -> DataFrame:
    """Aggregate ``(a, b)`` co-occurrences into moments, keeping only pairs requested by an ``(a, listed)`` row."""
    grouped = df.withColumn("b", coalesce("b", "listed")).groupBy("a", "b")
    pair_moments = grouped.agg(count("listed").alias("n_listed"), *moments()).filter(
        "n_listed > 0"
    )
    columns = ("a", "b", *MOMENTS)
    return pair_moments.selectExpr(
        *(
            f"if(a <= b, {name}, {_SWAPPED_COLUMNS.get(name, name)}) AS {name}"
            for name in columns
        )
    )

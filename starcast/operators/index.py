"""The integer-indexed rating matrix used as input by all neighbour and graph operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)

from starcast.operators.ratings import rating_matrix, filter_valid_ratings
from starcast.operators.skew import fits_broadcast, repartition_by_salted_range, lookup
from starcast.sources.scratch import materialize, release_tables

NODE_PAIR = ("user", "business")

# Output column -> (aggregate function, input expression for each matrix row).
_TOTALS = {
    "start": ("min", "place"),
    "degree": ("sum", "1L"),
    "all_ratings": ("sum", "n_ratings"),
    "all_stars": ("sum", "total_stars"),
    "lowest": ("min", "stars"),
    "highest": ("max", "stars"),
}

# Size of the id range that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class RatingIndex:
    """Users and businesses as integer-indexed nodes, with ratings as the matrix cells connecting them.

    Pairwise operators shuffle far more rows than they read, so they use 8-byte node indices
    instead of string ids. Indices are unique across users and businesses and preserve id order within
    each kind, so breaking ties by index is equivalent to breaking them by id.

    ``nodes`` has columns ``node, kind, id, degree, mean, varies``; ``degree`` counts distinct adjacent nodes.
    ``cells`` has columns ``user, business, stars, user_degree, business_degree, business_mean``.
    """

    nodes: DataFrame
    cells: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> "RatingIndex":
        """Index users, then businesses, in one shuffle each. Only the first shuffle includes both string ids."""
        by_user = repartition_by_salted_range(
            filter_valid_ratings(ratings), "user_id", "business_id"
        )
        users = _Numbering.of(
            rating_matrix(by_user, "piece").drop("conflicting"),
            "user_id",
            "business_id",
        )
        user_indexed = users.rows.selectExpr(
            "business_id",
            "node AS user",
            "degree AS user_degree",
            "stars",
            "n_ratings",
            "total_stars",
        )
        businesses = _Numbering.of(
            repartition_by_salted_range(user_indexed, "business_id", "user"),
            "business_id",
            "user",
        )

        nodes = businesses.nodes("business", 0).union(
            users.nodes("user", businesses.end)
        )
        cells = businesses.rows.selectExpr(
            f"user + {businesses.end} AS user",
            "node AS business",
            "stars",
            "user_degree",
            "degree AS business_degree",
            "mean AS business_mean",
        )
        index = cls(
            materialize(nodes, "nodes", compact=True),
            materialize(cells, "cells", compact=True),
        )
        release_tables(*users.stored, *businesses.stored)
        return index

    @property
    def users(self) -> DataFrame:
        """User nodes, with columns ``user, user_id, user_degree, user_mean, user_varies``."""
        return _select_nodes_by_kind(self.nodes, "user")

    @property
    def businesses(self) -> DataFrame:
        """Business nodes, with columns ``business, business_id, business_degree, business_mean, business_varies``."""
        return _select_nodes_by_kind(self.nodes, "business")

    def with_nodes(self, pairs: DataFrame) -> DataFrame:
        """Left join :attr:`users` and :attr:`businesses` onto ``pairs``; their columns are null for unknown ids."""
        return _with_nodes(pairs, self.nodes)

    def with_ids(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add the string ids for node index columns, given as ``id_column="node_column"`` keywords."""
        ids = self.nodes.select("node", "id")
        # A non-broadcast lookup also scans the input for hot keys, so materialize it to avoid recomputation.
        result = source = (
            df if fits_broadcast(ids) else materialize(df, "numbered", compact=True)
        )
        for id_col, node_col in columns.items():
            id_lookup = (
                ids if source is df else _filter_to_id_range(ids, source, node_col)
            )
            result = lookup(
                result, id_lookup.toDF(node_col, id_col), node_col, like=source
            )
        return result


@dataclass(frozen=True)
class _Numbering:
    """The rating matrix with a ``node`` index (less than ``end``) and node statistics for one of its two id columns.

    The index is the position of the id's first row in the sorted matrix, so the sorting task can assign it to all of
    that id's rows without a join. Only the few hot ids, which are salted across several tasks, are merged afterwards.
    """

    rows: DataFrame
    end: int
    stored: list[DataFrame]

    @classmethod
    def of(cls, partitioned: DataFrame, key: str, secondary_key: str) -> "_Numbering":
        window = Window.partitionBy(key, "piece")
        numbered = partitioned.sortWithinPartitions(
            key, "piece", secondary_key
        ).withColumn("place", monotonically_increasing_id())
        window_aggs = {
            name: F.expr(f"{agg_func}({expr})").over(window)
            for name, (agg_func, expr) in _TOTALS.items()
        }
        with_stats = (
            numbered.withColumns(window_aggs)
            .withColumn("leads", F.expr("place = start"))
            .drop("place")
        )
        matrix = materialize(with_stats, "matrix", compact=True)
        scratch_tables = [matrix]

        partition = f"(start DIV {_IDS_PER_PARTITION})"
        offset = f"(start % {_IDS_PER_PARTITION})"
        size_exprs = (
            f"coalesce(max({expr}) + 1, 0)" for expr in (partition, offset, "piece")
        )
        n_partitions, stride, n_salts = matrix.selectExpr(*size_exprs).first()
        if n_salts > 1:
            merge_aggs = (
                F.expr(f"{agg_func}({name}) AS whole_{name}")
                for name, (agg_func, _) in _TOTALS.items()
            )
            hot_key_stats = materialize(
                matrix.filter("piece > 0 AND leads").groupBy(key).agg(*merge_aggs),
                "hot-ids",
            )
            scratch_tables.append(hot_key_stats)
            merged_stats = {name: coalesce(f"whole_{name}", name) for name in _TOTALS}
            is_first_row = col("leads") & (col("start") == merged_stats["start"])
            matrix = matrix.join(broadcast(hot_key_stats), key, "left").withColumns(
                merged_stats | {"leads": is_first_row}
            )
        indexed = matrix.selectExpr(
            "*",
            f"{partition} * {stride} + {offset} AS node",
            "all_stars / all_ratings AS mean",
            "lowest < highest AS varies",
        )
        return cls(indexed, n_partitions * stride, scratch_tables)

    def nodes(self, kind: str, offset: int) -> DataFrame:
        return self.rows.filter("leads").selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS id",
            "degree",
            "mean",
            "varies",
            f"node + {offset} AS node",
        )


def _select_nodes_by_kind(nodes: DataFrame, kind: str) -> DataFrame:
    prefixed_cols = (
        f"{name} AS {kind}_{name}" for name in ("id", "degree", "mean", "varies")
    )
    return nodes.filter(f"kind = '{kind}'").selectExpr(
        f"node AS {kind}", *prefixed_cols
    )


def _filter_to_id_range(nodes: DataFrame, df: DataFrame, node_col: str) -> DataFrame:
    """Filter ``nodes`` to the range of ``node_col``. The kinds have disjoint ranges, so this drops the other kind."""
    min_node, max_node = df.select(F.min(node_col), F.max(node_col)).first()
    return nodes.filter(col("node").between(lit(min_node), lit(max_node)))


def _with_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    with_business = lookup(
        pairs, _select_nodes_by_kind(nodes, "business"), "business_id"
    )
    return lookup(
        with_business, _select_nodes_by_kind(nodes, "user"), "user_id", like=pairs
    )

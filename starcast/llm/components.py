"""Cluster duplicates by finding the connected components of an edge list of IDs."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starcast.llm.arrays import mix64
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

MAX_BLOCK_EDGES = 500_000


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node ``0 .. n_nodes - 1`` of an in-memory graph with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def label_components(edges: DataFrame, block_links: int = MAX_BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` in the materialized edges ``(a, b)`` with ``component_id``, its smallest reachable node."""
    roots = _contract_graph(edges, block_links, depth=0)
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component_id")),
        "component-names",
    )
    return materialize(
        lookup(roots, component_ids, "root").select("node", "component_id"),
        "components",
    )


def with_components(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` and ``kept``. A row with no edges is its own component; rows with a null key are kept."""
    joined = lookup(df, components.withColumnRenamed("node", key), key)
    labelled = joined.withColumn("component_id", coalesce("component_id", key))
    return labelled.withColumn("kept", col(key).eqNullSafe(col("component_id")))


def _contract_graph(edges: DataFrame, block_links: int, depth: int) -> DataFrame:
    """Assign a ``root`` to each ``node`` in ``edges``. Nodes share a root if and only if they are connected.

    Each task contracts size-limited blocks of edges. A node that appears in several blocks connects their
    roots, producing a smaller graph that is contracted recursively. Roots are chosen in hash order with a
    new seed per level, so even a long chain shrinks by a constant factor.
    """
    contract_blocks = partial(
        _contract_edge_blocks, block_links=block_links, seed=depth
    )
    schema = "node LONG, root LONG"
    n_edges = edges.count()
    if n_edges <= block_links:
        return materialize(
            edges.coalesce(1).mapInArrow(contract_blocks, schema), "stars"
        )

    # Range partitioning co-locates each node's edges but splits high-degree nodes across partitions.
    symmetric_edges = edges.union(edges.select("b", "a"))
    partitioned = symmetric_edges.repartitionByRange(
        math.ceil(2 * n_edges / block_links), "a", "b"
    ).sortWithinPartitions("a")
    local_roots = materialize(partitioned.mapInArrow(contract_blocks, schema), "stars")
    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("home")), "homes"
    )
    root_edges = (
        lookup(local_roots, min_roots, "node")
        .filter("home <> root")
        .selectExpr("home AS a", "root AS b")
        .distinct()
    )
    merged = _contract_graph(
        materialize(root_edges, "bridges"), block_links, depth + 1
    ).withColumnRenamed("node", "home")
    return materialize(
        lookup(min_roots, merged, "home").selectExpr(
            "node", "coalesce(root, home) AS root"
        ),
        "roots",
    )


def _contract_edge_blocks(
    batches: Iterator[pa.RecordBatch], block_links: int, seed: int
) -> Iterator[pa.RecordBatch]:
    def contract(block: list[np.ndarray]) -> pa.RecordBatch:
        endpoints = np.concatenate(block).ravel()
        _, first_indices, ranks = np.unique(
            mix64(mix64(endpoints) + seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_local_components(len(nodes), ranks[::2], ranks[1::2])
                ],
            }
        )

    block: list[np.ndarray] = []
    for batch in batches:
        block.append(np.column_stack([batch["a"], batch["b"]]).astype(np.int64))
        if sum(map(len, block)) >= block_links:
            yield contract(block)
            block = []
    if block:
        yield contract(block)

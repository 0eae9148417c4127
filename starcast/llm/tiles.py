"""Tiled pairwise comparison within groups, with bounded task size and without materializing pairs as rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from starcast.llm.arrays import mark_run_starts
from starcast.session import get_shuffle_partitions

_RESULTS_PER_BATCH = 1000


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on every tile of every group. ``group_cols`` must be integer columns.

    Each row has a ``block`` index less than its group's ``n_blocks``. A tile pairs two blocks, or a block with
    itself, where at least one index is less than ``n_open_blocks``. ``compare`` receives the tile and each
    block's row indices within it. For a block paired with itself, both are the same array.
    """
    partner_expr = "explode(sequence(0, if(block < n_open_blocks, n_blocks, n_open_blocks) - 1)) AS partner"
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    tiles = (
        df.selectExpr("*", partner_expr)
        .withColumns(tile_cols)
        .drop("n_blocks", "n_open_blocks", "partner")
    )
    keys = [*group_cols, "low", "high"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for (*_, low, high), tile_batches in group_sorted_batches(batches, keys):
            tile = pa.concat_batches(list(tile_batches))
            left = np.flatnonzero(tile["block"].to_numpy() == low)
            right = (
                left
                if low == high
                else np.flatnonzero(tile["block"].to_numpy() == high)
            )
            results.append(compare(tile, left, right))
            if len(results) == _RESULTS_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    # Set the partition count explicitly, or AQE would coalesce these small but compute-heavy partitions.
    partitioned = tiles.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Group batches already sorted by integer keys, yielding each key with an iterator over its batch slices."""

    def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(
                [*np.flatnonzero(mark_run_starts(*columns)), len(batch)]
            ):
                yield [int(column[start]) for column in columns], batch[start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_by_key(), itemgetter(0))
    )

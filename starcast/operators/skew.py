"""Skew-aware joins that keep partitions balanced in the presence of hot keys.

Each join broadcasts a side only if it fits within ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise shuffles with the hot keys salted. The salt is a hash of the row and its source partition id,
which also spreads exact duplicates and, unlike a random salt, is deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import materialize

TILE_ROWS = 1000

# Approximate number of rows a task can sort or aggregate without spilling.
TASK_ROWS = 500_000

# Salted keys are hash partitioned, so several splits per task are needed for an even distribution.
_SPLITS_PER_TASK = 4
_MIN_SPLITS = 256
_MIN_HOT_KEY_ROWS = 256
_N_SKETCHES = 128
_MAX_SKETCH_ITEMS = 1_000_000
_KEYS_PER_FILTER_WORD = 8
_MAX_FILTER_WORDS = 1 << 21
_MAX_SALT_CACHE_SIZE = 256
_salt_count_cache: dict[tuple[int, int], str] = {}


def fits_broadcast(df: DataFrame, share: float = 1) -> bool:
    """Return whether Spark's size estimate for ``df`` is at most ``share`` times the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold * share
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs are already partitioned."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if fits_broadcast(df)
        else df
    )


def estimate_partition_count(spark: SparkSession, n_rows: float = 0) -> int:
    """Estimate the partition count for a small shuffle whose output is then exploded into ``n_rows`` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / TASK_ROWS))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row or a small, bounded number of rows per join key.

    Detecting hot keys requires a scan of ``df``. If that is expensive, pass as ``like`` a cheaper
    DataFrame with the same hot keys, or one per key column, in which case a composite key is hot if
    all its components are. The salted join reshuffles both sides, which lets adaptive query execution
    split any remaining skew. A small ``df`` never causes a shuffle of a large lookup table.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if fits_broadcast(df):
        # Spark broadcasts the left side only in an inner join; otherwise, prefilter the lookup table with a semi-join.
        filtered_lookup = (
            lookup_df
            if how == "inner"
            else lookup_df.join(broadcast(df.select(*keys)), keys, "left_semi")
        )
        return df.join(filtered_lookup, keys, how)
    if isinstance(like, Mapping):
        salter = _KeySalter(*(like[key].select(key) for key in keys))
    else:
        salter = _KeySalter((df if like is None else like).select(*keys))
    return (
        salter.scatter(df)
        .join(salter.replicate(lookup_df), [*keys, "_salt"], how)
        .drop("_salt")
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and definite non-matches.

    Each key sets three bits in one word of a broadcast Bloom filter whose bit array is capped at 16 MB.
    As the filter fills up, the first DataFrame contains more false positives.
    """
    n_words = min(lookup_df.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(on)})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_exprs = (
        f"pmod(shiftright({hash_sql}, 18), {n_words}) AS _word",
        f"{bitmask_sql} AS _bits",
    )
    bloom_filter = materialize(
        lookup_df.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set")),
        "key-filter",
    )
    probed = df.selectExpr("*", *bloom_exprs).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = expr("(coalesce(_set, 0L) & _bits) = _bits")
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join in which a key may be heavily skewed on both sides.

    A hot key's cross product is split into tiles of about ``tile_rows`` by ``tile_rows``, which are
    distributed across tasks. Each side is read more than once, so both should be cheap to scan.
    """
    keys = _as_list(on)
    if fits_broadcast(right):
        return _repartition_high_fanout_rows(left, right, keys, tile_rows).join(
            broadcast(right), keys
        )
    if fits_broadcast(left):
        return _repartition_high_fanout_rows(right, left, keys, tile_rows).join(
            broadcast(left), keys
        )

    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        expr(f"ceil(count_if(is_left) / {tile_rows}) AS _rows"),
        expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _columns"),
    )
    hot_key_grids = materialize(
        grid_sizes.filter("_rows > 1 OR _columns > 1"), "tile-grids"
    )
    # Fix the partition count, or Spark would coalesce partitions based on their small input despite their large output.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    if hot_key_grids.isEmpty():
        return left.repartition(n_partitions, *keys).join(
            right.repartition(n_partitions, *keys), keys
        )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        with_grid = (
            lookup(df, hot_key_grids, keys)
            .fillna(1, ["_rows", "_columns"])
            .filter("_rows > 0 AND _columns > 0")
        )
        return with_grid.select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{hash_axis}s")).alias(hash_axis),
            explode(expr(f"sequence(0, {replicate_axis}s - 1)")).alias(replicate_axis),
        ).repartition(n_partitions, *keys, "_row", "_column")

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def repartition_by_salted_range(df: DataFrame, key: str, split_by: str) -> DataFrame:
    """Range partition ``df`` by ``key`` and a new salt column, ``piece``.

    Hot keys are split into pieces above 0 by a hash of ``split_by``. All other keys stay whole as piece 0.
    """
    n_salts_sql = (
        None if fits_broadcast(df) else _salt_count_sql(df.select(key))
    ) or "1"
    salt = expr(f"int({n_salts_sql} - 1 + pmod(xxhash64({split_by}), {n_salts_sql}))")
    return df.withColumn("piece", salt).repartitionByRange(key, "piece")


def join_grouped(
    df: DataFrame,
    detail_df: DataFrame,
    on: Sequence[str],
    agg_expr: Column,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``detail_df`` by key and join it to ``df`` like :func:`lookup`, shuffling each side once.

    ``detail_df`` must have a small, bounded number of rows per key.
    """
    salter = _KeySalter((df if like is None else like).select(*on))
    n_partitions = get_shuffle_partitions(df.sparkSession)
    keys = [*on, "_salt"] if salter.splits_any else list(on)
    aggregated = (
        salter.replicate(detail_df)
        .repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(agg_expr)
    )
    return (
        salter.scatter(df)
        .repartition(n_partitions, *keys)
        .join(aggregated.hint("merge"), keys, how)
        .drop("_salt")
    )


def _repartition_high_fanout_rows(
    df: DataFrame, broadcast_df: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Repartition rows that match more than ``tile_rows`` rows of ``broadcast_df``. The rest need no shuffle."""
    if fits_broadcast(df):
        return ensure_parallelism(df)
    hot_keys = (
        broadcast_df.groupBy(*keys)
        .count()
        .filter(col("count") > tile_rows)
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return df
    low_fanout, high_fanout = (
        df.join(broadcast(hot_keys), keys, how) for how in ("left_anti", "left_semi")
    )
    return low_fanout.union(
        high_fanout.repartition(get_shuffle_partitions(df.sparkSession))
    )


class PinnedRows:
    """The static side of an iterative join, reused with a new lookup table in each iteration.

    The rows are partitioned by a salted key once and cached, so only the lookup table is shuffled. A small
    enough input is broadcast instead. Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows, self._keys = df, [key]
        # A broadcast join runs entirely in the lookup table's few partitions, so only broadcast very small inputs.
        self._salt = (
            None if fits_broadcast(df, share=0.15) else _KeySalter(df.select(key))
        )
        if self._salt:
            # Catalyst constant-folds a salt that is always 0, and would then not recognise the cached partitioning.
            self._keys += ["_salt"] if self._salt.splits_any else []
            self._rows = (
                self._placed(self._salt.scatter(df))
                .sortWithinPartitions(*self._keys)
                .persist()
            )
            # Materialize the cache, since the planner does not know its partitioning until then.
            self._rows.count()

    def __enter__(self) -> "PinnedRows":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._salt:
            self._rows.unpersist()

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join the pinned rows with ``lookup_df``."""
        if not self._salt:
            return lookup_df.join(broadcast(self._rows), self._keys)
        copartitioned = self._placed(self._salt.replicate(lookup_df)).hint("merge")
        return self._rows.join(copartitioned, self._keys).drop("_salt")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(df.sparkSession), *self._keys)


class _KeySalter:
    """Salts hot keys, scaling each key's salt count to its row count so that no key dominates a task.

    Replication therefore adds at most a few lookup rows per task, regardless of the number of hot keys.
    """

    def __init__(self, *key_dfs: DataFrame):
        salt_count_exprs = [_salt_count_sql(key_df) for key_df in key_dfs]
        self.splits_any = all(salt_count_exprs)
        # A composite key has no more rows than its least frequent component.
        self._width = expr(
            f"array_min(array({', '.join(salt_count_exprs)}))"
            if self.splits_any
            else "1"
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        # Exclude floats from the hash: the last digit of a sum may differ when a task is retried.
        hash_cols = (
            name
            for name, dtype in df.dtypes
            if dtype in ("string", "bigint", "int", "timestamp")
        )
        salt = pmod(xxhash64(spark_partition_id(), *hash_cols), self._width).cast("int")
        return df.withColumn("_salt", when(self._width > 1, salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df.withColumn("_salt", explode(sequence(lit(0), self._width - 1)))


def _salt_count_sql(key_df: DataFrame) -> str | None:
    """Return a SQL expression for each key's salt count (a power of two), or None if no key is hot.

    Key frequencies are estimated from a fixed number of bounded-size sketches, and the result is cached
    per query plan. A stale entry can affect partition balance, but never correctness.
    """
    n_splits = min(
        max(
            _SPLITS_PER_TASK * get_shuffle_partitions(key_df.sparkSession), _MIN_SPLITS
        ),
        _MAX_SKETCH_ITEMS // 4,
    )
    hash_sql = f"xxhash64({', '.join(key_df.columns)})"
    key_hashes = key_df.selectExpr(f"{hash_sql} AS digest")
    cache_key = key_hashes.semanticHash(), n_splits
    when_clauses = _salt_count_cache.get(cache_key)
    if when_clauses is None:
        sketch_groups = key_hashes.withColumn(
            "part", spark_partition_id() % _N_SKETCHES
        ).groupBy("part")
        top_k_agg = expr(f"approx_top_k(digest, {n_splits}, {4 * n_splits}) AS top")
        sketches = sketch_groups.agg(top_k_agg, F.count("*").alias("n"))
        # A sentinel entry with a null hash holds the total row count, so it sorts first.
        entries = sketches.selectExpr(
            "inline(concat(top, array(struct(bigint(NULL) AS item, n AS count))))"
        )
        counts = (
            entries.groupBy("item")
            .agg(F.sum("count").alias("n"))
            .filter(f"n > {_MIN_HOT_KEY_ROWS}")
        )
        top_counts = counts.orderBy(desc("n"), "item").limit(n_splits + 1).collect()
        by_salt_count: dict[int, list[str]] = {}
        for key_hash, count in top_counts[1:]:
            if n_full_splits := count * n_splits // top_counts[0].n:
                by_salt_count.setdefault(1 << n_full_splits.bit_length(), []).append(
                    f"{key_hash}L"
                )
        when_clauses = " ".join(
            f"WHEN {{0}} IN ({', '.join(hashes)}) THEN {n_salts}"
            for n_salts, hashes in by_salt_count.items()
        )
        if len(_salt_count_cache) >= _MAX_SALT_CACHE_SIZE:
            _salt_count_cache.clear()
        _salt_count_cache[cache_key] = when_clauses
    return f"CASE {when_clauses.format(hash_sql)} ELSE 1 END" if when_clauses else None


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)

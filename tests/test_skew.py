"""Skew-aware joins and windows match their standard equivalents and distribute hot keys across tasks."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from starcast.operators.ordering import (
    OrderedGroups,
    get_latest_records,
    add_row_number,
    top_k,
)
from starcast.operators.skew import (
    PinnedRows,
    _KeySalter,
    fits_broadcast,
    lookup,
    tiled_join,
)
from tests.compare import assert_same_rows, create_df, to_tuples

FACT_ROWS = [
    ("hot" if i < 2000 else None if i < 3000 else f"k{i % 300}", i) for i in range(4000)
]
DIMENSION_ROWS = [
    ("hot", "H"),
    (None, "never"),
    *((f"k{i}", str(i)) for i in range(0, 300, 2)),
]


def largest_task_share(df) -> float:
    partition_counts = Counter(
        partition_id for (partition_id,) in to_tuples(df.select(spark_partition_id()))
    )
    return max(partition_counts.values()) / partition_counts.total()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(any_session, how):
    fact_df = create_df(any_session, FACT_ROWS, "key STRING, n INT")
    dim_df = create_df(any_session, DIMENSION_ROWS, "key STRING, name STRING")
    assert_same_rows(
        lookup(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_lookup_distributes_hot_and_null_keys(shuffling):
    fact_df = create_df(shuffling, FACT_ROWS, "key STRING, n INT")
    dim_df = create_df(shuffling, DIMENSION_ROWS, "key STRING, name STRING")
    assert largest_task_share(fact_df.join(dim_df, "key", "left")) > 0.5
    assert largest_task_share(lookup(fact_df, dim_df, "key")) < 0.3


def test_lookup_distributes_duplicate_rows(shuffling):
    duplicates_df = shuffling.range(0, 4000, numPartitions=100).selectExpr(
        "if(id < 0, '', 'hot') AS key"
    )
    assert (
        largest_task_share(
            lookup(
                duplicates_df,
                create_df(shuffling, DIMENSION_ROWS, "key STRING, name STRING"),
                "key",
            )
        )
        < 0.4
    )


def test_composite_key_with_one_skewed_column_does_not_replicate_rows(shuffling):
    fact_df = create_df(shuffling, FACT_ROWS, "key STRING, n INT")
    assert _KeySalter(fact_df.select("key"), fact_df.select("n")).replicate(
        fact_df
    ).count() == len(FACT_ROWS)


def test_salt_count_scales_with_key_frequency_at_high_partition_count(spark):
    session = spark.newSession()
    n_partitions = 2000
    n_rows = 2_000_000
    # Key k has about 1 / k as many rows as key 1, so hundreds of keys are too large for a single task.
    fact_df = session.range(n_rows).selectExpr(
        f"bigint(exp(id / {n_rows} * 9)) AS key", "id"
    )
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 8)
    salter = _KeySalter(fact_df.select("key"))
    keys_df = fact_df.select("key").distinct()
    max_rows_per_salt = (
        salter.scatter(fact_df)
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows_per_salt < n_rows / n_partitions / 2
    assert salter.replicate(keys_df).count() - keys_df.count() < 8 * n_partitions


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_with_small_input_does_not_shuffle_large_table(spark, how):
    small_df = create_df(spark, [(3,), (3,), (-1,), (None,)], "id BIGINT")
    large_df = spark.range(10**7).selectExpr("id", "-id AS n")
    result_df = lookup(small_df, large_df, "id", how)
    assert "BroadcastHashJoin" in get_executed_plan(result_df)
    assert not re.search(
        r"Exchange .*\n(.*(Project|Filter) .*\n)*.*Range \(",
        get_executed_plan(result_df),
    )
    assert_same_rows(result_df, small_df.join(large_df.filter("id < 9"), "id", how))


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    fact_df = session.range(10**7)
    small_df = session.range(10)
    large_df = session.range(10**6)
    assert fits_broadcast(small_df) and "BroadcastHashJoin" in get_executed_plan(
        lookup(fact_df, small_df, "id")
    )
    assert not fits_broadcast(large_df) and "Broadcast" not in get_executed_plan(
        lookup(fact_df, large_df, "id", like=small_df)
    )


def test_tiled_join_matches_standard_join_and_splits_key_skewed_on_both_sides(
    any_session,
):
    rows = [("hot", i) for i in range(300)] + [("few", 1), ("few", 1), (None, 2)]
    left_df = create_df(
        any_session, [*rows, *[("left only", 0)] * 50], "key STRING, x INT"
    )
    right_df = create_df(any_session, [*rows, ("right only", 0)], "key STRING, y INT")
    tiled_df = tiled_join(left_df, right_df, "key", tile_rows=20)
    assert_same_rows(tiled_df.select("key", "x", "y"), left_df.join(right_df, "key"))
    assert largest_task_share(tiled_df) < 0.35


@pytest.mark.parametrize("small_first", [False, True])
def test_tiled_join_distributes_output_when_broadcast_side_is_skewed(
    spark, small_first
):
    # All hot-key rows on the large side are in its first partition.
    large_df = spark.range(10**7).selectExpr("if(id < 200, 0, id) AS key", "id AS x")
    small_df = spark.range(110).selectExpr(
        "if(id < 100, 0, 1000 * id) AS key", "id AS y"
    )
    tiled_df = tiled_join(
        *((small_df, large_df) if small_first else (large_df, small_df)),
        "key",
        tile_rows=20,
    )
    assert_same_rows(tiled_df.select("key", "x", "y"), large_df.join(small_df, "key"))
    assert largest_task_share(large_df.join(small_df, "key")) > 0.99
    assert largest_task_share(tiled_df) < 0.3


def test_pinned_rows_support_repeated_lookups(any_session):
    fact_df = create_df(any_session, FACT_ROWS, "key STRING, n INT")
    dim_df = create_df(any_session, DIMENSION_ROWS, "key STRING, name STRING")
    with PinnedRows(fact_df, "key") as pinned:
        for lookup_df in (dim_df, dim_df.filter("key <> 'hot'")):
            assert_same_rows(
                pinned.lookup(lookup_df).select("key", "n", "name"),
                fact_df.join(lookup_df, "key"),
            )


@pytest.mark.parametrize(
    "kept", ["true", "key LIKE 'k%'"], ids=["with hot keys", "without"]
)
def test_pinned_rows_are_neither_shuffled_nor_sorted_again(shuffling, kept):
    fact_df = create_df(shuffling, FACT_ROWS, "key STRING, n INT")
    dim_df = create_df(shuffling, DIMENSION_ROWS, "key STRING, name STRING")
    with PinnedRows(fact_df.filter(kept), "key") as pinned:
        plan_above_cache, cache_scan, _ = get_executed_plan(
            pinned.lookup(dim_df)
        ).partition("InMemoryTableScan")
    assert (
        cache_scan
        and "Exchange" not in plan_above_cache
        and "Sort [" not in plan_above_cache
    )


def test_running_totals_and_previous_values_carry_across_slices(shuffling):
    amounts = {
        "hot": random.Random(1).choices(range(-3, 9), k=3000),
        "one": [5],
        "zeros": [0] * 900,
    }
    rows = [
        (key, position, amount)
        for key, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    ordered_groups = OrderedGroups.of(
        create_df(shuffling, rows, "key STRING, place INT, amount INT"),
        ["key"],
        ["place"],
    )
    assert (
        ordered_groups.sliced.filter("key = 'hot'").select("_slice").distinct().count()
        > 2
    )

    result_df = ordered_groups.with_previous("amount", "previous").running_totals(
        total=col("amount")
    )
    expected = [
        (key, position, previous, total)
        for key, values in amounts.items()
        for position, (previous, total) in enumerate(
            zip([None, *values], accumulate(values))
        )
    ]
    assert_same_rows(result_df.select("key", "place", "previous", "total"), expected)


def test_add_row_number_without_partition_keys(shuffling):
    numbered_df = add_row_number(shuffling.range(0, 3000, 3), [], ["id"], "place")
    assert_same_rows(numbered_df, [(3 * i, i + 1) for i in range(1000)])


def test_top_k_applies_limit_before_shuffle(spark):
    top_df = top_k(
        create_df(spark, FACT_ROWS, "key STRING, n INT"),
        ["key"],
        [desc("n")],
        2,
        "rank",
    )
    assert_same_rows(top_df.filter("key = 'hot'"), [("hot", 1999, 1), ("hot", 1998, 2)])
    assert "2, Partial" in get_executed_plan(top_df)


def test_get_latest_records_returns_entire_row_including_null_values(spark):
    records_df = create_df(
        spark,
        [("a", 1, 5), ("a", 2, None), (None, 3, 7)],
        "key STRING, line INT, value INT",
    )
    assert_same_rows(
        get_latest_records(records_df, ["key"], ["line"]), [("a", 2, None)]
    )

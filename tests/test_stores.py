"""Stored tables: uncommitted writes are not visible, and updates are idempotent and can be split or reordered."""

import json
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starcast.jobs.feed_updates import MatrixStore, PredictionStore, SimilarityStore
from starcast.jobs.ingest import Warehouse
from starcast.jobs.training_updates import TrainingTable
from starcast.operators.index import RatingIndex
from starcast.operators.item_cf import NeighborModel
from starcast.plans import updates
from starcast.plans.neighbors import ITEM_CF_PREDICT_SQL
from starcast.sources.scratch import (
    materialize,
    release_tables,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from starcast.sources.tables import (
    read_requests,
    read_side_inputs,
    read_table,
    read_tables,
)
from starcast.sources.versions import BatchLog, KeyedTable
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    to_tuples,
    run_sql,
)

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_upsert_replaces_all_rows_per_key_across_compaction(any_session, tmp_path):
    table = KeyedTable(any_session, str(tmp_path), ["key"], max_changes=3)
    expected = []
    for rows in (
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4)],
        [("a", 5), ("c", None)],
        [],
        [("b", 6), ("b", 6)],
    ):
        table.upsert(create_df(any_session, rows, KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(table.read(), expected)
    assert [version.label for version in table.complete()][:2] == ["changes", "whole"]


def test_failed_write_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(KeyboardInterrupt), table.writing("changes") as path:
        create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA).write.parquet(path)
        raise KeyboardInterrupt
    table.upsert(create_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_batch_append_is_idempotent_across_compaction(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ["key"], max_changes=2)
    for batch_id in (0, 1, 1, 1, 2, 2):
        log.append(create_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
    assert_same_rows(log.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert [version.label for version in log.complete()][:3] == [
        "batch-2",
        "batch-2",
        "whole",
    ]


def test_key_lookup_prunes_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        create_df(spark, [(f"k{i}", i) for i in range(100)], KEY_VALUE_SCHEMA)
    )
    table.upsert(create_df(spark, [("k8", 0)], KEY_VALUE_SCHEMA))
    part_files = tmp_path.glob("*-whole/*/*.parquet")
    other_files = [
        part_file
        for part_file in part_files
        if "k7" not in pq.read_table(part_file)["key"].to_pylist()
    ]
    for part_file in other_files:
        # Corrupt the file so that any attempt to read it fails.
        part_file.write_bytes(b"not parquet")
    assert other_files and to_tuples(
        table.matching(create_df(spark, [("k7", 0)] * 2, KEY_VALUE_SCHEMA))
    ) == [("k7", 7)]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_rejects_other_tables(
    spark, small_dir
):
    assert new_scratch_path(spark, "probe").startswith(
        get_checkpoint_dir(spark).rstrip("/") + "/"
    )
    with scratch_scope():
        scratch_file = Path(
            urlparse(materialize(spark.range(3), "probe").inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    with pytest.raises(KeyError):
        release_tables(read_table(spark, small_dir, "ratings"))


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("table", "kind"),
    [("csv_lines", "train"), ("csv_lines", "pairs"), ("json_lines", "business")],
)
def test_load_is_idempotent_and_quarantine_preserves_raw_lines(
    shuffling, odd_dir, tmp_path, table, kind
):
    lines_df = read_table(shuffling, odd_dir, table)
    warehouse = Warehouse(shuffling, str(tmp_path))
    warehouse.load(lines_df, kind)
    first_load_outcomes = to_tuples(warehouse.outcomes(kind))
    warehouse.load(lines_df, kind)
    assert_same_rows(warehouse.outcomes(kind), first_load_outcomes)
    rejected = to_tuples(warehouse.quarantine(kind).select("line_id", "raw_line"))
    assert rejected and set(rejected) <= set(
        to_tuples(lines_df.select("line_id", "raw_line"))
    )


def test_matrix_merge_handles_overlapping_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    ratings_df, feed_df = read_tables(spark, odd_dir, "ratings", "rating_feed")
    store = MatrixStore(spark, str(tmp_path))
    store.reset(ratings_df)
    for batch_filter in ("review_id >= 'r2'", "review_id < 'r5'", "stars > 3"):
        store.merge(feed_df.filter(batch_filter))
    assert_matches_sql(store.read(), updates.MERGE_RATING_FEED_SQL, odd_dir)
    n_valid = run_sql(updates.VALID_REVIEWS_SQL, odd_dir).num_rows
    assert store.quarantine().count() == feed_df.distinct().count() - n_valid > 0


def test_predictions_from_stored_similarities_match_sql_definition(
    spark, odd_dir, tmp_path
):
    ratings_df = read_table(spark, odd_dir, "ratings")
    store = SimilarityStore(spark, str(tmp_path))
    store.reset(ratings_df)
    model = NeighborModel.from_similarities(RatingIndex.build(ratings_df), store.read())
    predictions_df = model.predict(read_requests(spark, odd_dir)).drop(
        "route", "n_rated"
    )
    assert_matches_sql(predictions_df, ITEM_CF_PREDICT_SQL, odd_dir)


def test_prediction_refresh_is_idempotent(spark, small_dir, tmp_path):
    ratings_df, feed_df = read_tables(spark, small_dir, "ratings", "rating_feed")
    requests_df = read_requests(spark, small_dir)
    store = PredictionStore(spark, str(tmp_path))
    store.reset(ratings_df, requests_df)
    assert not store.refresh(ratings_df, feed_df).isEmpty()
    assert (
        store.refresh(ratings_df, feed_df).isEmpty()
        and store.read().count() == requests_df.count()
    )


def test_training_table_handles_split_and_overlapping_batches(spark, odd_dir, tmp_path):
    ratings_df, csv_lines_df, json_lines_df = read_tables(
        spark, odd_dir, "ratings", "csv_lines", "json_lines"
    )
    table = TrainingTable(spark, str(tmp_path))
    lines_df = csv_lines_df.union(json_lines_df)
    table.create(ratings_df, read_side_inputs(spark, odd_dir))
    for batch_filter in (
        "file_kind IN ('train', 'user', 'tip', 'photo')",
        "file_kind <> 'user'",
    ):
        table.apply(lines_df.filter(batch_filter))
    assert_matches_sql(table.read(), updates.REFRESH_TRAINING_FEATURES_SQL, odd_dir)


def test_refresh_shuffles_stored_and_recomputed_similarities_once_each(
    shuffling, tmp_path, written
):
    ratings_df = create_df(
        shuffling,
        [(user, business, 3.0) for user in "uv" for business in "ab"],
        "ratings",
    )
    feed_df = create_df(shuffling, [("r", "u", "a", 5.0, 0, 0)], "rating_feed")
    store = SimilarityStore(shuffling, str(tmp_path))
    store.reset(ratings_df)
    assert_same_rows(store.refresh(ratings_df, feed_df), [("a", "b", 2, 1.0, 2, 0.8)])
    assert [
        plan.count("Exchange") for plan, path in written if "changed-pairs" in path
    ] == [2]


def test_large_batches_are_idempotent_and_do_not_shuffle_stored_features(
    shuffling, odd_dir, tmp_path, written
):
    ratings_df, csv_lines_df, json_lines_df = read_tables(
        shuffling, odd_dir, "ratings", "csv_lines", "json_lines"
    )
    table = TrainingTable(shuffling, str(tmp_path))
    table.create(ratings_df, read_side_inputs(shuffling, odd_dir))
    for _ in range(2):
        table.apply(csv_lines_df.union(json_lines_df))
    assert not any("REBALANCE" in plan for plan, path in written if "/rows/" in path)
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert_matches_sql(table.read(), updates.REFRESH_TRAINING_FEATURES_SQL, odd_dir)

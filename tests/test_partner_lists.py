from collections import defaultdict
from itertools import combinations

import pytest

from starcast.operators import candidates, item_cf, partner_lists, skew
from starcast.operators.corating import (
    focused_links,
    build_edges,
    compute_moments_for_pairs,
    compute_shared_moments,
)
from starcast.operators.index import RatingIndex
from starcast.operators.routing import Requests
from tests.compare import assert_same_rows, create_df, to_tuples
from tests.test_item_cf import (
    PAIRS_SCHEMA,
    assert_moments_correct,
    create_ratings_df,
    with_hubs,
)
from tests.test_skew import get_executed_plan


@pytest.fixture(scope="module")
def index(shuffling):
    return RatingIndex.build(create_ratings_df(shuffling, with_hubs(4)))


@pytest.fixture(scope="module")
def raters(index):
    ratings_by_business = defaultdict(dict)
    for business, user, stars in to_tuples(
        index.cells.select("business", "user", "stars")
    ):
        ratings_by_business[business][user] = stars
    return ratings_by_business


@pytest.fixture
def paged_and_busy(monkeypatch):
    monkeypatch.setattr(partner_lists, "TILE_ROWS", 16)
    monkeypatch.setattr(partner_lists, "BUSY_DEGREE", 7)


def has_shuffle_after_explode(df) -> bool:
    downstream_plan, explode_node, _ = (
        df._jdf.queryExecution().executedPlan().toString().partition("Generate inline")
    )
    return not explode_node or "Exchange" in downstream_plan


def test_shared_moments_has_no_shuffle_after_explode(index):
    assert not has_shuffle_after_explode(
        compute_shared_moments(build_edges(index.cells, "business"), 2)
    )


def test_paging_and_skew_handling_preserve_target_pairs(index, raters, paged_and_busy):
    target_pairs = (
        (a, b) for a, b in combinations(sorted(raters), 2) if a % 3 == 0 or b % 3 == 0
    )
    expected_pairs = [
        (a, b) for a, b in target_pairs if len(raters[a].keys() & raters[b]) >= 2
    ]
    assert_moments_correct(
        compute_shared_moments(
            build_edges(index.cells, "business", "business % 3 = 0"), 2
        ),
        raters,
        expected_pairs,
    )


def test_neighbor_ranking_has_no_shuffle_after_explode_unless_target_is_skewed(
    shuffling, index, monkeypatch
):
    pairs = [
        (f"u{user}", business)
        for user in range(76)
        for business in ("b07", f"b{user % 60:02d}")
    ]
    requests = Requests.of(create_df(shuffling, pairs, PAIRS_SCHEMA), index)
    model = item_cf.NeighborModel.fit(index)
    assert not has_shuffle_after_explode(model.neighbors(requests))

    monkeypatch.setattr(candidates, "TILE_ROWS", 16)
    monkeypatch.setattr(item_cf, "TASK_ROWS", 200)
    expected_df = item_cf._top_neighbors_by_lookup(
        requests.warm, index.cells, model.corated, 10
    )
    assert_same_rows(model.neighbors(requests), expected_df)


def test_moments_for_pairs_has_no_shuffle_after_explode(shuffling, index):
    pairs_df = create_df(shuffling, [(0, 1)], "a BIGINT, b BIGINT")
    assert not has_shuffle_after_explode(
        compute_moments_for_pairs(build_edges(index.cells, "business"), pairs_df)
    )


def test_pairs_are_deduplicated_and_canonically_ordered_under_skew(
    shuffling, index, raters, paged_and_busy
):
    expected_pairs = [*list(combinations(sorted(raters), 2))[::3], (-1, min(raters))]
    pairs_df = create_df(
        shuffling,
        [*expected_pairs, *(pair[::-1] for pair in expected_pairs[::2])],
        "a BIGINT, b BIGINT",
    )
    moments_df = compute_moments_for_pairs(
        build_edges(index.cells, "business"), pairs_df
    )
    assert_moments_correct(
        moments_df.filter("a < b"), raters | {-1: {}}, expected_pairs
    )


def test_low_degree_business_with_many_requests_is_a_hot_key(shuffling, index, raters):
    requests_df = shuffling.range(partner_lists.BUSY_DEGREE).selectExpr(
        f"{min(raters)}L AS business"
    )
    assert (
        partner_lists.PartnerLists.of(
            focused_links(index.cells, "business", requests_df)
        ).n_busy
        == 1
    )


@pytest.mark.parametrize(("max_coded", "is_coded"), [(3, True), (2, False)])
def test_means_are_exact_with_and_without_dictionary_encoding(
    spark, written, monkeypatch, max_coded, is_coded
):
    monkeypatch.setattr(candidates, "_MAX_CODED_MEANS", max_coded)
    ratings = [
        (0, 1.0, 10 / 3),
        (1, 2.5, 10 / 3),
        (2, 5.0, 10 / 3 + 1e-15),
        (3, 4.0, 1.0),
    ]
    schema = "user BIGINT, user_degree BIGINT, business BIGINT"
    cells_df = create_df(
        spark,
        [(9, 4, *row) for row in ratings],
        f"{schema}, stars DOUBLE, business_mean DOUBLE",
    )
    corated_df = create_df(
        spark,
        [(5, 1, 0.25), (5, 6, 0.5)],
        "business BIGINT, neighbor BIGINT, corated_weight DOUBLE",
    )
    result_df = candidates.join_histories_by_business(
        create_df(spark, [(9, 4, 5)], schema), cells_df, corated_df, 2
    )
    expected = [(*row, 0.25 if row[0] == 1 else None) for row in ratings]
    assert_same_rows(
        result_df.select("neighbor", "stars", "neighbor_mean", "corated_weight"),
        expected,
        tolerance=0,
    )
    assert any("/mean-codes-" in path for _, path in written) == is_coded


@pytest.mark.parametrize(("n_means", "kind"), [(2**16, "smallint"), (2**16 + 1, "int")])
def test_mean_codes_are_unique_and_use_narrowest_type(spark, n_means, kind):
    codes_df = candidates._dictionary_encode_means(
        spark.range(n_means).selectExpr("1 + id / 1e5 AS business_mean")
    ).select("mean")
    assert (
        codes_df.dtypes == [("mean", kind)] and codes_df.distinct().count() == n_means
    )


def test_partition_count_scales_with_weights_despite_few_requests(
    shuffling, index, monkeypatch
):
    requests = Requests.of(create_df(shuffling, [("u0", "b07")], PAIRS_SCHEMA), index)
    model = item_cf.NeighborModel.fit(index)
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    assert (
        model.neighbors(requests).rdd.getNumPartitions()
        >= model.corated.count() / 200
        > 8
    )


def test_partners_are_filtered_per_tile_not_per_edge(index):
    plan = get_executed_plan(
        compute_shared_moments(
            build_edges(index.cells, "business", "business % 3 = 0"), 2
        )
    )
    per_edge_plan, _, per_tile_plan = plan.partition("Generate posexplode")
    assert "lambdafunction" in per_tile_plan and "lambdafunction" not in per_edge_plan

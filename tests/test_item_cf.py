import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from starcast.operators import corating
from starcast.operators.candidates import (
    select_top_k_candidates,
    get_user_history,
    join_full_histories,
)
from starcast.operators.corating import (
    _HubSplitJoin,
    focused_links,
    build_edges,
    compute_moments_for_pairs,
    compute_shared_moments,
)
from starcast.operators.index import RatingIndex
from starcast.operators.item_cf import (
    NeighborModel,
    item_cf_predict,
    compute_required_similarities,
    sampled_cf_predict,
)
from starcast.operators.routing import Requests
from starcast.operators.skew import tiled_join
from starcast.plans import neighbors
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_table
from tests.compare import assert_same_rows, create_df, to_tuples, run_sql

EXAMPLE_RATINGS = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 3, "E": 4},
    "u2": {"A": 3, "B": 3, "C": 3, "D": 3, "E": 1},
    "u3": {"A": 1, "B": 1, "C": 5, "D": 3},
    "u4": {"B": 5, "C": 2, "D": 3, "E": 4, "F": 2},
    "u5": {"C": 4},
    "u6": {"D": 3},
    "u7": {"A": 4, "G": 1},
}
PAIRS_SCHEMA = "user_id STRING, business_id STRING"


def create_ratings_df(spark, ratings_by_user):
    rows = [
        (user, business, float(stars))
        for user, history in ratings_by_user.items()
        for business, stars in history.items()
    ]
    return create_df(spark, rows, "ratings")


def with_hubs(seed: int) -> dict[str, dict[str, float]]:
    """Generate ratings for many low-degree users and a few hubs, two of which have the same degree."""
    rng = random.Random(seed)
    degrees = [rng.randint(1, 5) for _ in range(70)] + [60, 45, 45, 30, 12, 9]
    return {
        f"u{user}": {
            f"b{b:02d}": rng.choice([1, 2, 3, 3.5, 4, 5])
            for b in rng.sample(range(60), degree)
        }
        for user, degree in enumerate(degrees)
    }


def test_computes_similarity_for_each_rule(spark):
    pairs_df = create_df(spark, [("u4", "A"), ("u7", "A")], PAIRS_SCHEMA)
    expected = [
        ("A", "A", 4, 1.0),
        ("A", "B", 3, 0.981981),
        ("A", "C", 3, -1.0),
        ("A", "D", 3, 0.0),
        ("A", "E", 2, 0.7),
        ("A", "F", 0, 0.75),
        ("A", "G", 1, 0.55),
    ]
    assert_same_rows(
        compute_required_similarities(
            create_ratings_df(spark, EXAMPLE_RATINGS), pairs_df
        ),
        expected,
        1e-6,
    )


def test_predicts_warm_and_cold_start_routes(spark):
    expected = [
        ("u4", "A", "warm", 2.100799),
        ("u5", "A", "warm", -4.0),
        ("u6", "A", "warm", 3.0),
        ("u6", "D", "warm", 3.0),
        ("u7", "A", "warm", 2.935484),
        ("u7", "A", "warm", 2.935484),
        ("u9", "A", "new_user", 3.0),
        ("u4", "Z", "new_business", 3.2),
        ("u4", None, "new_business", 3.2),
        (None, None, "both_new", 3.0),
    ]
    scored_df = item_cf_predict(
        create_ratings_df(spark, EXAMPLE_RATINGS),
        create_df(spark, [row[:2] for row in expected], PAIRS_SCHEMA),
    )
    assert_same_rows(scored_df.drop("n_rated"), expected, 1e-6)


def test_top_k_breaks_ties_by_lowest_id(spark):
    history = {f"N{i:02d}": 3 for i in range(1, 10)} | {"N10": 2, "N11": 4, "N12": 5}
    scored_df = item_cf_predict(
        create_ratings_df(spark, {"w": {"T": 3}, "v": history}),
        create_df(spark, [("v", "T")], PAIRS_SCHEMA),
    )
    assert scored_df.first().cf_prediction == pytest.approx(2.918367)


@pytest.fixture(scope="module")
def hub_index(spark):
    index = RatingIndex.build(create_ratings_df(spark, with_hubs(3)))
    raters = defaultdict(dict)
    for business, user, stars in to_tuples(
        index.cells.select("business", "user", "stars")
    ):
        raters[business][user] = stars
    return index, raters


def brute_force_moments(raters, a, b) -> tuple:
    coratings = [
        (raters[a][user], raters[b][user])
        for user in raters[a].keys() & raters[b].keys()
    ]
    if not coratings:
        return a, b, 0, None, None, None
    return (
        a,
        b,
        len(coratings),
        sum(x for x, _ in coratings),
        sum(x * y for x, y in coratings),
        max(y for _, y in coratings),
    )


def assert_moments_correct(moments_df, raters, expected_pairs) -> None:
    rows = to_tuples(
        moments_df.select("a", "b", "n_shared", "sum_x", "sum_xy", "max_y")
    )
    assert sorted(tuple(sorted(row[:2])) for row in rows) == sorted(expected_pairs)
    assert_same_rows(rows, [brute_force_moments(raters, *row[:2]) for row in rows])


@pytest.mark.parametrize("min_shared", [2, 3])
def test_hub_split_preserves_all_pairs_and_ratings(hub_index, min_shared):
    index, raters = hub_index
    moments_df = compute_shared_moments(
        build_edges(index.cells, "business"), min_shared, hub_degree=4
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(sorted(raters), 2)
        if len(raters[a].keys() & raters[b]) >= min_shared
    ]
    assert_moments_correct(moments_df, raters, expected_pairs)


def test_focused_links_keeps_only_pairs_with_a_target_business(spark, hub_index):
    index, raters = hub_index
    targets = set(sorted(raters)[::7])
    edges = focused_links(
        index.cells, "business", create_df(spark, zip(targets), "business BIGINT")
    )
    target_pairs = (
        pair for pair in combinations(sorted(raters), 2) if targets.intersection(pair)
    )
    expected_pairs = [
        (a, b) for a, b in target_pairs if len(raters[a].keys() & raters[b]) >= 2
    ]
    assert_moments_correct(
        compute_shared_moments(edges, 2, hub_degree=4), raters, expected_pairs
    )


def test_moments_for_pairs_includes_pairs_without_common_raters(spark, hub_index):
    index, raters = hub_index
    expected_pairs = list(combinations(sorted(raters), 2))[::5]
    pairs_df = create_df(
        spark,
        [*expected_pairs, *(pair[::-1] for pair in expected_pairs[:50])],
        "a BIGINT, b BIGINT",
    )
    assert_moments_correct(
        compute_moments_for_pairs(
            build_edges(index.cells, "business"), pairs_df, hub_degree=4
        ),
        raters,
        expected_pairs,
    )


def test_hub_user_is_not_expanded_into_pairs(spark):
    ratings_by_user = {
        "everything": {f"b{i}": 4 for i in range(2000)},
        "other": {"b1": 2, "b2": 3},
    }
    edges = build_edges(
        RatingIndex.build(create_ratings_df(spark, ratings_by_user)).cells, "business"
    )
    assert _HubSplitJoin(edges, max_hubs=1, hub_degree=128).meetings().count() == 1
    assert to_tuples(compute_shared_moments(edges, 2).select("n_shared")) == [(2,)]


def test_pruning_long_history_preserves_top_k_neighbors(spark):
    rng = random.Random(5)
    # Near-equal means tie when rounded to nine decimals, so the tie must be broken by ID, not by mean.
    stars = [1, 2, 3, 3, 3, 4.5, 5, 1.5, 2.5, 4]
    history = {f"b{i:03d}": rng.choice(stars) for i in range(400)}
    history |= {f"c{i:02d}": 3.3 + (20 - i) * 1e-11 for i in range(20)}
    other_users = {
        f"u{u}": {f"b{b:03d}": rng.randint(1, 5) for b in rng.sample(range(150), 3)}
        for u in range(90)
    }
    index = RatingIndex.build(
        create_ratings_df(
            spark, {"avid": history, "w": {"target": 3.25}, **other_users}
        )
    )
    pairs_df = create_df(
        spark,
        [("avid", business) for business in (*history, "target")] + [("u1", "b001")],
        PAIRS_SCHEMA,
    )
    requests = Requests.of(pairs_df, index)
    model = NeighborModel.fit(index)
    corated = to_tuples(model.corated.select("business", "neighbor", "corated_weight"))
    weights = {(business, neighbor): weight for business, neighbor, weight in corated}

    candidates = defaultdict(list)
    for row in (
        join_full_histories(requests.warm, get_user_history(index.cells))
        .toArrow()
        .to_pylist()
    ):
        fallback_weight = 1 - abs(row["business_mean"] - row["neighbor_mean"]) / 5
        weight = weights.get((row["business"], row["neighbor"]), fallback_weight)
        if (
            row["business"] == row["neighbor"]
            and row["business_degree"] > 2
            and not row["business_varies"]
        ):
            weight = 0
        candidates[row["user"], row["business"]].append(
            (-round(weight, 9), row["neighbor"])
        )
    expected = [
        (*request, neighbor)
        for request, entries in candidates.items()
        for _, neighbor in sorted(entries)[:10]
    ]

    assert_same_rows(
        model.neighbors(requests).select("user", "business", "neighbor"), expected
    )
    n_selected = select_top_k_candidates(
        requests.warm, get_user_history(index.cells), model.corated, 10
    ).count()
    assert n_selected < sum(map(len, candidates.values())) / 5


def test_prediction_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, written):
    materialize(neighbors.item_cf_predict(spark, small_dir), "result")
    assert any("corated" in path for _, path in written)
    assert not any(
        operator in plan
        for plan, _ in written
        for operator in ("Python", "CartesianProduct", "NestedLoop")
    )


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each tiled join in the corating module."""
    counts = []

    def tiled_join_spy(*args):
        counts.append((joined_df := tiled_join(*args)).count())
        return joined_df

    monkeypatch.setattr(corating, "tiled_join", tiled_join_spy)
    return counts


def generate_bulk_rater_data(n_bulk: int, n_businesses: int):
    """Generate ratings and requests in which bulk raters rate nearly every business.

    Bulk raters come in pairs of equal degree. Each business is requested for one low-degree user.
    """
    rng = random.Random(n_businesses)
    ratings_by_user = {
        f"bulk{u}": {f"b{b}": rng.randint(1, 5) for b in range(n_businesses - u // 2)}
        for u in range(n_bulk)
    }
    ratings_by_user |= {
        f"u{b}": {
            f"b{(b + offset) % n_businesses}": rng.randint(1, 5) for offset in (1, 2)
        }
        for b in range(n_businesses)
    }
    return ratings_by_user, [(f"u{b}", f"b{b}") for b in range(n_businesses)] + [
        ("bulk0", "b0")
    ]


@pytest.mark.parametrize(
    ("predict", "n_bulk"),
    [(item_cf_predict, 2), (item_cf_predict, 5), (sampled_cf_predict, 2)],
)
def test_join_size_is_linear_in_requests_with_multiple_bulk_raters(
    spark, joined_rows, predict, n_bulk
):
    rows_per_run = []
    for n_businesses in (600, 300):
        ratings_by_user, requests = generate_bulk_rater_data(n_bulk, n_businesses)
        ratings_df = create_ratings_df(spark, ratings_by_user)
        pairs_df = create_df(spark, requests, PAIRS_SCHEMA)
        scored_df = predict(ratings_df, pairs_df)
        rows_per_run.append(sum(joined_rows) - sum(rows_per_run))
    assert rows_per_run[0] < 2.1 * rows_per_run[1] < 2.1 * 30 * 300
    expected_df = (
        NeighborModel.fit(RatingIndex.build(ratings_df))
        .predict(pairs_df)
        .select(*scored_df.columns)
    )
    exact_filter = "true" if predict is item_cf_predict else "user_id <> 'bulk0'"
    assert_same_rows(scored_df.where(exact_filter), expected_df.where(exact_filter))


def test_sampled_predictions_approximate_exact_predictions(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "score_pairs").select("row_id", "stars")
    sampled_pdf = (
        neighbors.approx_cf_predict(spark, medium_dir)
        .join(labels_df, "row_id")
        .toPandas()
    )
    merged_pdf = sampled_pdf.merge(
        run_sql(neighbors.ITEM_CF_PREDICT_SQL, medium_dir).to_pandas(),
        on="row_id",
        validate="1:1",
    )
    abs_diff = (merged_pdf.cf_prediction_x - merged_pdf.cf_prediction_y).abs()
    is_warm = merged_pdf.route == "warm"
    assert (
        len(merged_pdf) == labels_df.count()
        and abs_diff[~is_warm].max() < 1e-9
        and abs_diff[is_warm].mean() <= 0.2
    )
    holdout_pdf = merged_pdf[is_warm & merged_pdf.stars.between(1, 5)]
    assert math.dist(
        holdout_pdf.cf_prediction_x, holdout_pdf.stars
    ) <= 1.05 * math.dist(holdout_pdf.cf_prediction_y, holdout_pdf.stars)


def test_sampling_is_partition_independent_and_exact_for_small_inputs(spark, shuffling):
    ratings_by_user = with_hubs(8) | {
        "quiet": {"x": 2, "y": 5},
        "other": {"z": 4, "x": 1},
    }
    pairs = [
        (user, f"b{business:02d}") for user in ratings_by_user for business in (3, 17)
    ] + [("quiet", "z")]
    first_df, second_df = (
        sampled_cf_predict(
            create_ratings_df(session, ratings_by_user),
            create_df(session, pairs, PAIRS_SCHEMA),
            history_size=20,
            audience_size=5,
        )
        for session in (spark, shuffling)
    )
    assert_same_rows(first_df, second_df)
    exact_df = item_cf_predict(
        create_ratings_df(spark, ratings_by_user), create_df(spark, pairs, PAIRS_SCHEMA)
    )
    comparison_df = first_df.join(
        exact_df.withColumnRenamed("cf_prediction", "exact"), ["user_id", "business_id"]
    )
    changed_pairs = {
        row[:2]
        for row in to_tuples(comparison_df.where("abs(cf_prediction - exact) > 1e-9"))
    }
    assert changed_pairs and ("quiet", "z") not in changed_pairs


def test_only_long_histories_are_sampled(spark, written):
    rows = [
        (user, f"b{i}", 1.0 + i % 5)
        for user, n in (("long", 40), ("short", 8))
        for i in range(n)
    ]
    ratings_df = create_df(spark, rows, "ratings")
    pairs_df = create_df(spark, [("long", "b1"), ("short", "b20")], PAIRS_SCHEMA)
    sampled_df = sampled_cf_predict(ratings_df, pairs_df, history_size=8)
    (sample_path,) = (path for _, path in written if "drawn-cells" in path)
    assert spark.read.parquet(sample_path).select("user").distinct().count() == 1
    exact_df = item_cf_predict(ratings_df, pairs_df)
    assert_same_rows(
        *(
            df.where("user_id = 'short'").select("cf_prediction")
            for df in (sampled_df, exact_df)
        )
    )

from starcast.operators.corating import (
    _HubSplitJoin,
    build_edges,
    compute_shared_moments,
)
from starcast.operators.index import RatingIndex
from tests.compare import to_tuples
from tests.test_item_cf import create_ratings_df


def test_low_overlap_user_pairs_are_filtered_during_join(spark):
    ratings_by_user = {
        f"u{user}": {"popular": 4, f"b{user % 10}": 3} for user in range(400)
    }
    ratings_by_user |= {
        user_id: {"popular": 5, "b0": 2, "rare": 1} for user_id in ("one", "other")
    }
    edges = build_edges(
        RatingIndex.build(create_ratings_df(spark, ratings_by_user)).cells, "user"
    )
    assert _HubSplitJoin(edges, max_hubs=2, hub_degree=128).meetings().count() == 2
    assert to_tuples(compute_shared_moments(edges, 3).select("n_shared", "sum_xy")) == [
        (3, 30.0)
    ]

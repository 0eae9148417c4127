from starcast.operators import recommend
from starcast.operators.index import RatingIndex
from tests.compare import assert_same_rows, create_df
from tests.test_item_cf import create_ratings_df, with_hubs
from tests.test_skew import get_executed_plan


def test_hit_rate_collects_recommendations_into_arrays(shuffling):
    recommendations = [("u", "a", 1), ("u", "b", 2), ("u", "c", 3), ("silent", "d", 1)]
    recommendations_df = create_df(
        shuffling, recommendations, "user_id STRING, business_id STRING, list_rank INT"
    )
    liked_pairs = [
        ("u", "b"),
        ("u", "b"),
        ("u", "z"),
        ("u", "known"),
        ("unlisted", "a"),
    ]
    feed_df = create_df(
        shuffling,
        [(str(i), *pair, 5.0, 0, 0) for i, pair in enumerate(liked_pairs)],
        "rating_feed",
    )
    report_df = recommend.hit_rate(
        recommendations_df,
        create_df(shuffling, [("u", "known", 2.0)], "ratings"),
        feed_df,
        cutoffs=(1, 2),
    )
    assert "collect_list" in get_executed_plan(report_df)
    assert_same_rows(report_df, [(1, 2, 0, 0.0, 0.0, 2), (2, 2, 1, 0.5, 0.25, 3)])


def test_vote_aggregation_has_no_shuffle_after_explode_unless_user_is_skewed(
    spark, written, monkeypatch
):
    index = RatingIndex.build(create_ratings_df(spark, with_hubs(4)))
    profiles_df = create_df(spark, [], "business_profiles")
    monkeypatch.setattr("starcast.operators.index.fits_broadcast", lambda df: False)
    recommendations_df = recommend.top_n_recommendations(index, profiles_df)
    downstream_plan, explode_node, _ = written[-1][0].partition("Generate inline")
    assert (
        explode_node
        and "Exchange" not in downstream_plan
        and not recommendations_df.isEmpty()
    )

    monkeypatch.setattr(recommend, "BUSY_DEGREE", 4)
    assert_same_rows(
        recommend.top_n_recommendations(index, profiles_df), recommendations_df
    )

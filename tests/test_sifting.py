import pytest

from starcast.jobs.feed_updates import upsert_reviews
from starcast.operators import skew
from tests.compare import assert_same_rows, create_df


@pytest.mark.parametrize(
    ("n_reviews", "max_words", "max_stored"),
    [(200, 1000, 100), (200, 1, 1600), (0, 1000, 0)],
)
def test_upsert_prefilters_ratings_before_join(
    shuffling, written, monkeypatch, n_reviews, max_words, max_stored
):
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", max_words)
    ratings = [
        (f"u{i % 70}", f"b{i}", stars) for i in range(1000) for stars in (1.0, 2.0)
    ]
    reviews = [
        (user, business, 5.0) for user, business, _ in ratings[: 2 * n_reviews : 2]
    ]
    feed_df = create_df(
        shuffling,
        [(str(i), *review, 0, 0) for i, review in enumerate(reviews)],
        "rating_feed",
    )
    updated_df = upsert_reviews(
        create_df(shuffling, [*ratings, (None, "b0", 3.0)], "ratings"), feed_df
    )
    assert_same_rows(updated_df, reviews + ratings[2 * n_reviews :])
    (unreviewed_path,) = (path for _, path in written if "/unreviewed-" in path)
    assert shuffling.read.parquet(unreviewed_path).count() <= max_stored

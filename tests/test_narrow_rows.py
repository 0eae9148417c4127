"""Tests that per-request and per-pair stages shuffle and materialize only the data they need."""

import math
import re

import pytest

from starcast.operators import evaluation
from starcast.operators.index import RatingIndex
from starcast.operators.item_cf import NeighborModel, compute_required_similarities
from tests.compare import assert_same_rows, create_df
from tests.test_item_cf import EXAMPLE_RATINGS, PAIRS_SCHEMA, create_ratings_df
from tests.test_skew import get_executed_plan


def test_neighbor_join_projects_one_business_statistic_per_pair(spark):
    result_df = compute_required_similarities(
        create_ratings_df(spark, EXAMPLE_RATINGS),
        create_df(spark, [("u7", "A"), ("u6", "D"), ("u5", "A")], PAIRS_SCHEMA),
    )
    join_input = re.search(r"Join \[neighbor#.*\n(.*)", get_executed_plan(result_df))[1]
    assert "AS figure" in join_input and not re.search(
        r", business_(mean|degree|varies)#\w+[],]", join_input
    )
    assert_same_rows(
        result_df,
        [
            ("A", "A", 4, 1.0),
            ("A", "G", 1, 0.55),
            ("D", "D", 5, 0.0),
            ("A", "C", 3, -1.0),
        ],
    )


def test_ranking_quality_uses_one_shuffle_unless_user_is_skewed(spark, monkeypatch):
    rows = [
        ("u", "a", 1.0, 4.0),
        ("u", "b", 5.0, 4.0),
        ("u", "c", 3.0, 2.0),
        ("single", "a", 3.0, 3.0),
    ]
    rows += [
        ("v", "a", 2.0, 1.0),
        ("v", "b", 4.0, 2.0),
        ("v", "b", 1.0, 2.0),
        (None, "a", 3.0, 3.0),
    ]
    scored_df = create_df(spark, rows, f"{PAIRS_SCHEMA}, stars DOUBLE, guess DOUBLE")
    rank2_discount = 1 / math.log2(3)
    expected = [
        (
            "u",
            3,
            1.0,
            1 + 5 * rank2_discount,
            (1 + 5 * rank2_discount) / (5 + 3 * rank2_discount),
        ),
        ("v", 2, 4.0, 4 + 2 * rank2_discount, 1.0),
    ]
    quality_df = evaluation.ranking_quality(scored_df, "guess", depth=2)
    assert get_executed_plan(quality_df).count("Exchange") == 1
    assert_same_rows(quality_df, expected)

    monkeypatch.setattr(evaluation, "BUSY_DEGREE", 2)
    assert_same_rows(evaluation.ranking_quality(scored_df, "guess", depth=2), expected)


def test_symmetric_weight_is_stored_once_per_pair(spark, written):
    ratings_by_user = {"u": {"A": 5, "B": 4, "C": 1}, "v": {"A": 3, "B": 1}}
    model = NeighborModel.fit(
        RatingIndex.build(create_ratings_df(spark, ratings_by_user))
    )
    (corated_path,) = (path for _, path in written if "/corated-" in path)
    decoded_df = model.index.with_ids(
        model.corated, business_id="business", neighbor_id="neighbor"
    )
    assert spark.read.parquet(corated_path).count() == 1
    assert_same_rows(
        decoded_df.select("business_id", "neighbor_id", "corated_weight"),
        [("A", "B", 0.7), ("B", "A", 0.7)],
    )

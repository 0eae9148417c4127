"""Test that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from starcast.operators.audits import distinct_raters_by_city
from starcast.plans import audits, features
from starcast.plans.ratings import (
    LAST_BUSINESS_PROFILES_SQL,
    VALID_RATINGS_SQL,
    VALID_REVIEWS_SQL,
)
from tests.compare import create_df, to_tuples, run_sql


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_distinct_raters_per_city(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = run_sql(LAST_BUSINESS_PROFILES_SQL, data_dir).to_pylist()
    city_by_business = {
        row["business_id"]: (row["city"] or "").strip(" ").lower() for row in profiles
    }
    raters_by_city = {}
    for i, sql in enumerate((VALID_RATINGS_SQL, VALID_REVIEWS_SQL)):
        for row in run_sql(sql, data_dir).to_pylist():
            raters_by_city.setdefault(
                city_by_business.get(row["business_id"], ""), (set(), set())
            )[i].add(row["user_id"])

    estimates = {
        city: counts
        for city, *counts in to_tuples(audits.approx_distinct_raters(spark, data_dir))
    }
    assert estimates.keys() == raters_by_city.keys()
    for city, (raters, reviewers) in raters_by_city.items():
        assert estimates[city] == pytest.approx(
            [len(raters), len(reviewers), len(raters | reviewers)], rel=0.02
        )


def test_distinct_raters_for_large_city_without_reviews(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS user_id", "'b' AS business_id", "4D AS stars"
    )
    estimates_df = distinct_raters_by_city(
        ratings_df,
        create_df(spark, [], "rating_feed"),
        create_df(spark, [], "business_profiles"),
    )
    assert to_tuples(estimates_df) == [
        ("", pytest.approx(150_000, rel=0.03), 0, pytest.approx(150_000, rel=0.03))
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_feature_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training_pdf = run_sql(features.TRAINING_FEATURES_SQL, data_dir).to_pandas()
    quantiles_pdf = (
        audits.approx_feature_quantiles(spark, data_dir).toPandas().sort_values("pct")
    )
    assert quantiles_pdf.feature.nunique() == 20
    for feature, rows in quantiles_pdf.groupby("feature"):
        values = np.sort(training_pdf[feature][np.isfinite(training_pdf[feature])])
        assert list(rows.pct) == list(range(1, 100)) and set(rows.n_values) == {
            len(values)
        }
        assert (
            rows.estimate.is_monotonic_increasing and rows.estimate.isin(values).all()
        )
        assert (
            np.searchsorted(values, rows.estimate, "left") / len(values)
            <= rows.pct / 100 + 0.005
        ).all()
        assert (
            np.searchsorted(values, rows.estimate, "right") / len(values)
            >= rows.pct / 100 - 0.005
        ).all()

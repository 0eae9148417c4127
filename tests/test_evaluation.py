import math

import numpy as np
import pytest

from starcast.operators.evaluation import (
    accuracy_report,
    error_histogram,
    mark_best,
    rmse_interval,
)
from tests.compare import assert_same_rows, create_df, to_tuples

SCORED_SCHEMA = "stars DOUBLE, prediction DOUBLE"


def test_histogram_buckets_include_upper_bound_with_float_tolerance(spark):
    errors = [0, 1, 1 + 1e-12, 1.5, 2, 4, 4.5, 1e300, math.nan]
    scored_df = create_df(
        spark,
        [(5.0, 5.0 - error) for error in errors] + [(None, 1.0), (0.0, 1.0)],
        SCORED_SCHEMA,
    )
    counts = [("0-1", 3), ("1-2", 2), ("2-3", 0), ("3-4", 1), (">4", 3)]
    assert_same_rows(
        error_histogram(scored_df, "prediction"),
        [(label, n, n / 9) for label, n in counts],
    )


def test_accuracy_report_with_and_without_labels(spark):
    scored_df = create_df(
        spark, [(5.0, 4.0), (3.0, 3.0), (1.0, 3.0), (math.nan, 3.0)], SCORED_SCHEMA
    )
    assert_same_rows(
        accuracy_report(scored_df, {"p": "prediction"}),
        [("p", 3, 1.290994, 2, 1, 0, 0, 0)],
        1e-6,
    )
    unlabelled_df = scored_df.filter("isnan(stars)")
    assert_same_rows(
        accuracy_report(unlabelled_df, {"p": "prediction"}),
        [("p", 0, None, 0, 0, 0, 0, 0)],
    )


def test_mark_best_flags_one_trial_unless_all_metrics_are_null(spark):
    trials_df = create_df(spark, [(1, None), (2, 0.5), (3, 0.5)], "k INT, rmse DOUBLE")
    assert to_tuples(
        mark_best(trials_df, "rmse", "k").filter("is_best").select("k")
    ) == [(2,)]
    assert mark_best(trials_df.filter("k = 1"), "rmse", "k").filter("is_best").isEmpty()


def test_bootstrap_interval_matches_normal_approximation(spark):
    rng = np.random.default_rng(1)
    users = rng.integers(0, 600, 3000)
    errors = rng.normal(0, 1, 600)[users] + rng.normal(0, 0.5, 3000)
    rows = [(f"u{user}", 3.0, 3 + error) for user, error in zip(users, errors)] + [
        (None, 3.0, 99.0)
    ]
    scored_df = create_df(spark, rows, f"user_id STRING, {SCORED_SCHEMA}")
    result = rmse_interval(scored_df, "prediction").first()

    rmse = math.sqrt(np.mean(errors**2))
    std_error = np.linalg.norm(np.bincount(users, errors**2 - rmse**2)) / (
        2 * rmse * 3000
    )
    assert result[:3] == (3000, len(set(users)), pytest.approx(rmse))
    assert result[3:] == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=0.4 * std_error
    )
    assert_same_rows(rmse_interval(scored_df.repartition(3), "prediction"), [result])
    assert_same_rows(
        rmse_interval(scored_df.limit(0), "prediction"), [(0, 0, None, None, None)]
    )

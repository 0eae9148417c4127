"""Accuracy of any prediction column against held-out ``stars``. Rows without a valid label are skipped."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
)

from starcast.functions.draws import hashed_draw
from starcast.functions.errors import ERROR_BUCKETS, bucket_counts, error_of, rmse
from starcast.functions.stars import clip_to_scale, round_float_noise, is_valid_stars
from starcast.operators.ordering import top_k
from starcast.operators.partner_lists import BUSY_DEGREE
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import lookup, ensure_parallelism
from starcast.sources.scratch import materialize


def filter_labelled(pairs: DataFrame) -> DataFrame:
    return pairs.filter(is_valid_stars())


def aggregate_to_rows(
    df: DataFrame, name: str, metrics: Mapping[str | int, Sequence[Column]]
) -> DataFrame:
    """Compute one row of aggregates per key of ``metrics`` in a single pass, even if the input is empty."""
    records = [
        struct(lit(key).alias(name), *aggregates) for key, aggregates in metrics.items()
    ]
    return df.agg(array(*records).alias("records")).select(inline("records"))


def mark_best(trials: DataFrame, metric: str, *tie_breakers: str) -> DataFrame:
    """Add ``is_best`` to a report with one row per trial: true for the lowest ``metric``."""
    rank = row_number().over(Window.orderBy(asc_nulls_last(metric), *tie_breakers))
    return trials.withColumn("is_best", (rank == 1) & col(metric).isNotNull())


def accuracy_report(scored: DataFrame, predictors: Mapping[str, str]) -> DataFrame:
    """Return the RMSE and error histogram of each named prediction column, one row per predictor."""

    def build_metrics(error: Column) -> list[Column]:
        counts = [
            count.alias(ERROR_BUCKETS[label])
            for label, count in bucket_counts(error).items()
        ]
        return [F.count("*").alias("n_rows"), rmse(error).alias("rmse"), *counts]

    return aggregate_to_rows(
        filter_labelled(scored),
        "predictor",
        {name: build_metrics(error_of(column)) for name, column in predictors.items()},
    )


def error_histogram(scored: DataFrame, prediction_col: str) -> DataFrame:
    """Return the count and share of absolute errors in each of five buckets, including empty ones."""
    metrics = {
        label: [count.alias("n_rows"), try_divide(count, F.count("*")).alias("share")]
        for label, count in bucket_counts(error_of(prediction_col)).items()
    }
    return aggregate_to_rows(filter_labelled(scored), "bucket", metrics)


def calibration(scored: DataFrame, predictors: Mapping[str, str]) -> DataFrame:
    """Return the mean actual rating and error percentiles per predictor and half-star prediction bin.

    Out-of-range predictions fall into the end bins. ``error_p10`` and ``error_p90`` are approximate.
    """
    stack_args = ", ".join(f"'{name}', {column}" for name, column in predictors.items())
    stacked = filter_labelled(scored).selectExpr(
        "stars", f"stack({len(predictors)}, {stack_args}) AS (predictor, predicted)"
    )
    prediction_bin = (
        floor(round_float_noise(clip_to_scale(col("predicted"))) * 2 + 0.5) / 2
    ).alias("shown_stars")
    return stacked.groupBy("predictor", prediction_bin).agg(
        F.count("*").alias("n_rows"),
        avg("predicted").alias("mean_prediction"),
        avg("stars").alias("mean_stars"),
        *(
            percentile_approx(error_of("predicted"), pct / 100).alias(f"error_p{pct}")
            for pct in (10, 90)
        ),
    )


def ranking_quality(
    scored: DataFrame, prediction_col: str, depth: int = 10
) -> DataFrame:
    """Compute DCG and NDCG of the predicted ranking for each user with two or more held-out businesses."""
    pairs = filter_labelled(scored).dropna(subset=PAIR_KEY).groupBy(*PAIR_KEY)
    held_out = materialize(
        pairs.agg(
            F.max("stars").alias("stars"), F.max(prediction_col).alias("predicted")
        ),
        "held-out",
    )
    hashed = held_out.withColumn("digest", F.hash("user_id"))
    hot_keys = materialize(
        hashed.groupBy("digest").count().filter(col("count") > BUSY_DEGREE),
        "busy-users",
    )
    if hot_keys.isEmpty():
        user_dcg = _compute_dcg_single_shuffle(held_out, depth)
    else:
        regular_rows, skewed_rows = (
            lookup(hashed, hot_keys, "digest", how)
            for how in ("left_anti", "left_semi")
        )
        user_dcg = _compute_dcg_single_shuffle(regular_rows, depth).unionByName(
            _compute_dcg_top_k(skewed_rows, depth)
        )
    return user_dcg.filter("n_businesses >= 2").selectExpr(
        "user_id",
        "n_businesses",
        "top_stars",
        "dcg",
        "least(dcg / ideal_dcg, 1D) AS ndcg",
    )


def _predicted_rank_order() -> list[Column | str]:
    return [round_float_noise("predicted").desc(), "business_id"]


def _compute_dcg_single_shuffle(held_out: DataFrame, depth: int) -> DataFrame:
    """Compute DCG, ideal DCG and the business count with a single shuffle of all of a user's rows."""
    user_window = Window.partitionBy("user_id")
    rank_windows = {
        "place": user_window.orderBy(*_predicted_rank_order()),
        "ideal_place": user_window.orderBy(desc("stars")),
    }
    ranked = held_out.withColumns(
        {name: row_number().over(window) for name, window in rank_windows.items()}
    )
    return ranked.groupBy("user_id").agg(
        F.count("*").alias("n_businesses"),
        min_by("stars", "place").alias("top_stars"),
        expr(f"sum(stars / log2(place + 1)) FILTER (WHERE place <= {depth}) AS dcg"),
        expr(
            f"sum(stars / log2(ideal_place + 1)) FILTER (WHERE ideal_place <= {depth}) AS ideal_dcg"
        ),
    )


def _compute_dcg_top_k(held_out: DataFrame, depth: int) -> DataFrame:
    """Compute the DCG metrics with three shuffles, in which a task writes at most ``depth`` rows per user."""
    dcg = expr("sum(stars / log2(place + 1))")
    top_predicted = top_k(
        held_out, ["user_id"], _predicted_rank_order(), depth, "place"
    )
    top_rated = top_k(held_out, ["user_id"], [desc("stars")], depth, "place")
    business_counts = held_out.groupBy("user_id").agg(
        F.count("*").alias("n_businesses")
    )
    actual_dcg = top_predicted.groupBy("user_id").agg(
        min_by("stars", "place").alias("top_stars"), dcg.alias("dcg")
    )
    ideal_dcg = top_rated.groupBy("user_id").agg(dcg.alias("ideal_dcg"))
    return business_counts.join(actual_dcg, "user_id").join(ideal_dcg, "user_id")


def rmse_interval(
    scored: DataFrame,
    prediction_col: str,
    n_resamples: int = 1000,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute RMSE with a bootstrap confidence interval, resampling by user because a user's errors are correlated.

    Each user gets a Poisson(1) weight in each resample, which approximates sampling with replacement
    without global coordination (Hanley and MacGibbon, 2006). Draws are hash-based, so results are deterministic.
    """
    error = error_of(prediction_col)
    per_user = filter_labelled(scored).dropna(subset="user_id").groupBy("user_id")
    user_errors = materialize(
        per_user.agg(F.count("*").alias("n"), F.sum(error * error).alias("squares")),
        "user-errors",
    )

    # Resample 0 includes every user once, so it gives the exact point estimate.
    replicated = ensure_parallelism(
        user_errors.selectExpr("xxhash64(user_id) AS seed", "n", "squares")
    ).selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
    weighted = replicated.withColumn(
        "chance", hashed_draw("seed", "resample")
    ).selectExpr("*", f"if(resample = 0, 1, {_poisson_count_sql('chance')}) AS times")
    resamples = weighted.groupBy("resample").agg(
        expr("sum(times * n) AS n_rows"),
        expr("sum(times) AS n_users"),
        expr("sqrt(try_divide(sum(times * squares), sum(times * n))) AS rmse"),
    )
    tail_probability = (1 - confidence_level) / 2
    return resamples.selectExpr(
        "coalesce(max(n_rows) FILTER (WHERE resample = 0), 0) AS n_rows",
        "coalesce(max(n_users) FILTER (WHERE resample = 0), 0) AS n_users",
        "max(rmse) FILTER (WHERE resample = 0) AS rmse",
        f"percentile(rmse, {tail_probability}) FILTER (WHERE resample > 0) AS rmse_low",
        f"percentile(rmse, {1 - tail_probability}) FILTER (WHERE resample > 0) AS rmse_high",
    )


def _poisson_count_sql(uniform_col: str) -> str:
    """Build SQL that maps a uniform value with nine decimals to a Poisson(1) count using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    cases = " ".join(
        f"WHEN {uniform_col} < {bound}D THEN {count}" for count, bound in enumerate(cdf)
    )
    return f"CASE {cases} ELSE 12 END"

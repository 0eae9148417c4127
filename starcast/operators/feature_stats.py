"""Distribution statistics for feature columns. Null and non-finite values are treated as missing."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, get, lit, posexplode

from starcast.operators.ordering import OrderedGroups


def drift_report(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's missing rate and mean in both datasets, and the exact Kolmogorov-Smirnov distance."""
    datasets = ("train", "score")
    combined = training.selectExpr(*features, "1 AS train").union(
        scoring.selectExpr(*features, "0 AS train")
    )
    value_counts = (
        _unpivot_features(combined, features, "train")
        .groupBy("place", "value")
        .agg(expr("sum(train) AS train"), expr("sum(1 - train) AS score"))
    )
    ordered = OrderedGroups.of(value_counts, ["place"], ["value"])
    non_null_counts = {
        dataset: f"if(value IS NULL, 0, {dataset})" for dataset in datasets
    }

    # Only one row per feature, so this is safe to broadcast.
    sample_sizes = ordered.sliced.groupBy("place").agg(
        *(
            expr(f"sum({non_null_counts[dataset]}) AS n_{dataset}")
            for dataset in datasets
        )
    )
    cumulative = ordered.running_totals(
        **{f"{dataset}_so_far": expr(non_null_counts[dataset]) for dataset in datasets}
    )
    report = (
        cumulative.join(broadcast(sample_sizes), "place")
        .groupBy("place")
        .agg(
            *(
                expr(
                    f"try_divide(sum({dataset} - {non_null_counts[dataset]}), sum({dataset})) AS {dataset}_missing"
                )
                for dataset in datasets
            ),
            *(
                expr(
                    f"try_divide(sum({dataset} * value), sum({non_null_counts[dataset]})) AS {dataset}_mean"
                )
                for dataset in datasets
            ),
            expr(
                "max(abs(try_divide(train_so_far, n_train) - try_divide(score_so_far, n_score))) AS max_gap"
            ),
        )
    )
    feature_names = combined.sparkSession.range(1).select(
        posexplode(lit(list(features))).alias("place", "feature")
    )
    return feature_names.join(report, "place", "left").drop("place")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, over the rows where neither is missing."""
    names = sorted(columns)
    index_pairs = ", ".join(
        f"struct({a}, {b})" for a, b in combinations(range(len(names)), 2)
    )
    explode_pairs_sql = f"inline(array({index_pairs})) AS (a, b)"
    moments = (
        df.selectExpr(*(f"{_finite_or_null(name)} AS {name}" for name in names))
        .selectExpr(f"array({', '.join(names)}) AS values")
        .selectExpr("values", explode_pairs_sql)
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            expr("count(*) AS n_rows"),
            expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"),
            # Merging partial aggregates can give a constant column a tiny nonzero variance.
            expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        )
    )
    pairs = df.sparkSession.range(1).selectExpr(explode_pairs_sql)
    return pairs.join(moments, ["a", "b"], "left").select(
        get(lit(names), "a").alias("column_a"),
        get(lit(names), "b").alias("column_b"),
        expr("coalesce(n_rows, 0) AS n_rows"),
        expr("if(both_vary, ratio, NULL) AS correlation"),
    )


def percentiles(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate percentiles 1 to 99 of each feature. Each is an observed value within ``rank_error`` of its rank."""
    probabilities = ", ".join(f"{pct / 100}D" for pct in range(1, 100))
    estimates = expr(
        f"percentile_approx(value, array({probabilities}), {int(1 / rank_error)}) AS estimates"
    )
    values = _unpivot_features(df, features).filter("value IS NOT NULL")
    return (
        values.groupBy("place")
        .agg(count("*").alias("n_values"), estimates)
        .select(
            get(lit(list(features)), "place").alias("feature"),
            "n_values",
            posexplode("estimates"),
        )
        .selectExpr("feature", "pos + 1 AS pct", "n_values", "col AS estimate")
    )


def _finite_or_null(name: str) -> str:
    return f"if(abs({name}) < double('inf'), {name}, NULL)"


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    return df.selectExpr(
        *id_columns,
        f"posexplode(array({', '.join(map(_finite_or_null, features))})) AS (place, value)",
    )

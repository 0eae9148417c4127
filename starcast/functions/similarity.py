"""Similarity weights computed from aggregates over the co-ratings ``x`` and ``y`` of two rating vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from starcast.functions.stars import MAX_STARS

# name: (aggregate function, expression per co-rating). Sums of whole and half stars are exact
# in any order; for other rating values, min and max are needed to detect a constant vector.
MOMENTS = {
    "n_shared": ("sum", "1L"),
    "sum_x": ("sum", "x"),
    "sum_y": ("sum", "y"),
    "sum_xx": ("sum", "x * x"),
    "sum_yy": ("sum", "y * y"),
    "sum_xy": ("sum", "x * y"),
    "sum_gap": ("sum", "abs(x - y)"),
    "min_x": ("min", "x"),
    "max_x": ("max", "x"),
    "min_y": ("min", "y"),
    "max_y": ("max", "y"),
}
_INCREMENT_TEMPLATES = {
    "sum": "coalesce({0}, 0) + {1}",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def moments() -> list[Column]:
    """Return the aggregate expressions for ``MOMENTS``. Rows with null ``x`` and ``y`` are ignored."""
    return [
        expr(
            "count(x) AS n_shared"
            if name == "n_shared"
            else f"{agg_func}({term}) AS {name}"
        )
        for name, (agg_func, term) in MOMENTS.items()
    ]


def increment_moments() -> dict[str, Column]:
    """Return expressions that update a row's moments with its ``x`` and ``y`` when both are non-null."""
    return {
        name: expr(
            f"if(x IS NULL OR y IS NULL, {name}, {_INCREMENT_TEMPLATES[agg_func].format(name, term)})"
        )
        for name, (agg_func, term) in MOMENTS.items()
    }


def rating_difference_weight(rating_diff: Column) -> Column:
    """Return a weight of 1 for equal ratings, decreasing by 0.2 per star of difference."""
    return (MAX_STARS - F.abs(rating_diff)) / MAX_STARS


def pearson_weight() -> Column:
    """Return the Pearson correlation of the co-ratings, or 0 if either vector is constant or covariance is zero."""
    covariance = "(n_shared * sum_xy - sum_x * sum_y)"
    variance_product = (
        "(n_shared * sum_xx - sum_x * sum_x) * (n_shared * sum_yy - sum_y * sum_y)"
    )
    return expr(f"""
        CASE WHEN min_x = max_x OR min_y = max_y OR {variance_product} <= 0 THEN 0D
             WHEN abs({covariance}) <= 1e-15 * sum_x * sum_y THEN 0D
             ELSE {covariance} / sqrt({variance_product}) END""")


def corated_weight() -> Column:
    """Return the similarity of two businesses from their co-ratings, or null with fewer than two common raters."""
    n_shared = col("n_shared")
    return when(n_shared == 2, rating_difference_weight(expr("sum_gap / 2"))).when(
        n_shared > 2, pearson_weight()
    )

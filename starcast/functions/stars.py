"""Star-rating scale constants and validation rules for ratings and reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, greatest, least, lit

MIN_STARS = 1.0
MAX_STARS = 5.0
NEUTRAL_STARS = 3.0
LIKED_STARS = 4.0

# Absolute tolerance for comparing computed values; smaller differences are floating-point noise.
TOLERANCE = 1e-9


def is_valid_stars(stars_col: str = "stars") -> Column:
    """Return true for 1 to 5 stars, false for out-of-range values and NaN, and null for null input."""
    return expr(f"{stars_col} >= {MIN_STARS}D AND {stars_col} <= {MAX_STARS}D")


def is_valid_rating() -> Column:
    """Check that a rating has non-null user and business ids and stars within range."""
    return (
        expr("user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL")
        & is_valid_stars()
    )


def is_valid_review() -> Column:
    """Check that a review is a valid rating with a non-null ``rated_at`` timestamp."""
    return is_valid_rating() & expr("rated_at IS NOT NULL")


def clip_to_scale(stars: Column) -> Column:
    return least(greatest(stars, lit(MIN_STARS)), lit(MAX_STARS))


def round_float_noise(value: Column | str) -> Column:
    """Round to nine decimal places so that summation order cannot affect ties or bucket assignment.

    Uses plain arithmetic because Spark's built-in rounding allocates a decimal object for every row.
    """
    return floor((col(value) if isinstance(value, str) else value) * 1e9 + 0.5) / 1e9

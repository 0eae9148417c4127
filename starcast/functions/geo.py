"""Positions and distances on a spherical Earth. Coordinates are in degrees and lengths in metres."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr

EARTH_RADIUS = 6_371_000


def has_valid_coordinates() -> Column:
    return expr("abs(longitude) <= 180 AND abs(latitude) <= 90")


def to_cartesian() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which need no special handling at the date line or poles."""
    return {
        "x": expr(f"{EARTH_RADIUS} * cos(radians(latitude)) * cos(radians(longitude))"),
        "y": expr(f"{EARTH_RADIUS} * cos(radians(latitude)) * sin(radians(longitude))"),
        "z": expr(f"{EARTH_RADIUS} * sin(radians(latitude))"),
    }


def chord_to_arc_length(chord_length: Column) -> Column:
    """Convert the straight-line distance between two points to their great-circle distance."""
    return 2 * EARTH_RADIUS * asin(chord_length / (2 * EARTH_RADIUS))

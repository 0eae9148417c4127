"""Cold-start rating estimates for unrated businesses, based on nearby rated businesses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor

from starcast.functions.geo import (
    chord_to_arc_length,
    to_cartesian,
    has_valid_coordinates,
)
from starcast.functions.stars import NEUTRAL_STARS
from starcast.operators.features import get_latest_profiles
from starcast.operators.ordering import top_k
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.skew import lookup, tiled_join
from starcast.sources.scratch import materialize

_COORDINATE_COLUMNS = ["longitude", "latitude"]
_GRID_CELL_COLUMNS = ["level", "cube_x", "cube_y", "cube_z"]

# Keep grid cells much larger than the millimetre precision used to compare distances.
_MIN_CELL_SIZE = 0.1


def estimate_from_nearby_businesses(
    ratings: DataFrame, business_profiles: DataFrame, k: int = 10, radius: float = 1000
) -> DataFrame:
    """For each unrated business with coordinates, average the mean ratings of its ``k`` nearest rated neighbours."""
    means = (
        filter_valid_ratings(ratings)
        .groupBy("business_id")
        .agg(avg("stars").alias("mean"))
    )
    locations = (
        get_latest_profiles(business_profiles, "business_id")
        .filter(has_valid_coordinates())
        .select("business_id", *_COORDINATE_COLUMNS)
    )
    businesses = materialize(locations.join(means, "business_id", "left"), "places")
    unrated = businesses.filter("mean IS NULL")

    # Search once per distinct location. Ties break by id, so only the k lowest rated ids per location can be selected.
    query_points = (
        unrated.select(*_COORDINATE_COLUMNS).distinct().withColumns(to_cartesian())
    )
    rated = top_k(
        businesses.filter("mean IS NOT NULL"),
        _COORDINATE_COLUMNS,
        ["business_id"],
        k,
        "place",
    ).withColumns(to_cartesian())

    chord = expr(
        "sqrt(pow(x - other_x, 2) + pow(y - other_y, 2) + pow(z - other_z, 2))"
    )
    distances = _find_nearby_candidates(query_points, rated, k, radius).withColumn(
        "mm", floor(chord_to_arc_length(chord) * 1000 + 0.5)
    )
    nearest = top_k(
        distances.filter(col("mm") <= radius * 1000),
        _COORDINATE_COLUMNS,
        ["mm", "business_id"],
        k,
        "place",
    )
    estimates = nearest.groupBy(*_COORDINATE_COLUMNS).agg(
        expr("int(count(*)) AS n"), expr("avg(mean) AS around")
    )
    return lookup(
        unrated, materialize(estimates, "estimates"), _COORDINATE_COLUMNS
    ).selectExpr(
        "business_id",
        "coalesce(n, 0) AS n_neighbors",
        f"coalesce(around, {NEUTRAL_STARS}D) AS estimate",
    )


def _find_nearby_candidates(
    query_points: DataFrame, rated: DataFrame, k: int, radius: float
) -> DataFrame:
    """Join each query point to the rated businesses in the surrounding 3x3x3 cells, which include its ``k`` nearest.

    The grid cell size halves at each level. If a point's own cell contains ``k`` businesses, they are all
    within one cell width of the next coarser level, so searching that level is sufficient. Dense areas
    therefore use smaller cells, and the number of candidates per point does not grow with density.
    """
    max_cell_size = radius + 0.01
    n_levels = max(1, int(max_cell_size / _MIN_CELL_SIZE).bit_length())
    cell_exprs = {
        f"cube_{axis}": expr(f"floor({axis} * pow(2, level) / {max_cell_size}D)")
        for axis in "xyz"
    }

    def explode_levels(points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "*", f"explode(sequence(0, {n_levels - 1})) AS level"
        ).withColumns(cell_exprs)

    rated_by_cell = explode_levels(rated).selectExpr(
        *_GRID_CELL_COLUMNS,
        "business_id",
        "mean",
        *(f"{axis} AS other_{axis}" for axis in "xyz"),
    )
    rated_by_cell = materialize(rated_by_cell, "rated-cubes")
    dense_cells = (
        rated_by_cell.groupBy(*_GRID_CELL_COLUMNS)
        .agg(count("*").alias("n"))
        .filter(f"n >= {k}")
    )
    search_levels = (
        lookup(explode_levels(query_points), dense_cells, _GRID_CELL_COLUMNS)
        .groupBy(*query_points.columns)
        .agg(expr("greatest(max(level - 1) FILTER (WHERE n IS NOT NULL), 0) AS level"))
    )
    search_cells = search_levels.withColumns(cell_exprs)
    for name in cell_exprs:
        search_cells = search_cells.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    return tiled_join(
        materialize(search_cells, "searched-cubes"), rated_by_cell, _GRID_CELL_COLUMNS
    )

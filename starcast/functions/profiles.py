"""Feature encodings for user profile, business profile and check-in fields."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, trim, try_element_at

# Numeric user profile fields used directly as features.
USER_NUMERIC_FIELDS = (
    "average_stars",
    "review_count",
    "fans",
    "useful",
    "funny",
    "cool",
)

# User profile counters that are summed into a single feature.
COMPLIMENT_FIELDS = tuple(
    f"compliment_{kind}"
    for kind in (
        "hot",
        "more",
        "profile",
        "cute",
        "list",
        "note",
        "plain",
        "cool",
        "funny",
        "writer",
        "photos",
    )
)

# Numeric business profile fields.
BUSINESS_NUMERIC_FIELDS = ("stars", "review_count", "longitude", "latitude", "is_open")


@dataclass(frozen=True)
class Attribute:
    """A categorical entry in a business's ``attributes`` map and the integer codes for its values."""

    feature: str
    key: str
    codes: Mapping[str, int]
    default: int

    def text(self, attributes_col: str = "attributes") -> Column:
        return expr(f"try_element_at({attributes_col}, '{self.key}')")

    def encode(self, raw_value: Column) -> Column:
        """Map a value to its code by exact match, using the default for unknown values and nulls."""
        codes = expr(
            "map("
            + ", ".join(f"'{value}', {code}" for value, code in self.codes.items())
            + ")"
        )
        return coalesce(try_element_at(codes, raw_value), lit(self.default))


# The five attributes used as features: feature name, map key, codes, default code.
ATTRIBUTES = (
    Attribute("has_tv", "HasTV", {"True": 1, "False": -1}, 0),
    Attribute(
        "noise_level",
        "NoiseLevel",
        {"quiet": 1, "average": 2, "loud": 3, "very_loud": 4},
        2,
    ),
    Attribute(
        "good_for_groups", "RestaurantsGoodForGroups", {"True": 1, "False": -1}, 0
    ),
    Attribute(
        "price_range", "RestaurantsPriceRange2", {"1": 1, "2": 2, "3": 3, "4": 4}, 2
    ),
    Attribute("wifi", "WiFi", {"free": 1, "no": -1}, 0),
)


def compliment_total() -> Column:
    """Sum the eleven compliment counters. The result is null if any counter is null."""
    return expr(" + ".join(f"double({name})" for name in COMPLIMENT_FIELDS))


def scale_longitude(longitude_col: str = "longitude") -> Column:
    """Scale longitude from [-180, 180] to [0, 1] without clamping. Nulls default to 0.5."""
    return expr(f"coalesce(({longitude_col} + 180) / 360, 0.5D)")


def scale_latitude(latitude_col: str = "latitude") -> Column:
    """Scale latitude from [-90, 90] to [0, 1] without clamping. Nulls default to 0.5."""
    return expr(f"coalesce(({latitude_col} + 90) / 180, 0.5D)")


def count_checkin_slots(time_slots_col: str = "time_slots") -> Column:
    """Count the entries in a check-in map or array, regardless of their values. A null collection gives 0."""
    return expr(f"bigint(greatest(size({time_slots_col}), 0))")


def normalize_city(city_col: str = "city") -> Column:
    """Trim and lowercase a city name."""
    return lower(trim(city_col))

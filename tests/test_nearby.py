import math
import random

from starcast.operators.nearby import estimate_from_nearby_businesses
from tests.compare import assert_same_rows, create_df


def haversine_metres(point_a, point_b) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine))), 3)


def test_matches_brute_force_for_dense_clusters_poles_and_antimeridian(any_session):
    rng = random.Random(11)

    def generate_cluster(longitude, latitude, max_offset, n):
        offsets = (
            (rng.uniform(-max_offset, max_offset), rng.uniform(-max_offset, max_offset))
            for _ in range(n)
        )
        return [
            ((longitude + d_lon + 180) % 360 - 180, latitude + d_lat)
            for d_lon, d_lat in offsets
        ]

    points = [(0.0, 0.0)] * 150 + [
        (rng.uniform(-180, 180), 90 - rng.random() / 80) for _ in range(40)
    ]
    for max_offset in (1e-6, 1e-4, 1e-3, 0.03):
        points += generate_cluster(12, 55, max_offset, 120) + generate_cluster(
            180, -17, max_offset, 40
        )
    stars = {
        f"b{i}": rng.choice([None, 1.0, 2.0, 4.5, 5.0]) for i in range(len(points))
    }
    locations = dict(zip(stars, points))

    expected = []
    for business in (
        business_id for business_id, rating in stars.items() if rating is None
    ):
        ranked = sorted(
            (haversine_metres(locations[business], locations[other]), other)
            for other in stars
            if stars[other]
        )
        nearby_stars = [
            stars[other] for distance, other in ranked[:10] if distance <= 1000
        ]
        expected.append(
            (
                business,
                len(nearby_stars),
                sum(nearby_stars) / len(nearby_stars) if nearby_stars else 3.0,
            )
        )

    ratings_df = create_df(
        any_session,
        [("u", business, rating) for business, rating in stars.items()],
        "ratings",
    )
    profiles = [
        (line_no, business_id, None, None, None, None, *point, 1)
        for line_no, (business_id, point) in enumerate(locations.items())
    ]
    assert_same_rows(
        estimate_from_nearby_businesses(
            ratings_df, create_df(any_session, profiles, "business_profiles")
        ),
        expected,
    )

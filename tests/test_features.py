import pytest

from starcast.operators.feature_stats import correlations
from starcast.operators.features import (
    FEATURES,
    USER_FEATURES,
    FeatureTables,
    SideInputs,
    business_features,
)
from tests.compare import assert_same_rows, create_df

ATTRIBUTE_KEYS = (
    "HasTV",
    "NoiseLevel",
    "RestaurantsGoodForGroups",
    "RestaurantsPriceRange2",
    "WiFi",
)


def test_attributes_match_exactly_or_fall_back_to_defaults(spark):
    profiles = [
        (
            1,
            "listed",
            None,
            4.5,
            7,
            dict(zip(ATTRIBUTE_KEYS, ("True", "very_loud", "False", "3", "free"))),
            -90.0,
            45.0,
            1,
        ),
        (
            2,
            "misspelt",
            None,
            4.5,
            7,
            dict(zip(ATTRIBUTE_KEYS, ("true", "Loud", "None", "5", "paid"))),
            540.0,
            None,
            0,
        ),
        (3, "bare", None, None, None, None, None, None, None),
    ]
    expected = [
        ("listed", 4.5, 7.0, 1.0, 4.0, -1.0, 3.0, 1.0, 0.25, 0.75, 1.0),
        ("misspelt", 4.5, 7.0, 0.0, 2.0, 0.0, 2.0, 0.0, 2.0, 0.5, 0.0),
        ("bare", None, None, 0.0, 2.0, 0.0, 2.0, 0.0, 0.5, 0.5, None),
    ]
    assert_same_rows(
        business_features(create_df(spark, profiles, "business_profiles")), expected
    )


def test_missing_features_are_null_not_zero(spark):
    side_inputs = SideInputs(
        create_df(
            spark, [(1, "u", 3.5, 9, 0, 1, 2, 3, *range(1, 12))], "user_profiles"
        ),
        create_df(spark, [], "business_profiles"),
        create_df(
            spark, [("b", {"x": 5, "y": 2}), ("b", {"x": 1}), ("c", None)], "checkins"
        ),
        create_df(spark, [("p", "b"), ("p", "b")], "photos"),
        create_df(
            spark,
            [("b", "u", 2, None), ("b", "u", 3, None), ("c", "u", None, None)],
            "tips",
        ),
    )
    pairs_df = create_df(
        spark,
        [("u", "b"), ("u", "c"), ("v", "d"), (None, None)],
        "user_id STRING, business_id STRING",
    )
    features_df = FeatureTables.build(side_inputs).attach(pairs_df)
    assert features_df.columns[2:] == list(FEATURES) and len(FEATURES) == 20
    assert_same_rows(
        features_df.select(
            "business_id",
            "user_compliments",
            "noise_level",
            "checkin_count",
            "photo_count",
            "tip_likes",
        ),
        [
            ("b", 66.0, None, 3.0, 2.0, 5.0),
            ("c", 66.0, None, 0.0, None, 0.0),
            ("d", None, None, None, None, None),
            (None, None, None, None, None, None),
        ],
    )


def test_constant_column_correlation_is_null_regardless_of_partitioning(spark):
    df = spark.range(0, 1000, numPartitions=23).selectExpr(
        "0.1D AS a", "0.7D AS b", "id / 3 AS c", "1 - id / 7 AS d"
    )
    null_correlations = [(*pair, 1000, None) for pair in ("ab", "ac", "ad", "bc", "bd")]
    assert_same_rows(
        correlations(df, df.columns), [*null_correlations, ("c", "d", 1000, -1.0)]
    )


@pytest.mark.parametrize(("max_tips", "n_joins"), [(1000, 2), (1, 4)])
def test_tips_share_the_user_join_unless_over_limit(
    shuffling, monkeypatch, max_tips, n_joins
):
    def create_feature_df(key, rows, columns):
        return create_df(
            shuffling,
            rows,
            ", ".join([f"{key} STRING", *(f"{name} DOUBLE" for name in columns)]),
        )

    monkeypatch.setattr("starcast.operators.features.TILE_ROWS", max_tips)
    users = {"u": (float("nan"), None, 1.0, 2.0, 3.0, 4.0, 5.0), "silent": (6.0,) * 7}
    likes = {("u", "b"): 5, ("u", "c"): 0, ("no profile", "b"): 2}
    key_schema = "user_id STRING, business_id STRING"
    tables = FeatureTables(
        create_feature_df(
            "user_id",
            [(user, *values) for user, values in users.items()],
            USER_FEATURES,
        ),
        create_feature_df("business_id", [("b", *[7.0] * 12)], FEATURES[7:-1]),
        create_df(
            shuffling,
            [(*pair, n) for pair, n in likes.items()],
            f"{key_schema}, tip_likes BIGINT",
        ),
    )
    pairs = [
        (user, business)
        for user in (*users, "no profile", "new", None)
        for business in ("b", "c", None)
    ]
    pairs += [("u", "b")] * 300
    features_df = tables.attach(create_df(shuffling, pairs, key_schema))
    expected = [
        (
            *pair,
            *users.get(pair[0], [None] * 7),
            *[7.0 if pair[1] == "b" else None] * 12,
            likes.get(pair),
        )
        for pair in pairs
    ]
    assert_same_rows(
        features_df.withColumn("tip_likes", features_df.tip_likes.cast("long")),
        expected,
    )
    assert (
        features_df._jdf.queryExecution().executedPlan().toString().count("Join")
        == n_joins
    )

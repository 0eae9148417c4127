import re

import pytest

from starcast.functions.packing import PackedEntryCodec
from starcast.operators.index import RatingIndex
from starcast.operators.skew import lookup
from tests.compare import assert_same_rows, create_df, to_tuples


def test_index_preserves_id_order_and_maps_each_hot_key_to_one_node(shuffling, written):
    ratings = [(f"u{i:03d}", "b300x", 1.0 + i % 5) for i in range(600)]
    ratings += [("u300x", f"b{i:03d}", 2.0) for i in range(600)]
    index = RatingIndex.build(
        create_df(shuffling, [*ratings, ("u300x", "b000", 1.0)], "ratings")
    )
    assert any("hot-ids" in path for _, path in written)
    assert [
        len(re.findall(r"\bExchange ", plan))
        for plan, path in written
        if "/matrix-" in path
    ] == [1, 1]

    nodes = to_tuples(index.nodes.orderBy("node").select("id", "node"))
    assert [raw_id for raw_id, _ in nodes] == sorted(
        {raw_id for row in ratings for raw_id in row[:2]}
    )
    assert len({node for _, node in nodes}) == len(nodes)
    hot_nodes_df = index.nodes.filter("degree > 1").select(
        "id", "degree", "mean", "varies"
    )
    assert_same_rows(
        hot_nodes_df, [("b300x", 600, 3.0, True), ("u300x", 600, 1201 / 601, False)]
    )
    id_by_node = {node: raw_id for raw_id, node in nodes}
    cells = to_tuples(index.cells.select("user", "business", "stars"))
    assert_same_rows(
        [
            (id_by_node[user], id_by_node[business], stars)
            for user, business, stars in cells
        ],
        ratings,
    )


@pytest.mark.parametrize(
    ("node", "stars", "kind"),
    [
        (2**31 // 9 - 1, 5.0, "int"),
        (2**31 // 9, 4.5, "bigint"),
        (2**62, 1.0, "struct"),
        (7, 3.3, "struct"),
    ],
)
def test_narrowest_codec_round_trips_losslessly(spark, node, stars, kind):
    df = create_df(spark, [(0, 1.0), (node, stars)], "node BIGINT, stars DOUBLE")
    codec = PackedEntryCodec(
        df.selectExpr(PackedEntryCodec.narrowest("node")).first()[0]
    )
    packed_df = df.selectExpr(f"{codec.entry('node')} AS entry")
    assert codec.kind == kind
    assert_same_rows(
        packed_df.selectExpr(codec.node("entry"), codec.stars("entry")), df, tolerance=0
    )


def test_with_ids_shuffles_only_the_requested_node_type(shuffling, monkeypatch):
    lookup_sizes = []

    def lookup_spy(df, lookup_df, *keys, **options):
        lookup_sizes.append(lookup_df.count())
        return lookup(df, lookup_df, *keys, **options)

    monkeypatch.setattr("starcast.operators.index.lookup", lookup_spy)
    nodes_df = create_df(shuffling, enumerate("abuvw"), "node BIGINT, id STRING")
    cells_df = create_df(
        shuffling,
        [(2, 0, None), (4, 1, None), (None, 1, None)],
        "user BIGINT, business BIGINT, peer BIGINT",
    )
    decoded_df = RatingIndex(nodes_df, cells_df).with_ids(
        cells_df, user_id="user", business_id="business", peer_id="peer"
    )
    assert_same_rows(
        decoded_df.drop(*cells_df.columns),
        [("u", "a", None), ("w", "b", None), (None, "b", None)],
    )
    assert lookup_sizes == [3, 2, 0]

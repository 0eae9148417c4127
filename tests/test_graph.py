import random
from collections import Counter, defaultdict

import pytest

from starcast.operators.communities import business_communities
from starcast.operators.graph import connected_components, k_core
from starcast.operators.index import RatingIndex
from starcast.plans import graph
from starcast.plans.ratings import VALID_RATINGS_SQL
from tests.compare import assert_same_rows, create_df, to_tuples, run_sql


def build_index(spark, edges) -> RatingIndex:
    return RatingIndex.build(
        create_df(spark, [(user, business, 4.0) for user, business in edges], "ratings")
    )


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for user, business, *_ in edges:
        adjacency["user", user].add(("business", business))
        adjacency["business", business].add(("user", user))
    return adjacency


def brute_force_components(edges) -> list[tuple]:
    adjacency, rows = build_adjacency(edges), []
    while adjacency:
        members, frontier = set(), {next(iter(adjacency))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(adjacency.pop(node) for node in frontier)) - members
            )
        sizes = Counter(node_type for node_type, _ in members)
        rows += [
            (*node, min(members)[1], sizes["user"], sizes["business"])
            for node in members
        ]
    return rows


def brute_force_core(edges, min_degree) -> list[tuple]:
    adjacency = build_adjacency(edges)
    while pruned := {
        node for node, neighbors in adjacency.items() if len(neighbors) < min_degree
    }:
        adjacency = {
            node: neighbors - pruned
            for node, neighbors in adjacency.items()
            if node not in pruned
        }
    return [(*node, len(neighbors)) for node, neighbors in adjacency.items()]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_components_and_k_core_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = to_tuples(run_sql(VALID_RATINGS_SQL, data_dir))
    assert_same_rows(
        graph.rating_graph_components(spark, data_dir), brute_force_components(edges)
    )
    assert_same_rows(
        graph.rating_graph_core(spark, data_dir), brute_force_core(edges, 5)
    )


def test_components_handle_long_chains_and_user_business_id_collisions(shuffling):
    chain = [(f"u{i}", f"b{i + offset}") for i in range(400) for offset in (0, 1)]
    edges = [*chain, ("x", "y"), ("y", "x"), ("b7", "u7")]
    assert_same_rows(
        connected_components(build_index(shuffling, edges)),
        brute_force_components(edges),
    )


def test_k_core_prunes_until_convergence(shuffling):
    cycle = [(user, business) for user in "pq" for business in ("b0", "hub")]
    chain = [(f"u{i}", f"b{i + offset}") for i in range(3) for offset in (0, 1)]
    assert_same_rows(
        k_core(build_index(shuffling, cycle + chain), 2), brute_force_core(cycle, 2)
    )
    assert k_core(build_index(shuffling, cycle), 3).isEmpty()


def test_k_core_prunes_three_steps_per_iteration_and_compacts_edges(spark, caplog):
    cycle = [(user, business) for user in "pq" for business in ("b0", "hub")]
    index = build_index(
        spark,
        cycle + [(f"u{i}", f"b{i + offset}") for i in range(9) for offset in (0, 1)],
    )
    with caplog.at_level("INFO", "starcast"):
        assert_same_rows(k_core(index, 2), brute_force_core(cycle, 2))
    materialized_tables = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("starcast")
    ]
    assert (
        materialized_tables.count("link-counts") == 1 + 18 // 3
        and "links" in materialized_tables
    )


def test_communities_stay_separate_despite_shared_hub(any_session):
    rng = random.Random(4)
    users = [(town, f"{town}-u{i}") for town in "ABCD" for i in range(80)]
    edges = [
        (user, f"{town}{i}") for town, user in users for i in rng.sample(range(12), 5)
    ]
    edges += [(user, "landmark") for _, user in users]
    edges += [
        (user, f"{rng.choice('ABCD')}{rng.randrange(12)}")
        for _, user in rng.sample(users, 40)
    ]
    result_pdf = (
        business_communities(build_index(any_session, [*edges, ("hermit", "hut")]))
        .toPandas()
        .set_index("business_id")
    )

    town_pdf = result_pdf.drop(["landmark", "hut"])
    assert (
        all(
            community == f"{business[0]}0"
            for business, community in town_pdf.community.items()
        )
        and len(town_pdf) == 48
    )
    assert town_pdf.inside_share.min() > 0.8 > 0.4 > result_pdf.inside_share["landmark"]
    assert tuple(result_pdf.loc["hut"]) == ("hut", 1, 1, 1, 1.0)


def test_communities_have_high_modularity(spark, medium_dir):
    result_pdf = graph.business_communities(spark, medium_dir).toPandas()
    volume_shares = (
        result_pdf.groupby("community").n_raters.sum() / result_pdf.n_raters.sum()
    )
    intra_community_share = (
        result_pdf.inside_share * result_pdf.n_raters
    ).sum() / result_pdf.n_raters.sum()
    assert (
        result_pdf.business_id.is_unique
        and intra_community_share - (volume_shares**2).sum() > 0.4
    )

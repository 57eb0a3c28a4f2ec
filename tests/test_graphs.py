"""Tests for graph algorithms, checked against pure Python reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from playlake.graphs import queries
from playlake.graphs.communities import louvain
from playlake.graphs.connectivity import connected_components, compute_hop_distances
from playlake.graphs.pagerank import pagerank
from tests.compare import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.samples import make_df

EDGES_SCHEMA = "src int, dst int, weight bigint"


def test_pagerank_with_split_hub_dangling_nodes_and_unreachable_node(spark):
    edges = [
        *((0, node, node) for node in range(1, 9)),
        (1, 0, 3),
        (2, 1, 1),
        (9, 0, 1),
    ]
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = [0.1] * 10
    for _ in range(4):
        dangling_mass = sum(
            score for node, score in enumerate(scores) if node not in out_weights
        )
        inflows = [
            sum(
                scores[a] * weight / out_weights[a]
                for a, b, weight in edges
                if b == node
            )
            for node in range(10)
        ]
        scores = [0.015 + 0.85 * (inflow + dangling_mass / 10) for inflow in inflows]
    assert_rows(
        pagerank(make_df(spark, edges, EDGES_SCHEMA), iterations=4, part_edges=3),
        enumerate(scores),
    )


def test_long_shuffled_chain_and_star_each_form_one_component(spark):
    chain = random.Random(6).sample(range(400), 400)
    star = [(1000, leaf) for leaf in range(500, 700)]
    components = connected_components(
        make_df(spark, [*pairwise(chain), *star, (2000, 2000)], "src int, dst int")
    )
    assert_rows(
        components.groupBy("component").count(), [(0, 400), (500, 201), (2000, 1)]
    )


def test_hop_distances_follow_shortest_paths_at_any_depth(
    spark, monkeypatch, scratch_folder
):
    monkeypatch.setattr("playlake.graphs.connectivity._LEVELS_PER_TABLE", 4)
    baskets = [*pairwise(range(12)), (0, 3, 100), (200, 201)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    hops = compute_hop_distances(
        make_df(spark, [(0,)], "item int"), make_df(spark, rows, "basket int, item int")
    )
    assert len(list(scratch_folder.iterdir())) <= 5
    assert_rows(
        hops,
        [
            (0, 0),
            (1, 1),
            (2, 2),
            (100, 1),
            *((item, item - 2) for item in range(3, 12)),
        ],
    )


def test_louvain_separates_loosely_linked_cliques(spark):
    starts = range(0, 24, 6)
    clique_edges = [
        (a, b, 5)
        for start in starts
        for a, b in combinations(range(start, start + 6), 2)
    ]
    bridges = [(start, (start + 6) % 24, 1) for start in starts]
    expected = [
        (node, 27 if node % 6 == 0 else 25, node - node % 6) for node in range(24)
    ]
    assert_rows(louvain(make_df(spark, clique_edges + bridges, EDGES_SCHEMA)), expected)


@pytest.mark.parametrize(
    ("folder", "least_modularity"), [("small_dir", 0.3), ("odd_dir", 0.0)]
)
def test_artist_communities_cover_all_nodes_and_meet_min_modularity(
    spark, request, folder, least_modularity
):
    data_dir = request.getfixturevalue(folder)
    edges = fetch_sql_rows(data_dir, "$artist_moves")
    rows = collect_sorted_rows(queries.artist_communities(spark, data_dir))
    community = {artist: label for artist, _, label in rows}
    strengths, volumes = Counter(), Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            strengths[node] += weight
            volumes[community[node]] += weight

    assert [row[:2] for row in rows] == sorted(strengths.items())
    assert all(
        label <= artist and community[label] == label
        for artist, label in community.items()
    )
    total = strengths.total()
    internal_weight = sum(
        2 * weight for src, dst, weight in edges if community[src] == community[dst]
    )
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        >= least_modularity
    )


def test_pagerank_scratch_table_count_is_independent_of_iterations(
    spark, scratch_folder
):
    edges = make_df(
        spark, [("a", "b", 1), ("b", "c", 2)], "src string, dst string, weight bigint"
    )
    table_counts = []
    for iterations in (1, 4):
        before = set(scratch_folder.iterdir())
        pagerank(edges, iterations).collect()
        table_counts.append(len(set(scratch_folder.iterdir()) - before))
    assert table_counts[0] == table_counts[1]


def test_connected_components_without_broadcast_cleans_up_intermediate_tables(
    spark_at_scale, scratch_folder
):
    components = connected_components(
        make_df(spark_at_scale, [(0, 1), (1, 2)], "src int, dst int")
    )
    assert len(list(scratch_folder.iterdir())) == 1
    assert_rows(components, [(0, 0), (1, 0), (2, 0)])

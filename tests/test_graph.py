"""Test the distributed graph algorithms against single-machine reference implementations."""

import heapq
import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, connect, collect_rows
from tripmart.graph.communities import louvain_communities
from tripmart.graph.components import connected_components
from tripmart.graph.pagerank import pagerank
from tripmart.graph.paths import shortest_paths
from tripmart.queries import network
from tripmart.queries.shared_sql import WITH_CLEAN
from tripmart.sources.literal import create_literal_df


def make_edges_df(spark, edges):
    return create_literal_df(spark, edges, "src bigint, dst bigint, weight bigint")


def flows(data_dir: str) -> list[tuple]:
    sql = f"""{WITH_CLEAN} SELECT start_station_id AS src, end_station_id AS dst, count(*) FROM clean
              WHERE src <> dst AND src <> 0 AND dst <> 0 GROUP BY ALL"""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def adjacency_matrix(edges) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    return nodes, weights


def exact_pagerank(edges) -> dict[int, float]:
    nodes, weights = adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def modularity_matrix(weights: np.ndarray) -> np.ndarray:
    """Return the modularity matrix: each node pair's normalized edge weight minus its null-model expectation."""
    normalized = (weights + weights.T) / (2 * weights.sum())
    return normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def sequential_louvain_modularity(matrix: np.ndarray) -> float:
    while True:
        labels, moved = np.arange(len(matrix)), True
        while moved:
            moved = False
            for node in range(len(matrix)):
                gains = np.bincount(labels, matrix[node], len(matrix))
                gains[labels[node]] -= matrix[node, node]
                if gains.max() > gains[labels[node]] + 1e-12:
                    labels[node], moved = gains.argmax(), True
        membership = (labels[:, None] == np.unique(labels)).astype(float)
        if membership.shape[1] == len(matrix):
            return np.trace(matrix)
        matrix = membership.T @ matrix @ membership


def assert_good_communities(edges, community_by_node: dict[int, int]) -> None:
    nodes, weights = adjacency_matrix(edges)
    assert sorted(community_by_node) == nodes
    labels = np.array([community_by_node[node] for node in nodes])
    assert all(label == np.array(nodes)[labels == label].min() for label in labels)
    matrix = modularity_matrix(weights)
    assert matrix[
        labels[:, None] == labels
    ].sum() >= 0.9 * sequential_louvain_modularity(matrix)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_station_pagerank_matches_exact_solution_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    scores = dict(collect_rows(network.station_pagerank(spark, data_dir)))
    assert scores == pytest.approx(exact_pagerank(flows(data_dir)), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_converges_with_cycles_and_dangling_nodes(spark):
    edges = [
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 9),
        (3, 4, 1),
        (5, 6, 1),
        (6, 7, 1),
        (7, 5, 1),
        (8, 5, 1),
    ]
    assert dict(collect_rows(pagerank(make_edges_df(spark, edges)))) == pytest.approx(
        exact_pagerank(edges), rel=1e-4
    )


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain, star = range(1000, 1200), range(-5, 60)
    edges = [
        *((b, a, 1) for a, b in pairwise(chain)),
        *((59, leaf, 1) for leaf in star),
        (7000, 7000, 1),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, [7000])
        for node in nodes
    ]
    assert_same_rows(connected_components(make_edges_df(spark, edges)), expected)


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(0)
    edges = [
        (node, node + step, rng.randint(1, 3))
        for node in range(30)
        for step in (-1, 1, 2)
    ] + [(99, 0, 1)]
    visited, queue = {}, [(0, 0, 5)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, distance, hops)
            for _, dst, weight in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (distance + weight, hops + 1, dst))
    paths = shortest_paths(
        make_edges_df(spark, edges), create_literal_df(spark, [(5,)], "node bigint")
    )
    assert_same_rows(paths, visited.values())


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_station_communities_approximate_sequential_louvain_modularity(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    edges = flows(data_dir)
    stations = collect_rows(network.station_communities(spark, data_dir))
    assert_good_communities(
        edges, {station: community for station, _, community in stations}
    )
    for station, trip_count, _ in stations:
        assert trip_count == sum(
            weight for *endpoints, weight in edges if station in endpoints
        )


def test_louvain_on_ring_has_high_modularity_and_is_deterministic(spark):
    ring = [(node, (node + 1) % 24, 1) for node in range(24)] + [(100, 101, 1)]
    communities = dict(
        collect_rows(louvain_communities(make_edges_df(spark, ring)).drop("size"))
    )
    assert_good_communities(ring, communities)
    assert communities == dict(
        collect_rows(
            louvain_communities(make_edges_df(spark, ring[::-1]).repartition(3)).drop(
                "size"
            )
        )
    )

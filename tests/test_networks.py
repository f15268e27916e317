"""Tests that compare graph algorithms with single-machine reference implementations."""

import heapq
import random
from itertools import pairwise

import numpy as np
import pytest

from ridelake.functions.duckdb_sql import TRIPS
from ridelake.networks import queries
from ridelake.operators.communities import optimize_modularity
from ridelake.operators.frames import create_local_dataframe
from ridelake.operators.graphs import shortest_paths, connected_components, page_rank
from tests.support import collect_sorted_rows, run_sql

VALID_ZONES_SQL = (
    "SELECT locationid FROM zone_lookup WHERE service_zone IS DISTINCT FROM 'N/A'"
)
INTERZONE_TRIPS_SQL = f"""{TRIPS}
    WHERE pulocationid <> dolocationid AND pulocationid IN ({VALID_ZONES_SQL}) AND dolocationid IN ({VALID_ZONES_SQL})"""
EDGES_SQL = f"SELECT pulocationid, dolocationid, count(*) FROM {INTERZONE_TRIPS_SQL} GROUP BY 1, 2"
WEIGHTED_EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def build_adjacency_matrix(nodes, edges):
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] += weight
    return matrix


def solve_page_rank(nodes, edges):
    adjacency = build_adjacency_matrix(nodes, edges)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


def dijkstra(origin, edges):
    settled, frontier = {}, [(0, 0, origin)]
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = (cost, hops)
            for source, target, edge_cost in edges:
                if source == node:
                    heapq.heappush(frontier, (cost + edge_cost, hops + 1, target))
    return [(origin, node, *path) for node, path in sorted(settled.items())]


def test_zone_flow_rank_matches_exact_page_rank(spark, data_dir):
    nodes = [
        node for (node,) in collect_sorted_rows(run_sql(VALID_ZONES_SQL, data_dir))
    ]
    ids, scores = zip(
        *collect_sorted_rows(
            queries.zone_flow_rank(spark, data_dir), "locationid", "flow_score"
        ),
        strict=True,
    )
    assert list(ids) == nodes
    assert scores == pytest.approx(
        solve_page_rank(nodes, collect_sorted_rows(run_sql(EDGES_SQL, data_dir))),
        rel=1e-7,
    )


@pytest.mark.parametrize(
    "edges", [[], [(0, 1, 5)], [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1)]]
)
def test_page_rank_handles_dangling_nodes_and_cycles(spark, edges):
    nodes = create_local_dataframe(spark, [(node,) for node in range(6)], "node bigint")
    scores = [
        score
        for _, score in collect_sorted_rows(
            page_rank(nodes, create_local_dataframe(spark, edges, WEIGHTED_EDGE_SCHEMA))
        )
    ]
    assert scores == pytest.approx(solve_page_rank(list(range(6)), edges), rel=1e-7)


def test_airport_travel_times_match_dijkstra(spark, data_dir):
    medians_sql = f"""SELECT pulocationid, dolocationid, list_sort(list(trip_time))[(count(*) + 1) // 2]
                  FROM {INTERZONE_TRIPS_SQL} AND trip_time > 0 GROUP BY 1, 2"""
    edges = collect_sorted_rows(run_sql(medians_sql, data_dir))
    airports = collect_sorted_rows(
        run_sql(f"{VALID_ZONES_SQL} AND service_zone = 'Airports'", data_dir)
    )
    expected = [path for (airport,) in airports for path in dijkstra(airport, edges)]
    assert (
        collect_sorted_rows(queries.airport_travel_times(spark, data_dir)) == expected
    )


def test_shortest_paths_handles_long_paths_and_breaks_ties_by_hop_count(spark):
    edges = [(node, node + 1, 1) for node in range(17)] + [
        (0, 17, 18),
        (0, 2, 2),
        (17, 0, 1),
        (30, 0, 1),
    ]
    origins = create_local_dataframe(spark, [(0,), (99,)], "origin bigint")
    paths = shortest_paths(
        origins,
        create_local_dataframe(
            spark, edges, "source bigint, target bigint, cost bigint"
        ),
    )
    assert collect_sorted_rows(paths) == dijkstra(0, edges) + dijkstra(99, edges)


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (chain[1], chain[0]),
    ]
    components = dict(
        collect_sorted_rows(
            connected_components(
                create_local_dataframe(spark, edges, "source bigint, target bigint")
            )
        )
    )
    assert components == dict.fromkeys(chain, 0) | dict.fromkeys(
        [999, *range(500, 600)], 500
    ) | {700: 700}


def test_zone_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    nodes, reported_degrees, communities, reported_modularity = zip(
        *collect_sorted_rows(queries.zone_communities(spark, data_dir)), strict=True
    )
    adjacency = build_adjacency_matrix(
        nodes, collect_sorted_rows(run_sql(EDGES_SQL, data_dir))
    )
    adjacency += adjacency.T
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    assert list(reported_degrees) == list(degrees) and min(reported_degrees) > 0
    assert all(
        nodes[communities.index(community)] == community for community in communities
    )
    assert reported_modularity == pytest.approx(
        [compute_modularity(communities)] * len(nodes), abs=1e-12
    )
    boroughs = dict(
        collect_sorted_rows(
            run_sql(
                "SELECT locationid, rank() OVER (ORDER BY borough) FROM zone_lookup",
                data_dir,
            )
        )
    )
    assert (
        reported_modularity[0]
        >= compute_modularity([boroughs[node] for node in nodes]) - 1e-12
    )
    for index in range(len(nodes)):
        for candidate in set(communities):
            assert (
                compute_modularity(
                    [*communities[:index], candidate, *communities[index + 1 :]]
                )
                <= reported_modularity[0] + 1e-4 + 1e-12
            )


def test_optimize_modularity_merges_node_pairs_without_oscillating(spark):
    initial_df = create_local_dataframe(
        spark, [(node, node) for node in range(4)], "node bigint, community bigint"
    )
    result_df = optimize_modularity(
        create_local_dataframe(spark, [(0, 1, 5), (3, 2, 5)], WEIGHTED_EDGE_SCHEMA),
        initial_df,
    )
    assert collect_sorted_rows(result_df) == [
        (0, 5, 0, 0.5),
        (1, 5, 0, 0.5),
        (2, 5, 2, 0.5),
        (3, 5, 2, 0.5),
    ]

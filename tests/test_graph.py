"""Test graph algorithms against reference traversals on long chains, cycles and hubs."""

from __future__ import annotations

from random import Random

from orderloom.operators.graph import (
    connected_components,
    find_roots,
    shortest_path_lengths,
)
from tests.builders import collect_sorted_rows

EDGE_SCHEMA = "source bigint, target bigint"


def _compute_reference_hops(
    edges: list[tuple[int, int]], start_nodes: set[int]
) -> dict[int, int]:
    hops, frontier, depth = {}, start_nodes, 0
    while frontier:
        hops.update(dict.fromkeys(frontier, depth))
        frontier = {
            target for source, target in edges if source in frontier
        } - hops.keys()
        depth += 1
    return hops


def test_find_roots_resolves_chains_and_excludes_cycles(spark):
    rng = Random(1)
    parents = {node: node - 1 for node in range(1, 700)}
    parents |= {node: 699 for node in range(1000, 1500)}
    parents |= {node: rng.randrange(2000, 2310) for node in range(2000, 2300)}
    parents |= {5000: 5000, 5001: 5002, 5002: 5001, 5003: 5001}

    expected = []
    for node in parents:
        target, steps = parents[node], 1
        while target in parents and steps <= len(parents):
            target, steps = parents[target], steps + 1
        if target not in parents:
            expected.append((node, target, steps))
    parents_df = spark.createDataFrame(
        list(parents.items()), "node bigint, target bigint"
    )
    assert collect_sorted_rows(find_roots(parents_df)) == expected


def test_connected_components_on_permuted_path_hub_and_random_edges(spark):
    rng = Random(2)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(500, 700)),
        (7777, 7777),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]

    non_loop_edges = [(source, target) for source, target in edges if source != target]
    undirected_edges = non_loop_edges + [
        (target, source) for source, target in non_loop_edges
    ]
    expected = {}
    for node in sorted({source for source, _ in undirected_edges}):
        if node not in expected:
            expected.update(
                dict.fromkeys(_compute_reference_hops(undirected_edges, {node}), node)
            )
    components_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_shortest_paths_have_no_depth_limit_and_terminate_on_cycles(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(20)] + [
        (node, 0) for node in range(200)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(150)]
    start_nodes_df = spark.sql("SELECT explode(array(0L, 100L, 555L)) AS node")
    hops_df = shortest_path_lengths(
        spark.createDataFrame(edges, EDGE_SCHEMA), start_nodes_df
    )
    assert collect_sorted_rows(hops_df) == sorted(
        _compute_reference_hops(edges, {0, 100, 555}).items()
    )

import random

import pytest

from opsloom.operators.graph import (
    traverse_chains,
    compute_longest_walks,
    find_nearest_target,
    find_nodes_on_cycles,
)
from tests.support import create_df, rows

RNG = random.Random(3)
GRAPHS = {
    "long chain": ([(n + 1, n) for n in range(300)], [0, 10]),
    "ring": (
        [(n, (n + 1) % 16) for n in range(16)]
        + [(3, 3), (20, 21), (21, 20), (22, None)],
        [5, 5, 99],
    ),
    "sparse": (
        [(RNG.randrange(200), RNG.randrange(200)) for _ in range(260)],
        [1, 2, 3, 4],
    ),
    "dense layers": (
        [
            (10 * layer + a + 10, 10 * layer + b)
            for layer in range(5)
            for a in range(8)
            for b in range(8)
        ],
        [4, 2],
    ),
    "no targets": ([(1, 2)], []),
}


@pytest.mark.parametrize(("edges", "targets"), GRAPHS.values(), ids=GRAPHS)
def test_nearest_target_matches_breadth_first_search(spark, edges, targets):
    visited, frontier, hops = {}, {target: target for target in targets}, 0
    while frontier:
        visited |= {node: (hops, target) for node, target in frontier.items()}
        candidates = sorted(
            (
                (frontier[dst], src)
                for src, dst in edges
                if dst in frontier and src not in visited
            ),
            reverse=True,
        )
        frontier, hops = {src: target for target, src in candidates}, hops + 1
    result_df = find_nearest_target(
        create_df(spark, "src int, dst int", edges),
        create_df(spark, "node int", zip(targets)),
    )
    assert rows(result_df) == sorted(
        (node, *nearest) for node, nearest in visited.items()
    )


def test_traverse_chains_returns_only_reachable_nodes(spark):
    edges_df = create_df(
        spark, "src int, dst int", [(n, n + 1) for n in range(8)] + [(50, 3), (60, 61)]
    )
    reachable_df = traverse_chains(
        edges_df, create_df(spark, "node int", [(0,), (70,)]), max_length=9
    )
    assert [node for (node,) in rows(reachable_df)] == [*range(9), 70]


def test_longest_walks_and_cycle_detection_handle_long_paths(spark):
    chain = [(n + 1, n) for n in range(70)]
    cycle = [(100 + n, 100 + (n + 1) % 24) for n in range(24)]
    edges_df = create_df(
        spark, "src int, dst int", [*chain, (70, 0), *cycle, (100, 70), (200, 110)]
    )
    nodes_df = create_df(
        spark, "node int", [(n,) for n in [*range(71), *range(100, 124), 200]]
    )
    assert rows(compute_longest_walks(nodes_df, edges_df)) == [
        (n, n if n <= 70 else None) for (n,) in rows(nodes_df)
    ]
    assert rows(find_nodes_on_cycles(edges_df)) == [(n,) for n in range(100, 124)]

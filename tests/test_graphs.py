from __future__ import annotations

import random

from rosterflow.operators.graphs import find_roots, build_star_edges, with_components
from tests.comparing import collect_sorted


def test_connected_components_of_path_star_cycle_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(400, node) for node in range(401, 500)]
    edges += [(500, 501), (501, 502), (502, 500), (502, 500), (510, 510)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(110)]
    expected = {node: frozenset([node]) for node in range(800)}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = {}
    components_df = with_components(
        spark.range(800), "id", spark.createDataFrame(edges, "a long, b long")
    )
    for node, component in components_df.collect():
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(component in nodes for component, nodes in actual.items())


def test_star_edges_are_linear_and_skip_groups_over_max_size(spark):
    groups = {"one": [1], "three": [2, 3, 4], "four": [5, 6, 7, 8]}
    rows = [(group, node) for group, nodes in groups.items() for node in nodes]
    members_df = spark.createDataFrame(rows, "name string, node int")
    assert collect_sorted(build_star_edges(members_df, "name", "node", max_size=3)) == [
        (2, 3),
        (2, 4),
    ]


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 66)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203), (205, 204)]
    edges_df = spark.createDataFrame(
        [*chain, (100, 3), *cycles], "node long, parent long"
    )
    assert collect_sorted(find_roots(edges_df)) == [
        *((node, 0, node) for node in range(1, 66)),
        (100, 0, 4),
    ]

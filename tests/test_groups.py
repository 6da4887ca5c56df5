import random
from itertools import pairwise

import pytest

from shelfwise.operators import groups
from tests.support import EDGES, make_df, list_scratch_dirs


def find_connected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def make_graph_cases():
    rng = random.Random(3)
    return {
        "ascending chain": list(pairwise(range(600))),
        "shuffled chain": list(pairwise(rng.sample(range(-300, 300), 600))),
        "hub": [(1000, node) for node in range(300)]
        + [(5, 5), (2000, 2000), (3, 1000)],
        "islands": [(rng.randrange(900), rng.randrange(900)) for _ in range(500)],
    }


@pytest.mark.parametrize("name", make_graph_cases())
def test_connected_components_converges_in_few_iterations(spark, monkeypatch, name):
    edges = make_graph_cases()[name]
    calls = []
    large_star = groups._large_star
    monkeypatch.setattr(
        groups, "_large_star", lambda df: calls.append(1) or large_star(df)
    )
    edges_df = make_df(spark, EDGES, [(*edge, 1.0) for edge in edges]).drop(
        "similarity"
    )
    initial_dirs = list_scratch_dirs(spark)
    assert dict(
        groups.connected_components(edges_df).collect()
    ) == find_connected_components(edges)
    assert len(calls) <= 12
    assert len(list_scratch_dirs(spark) - initial_dirs) == 1

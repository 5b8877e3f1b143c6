"""Tests for connected components against a pure Python reference implementation."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from tests.support import to_multiset, make_df
from tillstone.operators.components import component_roots


def find_reference_roots(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            edge.union(*overlapping)
        ]
    return [(node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}]


GRAPHS = {
    "shuffled chain": list(pairwise(Random(0).sample(range(60), 60))),
    "random": [tuple(Random(seed).choices(range(90), k=2)) for seed in range(60)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_root_is_smallest_node_in_component(spark, edges):
    assert to_multiset(
        component_roots(make_df(spark, "a int, b int", edges))
    ) == to_multiset(find_reference_roots(edges))


def test_handles_high_degree_node_with_salted_edges(spark, as_if_large):
    edges = [(50, node) for node in range(100)]
    assert to_multiset(
        component_roots(make_df(spark, "a int, b int", edges))
    ) == to_multiset(find_reference_roots(edges))

"""Test connected components against a reference implementation that merges sets edge by edge."""

import random

import pytest

from aneroid.operators.components import with_components
from tests.support import reference_connected_components, make_df, collect_sorted_rows

NODES = range(600)
GRAPHS = {
    "one long chain": [(node, node + 1) for node in NODES[:-1]],
    "a hub": [(0, node) for node in NODES[::3]],
    "random, with loops and repeats": [
        tuple(random.Random(seed // 2).choices(NODES, k=2)) for seed in range(700)
    ],
    "only loops": [(1, 1)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_nodes_share_component_iff_connected(spark, graph):
    result_df = with_components(
        make_df(spark, "node int", zip(NODES)),
        "node",
        make_df(spark, "a int, b int", GRAPHS[graph]),
    )
    components = {}
    for node, component in collect_sorted_rows(result_df):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == reference_connected_components(
        NODES, GRAPHS[graph]
    )

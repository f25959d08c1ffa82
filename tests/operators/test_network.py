"""Tests for graph algorithms on topologies that need many iterations."""

import random
from kerbclock.operators.components import connected_components
from tests.support.builders import make_df, routes


def test_connected_components_match_set_merging_reference(spark):
    randrange = random.Random(11).randrange
    sparse_edges = [(randrange(300), randrange(300)) for _ in range(160)]
    chain_edges = [(node, node + 1) for node in range(1000, 1200)]
    star_edges = [(2000, node) for node in range(2001, 2200)]
    edges = [
        edge for edge in sparse_edges + chain_edges + star_edges if edge[0] != edge[1]
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    nodes_by_label = {}
    for node, label in connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(sorted, expected))

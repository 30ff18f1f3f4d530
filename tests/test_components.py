"""Connected components against a union-find in plain Python."""

import random

import pytest

from feedsmith.operators.components import component_roots, connected_components


def smallest_members(edges):
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {node: find(node) for node in parent}


def random_edges():
    choose = random.Random(11)
    return [(choose.randrange(400), choose.randrange(400)) for _ in range(260)]


@pytest.mark.parametrize(
    "edges", [[(k, k + 1) for k in range(300)], [(7, k) for k in range(200)], random_edges(), [(1, 1), (2, 1), (2, 1)], []]
)
def test_roots_are_the_smallest_members(spark, edges):
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {node: root for node, root in smallest_members(edges).items() if node != root}


def test_labels_of_names(spark):
    nodes = spark.createDataFrame([("a", 9), ("b", 3), ("c", 5), ("d", 1)], "node string, label long")
    edges = spark.createDataFrame([("a", "b"), ("c", "b")], "src string, dst string")
    found = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert found == {"a": 3, "b": 3, "c": 3, "d": 1}

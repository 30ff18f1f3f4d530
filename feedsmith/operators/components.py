"""Connected components of a graph held as DataFrames, by alternating large and small stars.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node it
knows, until each component is a star around its smallest node. The number of rounds grows with
the logarithm of the component's size, not with its diameter, and nothing limits it. Every round's
edges are written to the shared checkpoint folder, which cuts the lineage.

A hub's edges meet in one shuffle partition only as input of a join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import materialize


def _materialized(edges: DataFrame) -> DataFrame:
    return materialize(edges.where("src <> dst").distinct(), "components-edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both_ways = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both_ways.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return both_ways.where("dst > src").join(smallest, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("root"))
    neighbours = edges.join(smallest, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return neighbours.unionByName(smallest.withColumnRenamed("root", "dst"))


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``edges`` (src, dst; undirected) that has
    an edge to another node: (node, root). A component's smallest node itself is not listed."""
    edges = _materialized(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")))
    before = None
    while True:
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if after == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = after
        edges = _materialized(_small_star(_materialized(_large_star(edges))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` has (node, label); ``edges`` has (src, dst), undirected. Returns (node, label)
    with label = the smallest starting label in the node's component."""
    rooted = nodes.join(component_roots(edges), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.drop("label").join(smallest, "root").select("node", "label")

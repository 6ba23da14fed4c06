"""Groups of nodes that can reach each other in a directed graph.

Two-way edges are contracted first, which leaves few nodes in a road network. Each step merges
every node with a neighbour, so the steps grow with the logarithm of the nodes and not with the
length of the ways between them. In the rest, the smallest node that reaches a node, and among the
nodes with the same one the smallest that it reaches, are spread along the edges. Where both are
the same, that node is mutually reachable. Edges between nodes that differ in either can't lie
inside a group, so the others go on with fewer.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.session import scratch_path


def smallest_connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(``node``, ``label``): the smallest node that ``links`` connect to each of ``nodes``, itself included.

    ``links`` (``src``, ``dst``) hold every pair in both directions and none of a node with itself.
    Every node joins its smallest neighbour. That makes trees whose root is their smallest node,
    and the links between different trees go on with the roots.
    """
    spark, folder = nodes.sparkSession, scratch_path(nodes.sparkSession, "connected")
    levels = []
    while not links.isEmpty():
        near = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("up")).checkpoint()
        # of two nodes that chose each other, the smaller one is the root
        root = (F.col("back") == F.col("node")) & (F.col("node") < F.col("up"))
        trees = near.join(near.toDF("up", "back"), "up").select("node", F.when(root, F.col("node")).otherwise(F.col("up")).alias("label"))
        for k in itertools.count():
            path = f"{folder}/{len(levels)}-{k}"
            higher = trees.join(trees.toDF("label", "above"), "label").select("node", F.col("above").alias("label"), (F.col("above") != F.col("label")).alias("moved"))
            higher.write.parquet(path)
            higher = spark.read.schema("node long, label long, moved boolean").parquet(path)
            trees = higher.select("node", "label")
            if higher.where("moved").isEmpty():
                break
        levels.append(trees)
        links = (links.join(trees.toDF("src", "a"), "src").join(trees.toDF("dst", "b"), "dst").where("a != b")
                 .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint())
    # from the last and smallest level back, so that no join has a key that most nodes share
    if not levels:
        return nodes.select("node", F.col("node").alias("label"))
    whole = levels.pop()
    while levels:
        whole = levels.pop().join(whole.toDF("label", "root"), "label", "left").select("node", F.coalesce("root", "label").alias("label"))
    return nodes.join(whole, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def smallest_reaching(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(``node``, ``label``): the smallest node from which each of ``nodes`` can be reached, itself included.

    In each round a node takes the smallest label among its own, those of the nodes before it, and
    the label of its label, so labels travel ever longer ways.
    """
    spark, folder = nodes.sparkSession, scratch_path(nodes.sparkSession, "reach")
    labels = nodes.select("node", F.col("node").alias("label"))
    for k in itertools.count():
        known = labels.select(F.col("node").alias("src"), F.col("label").alias("offered"))
        offers = (edges.join(known, "src").select(F.col("dst").alias("node"), "offered")
                  .unionByName(labels.join(known, F.col("label") == F.col("src")).select("node", "offered"))
                  .groupBy("node").agg(F.min("offered").alias("offered")))
        lower, seen = F.col("offered") < F.col("label"), Observation("labels")
        changed = labels.join(offers, "node", "left").select("node", F.when(lower, F.col("offered")).otherwise(F.col("label")).alias("label"), F.coalesce(lower, F.lit(False)).alias("moved"))
        changed.observe(seen, F.count_if("moved").alias("moved")).write.parquet(f"{folder}/{k}")
        labels = spark.read.schema("node long, label long").parquet(f"{folder}/{k}")
        if not seen.get["moved"]:
            return labels


def mutually_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Group of each node of ``nodes`` (column ``node``): ``node``, ``group_node`` (smallest of its group), ``n_nodes``.

    ``edges`` has ``src`` and ``dst``, both among the nodes. A node that shares no round trip with
    another is a group of its own. Repeated rows and edges from a node to itself change nothing.
    """
    nodes, edges = nodes.select("node").distinct().checkpoint(), edges.select("src", "dst").where("src != dst").distinct().checkpoint()
    both_ways = edges.join(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi")
    blocks = smallest_connected(nodes, both_ways).checkpoint()

    def between(edges: DataFrame, sides: DataFrame) -> DataFrame:
        """Edges with the labels of both ends; ``sides`` has node and label."""
        return (edges.join(sides.select(F.col("node").alias("src"), F.col("label").alias("from_label")), "src")
                .join(sides.select(F.col("node").alias("dst"), F.col("label").alias("to_label")), "dst"))

    edges = between(edges, blocks).select(F.col("from_label").alias("src"), F.col("to_label").alias("dst")).where("src != dst").distinct().checkpoint()
    found = []
    while not edges.isEmpty():
        left = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
        forward = smallest_reaching(left, edges)
        inside = between(edges, forward).where("from_label = to_label").select(F.col("dst").alias("src"), F.col("src").alias("dst")).checkpoint()
        backward = smallest_reaching(left, inside)
        both = forward.join(backward.withColumnRenamed("label", "back"), "node").checkpoint()
        found.append(both.where("label = back").select("node", "label"))
        rest = both.where("label != back").select("node", F.struct("label", "back").alias("label"))
        edges = between(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), rest).where("from_label = to_label").select("src", "dst").checkpoint()
    groups = blocks
    if found:
        joined = found[0]
        for part in found[1:]:
            joined = joined.unionByName(part)
        groups = blocks.join(joined.toDF("label", "whole"), "label", "left").select("node", F.coalesce("whole", "label").alias("label"))
    groups = groups.checkpoint()
    sizes = groups.groupBy("label").agg(F.count("*").alias("n_nodes"))
    return groups.join(sizes, "label").select("node", F.col("label").alias("group_node"), "n_nodes")

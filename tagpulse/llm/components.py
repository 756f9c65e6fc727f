"""Connected components of a graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.stored import stored


def _star(arcs: DataFrame, keep: str) -> DataFrame:
    """Every arc (node, near) with near joined to the least of node and its near ones, where ``keep`` holds."""
    least = stored(arcs.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "least")
    moved = arcs.join(least, "node").where(keep)
    return moved.select(F.col("near").alias("a"), F.col("least").alias("b"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
        edges.select(F.col("b").alias("node"), F.col("a").alias("near")))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its least node) for every node of the edges (a, b).

    Large-star joins each node's larger neighbours to its least neighbour, and
    small-star its smaller ones and itself.  Repeated until nothing moves, every node
    hangs on its component's least node; that takes about log n rounds.  Edges may
    repeat, run either way or join a node to itself.  Each round is written to the
    shared folder, and no node's neighbours are ever gathered in one row or task.
    """
    selves = edges.select(F.explode(F.array("a", "b")).alias("a")).select("a", F.col("a").alias("b")).distinct()
    tree = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    mark = None
    while (now := tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).head()) != mark:
        mark = now
        large = _star(_both_ways(tree), "near > node")
        large = stored(large.where("a <> b").distinct(), "large-star")
        arcs = _downward(large)
        least = arcs.groupBy("node").agg(F.min("near").alias("b")).withColumnRenamed("node", "a")
        small = _star(arcs, "near <> least").union(least)
        tree = stored(small.where("a <> b").distinct(), "small-star")
    return tree.union(selves).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))

"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import stable


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest node next to it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).where("b <> least").select("b", "least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of `edges` (a, b) its component, named by the smallest node in it: node, component.

    Edges turn into stars around the smallest nodes in a few rounds, and each round is written to the
    checkpoint folder. Loops, repeated edges and either direction are fine; nulls are left out. Nodes
    without an edge to another one don't appear.
    """
    edges = stable(edges.toDF("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = stable(_small_star(_large_star(edges)))

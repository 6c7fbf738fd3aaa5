"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """The lowest neighbour of each node ``u``, the node itself included."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """``node`` and ``component`` (the lowest node that can be reached) for
    every node with a link to another node.

    Only the edge table moves between executors: each round halves the
    distance to the lowest node and is checkpointed.  Lowest neighbours are
    found by a partial aggregation, so a node with very many links is no
    single task.  Links with a null end, links of a node to itself and
    repeated links change nothing; no links give no rows.
    """
    u, v = F.col(left), F.col(right)
    edges = links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()

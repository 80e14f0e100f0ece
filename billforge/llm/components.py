"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.session import kept


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node
    that it touches."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    side = F.col("b") > F.col("a") if large else F.col("b") < F.col("a")
    linked = both.where(side).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        linked = linked.unionByName(lowest.select("a", F.col("low").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) but the smallest of
    each component, which names it.

    Alternates the two star steps until nothing changes; the number of rounds
    grows with the logarithm of the longest path."""
    edges, before = kept(edges.where("a != b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, before = kept(star(star(edges, True), False)), state

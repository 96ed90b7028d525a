"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relinks each node's larger (or smaller) neighbours to the smallest node next to it."""
    near = _both_ways(links) if larger else links
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    kept = moved if larger else moved.union(least.select("a", F.col("m").alias("b")))
    return kept.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links`` (a, b).

    Alternates two steps that pull every node towards the smallest one around
    it until nothing moves: a number of rounds that grows with the logarithm of
    the graph, each made of joins and minima, with no component in one task.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if now == state or not now[0]:
            break
        state = now
        links = stored(_star(_star(links, larger=True), larger=False), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of edges (a, b).

    Alternates two rounds until nothing changes: every node's larger neighbours are linked to
    the smallest node of its neighbourhood, then every node's smaller neighbours are.  Chains
    shrink by a constant factor a round.  Each round is written to the checkpoint folder."""
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))

    edges = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = (both.join(smallest(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = smallest(large)
        small = (large.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b"), F.col("b")).distinct())

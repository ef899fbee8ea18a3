"""Connected components of a graph of any size, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import stored


def _store_links(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links, and their number and checksum, taken while they are written."""
    seen = Observation()
    kept = stored(links.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links")
    return kept, (seen.get["n"], seen.get["sum"])


def connect(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (a, b) with the smallest node it can reach.

    Each round sends every node's smallest neighbour to all its neighbours (so chains grow
    shorter by half) until all nodes point straight at their smallest one.  Links are only
    rewritten, never multiplied: a round makes at most two links from one.
    """
    edges, now = _store_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                              .where("a != b").distinct())
    before = None
    while now != before:
        # Larger neighbours of a node are linked to its smallest neighbour, or to itself.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = stored(large.where("a != b").distinct(), "links")
        # Smaller neighbours of a node, and itself, are linked to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before = now
        edges, now = _store_links(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

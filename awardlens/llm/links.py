"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (columns ``a``, ``b``).

    Large-star and small-star rounds: each round hangs a node's neighbours on its smallest neighbour, so the
    links shrink to stars in a few rounds whatever the shape of the graph. No round gathers a node's
    neighbours in one place, and every round's links are written out. Links must not be NULL.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stage(links.select(low.alias("a"), high.alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        # Large star: neighbours above a node hang on its smallest neighbour (or on itself).
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_m"))
        large = both.where("b > a").join(least, "a").select(F.col("_m").alias("a"), "b").where("a <> b").distinct()
        # Small star: a node and its neighbours below it hang on the smallest of them.
        least = large.groupBy("b").agg(F.min("a").alias("_m"))
        below = large.join(least, "b")
        small = below.select(F.col("_m").alias("a"), "b").unionByName(
            below.select(F.col("_m").alias("a"), F.col("a").alias("b"))
        )
        edges = stage(small.where("a <> b").distinct(), "links")
        # The links are final when a whole round has changed none of them.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)

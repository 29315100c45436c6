"""Groups of values that chains of pairs link together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.session import stored


def linked_groups(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``value`` and ``first`` (the smallest value that any chain reaches, in either direction) for every paired value.

    Every round passes the smallest known value to the neighbours and then follows it one step further, so long chains
    need few rounds. Each round is written out. Pairs with a NULL link nothing.
    """
    ends = pairs.select(F.col(left).alias("value"), F.col(right).alias("other")).dropna()
    both = stored(ends.unionByName(ends.select(F.col("other").alias("value"), F.col("value").alias("other"))).distinct(), "chain-links")
    groups = both.groupBy("value").agg(F.least("value", F.min("other")).alias("first"))
    while True:
        groups = stored(groups, "chain-groups")
        known = groups.select(F.col("value").alias("other"), F.col("first").alias("_reached"))
        near = both.join(known, "other").groupBy("value").agg(F.min("_reached").alias("_near"))
        lower = groups.join(near, "value").select("value", "first", F.least("first", "_near").alias("_lower"))
        further = known.select(F.col("other").alias("_lower"), F.col("_reached"))
        moved = lower.join(further, "_lower").select("value", "first", F.least("_lower", "_reached").alias("_next"))
        moved = stored(moved, "chain-rounds")
        if moved.where("_next <> first").isEmpty():
            return groups
        groups = moved.select("value", F.col("_next").alias("first"))

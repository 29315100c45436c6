"""Rarefaction: drawing the same number of units from each group, without replacement.

Groups of different size become comparable when each is subsampled to one depth. Two methods:

- ``rarefy`` (random draw): the counts are aggregated in Spark first (partial aggregation, one small
  shuffle); the draw then runs once per group in ``applyInPandas`` on that group's few category rows, so
  its cost grows with the depth, never with the number of units in the group.
- ``rarefy_by_hash`` (seeded hash order): every unit gets a hash and each group keeps its first units in
  hash order. Its result is exact and can be stated in SQL; its cost grows with the number of units,
  which are expanded and counted in parallel, never sorted whole within a group.
"""

from __future__ import annotations

import random
import sys
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from awardlens.session import stored

# This module's functions run inside Python workers; they are shipped by value, so executors need
# only pandas and NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _group_seed(seed: int, key: tuple) -> list[int]:
    return [int(seed) & 0xFFFFFFFF, zlib.crc32(repr(tuple(str(k) for k in key)).encode("utf-8"))]


def draw_without_replacement(counts: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``depth`` units drawn without replacement fall into each category of ``counts`` units.

    Distinct unit numbers are drawn and mapped to their categories, so time and memory follow ``depth``,
    whatever the population. A population no larger than ``depth`` is returned unchanged.
    """
    counts = np.asarray(counts, dtype=np.int64)
    if (counts < 0).any():
        raise ValueError("rarefaction counts must be non-negative")
    n = int(counts.sum())
    if n <= depth:
        return counts.copy()
    units = random.Random(int(rng.integers(2**63))).sample(range(n), depth)
    picked = np.fromiter(units, dtype=np.int64, count=depth)
    bins = np.searchsorted(np.cumsum(counts), picked, side="right")
    return np.bincount(bins, minlength=len(counts)).astype(np.int64)


def rarefy(
    counts: DataFrame,
    groups: Sequence[str],
    category: str,
    count: str,
    depth: int | None,
    seed: int = 0,
    out: str = "val",
) -> DataFrame:
    """Subsample each group's category counts to ``depth`` units without replacement.

    ``counts`` holds one row per group and category. A group whose total is at most ``depth`` comes back
    unchanged; otherwise its ``out`` values sum to exactly ``depth``, each between 0 and its count. The
    draw is seeded from ``seed`` and the group key, so the same seed gives the same result however the
    data is partitioned. ``depth=None`` uses the smallest group total. NULL counts count as 0.
    """
    groups = list(groups)
    rows = counts.select(*groups, category, F.coalesce(F.col(count), F.lit(0)).cast("long").alias(count))
    if depth is None:
        smallest = rows.groupBy(*groups).agg(F.sum(count).alias("_n")).agg(F.min("_n")).first()[0]
        depth = int(smallest or 0)
    depth = int(depth)
    fields = [f for f in rows.schema.fields if f.name in groups + [category]]
    schema = T.StructType(fields + [T.StructField(out, T.LongType(), False)])

    def draw(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(category, kind="stable").reset_index(drop=True)
        rng = np.random.default_rng(_group_seed(seed, key))
        pdf[out] = draw_without_replacement(pdf[count].to_numpy(dtype=np.int64), depth, rng)
        return pdf[[f.name for f in schema.fields]]

    return rows.groupBy(*groups).applyInPandas(draw, schema)


# Hash-order rarefaction ------------------------------------------------------------------------------

# Units per chunk when a count is expanded: a larger count is spread over several tasks.
UNITS_PER_CHUNK = 1 << 20
# Hex digits of the unit hash resolved per narrowing step (16**4 buckets per group and step).
DIGITS_PER_STEP = 4
# Largest expected number of a group's units left to order one by one after narrowing.
FINAL_UNITS = 1 << 16


def unit_hash(seed: int, groups: Sequence[str], category: str, unit: str) -> Column:
    """Hex md5 of ``seed|group keys|category|unit``: the order in which units are drawn."""
    parts = [F.lit(str(int(seed)))] + [F.col(c).cast("string") for c in [*groups, category, unit]]
    return F.md5(F.concat_ws("|", *parts))


def expand_units(
    counts: DataFrame, group: str, keys: Sequence[str], category: str, count: str, seed: int, units_per_chunk: int
) -> DataFrame:
    """One row per unit (numbered 1..count within its category) with its hash ``_h``, made of the group's ``keys``.

    Counts are first cut into chunks of ``units_per_chunk`` units and the chunks are spread over the
    cluster, so a category holding most of the units is expanded by many tasks, not one.
    """
    size = F.lit(int(units_per_chunk)).cast("long")
    n = F.col(count).cast("long")
    chunks = counts.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size).cast("long")))
    )
    spread = chunks.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, F.xxhash64(group, category, "_chunk")
    )
    units = spread.withColumn(
        "_unit", F.explode(F.sequence(F.col("_chunk") * size + 1, F.least((F.col("_chunk") + 1) * size, n)))
    )
    return units.select(group, category, "_unit", unit_hash(seed, keys, category, "_unit").alias("_h"))


def rarefy_by_hash(
    counts: DataFrame,
    groups: Sequence[str],
    category: str,
    count: str,
    depth: int | None,
    seed: int = 0,
    out: str = "val",
    *,
    units_per_chunk: int = UNITS_PER_CHUNK,
    final_units: int = FINAL_UNITS,
) -> DataFrame:
    """Subsample each group to ``depth`` units, keeping the units that come first in seeded hash order.

    Every count is expanded into units numbered 1..count; a unit's place in the draw is the md5 of
    ``seed|group keys|category|unit`` (ties by category, then unit), and each group keeps its first
    ``depth`` units. The result is exact and deterministic, and the same as ordering all units of a
    group in one sort, but no group is ever sorted whole: the units are counted per hash prefix bucket
    (partial aggregates of at most 65,536 buckets a group), the bucket holding the ``depth``-th unit is
    found from running totals, and only that bucket's units are narrowed further, until few enough are
    left to order one by one. A group whose total is at most ``depth`` comes back unchanged; NULL counts
    count as 0 and a negative count raises ``ValueError``; ``depth=None`` uses the smallest group total. Work grows with the number of units.
    """
    # One column holds the group's keys, so a NULL key is a group like any other and matches itself in joins.
    keys, groups = [f"_group.{g}" for g in groups], ["_group"]
    names = [F.col(k) for k in keys]
    group = F.struct(*[F.col(k.removeprefix("_group.")) for k in keys]).alias("_group")
    rows = counts.select(group, category, F.coalesce(F.col(count), F.lit(0)).cast("long").alias("_n"))
    totals = stored(
        rows.groupBy(*groups).agg(F.sum("_n").alias("_total"), F.min("_n").alias("_least")), "rarefaction-totals"
    )
    if (totals.agg(F.min("_least")).first()[0] or 0) < 0:
        raise ValueError("rarefaction counts must be non-negative")
    if depth is None:
        depth = int(totals.agg(F.min("_total")).first()[0] or 0)
    depth = int(depth)
    over = totals.where(F.col("_total") > depth)
    largest = int(over.agg(F.max("_total")).first()[0] or 0)

    drawn = None
    if largest:
        units = expand_units(rows.join(over, groups, "left_semi"), "_group", keys, category, "_n", seed, units_per_chunk)
        state = over.select(*groups, F.lit("").alias("_prefix"), F.lit(depth).cast("long").alias("_need"))
        taken = []
        width, expected = 0, largest
        while expected > final_units:
            width += DIGITS_PER_STEP
            expected //= 16**DIGITS_PER_STEP
            state, before = _narrow(units, state, groups, category, width)
            taken.append(before)
        candidates = units.join(state, groups).where(F.col("_h").startswith(F.col("_prefix")))
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy("_h", category, "_unit"))
        picked = (
            candidates.withColumn("_rank", rank)
            .where(F.col("_rank") <= F.col("_need"))
            .groupBy(*groups, category)
            .agg(F.count(F.lit(1)).alias("_k"))
        )
        for part in taken:
            picked = picked.unionByName(part)
        drawn = picked.groupBy(*groups, category).agg(F.sum("_k").alias("_drawn"))

    result = rows.join(totals.drop("_least"), groups)
    if drawn is not None:
        result = result.join(drawn, [*groups, category], "left")
    else:
        result = result.withColumn("_drawn", F.lit(None).cast("long"))
    value = F.when(F.col("_total") <= depth, F.col("_n")).otherwise(F.coalesce(F.col("_drawn"), F.lit(0)))
    return result.select(*names, category, value.cast("long").alias(out))


def _narrow(
    units: DataFrame, state: DataFrame, groups: list[str], category: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """One narrowing step over the units matching each group's ``_prefix``.

    Returns the new state (the ``width``-digit bucket holding the ``_need``-th unit, and how many units
    are still needed from it) and the per-category counts of the buckets before it, which are all kept.
    Both are small (one row per group, and per group and category) and are stored, so later steps
    do not recompute this one.
    """
    candidates = units.join(state, groups).where(F.col("_h").startswith(F.col("_prefix")))
    buckets_of = [*groups, category, F.substring("_h", 1, width).alias("_bucket")]
    per = stored(candidates.groupBy(*buckets_of).agg(F.count(F.lit(1)).alias("_k")), "rarefaction-buckets")
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        per.groupBy(*groups, "_bucket")
        .agg(F.sum("_k").alias("_bk"))
        .join(state.select(*groups, "_need"), groups)
        .withColumn("_cum", F.sum("_bk").over(running))
    )
    left = (F.col("_need") - F.col("_cum") + F.col("_bk")).alias("_left")
    cut = (
        buckets.where(F.col("_cum") >= F.col("_need"))
        .groupBy(*groups)
        .agg(F.min_by(F.struct("_bucket", left), "_bucket").alias("_c"))
        .select(*groups, F.col("_c._bucket").alias("_prefix"), F.col("_c._left").alias("_need"))
    )
    cut = stored(cut, "rarefaction-cuts")
    before = (
        per.join(cut.select(*groups, F.col("_prefix").alias("_cut")), groups)
        .where(F.col("_bucket") < F.col("_cut"))
        .groupBy(*groups, category)
        .agg(F.sum("_k").alias("_k"))
    )
    return cut, stored(before, "rarefaction-taken")

"""Bands of chance round each race group's share of STEM awards, by drawing institutions anew (bootstrap).

A draw takes as many institutions as there are, with replacement. Large sets of institutions are divided into blocks:
the seed decides how many of each draw fall into each block, every block draws its own members, and the sums of a draw
are added up over the blocks. That is the same as drawing from the whole set, and no task holds all of it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.vocab import race_total_columns
from awardlens.operators.aggregate import wide_sums
from awardlens.operators.reshape import to_long
from awardlens.plans.composition import stem_facts
from awardlens.session import stored
from awardlens.sources.tables import load_tables

# This module's functions run inside Python workers; they are shipped by value, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS = 1000
BLOCK_INSTITUTIONS = 1024


def _draw(seed: int, draws: int) -> callable:
    races = race_total_columns()

    def draw(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        year, award, block = key
        sizes = np.array(members["_sizes"].iloc[0])
        where = [seed, int(year), *award.encode()]
        # Every block of a set divides the draws in the same way, then draws its own part.
        of_blocks = np.random.default_rng(where).multinomial(sizes.sum(), sizes / sizes.sum(), size=draws)
        at = list(members["_blocks"].iloc[0]).index(block)
        own = np.random.default_rng([*where, 1 << 20, int(block)])
        counts = members.sort_values("UNITID")[races].to_numpy("float64")
        times = own.multinomial(of_blocks[:, at], np.full(len(counts), 1 / len(counts)))
        sums = pd.DataFrame(times @ counts, columns=races)
        return sums.assign(year=year, award=award, draw=range(draws))

    return draw


def share_confidence_bands(
    facts: DataFrame, seed: int = 0, draws: int = DRAWS, block_institutions: int = BLOCK_INSTITUTIONS
) -> DataFrame:
    """``share`` of every race total variable per year and award code, with its 95 % band (``lower``, ``upper``).

    ``facts`` are STEM first majors of any years. ``institutions`` counts those with awards in that year and code. The
    same facts and seed give the same bands.
    """
    races = race_total_columns()
    group = ["year", "award"]
    any_awards = sum((F.col(c) for c in races), F.lit(0)) > 0
    members = stored(wide_sums(facts, [*group, "UNITID"], races).fillna(0, races).where(any_awards), "band-members")
    sets = members.groupBy(*group).agg(F.count(F.lit(1)).alias("institutions"))
    blocks = F.ceil(F.col("institutions") / block_institutions)
    dealt = members.join(sets, group).withColumn("_block", F.pmod(F.xxhash64("UNITID"), blocks).cast("int"))
    sizes = dealt.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    listed = sizes.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_block", "_n"))).alias("_all"))
    listed = listed.select(*group, F.col("_all._block").alias("_blocks"), F.col("_all._n").alias("_sizes"))
    schema = ", ".join(f"{c} double" for c in races) + ", year int, award string, draw int"
    # Blocks are few bytes but much work: a stated number of partitions keeps Spark from merging them into one task.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = dealt.join(listed, group).repartition(tasks, *group, "_block")
    drawn = spread.groupBy(*group, "_block").applyInPandas(_draw(seed, draws), schema)
    sums = wide_sums(drawn, [*group, "draw"], races)
    awards = sum((F.col(c) for c in races), F.lit(0))
    shares = to_long(sums.select(*group, *[(F.col(c) / awards).alias(c) for c in races]), group, races, "variable", "_share")
    point = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY _share)")
    bands = shares.groupBy(*group, "variable").agg(point(0.025).alias("lower"), point(0.975).alias("upper"))
    whole = wide_sums(members, group, races)
    observed = to_long(whole.select(*group, *[(F.col(c) / awards).alias(c) for c in races]), group, races, "variable", "share")
    return (
        observed.join(sets, group)
        .join(bands, [*group, "variable"])
        .select("year", "award", "variable", "institutions", "share", "lower", "upper")
    )


def run_share_confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    return share_confidence_bands(stem_facts(load_tables(spark, folder), None))

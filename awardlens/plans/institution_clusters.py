"""Groups of institutions whose awards have a similar racial composition (k-means).

Institutions stay in Spark: every step is one pass over their stored points that assigns each to its nearest centre and
adds up the groups, so only the centres reach the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.vocab import ALL_FIELDS_CIP, DEFAULT_YEAR, race_total_columns
from awardlens.operators.aggregate import wide_sums
from awardlens.plans.facts import current_facts
from awardlens.session import run_folder, stored
from awardlens.sources.tables import load_tables

CLUSTERS = 5
# A point may lie this much nearer to another centre than to its own.
TOLERANCE = 0.0005
MOST_STEPS = 1000

Centre = tuple[float, ...]


def composition_by(facts: DataFrame, key: str) -> DataFrame:
    """``key``, ``awards`` and the share of each race, for every value of ``key`` with any awards.

    ``facts`` are first-major facts of one year; total rows over all fields and facts without a valid field are left out.
    """
    races = race_total_columns()
    sums = wide_sums(facts.where(F.col("cip") != ALL_FIELDS_CIP), [key], races).fillna(0, races)
    awards = sum((F.col(c) for c in races), F.lit(0)).cast("long")
    with_awards = sums.withColumn("awards", awards).where("awards > 0")
    return with_awards.select(key, "awards", *[(F.col(c) / F.col("awards")).alias(c) for c in races])


def _apart(centre: Centre) -> Column:
    """Euclidean distance of a row's shares from ``centre``."""
    return F.sqrt(sum((F.pow(F.col(c) - F.lit(x), 2) for c, x in zip(race_total_columns(), centre)), F.lit(0.0)))


def _nearest(centres: list[Centre]) -> Column:
    """Number (from 1) of the nearest centre, the first of equally near ones."""
    apart = F.array(*map(_apart, centres))
    return F.array_position(apart, F.array_min(apart)).cast("int")


def first_centres(points: DataFrame, k: int, seed: int) -> list[Centre]:
    """At most ``k`` different points, each drawn with a chance in proportion to its squared distance from those before.

    Points race with exponential times made of the hashes of their ids, so the draw depends on the seed alone.
    """
    races = race_total_columns()
    centres: list[Centre] = []
    while len(centres) < k:
        chance = F.pow(F.least(*map(_apart, centres), F.lit(9.0)), 2) if centres else F.lit(1.0)
        luck = (F.xxhash64(F.lit(seed), F.lit(len(centres)), "UNITID") / F.lit(2.0**64)) + 0.5 + 2.0**-60
        drawn = points.withColumn("_chance", chance).where("_chance > 0").orderBy(-F.log(luck) / F.col("_chance"), "UNITID").first()
        if drawn is None:
            break
        centres.append(tuple(drawn[c] for c in races))
    return centres


def _means(points: DataFrame, centres: list[Centre]) -> list[Centre]:
    """The mean of the points nearest to each centre.

    A centre with no point moves to the point that lies farthest from its own centre.
    """
    races = race_total_columns()
    found = points.groupBy(_nearest(centres).alias("_cluster")).agg(*[F.avg(c).alias(c) for c in races]).collect()
    means = {r["_cluster"]: tuple(r[c] for c in races) for r in found}
    empty = [i for i in range(1, len(centres) + 1) if i not in means]
    if empty:
        far = points.orderBy(F.desc(F.least(*map(_apart, centres), F.lit(9.0))), "UNITID").limit(len(empty)).collect()
        means |= {i: tuple(r[c] for c in races) for i, r in zip(empty, far)}
    return [means[i] for i in range(1, len(centres) + 1)]


def institution_composition_clusters(points: DataFrame, root: str, k: int = CLUSTERS, seed: int = 0) -> DataFrame:
    """``UNITID``, ``awards``, ``cluster`` and ``distance`` (from the cluster's mean) of every institution.

    There are ``k`` clusters, or as many as different points if these are fewer. The profile of each cluster (number of
    ``institutions`` and mean share of each race) is written to ``root/profiles``. ``points`` come from
    ``composition_by`` and are read once a step; the same points and seed give the same clusters.
    """
    races = race_total_columns()
    centres = first_centres(points, k, seed)
    path = os.path.join(root, "profiles")
    if not centres:
        none = points.select("UNITID", "awards", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
        none.groupBy("cluster").agg(F.count(F.lit(1)).alias("institutions")).write.mode("overwrite").parquet(path)
        return none
    for _ in range(MOST_STEPS):
        means = _means(points, centres)
        own = F.element_at(F.array(*map(_apart, means)), F.col("cluster"))
        placed = points.withColumn("cluster", _nearest(centres)).withColumn("distance", own)
        gain = F.max(F.col("distance") - F.least(*map(_apart, means), F.lit(9.0)))
        worst, used = placed.agg(gain, F.count_distinct("cluster")).first()
        if worst <= TOLERANCE and used == len(centres):
            break
        centres = means
    else:
        raise RuntimeError(f"the clusters still change after {MOST_STEPS} steps")
    profile = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("institutions"), *[F.avg(c).alias(c) for c in races])
    profile.write.mode("overwrite").parquet(path)
    return placed.select("UNITID", "awards", "cluster", "distance")


def run_institution_composition_clusters(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    facts = current_facts(load_tables(spark, folder).completions, years=[year], majornum=1)
    points = stored(composition_by(facts, "UNITID"), "institution-points")
    return institution_composition_clusters(points, run_folder(spark, "institution-clusters"))

"""Equal-depth comparison of award levels: rarefied race counts and their shares.

Award levels differ in size by orders of magnitude, so their race mixes are compared after each level is
subsampled, without replacement, to one common number of awards. The race counts are aggregated in
Spark; only the per-level draw (nine categories) runs in Python, one group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.codes import not_in, position_in
from awardlens.functions.vocab import (
    CORE_AWARDS,
    DEFAULT_YEAR,
    GROUP_ORDER,
    OMITTED_RACES,
    RAREFACTION_DEPTH,
    race_total_columns,
)
from awardlens.operators.aggregate import share_within
from awardlens.operators.joins import lookup
from awardlens.operators.sampling import rarefy, rarefy_by_hash
from awardlens.plans.composition import composition, composition_sql, one_year, stem_facts
from awardlens.plans.keys import demographic_key
from awardlens.plans.sql_common import sql_in
from awardlens.sources.tables import load_tables


def core_counts(comp: DataFrame, by_year: bool = False) -> DataFrame:
    """Race total counts per core award label (codes sharing a label summed)."""
    keys = (["year"] if by_year else []) + ["award_label", "variable"]
    return comp.where(F.col("award_label").isin(CORE_AWARDS)).groupBy(*keys).agg(F.sum("var_total").alias("n"))


def rarefied_counts(
    comp: DataFrame, depth: int | None = RAREFACTION_DEPTH, seed: int = 0, by_year: bool = False
) -> DataFrame:
    """Each core award's race counts subsampled to ``depth`` awards (``Award``, ``var``, ``val``)."""
    counts = core_counts(comp, by_year)
    groups = (["year"] if by_year else []) + ["award_label"]
    drawn = rarefy(counts, groups, "variable", "n", depth, seed, "val")
    lead = ["year"] if by_year else []
    return drawn.select(*lead, F.col("award_label").alias("Award"), F.col("variable").alias("var"), "val")


def hash_rarefied_counts(
    comp: DataFrame, depth: int | None = RAREFACTION_DEPTH, seed: int = 0, by_year: bool = False
) -> DataFrame:
    """Each core award's race counts cut to ``depth`` awards in seeded hash order (``Award``, ``var``, ``val``).

    The deterministic counterpart of ``rarefied_counts``: the same seed and counts always keep the same
    awards, whatever the partitioning, so results can be compared exactly between runs and engines.
    """
    counts = core_counts(comp, by_year)
    groups = (["year"] if by_year else []) + ["award_label"]
    drawn = rarefy_by_hash(counts, groups, "variable", "n", depth, seed, "val")
    lead = ["year"] if by_year else []
    return drawn.select(*lead, F.col("award_label").alias("Award"), F.col("variable").alias("var"), "val")


def rarefied_composition(rarefied: DataFrame, demo: DataFrame) -> DataFrame:
    """Race shares of the rarefied core awards without the omitted groups, rescaled to 1 per group."""
    grouped = (
        rarefied.withColumn(
            "award_group",
            F.when(F.col("Award").contains("year"), F.lit("1-2 years no degree")).otherwise(F.col("Award")),
        )
        .where(F.col("award_group") != "Postbac")
        .where(F.col("award_group").isin(GROUP_ORDER))
        .groupBy("award_group", "var")
        .agg(F.sum("val").alias("val"))
    )
    decoded = lookup(grouped, demo.select("variable", "race"), ["var"], ["variable"])
    kept = decoded.where(not_in("race", OMITTED_RACES))
    return kept.select(
        "award_group",
        "race",
        "val",
        share_within("val", ["award_group"]).alias("share"),
        position_in("award_group", GROUP_ORDER).alias("group_order"),
    )


def run_rarefied_counts(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, depth: int | None = RAREFACTION_DEPTH, seed: int = 0
) -> DataFrame:
    return rarefied_counts(one_year(load_tables(spark, folder), year), depth, seed)


def run_rarefied_composition(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, depth: int | None = RAREFACTION_DEPTH, seed: int = 0
) -> DataFrame:
    comp = one_year(load_tables(spark, folder), year)
    return rarefied_composition(rarefied_counts(comp, depth, seed), demographic_key(spark, race_total_columns()))


def run_hash_rarefied_counts(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, depth: int | None = RAREFACTION_DEPTH, seed: int = 0
) -> DataFrame:
    return hash_rarefied_counts(one_year(load_tables(spark, folder), year), depth, seed)


def run_hash_rarefied_counts_by_year(
    spark: SparkSession, folder: str, depth: int | None = RAREFACTION_DEPTH, seed: int = 0
) -> DataFrame:
    t = load_tables(spark, folder)
    comp = composition(stem_facts(t, None), t.stem_codes, t.frequencies, None)
    return hash_rarefied_counts(comp, depth, seed, by_year=True)


def run_rarefied_counts_by_year(
    spark: SparkSession, folder: str, depth: int | None = RAREFACTION_DEPTH, seed: int = 0
) -> DataFrame:
    t = load_tables(spark, folder)
    comp = composition(stem_facts(t, None), t.stem_codes, t.frequencies, None)
    return rarefied_counts(comp, depth, seed, by_year=True)


def hash_rarefied_counts_sql(
    depth: int = RAREFACTION_DEPTH, seed: int = 0, year: int = DEFAULT_YEAR, by_year: bool = False
) -> str:
    """DuckDB SQL of ``hash_rarefied_counts``: expand every unit, order each award's units by hash, keep the first.

    With ``by_year``, every report year is rarefied, each (year, award) being its own group.
    """
    g = "year, " if by_year else ""
    gk = "CAST(year AS VARCHAR), " if by_year else ""
    on = "c.year = {t}.year AND " if by_year else ""
    return (
        composition_sql("TRUE" if by_year else f"year = {int(year)}", race_total_columns())
        + f""",
core AS (
  SELECT {g}award_label AS Award, variable AS var, CAST(coalesce(sum(var_total), 0) AS BIGINT) AS n
  FROM comp WHERE award_label IN {sql_in(CORE_AWARDS)} GROUP BY {g}award_label, variable
),
totals AS (SELECT {g}Award, sum(n) AS total FROM core GROUP BY {g}Award),
units AS (SELECT {g}Award, var, unnest(range(1, n + 1)) AS u FROM core WHERE n > 0),
ranked AS (
  SELECT {g}Award, var, row_number() OVER (
    PARTITION BY {g}Award ORDER BY md5(concat_ws('|', '{int(seed)}', {gk}Award, var, CAST(u AS VARCHAR))), var, u) AS rk
  FROM units
),
picked AS (SELECT {g}Award, var, count(*) AS k FROM ranked WHERE rk <= {int(depth)} GROUP BY {g}Award, var)
SELECT {"c.year, " if by_year else ""}c.Award, c.var,
       CAST(CASE WHEN t.total <= {int(depth)} THEN c.n ELSE coalesce(p.k, 0) END AS BIGINT) AS val
FROM core c JOIN totals t ON {on.format(t="t")}c.Award = t.Award
LEFT JOIN picked p ON {on.format(t="p")}c.Award = p.Award AND c.var = p.var"""
    )


HASH_RAREFIED_COUNTS_SQL = hash_rarefied_counts_sql()

HASH_RAREFIED_COUNTS_BY_YEAR_SQL = hash_rarefied_counts_sql(by_year=True)

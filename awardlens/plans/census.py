"""The population baseline: census shares as a bar beside the award composition.

The census table has one row per race group, so every step here is on a handful of rows; joins with the
composition broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import CORE_AWARDS, DEFAULT_YEAR, GROUP_ORDER, US_POPULATION, race_total_columns
from awardlens.operators.aggregate import share_within
from awardlens.plans.composition import COMPOSITION_2022_CTE, composition, composition_sql, one_year, stem_facts
from awardlens.plans.sql_common import sql_in
from awardlens.sources.tables import load_tables


def census_baseline(census_shares: DataFrame, population: int = US_POPULATION) -> DataFrame:
    """Population counts per group labelled as the ``Census`` bar, with the bar filled to 1."""
    rows = census_shares.select(
        F.lit("Census").alias("Award"),
        F.col("census_variable").alias("variable"),
        (F.col("value") * F.lit(float(population))).alias("var_total"),
        F.col("value").alias("var_frac"),
    )
    return rows.withColumn("fill_share", try_divide(F.col("var_total"), F.sum("var_total").over(Window.partitionBy())))


def composition_with_census(comp: DataFrame, baseline: DataFrame) -> DataFrame:
    """Award rows and census rows stacked by name; each row's share of its bar (codes of a label together)."""
    awards = comp.select(
        F.col("award").alias("_code"),
        F.col("award_label").alias("_bar"),
        "variable",
        F.col("var_total").cast("double").alias("var_total"),
        "var_frac",
    )
    census = baseline.select(
        F.lit(None).cast("string").alias("_code"), F.col("Award").alias("_bar"), "variable", "var_total", "var_frac"
    )
    stacked = awards.unionByName(census)
    bar_total = F.sum("var_total").over(Window.partitionBy("_bar"))
    return stacked.select(
        F.col("_code").alias("award"),
        F.col("_bar").alias("award_label"),
        "variable",
        "var_total",
        "var_frac",
        F.when(F.col("_bar").isNotNull(), try_divide(F.col("var_total"), bar_total)).alias("fill_share"),
    )


def census_representation_gap(comp: DataFrame, census_shares: DataFrame, by_year: bool = False) -> DataFrame:
    """Per core award and race total variable (and report year with ``by_year``): award share minus census share."""
    lead = ["year"] if by_year else []
    per = (
        comp.where(F.col("award_label").isin(GROUP_ORDER))
        .groupBy(*lead, "award_label", "variable")
        .agg(F.sum("var_total").alias("_n"))
        .withColumn("award_share", share_within("_n", [*lead, "award_label"]))
    )
    census = census_shares.select(F.col("census_variable").alias("_v"), F.col("value").alias("census_share"))
    joined = per.join(F.broadcast(census), per["variable"] == census["_v"], "left")
    return joined.select(
        *lead,
        F.col("award_label").alias("Award"),
        "variable",
        "award_share",
        "census_share",
        (F.col("award_share") - F.col("census_share")).alias("gap"),
    )


def run_census_baseline(spark: SparkSession, folder: str, population: int = US_POPULATION) -> DataFrame:
    return census_baseline(load_tables(spark, folder).census_shares, population)


def run_composition_with_census(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return composition_with_census(one_year(t, year), census_baseline(t.census_shares))


def run_census_representation_gap(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return census_representation_gap(one_year(t, year), t.census_shares)


def run_census_representation_gap_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The representation gap of every report year, one composition over all years."""
    t = load_tables(spark, folder)
    comp = composition(stem_facts(t, None), t.stem_codes, t.frequencies, None)
    return census_representation_gap(comp, t.census_shares, by_year=True)


CENSUS_BASELINE_SQL = f"""
SELECT 'Census' AS Award, census_variable AS variable, value * {float(US_POPULATION)} AS var_total,
       value AS var_frac,
       CASE WHEN sum(value * {float(US_POPULATION)}) OVER () <> 0
            THEN value * {float(US_POPULATION)} / sum(value * {float(US_POPULATION)}) OVER () END AS fill_share
FROM census_shares"""

COMPOSITION_WITH_CENSUS_SQL = (
    COMPOSITION_2022_CTE
    + f""",
stacked AS (
  SELECT award AS acode, award_label AS alabel, variable, CAST(var_total AS DOUBLE) AS var_total, var_frac FROM comp
  UNION ALL BY NAME
  SELECT NULL AS acode, 'Census' AS alabel, census_variable AS variable,
         value * {float(US_POPULATION)} AS var_total, value AS var_frac FROM census_shares
)
SELECT acode AS award, alabel AS award_label, variable, var_total, var_frac,
       CASE WHEN alabel IS NOT NULL AND sum(var_total) OVER (PARTITION BY alabel) <> 0
            THEN var_total / sum(var_total) OVER (PARTITION BY alabel) END AS fill_share
FROM stacked"""
)

CENSUS_REPRESENTATION_GAP_SQL = (
    COMPOSITION_2022_CTE
    + f""",
per AS (
  SELECT award_label, variable, sum(var_total) AS n FROM comp
  WHERE award_label IN {sql_in(CORE_AWARDS)} GROUP BY award_label, variable
),
sh AS (
  SELECT *, CASE WHEN sum(n) OVER (PARTITION BY award_label) <> 0
                 THEN n / sum(n) OVER (PARTITION BY award_label) END AS award_share FROM per
)
SELECT award_label AS Award, sh.variable, award_share, c.value AS census_share, award_share - c.value AS gap
FROM sh LEFT JOIN census_shares c ON c.census_variable = sh.variable"""
)

CENSUS_REPRESENTATION_GAP_BY_YEAR_SQL = (
    composition_sql("TRUE", race_total_columns())
    + f""",
per AS (
  SELECT year, award_label, variable, sum(var_total) AS n FROM comp
  WHERE award_label IN {sql_in(CORE_AWARDS)} GROUP BY year, award_label, variable
),
sh AS (
  SELECT *, CASE WHEN sum(n) OVER (PARTITION BY year, award_label) <> 0
                 THEN n / sum(n) OVER (PARTITION BY year, award_label) END AS award_share FROM per
)
SELECT year, award_label AS Award, sh.variable, award_share, c.value AS census_share, award_share - c.value AS gap
FROM sh LEFT JOIN census_shares c ON c.census_variable = sh.variable"""
)

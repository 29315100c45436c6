"""Institutions behind each race group's STEM awards: how concentrated the awards are, and how the
leading institutions of one group compare with all others.

``institution_share_concentration``, per report year and race total variable: how many institutions
award any STEM first-major degree to the group, how many of the group's awards the ``top`` institutions
hold and what share that is, and the Herfindahl index (sum of squared institution shares; 1 means a
single institution holds every award).

``leading_institutions_composition``: the award-by-race composition of one year, computed separately for
the ``top`` institutions with the most STEM awards to one race group and for all other institutions.

Counts are summed per institution and year first (partial aggregation, so an institution with very many
field rows never sits whole in one task). The ranking then keeps only the ``top`` rows of each group,
and Spark applies that limit on the map side before the shuffle; the totals and the sum of squares are
plain partial aggregates. Only the two small per-group results are joined. The leading institutions of
one group are a global top-k (each task keeps its own ``top`` rows, so at most ``top`` rows per task
move), and that list of at most ``top`` identifiers is what gets broadcast to tag the facts, which are
then summed once with the tag as an extra grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import DEFAULT_YEAR, race_total_columns
from awardlens.operators.aggregate import wide_sums
from awardlens.operators.joins import lookup
from awardlens.operators.reshape import present_columns, to_long
from awardlens.plans.composition import composition, composition_sql, stem_facts, stem_first_majors
from awardlens.plans.keys import demographic_key
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, STEM_CTE, race_sql
from awardlens.sources.tables import load_tables

# Number of leading institutions whose combined share is reported.
TOP_INSTITUTIONS = 10


def institution_share_concentration(facts: DataFrame, stem_codes: DataFrame, top: int = TOP_INSTITUTIONS) -> DataFrame:
    """Per year and race total variable: institutions with awards, the top institutions' awards and share, HHI.

    Columns: year, variable, race, institutions, awards, top_awards, top_share, hhi. Shares are NULL when
    the group has no awards in the year.
    """
    f = stem_first_majors(facts, stem_codes, None)
    cols = present_columns(f, race_total_columns())
    per_institution = to_long(wide_sums(f, ["year", "UNITID"], cols), ["year", "UNITID"], cols, "variable", "awards")
    w = Window.partitionBy("year", "variable").orderBy(F.col("awards").desc_nulls_last(), F.col("UNITID"))
    leading = (
        per_institution.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= top)
        .groupBy("year", "variable")
        .agg(F.sum("awards").alias("top_awards"))
    )
    totals = per_institution.groupBy("year", "variable").agg(
        F.count_if(F.col("awards") > 0).alias("institutions"),
        F.sum("awards").alias("awards"),
        F.sum(F.col("awards").cast("double") * F.col("awards").cast("double")).alias("_squares"),
    )
    both = totals.join(leading, ["year", "variable"], "left")
    demo = demographic_key(facts.sparkSession, cols).select("variable", "race")
    return lookup(both, demo, ["variable"], ["variable"]).select(
        "year",
        "variable",
        "race",
        "institutions",
        "awards",
        "top_awards",
        try_divide(F.col("top_awards"), F.col("awards")).alias("top_share"),
        try_divide(F.col("_squares"), F.col("awards").cast("double") * F.col("awards").cast("double")).alias("hhi"),
    )


def leading_institutions(
    facts: DataFrame, stem_codes: DataFrame, year: int, variable: str, top: int = TOP_INSTITUTIONS
) -> DataFrame:
    """``UNITID`` of the ``top`` institutions with the most STEM first-major awards in ``variable`` in ``year``.

    Ties are broken by the smaller ``UNITID``; institutions whose awards are all NULL come last.
    """
    per = stem_first_majors(facts, stem_codes, [year]).groupBy("UNITID").agg(F.sum(variable).alias("_awards"))
    return per.orderBy(F.col("_awards").desc_nulls_last(), F.col("UNITID")).limit(top).select("UNITID")


def leading_institutions_composition(
    facts: DataFrame,
    stem_codes: DataFrame,
    frequencies: DataFrame,
    year: int = DEFAULT_YEAR,
    variable: str = "CBKAAT",
    top: int = TOP_INSTITUTIONS,
) -> DataFrame:
    """The year's award-by-race composition for the leading institutions of one race group, and for the rest.

    Columns: institutions ('leading' or 'rest'), award, variable, var_total, var_frac (share of the award
    code's total within the same institutions), award_label, award_order, race.
    """
    ids = leading_institutions(facts, stem_codes, year, variable, top).withColumn("_leading", F.lit(True))
    tagged = facts.join(F.broadcast(ids), "UNITID", "left").withColumn(
        "institutions", F.when(F.col("_leading"), F.lit("leading")).otherwise(F.lit("rest"))
    )
    comp = composition(tagged, stem_codes, frequencies, [year], by=["institutions"])
    return comp.select(
        "institutions", "award", "variable", "var_total", "var_frac", "award_label", "award_order", "race"
    )


def run_leading_institutions_composition(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return leading_institutions_composition(stem_facts(t, [year]), t.stem_codes, t.frequencies, year)


def run_institution_share_concentration(spark: SparkSession, folder: str, top: int = TOP_INSTITUTIONS) -> DataFrame:
    t = load_tables(spark, folder)
    return institution_share_concentration(stem_facts(t, None), t.stem_codes, top)


INSTITUTION_SHARE_CONCENTRATION_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
facts AS (SELECT * FROM current_facts WHERE MAJORNUM = 1 AND cip IN (SELECT cip FROM stem)),
narrow AS (SELECT year, UNITID, {", ".join(race_total_columns())} FROM facts),
long AS (SELECT * FROM narrow UNPIVOT INCLUDE NULLS (v FOR variable IN ({", ".join(race_total_columns())}))),
per AS (SELECT year, UNITID, variable, CAST(sum(v) AS BIGINT) AS awards FROM long GROUP BY year, UNITID, variable),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, variable ORDER BY awards DESC NULLS LAST, UNITID) AS rk FROM per
),
top_sums AS (SELECT year, variable, CAST(sum(awards) AS BIGINT) AS top_awards FROM ranked WHERE rk <= {TOP_INSTITUTIONS}
            GROUP BY year, variable),
totals AS (
  SELECT year, variable, count(*) FILTER (WHERE awards > 0) AS institutions, CAST(sum(awards) AS BIGINT) AS awards,
         sum(CAST(awards AS DOUBLE) * CAST(awards AS DOUBLE)) AS squares
  FROM per GROUP BY year, variable
)
SELECT t.year, t.variable, {race_sql('t.variable')} AS race, t.institutions, t.awards, l.top_awards,
       CASE WHEN t.awards <> 0 THEN l.top_awards / t.awards END AS top_share,
       CASE WHEN t.awards <> 0 THEN t.squares / (CAST(t.awards AS DOUBLE) * CAST(t.awards AS DOUBLE)) END AS hhi
FROM totals t LEFT JOIN top_sums l ON t.year = l.year AND t.variable = l.variable"""


def _leading_ids_sql(year: int, variable: str, top: int) -> str:
    return f"""(SELECT UNITID FROM (
    SELECT UNITID, sum({variable}) AS a FROM current_facts
    WHERE MAJORNUM = 1 AND year = {int(year)} AND cip IN (SELECT cip FROM stem) GROUP BY UNITID
    ORDER BY a DESC NULLS LAST, UNITID LIMIT {int(top)}))"""


def leading_institutions_composition_sql(
    year: int = DEFAULT_YEAR, variable: str = "CBKAAT", top: int = TOP_INSTITUTIONS
) -> str:
    """DuckDB SQL of ``leading_institutions_composition``."""
    ids = _leading_ids_sql(year, variable, top)
    parts = []
    for name, test in (("leading", "IN"), ("rest", "NOT IN")):
        cte = composition_sql(f"year = {int(year)} AND UNITID {test} {ids}", race_total_columns())
        parts.append(
            f"""SELECT * FROM ({cte}
SELECT '{name}' AS institutions, award, variable, var_total, var_frac, award_label, award_order, race
FROM comp)"""
        )
    return "\nUNION ALL\n".join(parts)


LEADING_INSTITUTIONS_COMPOSITION_SQL = leading_institutions_composition_sql()

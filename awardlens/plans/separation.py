"""How far race groups earn their awards apart, and at which division of the awards that arises.

A year's awards are divided ever more finely: by sector, institution, award level and field. Separation is the
mean, over all awards, of how much likelier the award's race is within its part than in the whole year (as a
logarithm). It can only grow with every division, so the growth tells what each division adds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import ALL_FIELDS_CIP, race_total_columns
from awardlens.operators.aggregate import wide_sums
from awardlens.plans.facts import current_facts
from awardlens.plans.institution_types import TYPES_CTE, institution_types
from awardlens.plans.sql_common import CURRENT_FACTS_CTE
from awardlens.session import stored
from awardlens.sources.tables import load_tables

# Stages and the columns that divide the awards of a year at each.
STAGES = {
    "sector": ["sector"],
    "institution": ["sector", "UNITID"],
    "award": ["sector", "UNITID", "award"],
    "field": ["sector", "UNITID", "award", "cip"],
}


def _spread(total: Column) -> Column:
    """Sum over the race columns of n * ln(n / total), a race without awards counting as 0."""
    cells = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / total)).otherwise(0.0) for c in race_total_columns()]
    return reduce(Column.__add__, cells)


def race_separation_stages(facts: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per year and stage: ``separation``, what the stage ``added``, and its ``fraction`` of all there could be.

    ``facts`` are first-major facts; total rows over all fields and facts without a valid field are left out.
    Institutions without a known sector form one sector. Each stage is summed from the one below it.
    """
    races = race_total_columns()
    awards = reduce(Column.__add__, map(F.col, races))
    typed = facts.where(F.col("cip") != ALL_FIELDS_CIP).join(institution_types(attributes), "UNITID", "left")
    parts = stored(wide_sums(typed, ["year", *STAGES["field"]], races).fillna(0, races), "separation-parts")
    stages = []
    for order, (stage, keys) in reversed(list(enumerate(STAGES.items(), start=1))):
        parts = wide_sums(parts, ["year", *keys], races)
        inner = parts.where(awards > 0).groupBy("year").agg(F.sum(_spread(awards)).alias("_inner"))
        stages.append(inner.select("year", F.lit(stage).alias("stage"), F.lit(order).alias("stage_order"), "_inner"))
    years = wide_sums(parts, ["year"], races).where(awards > 0)
    years = years.select("year", awards.alias("_awards"), (-_spread(awards) / awards).alias("_most"))
    by_stage = Window.partitionBy("year").orderBy("stage_order")
    separation = F.greatest(F.lit(0.0), F.col("_inner") / F.col("_awards") + F.col("_most"))
    measured = reduce(DataFrame.unionByName, stages).join(years, "year").withColumn("separation", separation)
    before = F.coalesce(F.lag("separation").over(by_stage), F.lit(0.0))
    added = measured.withColumn("added", F.greatest(F.lit(0.0), F.col("separation") - before))
    return added.select("year", "stage", "stage_order", "separation", "added", try_divide("added", "_most").alias("fraction"))


def run_race_separation_stages(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return race_separation_stages(current_facts(t.completions, majornum=1), t.institution_attributes)


_CELLS = ", ".join(race_total_columns())


def _stage_sql(order: int, stage: str, keys: list[str]) -> str:
    part = ", ".join(["year", *keys])
    return f"""SELECT year, '{stage}' AS stage, {order} AS stage_order, sum(n * ln(n / part / q)) / sum(n) AS separation,
       -sum(n * ln(q)) / sum(n) AS most
FROM (SELECT *, sum(n) OVER (PARTITION BY {part}) AS part
      FROM (SELECT {part}, variable, sum(n) AS n, any_value(year_race / year_all) AS q FROM cells GROUP BY {part}, variable))
GROUP BY year"""


RACE_SEPARATION_STAGES_SQL = f"""WITH {CURRENT_FACTS_CTE}, {TYPES_CTE},
facts AS (
  SELECT year, sector, UNITID, award, cip, {_CELLS} FROM current_facts LEFT JOIN types USING (UNITID)
  WHERE MAJORNUM = 1 AND cip <> '{ALL_FIELDS_CIP}'
),
cells AS (
  SELECT *, sum(n) OVER (PARTITION BY year, variable) AS year_race, sum(n) OVER (PARTITION BY year) AS year_all
  FROM facts UNPIVOT (n FOR variable IN ({_CELLS})) WHERE n > 0
),
stages AS ({" UNION ALL ".join(_stage_sql(i, s, k) for i, (s, k) in enumerate(STAGES.items(), start=1))})
SELECT year, stage, stage_order, separation,
       separation - coalesce(lag(separation) OVER (PARTITION BY year ORDER BY stage_order), 0) AS added,
       added / nullif(most, 0) AS fraction
FROM stages"""

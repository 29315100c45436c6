"""Why a race group's share of STEM awards is what it is: changes within and between institutions, and access to fields.

``share_change_decomposition`` splits the change of a share between two years by institution. ``stem_field_access``
tells apart whether a group's institutions offer a field and whether its students there choose it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import (
    ALL_FIELDS_CIP,
    DEFAULT_YEAR,
    PANEL_FIRST_YEAR,
    PANEL_LAST_YEAR,
    race_total_columns,
)
from awardlens.operators.aggregate import wide_sums
from awardlens.operators.joins import keep_codes
from awardlens.operators.reshape import to_long
from awardlens.plans.composition import stem_facts
from awardlens.plans.facts import current_facts
from awardlens.plans.keys import stem_code_list
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, STEM_CTE
from awardlens.session import run_folder, stored
from awardlens.sources.tables import load_tables


def _all_races() -> Column:
    return reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)) for c in race_total_columns()])


def institution_contributions(facts: DataFrame, first_year: int, last_year: int, variable: str) -> DataFrame:
    """What each institution adds to the change of the variable's share per award code between two years.

    Columns: award, UNITID, first_share and last_share (of the award code), ``part`` (``stayed``, ``entered`` or
    ``left``), within and between. An institution that entered or left has its whole contribution in ``between``. Only
    award codes with awards in both years are kept.
    """
    of = lambda year, value: F.coalesce(F.sum(F.when(F.col("year") == year, value)), F.lit(0))
    own = F.coalesce(F.col(variable), F.lit(0))
    per = facts.groupBy("award", "UNITID").agg(
        *[of(y, v).alias(f"{n}{i}") for i, y in ((1, first_year), (2, last_year)) for n, v in (("_n", _all_races()), ("_g", own))]
    )
    code = Window.partitionBy("award")
    totals = {f"{c}_all": F.sum(c).over(code) for c in ("_n1", "_g1", "_n2", "_g2")}
    both = per.withColumns(totals).where("_n1_all > 0 AND _n2_all > 0")
    w1, w2 = (F.col(f"_n{i}") / F.col(f"_n{i}_all") for i in (1, 2))
    s1, s2 = (try_divide(f"_g{i}", f"_n{i}") for i in (1, 2))
    first, last = (F.col(f"_g{i}_all") / F.col(f"_n{i}_all") for i in (1, 2))
    middle = (first + last) / 2
    part = F.when(F.col("_n1") == 0, "entered").when(F.col("_n2") == 0, "left").otherwise("stayed")
    between = (
        F.when(F.col("_n1") == 0, w2 * (s2 - middle))
        .when(F.col("_n2") == 0, -w1 * (s1 - middle))
        .otherwise((w2 - w1) * ((s1 + s2) / 2 - middle))
    )
    return both.where("_n1 > 0 OR _n2 > 0").select(
        "award",
        "UNITID",
        first.alias("first_share"),
        last.alias("last_share"),
        part.alias("part"),
        F.when((F.col("_n1") > 0) & (F.col("_n2") > 0), (w1 + w2) / 2 * (s2 - s1)).otherwise(0.0).alias("within"),
        between.alias("between"),
    )


def share_change_decomposition(contributions: DataFrame) -> DataFrame:
    """Change of the share per award code: ``within`` and ``between`` institutions that stayed, ``entered`` and ``left``.

    The four add up to ``last_share`` less ``first_share``.
    """
    of = lambda part: F.coalesce(F.sum(F.when(F.col("part") == part, F.col("between"))), F.lit(0.0))
    return contributions.groupBy("award", "first_share", "last_share").agg(
        F.sum("within").alias("within"), of("stayed").alias("between"), of("entered").alias("entered"), of("left").alias("left")
    )


def run_share_change_decomposition(
    spark: SparkSession,
    folder: str,
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    variable: str = "CBKAAT",
) -> DataFrame:
    """The decomposition over the stored tables; each institution's contribution is written beside it."""
    facts = stem_facts(load_tables(spark, folder), [first_year, last_year])
    path = os.path.join(run_folder(spark, "share-change"), "institutions")
    institution_contributions(facts, first_year, last_year, variable).write.parquet(path)
    return share_change_decomposition(spark.read.parquet(path))


def stem_field_access(facts: DataFrame, stem_codes: DataFrame) -> DataFrame:
    """For each STEM field and race total: ``access`` (part of the group's awards earned where the field is offered) and
    ``uptake`` (part of those that are in the field), both also relative to all groups together.

    ``facts`` are first-major facts of one year. An institution offers a field if it grants any award in it.
    """
    races = race_total_columns()
    fields = facts.where(F.col("cip") != ALL_FIELDS_CIP)
    per = stored(wide_sums(fields, ["UNITID", "cip"], races).fillna(0, races).where(_all_races() > 0), "field-offers")
    institutions = wide_sums(per, ["UNITID"], races)
    stem = keep_codes(per, "cip", stem_code_list(stem_codes))
    everywhere = institutions.select(*[F.col(c).alias(f"all_{c}") for c in races], "UNITID")
    reached = stem.join(everywhere, "UNITID").groupBy("cip").agg(
        F.count(F.lit(1)).alias("institutions"),
        *[F.sum(c).alias(c) for c in races],
        *[F.sum(f"all_{c}").alias(f"all_{c}") for c in races],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("field_awards"), F.col(f"all_{c}").alias("reached_awards")) for c in races])
    long = reached.select("cip", "institutions", F.inline(cells))
    groups = to_long(institutions.agg(*[F.sum(c).alias(c) for c in races]), [], races, "variable", "group_awards")
    everyone = lambda c: F.sum(c).over(Window.partitionBy("cip"))
    access, uptake = try_divide("reached_awards", "group_awards"), try_divide("field_awards", "reached_awards")
    return long.join(F.broadcast(groups), "variable").select(  # nine rows
        "cip",
        "variable",
        "institutions",
        "group_awards",
        "reached_awards",
        "field_awards",
        access.alias("access"),
        uptake.alias("uptake"),
        try_divide(access, try_divide(everyone("reached_awards"), everyone("group_awards"))).alias("relative_access"),
        try_divide(uptake, try_divide(everyone("field_awards"), everyone("reached_awards"))).alias("relative_uptake"),
    )


def run_stem_field_access(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return stem_field_access(current_facts(t.completions, years=[year], majornum=1), t.stem_codes)


_ANY_RACE = " + ".join(f"coalesce({c}, 0)" for c in race_total_columns())
_CELLS = ", ".join(race_total_columns())

SHARE_CHANGE_DECOMPOSITION_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
per AS (
  SELECT award, year, UNITID, sum({_ANY_RACE}) AS n, sum(coalesce(CBKAAT, 0)) AS g FROM current_facts
  WHERE MAJORNUM = 1 AND year IN ({PANEL_FIRST_YEAR}, {PANEL_LAST_YEAR}) AND cip IN (SELECT cip FROM stem)
  GROUP BY ALL HAVING n > 0
),
i AS (SELECT *, n / sum(n) OVER y AS w, g / n AS s, sum(g) OVER y / sum(n) OVER y AS share FROM per WINDOW y AS (PARTITION BY award, year)),
shares AS (
  SELECT award, max(share) FILTER (WHERE year = {PANEL_FIRST_YEAR}) AS f, max(share) FILTER (WHERE year = {PANEL_LAST_YEAR}) AS l
  FROM i GROUP BY award HAVING f IS NOT NULL AND l IS NOT NULL
),
a AS (SELECT * FROM i WHERE year = {PANEL_FIRST_YEAR}), b AS (SELECT * FROM i WHERE year = {PANEL_LAST_YEAR}),
j AS (SELECT coalesce(a.award, b.award) AS award, a.w AS w1, a.s AS s1, b.w AS w2, b.s AS s2
      FROM a FULL JOIN b ON a.award = b.award AND a.UNITID = b.UNITID)
SELECT award, f, l, coalesce(sum((w1 + w2) / 2 * (s2 - s1)), 0), coalesce(sum((w2 - w1) * ((s1 + s2) / 2 - (f + l) / 2)), 0),
       coalesce(sum(w2 * (s2 - (f + l) / 2)) FILTER (WHERE w1 IS NULL), 0),
       coalesce(sum(-w1 * (s1 - (f + l) / 2)) FILTER (WHERE w2 IS NULL), 0)
FROM j JOIN shares USING (award) GROUP BY award, f, l"""

STEM_FIELD_ACCESS_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
cells AS (
  SELECT UNITID, cip, variable, CAST(sum(n) AS BIGINT) AS n
  FROM (SELECT UNITID, cip, {_CELLS} FROM current_facts WHERE MAJORNUM = 1 AND year = {DEFAULT_YEAR} AND cip <> '{ALL_FIELDS_CIP}')
       UNPIVOT INCLUDE NULLS (n FOR variable IN ({_CELLS})) GROUP BY ALL
),
offers AS (SELECT cip, UNITID FROM cells WHERE cip IN (SELECT cip FROM stem) GROUP BY ALL HAVING sum(n) > 0),
own AS (SELECT UNITID, variable, coalesce(sum(n), 0) AS n FROM cells GROUP BY ALL),
r AS (
  SELECT o.cip, w.variable, count(*) AS institutions, CAST(sum(w.n) AS BIGINT) AS reached, CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS field
  FROM offers o JOIN own w USING (UNITID) LEFT JOIN cells c ON c.UNITID = o.UNITID AND c.cip = o.cip AND c.variable = w.variable
  GROUP BY ALL
),
g AS (SELECT variable, CAST(sum(n) AS BIGINT) AS total FROM own GROUP BY ALL)
SELECT cip, variable, institutions, total, reached, field, reached / nullif(total, 0) AS access, field / nullif(reached, 0) AS uptake,
       access / nullif(sum(reached) OVER f / nullif(sum(total) OVER f, 0), 0),
       uptake / nullif(sum(field) OVER f / nullif(sum(reached) OVER f, 0), 0)
FROM r JOIN g USING (variable) WINDOW f AS (PARTITION BY cip)"""

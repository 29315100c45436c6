"""Field-level views of one year's STEM awards: the leading fields of each race group, the balance of
women and men within each field for one race group, and the race mix of each field family (the
two-digit series of the field code, such as 14 for engineering or 11 for computer science).

Both aggregate the year's current STEM first-major facts per field first (partial aggregation absorbs a
field that holds a large share of all rows), so the ranking window and the shares run on at most one row
per field and variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import CORE_AWARD_CODES, DEFAULT_YEAR, race_total_columns
from awardlens.operators.aggregate import share_within, wide_sums
from awardlens.operators.joins import lookup
from awardlens.operators.reshape import present_columns, to_long
from awardlens.plans.composition import stem_facts, stem_first_majors
from awardlens.plans.keys import demographic_key
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, STEM_CTE, race_sql, sql_in
from awardlens.sources.tables import load_tables


def stem_top_fields_by_race(
    facts: DataFrame, stem_codes: DataFrame, year: int = DEFAULT_YEAR, top: int = 10
) -> DataFrame:
    """For each race total variable, the ``top`` STEM fields with the most first-major awards in ``year``.

    Ties are broken by field code. Columns: variable, race, rank, cip, awards.
    """
    f = stem_first_majors(facts, stem_codes, [year])
    cols = present_columns(f, race_total_columns())
    long = to_long(wide_sums(f, ["cip"], cols), ["cip"], cols, "variable", "awards")
    w = Window.partitionBy("variable").orderBy(F.col("awards").desc_nulls_last(), F.col("cip"))
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    demo = demographic_key(facts.sparkSession, cols).select("variable", "race")
    return lookup(ranked, demo, ["variable"], ["variable"]).select("variable", "race", "rank", "cip", "awards")


def field_sex_balance(
    facts: DataFrame, stem_codes: DataFrame, year: int = DEFAULT_YEAR, race: str = "BKAA"
) -> DataFrame:
    """Per STEM field and core award level in ``year``: one race group's men and women and the women's share.

    Columns: cip, award, men, women, women_share (NULL when the group has no awards there).
    """
    f = stem_first_majors(facts, stem_codes, [year]).where(F.col("award").isin(CORE_AWARD_CODES))
    men, women = f"C{race}M", f"C{race}W"
    sums = f.groupBy("cip", "award").agg(F.sum(men).alias("men"), F.sum(women).alias("women"))
    both = F.coalesce(F.col("men"), F.lit(0)) + F.coalesce(F.col("women"), F.lit(0))
    return sums.select("cip", "award", "men", "women", try_divide(F.col("women"), both).alias("women_share"))


def stem_family_composition(facts: DataFrame, stem_codes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per STEM field family (two-digit series of the field code) and race total variable in ``year``.

    Columns: family, variable, race, awards (first-major awards summed over all award levels), share (of
    the family's awards over the race total variables; NULL when that is 0).
    """
    f = stem_first_majors(facts, stem_codes, [year]).withColumn("family", F.substring("cip", 1, 2))
    cols = present_columns(f, race_total_columns())
    long = to_long(wide_sums(f, ["family"], cols), ["family"], cols, "variable", "awards")
    demo = demographic_key(facts.sparkSession, cols).select("variable", "race")
    return lookup(long, demo, ["variable"], ["variable"]).select(
        "family", "variable", "race", "awards", share_within("awards", ["family"]).alias("share")
    )


def run_stem_family_composition(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return stem_family_composition(stem_facts(t, [year]), t.stem_codes, year)


def run_stem_top_fields_by_race(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return stem_top_fields_by_race(stem_facts(t, [year]), t.stem_codes, year)


def run_field_sex_balance(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return field_sex_balance(stem_facts(t, [year]), t.stem_codes, year)


_STEM_2022 = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
facts AS (
  SELECT * FROM current_facts WHERE MAJORNUM = 1 AND year = 2022 AND cip IN (SELECT cip FROM stem)
)"""

STEM_TOP_FIELDS_BY_RACE_SQL = (
    _STEM_2022
    + f""",
narrow AS (SELECT cip, {", ".join(race_total_columns())} FROM facts),
long AS (SELECT * FROM narrow UNPIVOT INCLUDE NULLS (v FOR variable IN ({", ".join(race_total_columns())}))),
sums AS (SELECT cip, variable, CAST(sum(v) AS BIGINT) AS awards FROM long GROUP BY cip, variable),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY variable ORDER BY awards DESC NULLS LAST, cip) AS INTEGER) AS rank
  FROM sums
)
SELECT variable, {race_sql('variable')} AS race, rank, cip, awards FROM ranked WHERE rank <= 10"""
)

FIELD_SEX_BALANCE_SQL = (
    _STEM_2022
    + f""",
sums AS (
  SELECT cip, award, CAST(sum(CBKAAM) AS BIGINT) AS men, CAST(sum(CBKAAW) AS BIGINT) AS women FROM facts
  WHERE award IN {sql_in(CORE_AWARD_CODES)} GROUP BY cip, award
)
SELECT cip, award, men, women,
       CASE WHEN coalesce(men, 0) + coalesce(women, 0) <> 0 THEN women / (coalesce(men, 0) + coalesce(women, 0)) END
FROM sums"""
)

STEM_FAMILY_COMPOSITION_SQL = (
    _STEM_2022
    + f""",
narrow AS (SELECT substr(cip, 1, 2) AS family, {", ".join(race_total_columns())} FROM facts),
long AS (SELECT * FROM narrow UNPIVOT INCLUDE NULLS (v FOR variable IN ({", ".join(race_total_columns())}))),
sums AS (SELECT family, variable, CAST(sum(v) AS BIGINT) AS awards FROM long GROUP BY family, variable)
SELECT family, variable, {race_sql('variable')} AS race, awards,
       CASE WHEN sum(awards) OVER (PARTITION BY family) <> 0 THEN awards / sum(awards) OVER (PARTITION BY family) END
FROM sums"""
)

"""Multi-year trends: the cleaned long panel and the shares of chosen race groups per award and year.

Shares are taken on sums: facts are aggregated per award level and year with one sum per count column
(partial aggregation, then a shuffle of a few partial rows per task), and only the aggregated rows are
unpivoted and divided. Filters on year, major number, field and award level reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import position_in, try_divide
from awardlens.functions.vocab import (
    ALL_FIELDS_CIP,
    CORE_AWARD_CODES,
    DEFAULT_YEAR,
    PANEL_FIRST_YEAR,
    PANEL_LAST_YEAR,
    TREND_LABEL_ORDER,
    race_count_columns,
    race_total_columns,
    sex_split_columns,
)
from awardlens.operators.aggregate import wide_sums
from awardlens.operators.joins import flag_codes, keep_codes, lookup
from awardlens.operators.reshape import present_columns, to_long
from awardlens.plans.facts import current_facts, facts_in_years, require_years, with_canonical_codes
from awardlens.plans.keys import award_key, demographic_key, stem_code_list
from awardlens.plans.sql_common import (
    AWARD_KEY_CTE,
    CURRENT_FACTS_CTE,
    STEM_CTE,
    race_sql,
    sex_sql,
    sql_in,
    sql_list,
)
from awardlens.sources.tables import load_tables

MEASURES = {"by_sex": sex_split_columns, "totals": race_total_columns}


def measure_columns(measures: str) -> list[str]:
    """Count columns of a panel: ``by_sex`` (men and women) or ``totals``; never both, which double-counts."""
    if measures not in MEASURES:
        raise ValueError(f"measures must be one of {sorted(MEASURES)}, not {measures!r}")
    return MEASURES[measures]()


def core_first_majors(facts: DataFrame) -> DataFrame:
    """First-major facts of a valid field other than the all-fields total, at a core award level."""
    return facts.where(
        (F.col("MAJORNUM") == 1)
        & F.col("cip").isNotNull()
        & (F.col("cip") != ALL_FIELDS_CIP)
        & F.col("award").isin(CORE_AWARD_CODES)
    )


def yearly_long(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's kept facts in long form over the 27 race count columns."""
    kept = core_first_majors(facts.where(F.col("year") == year))
    cols = present_columns(kept, race_count_columns())
    return to_long(kept, ["UNITID", "cip", "award", "year"], cols, "variable", "values")


def panel_facts(
    facts: DataFrame, first_year: int = PANEL_FIRST_YEAR, last_year: int = PANEL_LAST_YEAR, check: bool = True
) -> DataFrame:
    """Kept facts of every year in the range; with ``check``, a year without kept rows is an error."""
    return facts_in_years(core_first_majors(facts), first_year, last_year, check)


def panel_source(
    completions: DataFrame, first_year: int, last_year: int, cip_codes: DataFrame | None = None
) -> DataFrame:
    """Current facts a panel keeps, filtered before the revision shuffle, after checking every year has
    kept rows (a pruned scan of the raw rows, which have the same years). ``cip_codes`` (a ``cip`` table
    of a bounded code domain, such as the STEM list) also restricts the fields before the shuffle."""
    require_years(core_first_majors(with_canonical_codes(completions)), first_year, last_year)
    return current_facts(
        completions,
        years=range(first_year, last_year + 1),
        majornum=1,
        awards=CORE_AWARD_CODES,
        cip_codes=cip_codes,
    )


def degree_panel(
    facts: DataFrame,
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    measures: str = "by_sex",
    check: bool = True,
) -> DataFrame:
    """The multi-year long panel over the chosen measure columns."""
    kept = panel_facts(facts, first_year, last_year, check)
    cols = present_columns(kept, measure_columns(measures))
    return to_long(kept, ["UNITID", "cip", "award", "year"], cols, "variable", "values")


def trend_labels(frequencies: DataFrame) -> DataFrame:
    """Per year and award code: the trimmed label, doctoral labels folded into ``PhD``, and its order."""
    key = award_key(frequencies)
    per = key.groupBy("year", "codevalue").agg(F.min(F.trim("valuelabel")).alias("_l"))
    label = F.when(F.col("_l").contains("Doctor"), F.lit("PhD")).otherwise(F.col("_l"))
    return per.select(
        "year", "codevalue", label.alias("valuelabel"), position_in(label, TREND_LABEL_ORDER).alias("label_order")
    )


def panel_shares(kept: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Per award, year and variable: ``TTl`` (sum, NULL cells skipped) and ``sum_frac`` of the award-year total."""
    measure_cols = present_columns(kept, measure_cols)
    sums = wide_sums(kept, ["award", "year"], measure_cols)
    long = to_long(sums, ["award", "year"], measure_cols, "variable", "TTl")
    total = F.sum("TTl").over(Window.partitionBy("award", "year"))
    return long.withColumn("sum_frac", try_divide(F.col("TTl"), total))


def share_trend(
    facts: DataFrame,
    frequencies: DataFrame,
    variables: Sequence[str] = ("CBKAAM", "CBKAAW"),
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    check: bool = True,
) -> DataFrame:
    """Chosen variables' share of each award level and year over the all-fields sex-split panel.

    Shares are taken over all 18 sex-split variables before the chosen ones are kept.
    """
    shares = panel_shares(panel_facts(facts, first_year, last_year, check), measure_columns("by_sex"))
    chosen = shares.where(F.col("variable").isin(list(variables)))
    labelled = lookup(chosen, trend_labels(frequencies), ["year", "award"], ["year", "codevalue"])
    return labelled.select("award", "year", "variable", "TTl", "sum_frac", "valuelabel", "label_order")


def sex_split_trend(
    facts: DataFrame,
    frequencies: DataFrame,
    race: str = "BKAA",
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    check: bool = True,
) -> DataFrame:
    """Men's and women's shares of each core award per year for one race, with women / men."""
    men, women = f"C{race}M", f"C{race}W"
    trend = share_trend(facts, frequencies, [men, women], first_year, last_year, check)
    w = Window.partitionBy("award", "year")
    men_ttl = F.max(F.when(F.col("variable") == men, F.col("TTl"))).over(w)
    women_ttl = F.max(F.when(F.col("variable") == women, F.col("TTl"))).over(w)
    return trend.withColumn("ratio", try_divide(women_ttl, men_ttl)).select(
        "award", "year", "variable", "TTl", "sum_frac", "ratio", "valuelabel"
    )


def stem_share_trend(
    facts: DataFrame,
    stem_codes: DataFrame,
    frequencies: DataFrame,
    variable: str = "CBKAAT",
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    check: bool = True,
) -> DataFrame:
    """One race total's share of STEM core awards per award level and year, with labels and decoding."""
    return stem_share_panels(facts, stem_codes, frequencies, [variable], first_year, last_year, check)


def stem_share_panels(
    facts: DataFrame,
    stem_codes: DataFrame,
    frequencies: DataFrame,
    variables: Sequence[str] | None = None,
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    check: bool = True,
) -> DataFrame:
    """The STEM share trend of several race totals (all nine if None) at once: one panel per race group.

    The panel is summed once for all variables; shares are always over all nine race totals.
    """
    variables = list(variables) if variables is not None else race_total_columns()
    kept = keep_codes(panel_facts(facts, first_year, last_year, check), "cip", stem_code_list(stem_codes))
    shares = panel_shares(kept, race_total_columns()).where(F.col("variable").isin(variables))
    labelled = lookup(shares, trend_labels(frequencies), ["year", "award"], ["year", "codevalue"])
    decoded = lookup(labelled, demographic_key(facts.sparkSession, variables), ["variable"], ["variable"])
    return decoded.select(
        "award", "year", "variable", "TTl", "sum_frac", "valuelabel", "label_order", "race", "sex", "combined"
    )


def stem_share_change(
    panels: DataFrame, first_year: int = PANEL_FIRST_YEAR, last_year: int = PANEL_LAST_YEAR
) -> DataFrame:
    """Per award code and race total: STEM share in ``first_year`` and ``last_year`` and the change.

    ``panels`` is the output of ``stem_share_panels``; the label is that of ``last_year``. Columns: award,
    variable, race, valuelabel, first_share, last_share, change (NULL when either share is NULL).
    """

    def at(year: int, c: str) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(c)))

    per = panels.groupBy("award", "variable", "race").agg(
        at(last_year, "valuelabel").alias("valuelabel"),
        at(first_year, "sum_frac").alias("first_share"),
        at(last_year, "sum_frac").alias("last_share"),
    )
    return per.withColumn("change", F.col("last_share") - F.col("first_share"))


def family_share_trend(
    facts: DataFrame,
    stem_codes: DataFrame,
    variable: str = "CBKAAT",
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    check: bool = True,
) -> DataFrame:
    """One race total's share of STEM core awards per field family (two-digit series) and year.

    Columns: family, year, variable, awards (the variable's sum), total (sum over the nine race totals),
    share (NULL when total is 0). The panel is summed once per family and year with partial aggregation.
    """
    kept = keep_codes(panel_facts(facts, first_year, last_year, check), "cip", stem_code_list(stem_codes))
    cols = present_columns(kept, race_total_columns())
    sums = wide_sums(kept.withColumn("family", F.substring("cip", 1, 2)), ["family", "year"], cols)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0).cast("long"))
    return sums.select(
        "family",
        "year",
        F.lit(variable).alias("variable"),
        F.col(variable).alias("awards"),
        total.alias("total"),
        try_divide(F.col(variable), total).alias("share"),
    )


def stem_fraction_by_race(facts: DataFrame, stem_codes: DataFrame) -> DataFrame:
    """Per award, year and race total: all core awards, those in STEM fields, and the STEM fraction."""
    kept = flag_codes(core_first_majors(facts), "cip", stem_code_list(stem_codes), "_stem")
    cols = present_columns(kept, race_total_columns())
    sums = kept.groupBy("award", "year").agg(
        *[F.sum(c).alias(c) for c in cols],
        *[F.sum(F.when(F.col("_stem"), F.col(c))).alias(f"_s_{c}") for c in cols],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("variable"), F.col(c).alias("all_awards"), F.col(f"_s_{c}").alias("stem_awards"))
            for c in cols
        ]
    )
    long = sums.select("award", "year", F.inline(pairs))
    return long.withColumn("stem_frac", try_divide(F.col("stem_awards"), F.col("all_awards")))


def stem_total_awards_by_year(
    facts: DataFrame, stem_codes: DataFrame, years: DataFrame | None = None
) -> DataFrame:
    """Per year present: total STEM first-major awards (nine race totals) and the number of facts.

    ``years`` lists the years to report (default: those of ``facts``); years without STEM facts get 0.
    """
    stem = keep_codes(facts.where(F.col("MAJORNUM") == 1), "cip", stem_code_list(stem_codes))
    cols = present_columns(stem, race_total_columns())
    per_year = stem.groupBy("year").agg(
        F.count(F.lit(1)).alias("facts"), *[F.sum(c).alias(c) for c in cols]
    )
    awards = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0).cast("long"))
    years = (years if years is not None else facts).select("year").distinct()
    joined = years.join(per_year, "year", "left")
    return joined.select(
        "year",
        F.coalesce(awards, F.lit(0)).cast("long").alias("awards"),
        F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts"),
    )


def run_yearly_long(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    completions = load_tables(spark, folder).completions
    facts = current_facts(completions, years=[year], majornum=1, awards=CORE_AWARD_CODES)
    return yearly_long(facts, year)


def run_degree_panel(
    spark: SparkSession,
    folder: str,
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = PANEL_LAST_YEAR,
    measures: str = "by_sex",
) -> DataFrame:
    completions = load_tables(spark, folder).completions
    facts = panel_source(completions, first_year, last_year)
    return degree_panel(facts, first_year, last_year, measures, check=False)


def run_share_trend(spark: SparkSession, folder: str, variables: Sequence[str] = ("CBKAAM", "CBKAAW")) -> DataFrame:
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, PANEL_FIRST_YEAR, PANEL_LAST_YEAR)
    return share_trend(facts, t.frequencies, variables, check=False)


def run_sex_split_trend(spark: SparkSession, folder: str, race: str = "BKAA") -> DataFrame:
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, PANEL_FIRST_YEAR, PANEL_LAST_YEAR)
    return sex_split_trend(facts, t.frequencies, race, check=False)


def run_stem_sex_split_trend(spark: SparkSession, folder: str, race: str = "BKAA") -> DataFrame:
    """Men's and women's shares of STEM core awards per year for one race: the sex split on STEM fields only."""
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, PANEL_FIRST_YEAR, PANEL_LAST_YEAR, stem_code_list(t.stem_codes))
    return sex_split_trend(facts, t.frequencies, race, check=False)


def run_stem_share_trend(spark: SparkSession, folder: str, variable: str = "CBKAAT") -> DataFrame:
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, PANEL_FIRST_YEAR, PANEL_LAST_YEAR, stem_code_list(t.stem_codes))
    return stem_share_trend(facts, t.stem_codes, t.frequencies, variable, check=False)


def run_stem_share_trend_by_race(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, PANEL_FIRST_YEAR, PANEL_LAST_YEAR, stem_code_list(t.stem_codes))
    return stem_share_panels(facts, t.stem_codes, t.frequencies, None, check=False)


def run_stem_share_change(spark: SparkSession, folder: str) -> DataFrame:
    return stem_share_change(run_stem_share_trend_by_race(spark, folder))


def run_family_share_trend(spark: SparkSession, folder: str, variable: str = "CBKAAT") -> DataFrame:
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, PANEL_FIRST_YEAR, PANEL_LAST_YEAR, stem_code_list(t.stem_codes))
    return family_share_trend(facts, t.stem_codes, variable, check=False)


def run_stem_fraction_by_race(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    facts = current_facts(t.completions, majornum=1, awards=CORE_AWARD_CODES)
    return stem_fraction_by_race(facts, t.stem_codes)


def run_stem_total_awards_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    facts = current_facts(t.completions, majornum=1, cip_codes=stem_code_list(t.stem_codes))
    return stem_total_awards_by_year(facts, t.stem_codes, t.completions)


# ---------------------------------------------------------------------------------------------------------
# DuckDB SQL stating the same results over the stored tables (default parameters).

_KEPT = f"""kept AS (
  SELECT * FROM current_facts
  WHERE MAJORNUM = 1 AND cip IS NOT NULL AND cip <> '{ALL_FIELDS_CIP}' AND award IN {sql_in(CORE_AWARD_CODES)}
)"""

_LABELS = f"""labels AS (
  SELECT year, codevalue,
         CASE WHEN contains(l, 'Doctor') THEN 'PhD' ELSE l END AS valuelabel,
         CAST(nullif(coalesce(list_position({sql_list(TREND_LABEL_ORDER)},
              CASE WHEN contains(l, 'Doctor') THEN 'PhD' ELSE l END), 0), 0) AS INTEGER) AS label_order
  FROM (SELECT year, codevalue, min(trim(valuelabel)) AS l FROM award_key GROUP BY year, codevalue)
)"""


def _unpivot(source: str, ids: str, cols: list[str], value: str = '"values"') -> str:
    return f"SELECT {ids}, variable, {value} FROM (SELECT {ids}, {', '.join(cols)} FROM {source}) " \
        f"UNPIVOT INCLUDE NULLS ({value} FOR variable IN ({', '.join(cols)}))"


YEARLY_LONG_SQL = f"""WITH {CURRENT_FACTS_CTE}, {_KEPT}
{_unpivot("kept WHERE year = 2022", "UNITID, cip, award, year", race_count_columns())}"""

DEGREE_PANEL_SQL = f"""WITH {CURRENT_FACTS_CTE}, {_KEPT}
{_unpivot("kept WHERE year BETWEEN 2011 AND 2022", "UNITID, cip, award, year", sex_split_columns())}"""


def _share_sql(source: str, cols: list[str]) -> str:
    return f"""long AS ({_unpivot(source, "award, year", cols)}),
sums AS (SELECT award, year, variable, CAST(sum("values") AS BIGINT) AS TTl FROM long GROUP BY award, year, variable),
shares AS (
  SELECT *, CASE WHEN sum(TTl) OVER (PARTITION BY award, year) <> 0
                 THEN TTl / sum(TTl) OVER (PARTITION BY award, year) END AS sum_frac FROM sums
)"""


SHARE_TREND_SQL = f"""WITH {CURRENT_FACTS_CTE}, {AWARD_KEY_CTE}, {_KEPT}, {_LABELS},
{_share_sql("kept WHERE year BETWEEN 2011 AND 2022", sex_split_columns())}
SELECT s.award, s.year, s.variable, s.TTl, s.sum_frac, l.valuelabel, l.label_order
FROM shares s LEFT JOIN labels l ON l.year = s.year AND l.codevalue = s.award
WHERE s.variable IN ('CBKAAM', 'CBKAAW')"""

def _sex_split_trend_sql(stem_only: bool) -> str:
    stem = f"{STEM_CTE}, " if stem_only else ""
    source = "kept WHERE year BETWEEN 2011 AND 2022" + (" AND cip IN (SELECT cip FROM stem)" if stem_only else "")
    return f"""WITH {CURRENT_FACTS_CTE}, {AWARD_KEY_CTE}, {stem}{_KEPT}, {_LABELS},
{_share_sql(source, sex_split_columns())},
chosen AS (SELECT * FROM shares WHERE variable IN ('CBKAAM', 'CBKAAW'))
SELECT s.award, s.year, s.variable, s.TTl, s.sum_frac,
       CASE WHEN max(CASE WHEN variable = 'CBKAAM' THEN TTl END) OVER (PARTITION BY s.award, s.year) <> 0
            THEN max(CASE WHEN variable = 'CBKAAW' THEN TTl END) OVER (PARTITION BY s.award, s.year)
               / max(CASE WHEN variable = 'CBKAAM' THEN TTl END) OVER (PARTITION BY s.award, s.year) END AS ratio,
       l.valuelabel
FROM chosen s LEFT JOIN labels l ON l.year = s.year AND l.codevalue = s.award"""


SEX_SPLIT_TREND_SQL = _sex_split_trend_sql(stem_only=False)

STEM_SEX_SPLIT_TREND_SQL = _sex_split_trend_sql(stem_only=True)


def _stem_share_trend_sql(variable_filter: str) -> str:
    return f"""WITH {CURRENT_FACTS_CTE}, {AWARD_KEY_CTE}, {STEM_CTE}, {_KEPT}, {_LABELS},
{_share_sql("kept WHERE year BETWEEN 2011 AND 2022 AND cip IN (SELECT cip FROM stem)", race_total_columns())}
SELECT s.award, s.year, s.variable, s.TTl, s.sum_frac, l.valuelabel, l.label_order,
       {race_sql('s.variable')} AS race, {sex_sql('s.variable')} AS sex,
       {race_sql('s.variable')} || '_' || {sex_sql('s.variable')} AS combined
FROM shares s LEFT JOIN labels l ON l.year = s.year AND l.codevalue = s.award
{variable_filter}"""


STEM_SHARE_TREND_SQL = _stem_share_trend_sql("WHERE s.variable = 'CBKAAT'")

STEM_SHARE_TREND_BY_RACE_SQL = _stem_share_trend_sql("")

STEM_SHARE_CHANGE_SQL = f"""
SELECT award, variable, race, max(valuelabel) FILTER (WHERE year = 2022) AS valuelabel,
       max(sum_frac) FILTER (WHERE year = 2011) AS first_share,
       max(sum_frac) FILTER (WHERE year = 2022) AS last_share,
       max(sum_frac) FILTER (WHERE year = 2022) - max(sum_frac) FILTER (WHERE year = 2011) AS change
FROM ({STEM_SHARE_TREND_BY_RACE_SQL}) GROUP BY award, variable, race"""

FAMILY_SHARE_TREND_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE}, {_KEPT},
fam AS (
  SELECT substr(cip, 1, 2) AS family, year, CAST(sum(CBKAAT) AS BIGINT) AS awards,
         CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in race_total_columns())}) AS BIGINT) AS total
  FROM kept WHERE year BETWEEN 2011 AND 2022 AND cip IN (SELECT cip FROM stem) GROUP BY substr(cip, 1, 2), year
)
SELECT family, year, 'CBKAAT' AS variable, awards, total, CASE WHEN total <> 0 THEN awards / total END AS share
FROM fam"""

STEM_FRACTION_BY_RACE_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE}, {_KEPT},
flagged AS (SELECT *, cip IN (SELECT cip FROM stem) AS is_stem FROM kept),
long AS ({_unpivot("flagged", "award, year, is_stem", race_total_columns())})
SELECT award, year, variable, CAST(sum("values") AS BIGINT) AS all_awards,
       CAST(sum("values") FILTER (WHERE is_stem) AS BIGINT) AS stem_awards,
       CASE WHEN sum("values") <> 0 THEN sum("values") FILTER (WHERE is_stem) / sum("values") END AS stem_frac
FROM long GROUP BY award, year, variable"""

STEM_TOTAL_AWARDS_BY_YEAR_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
stem_facts AS (SELECT * FROM current_facts WHERE MAJORNUM = 1 AND cip IN (SELECT cip FROM stem)),
per AS (
  SELECT year, count(*) AS facts, sum({" + ".join(f"coalesce({c}, 0)" for c in race_total_columns())}) AS awards
  FROM stem_facts GROUP BY year
)
SELECT y.year, CAST(coalesce(per.awards, 0) AS BIGINT), CAST(coalesce(per.facts, 0) AS BIGINT)
FROM (SELECT DISTINCT year FROM completions) y LEFT JOIN per ON per.year = y.year"""

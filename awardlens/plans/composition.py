"""The award-by-race composition of STEM completions, and the tables its charts show.

The flagship plan is: current facts of the year -> first majors -> semi join with the broadcast STEM code
set -> per-award sums of the race columns (partial aggregation, then one shuffle of at most a few
hundred partial rows per task) -> unpivot of the aggregated rows -> share within the award -> broadcast
joins with the award labels and the demographic key. Nothing but aggregated rows is unpivoted, windowed
or joined after the fact scan, so the plan's cost is one pass over the year's facts plus the revision
shuffle of ``current_facts``.

Internally the short award label is ``award_label``; the public outputs name it ``Award`` next to the
two-digit code ``award`` unless both are there: column names ignore case, so the label then stays ``award_label``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import in_levels, not_in, position_in, try_divide
from awardlens.functions.vocab import (
    ACADEMIC_ORDER,
    AWARD_COLUMN_NAMES,
    BAR_ORDER,
    CORE_AWARDS,
    DEFAULT_YEAR,
    OMITTED_RACES,
    RACE_ORDER,
    race_count_columns,
    race_total_columns,
    sex_split_columns,
)
from awardlens.operators.aggregate import column_totals, share_within, six_number_summary, wide_sums
from awardlens.operators.joins import keep_codes, lookup
from awardlens.operators.reshape import present_columns, to_long, to_matrix, transpose_matrix
from awardlens.operators.segments import allocate_cells, fill_segments, stack_segments
from awardlens.plans.facts import current_facts
from awardlens.plans.keys import award_key, award_labels_by_code, demographic_key, stem_code_list
from awardlens.plans.sql_common import (
    ACADEMIC_LIST_SQL,
    AWARD_KEY_CTE,
    CURRENT_FACTS_CTE,
    STEM_CTE,
    race_sql,
    sex_sql,
    sql_in,
    sql_list,
)
from awardlens.sources.tables import Tables, load_tables

# Labels of the cross-tab: academic order without Doctor_other.
MATRIX_LEVELS = [a for a in ACADEMIC_ORDER if a != "Doctor_other"]


def stem_first_majors(facts: DataFrame, stem_codes: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Current first-major facts of the given years (all if None) whose field is on the STEM list."""
    f = facts.where(F.col("MAJORNUM") == 1)
    if years is not None:
        f = f.where(F.col("year").isin(list(years)))
    return keep_codes(f, "cip", stem_code_list(stem_codes))


def stem_long(facts: DataFrame, stem_codes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per STEM first-major fact of ``year`` and race count column (27), cells as stored."""
    f = stem_first_majors(facts, stem_codes, [year])
    return to_long(f, ["UNITID", "cip", "award"], present_columns(f, race_count_columns()), "variable", "values")


def total_awards(facts: DataFrame, stem_codes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: the sum of the nine race totals over the year's STEM first-major facts (0 if none)."""
    f = stem_first_majors(facts, stem_codes, [year])
    cols = present_columns(f, race_total_columns())
    sums = column_totals(f, cols)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0).cast("long"))
    return sums.select(total.cast("long").alias("awards"))


def composition(
    facts: DataFrame,
    stem_codes: DataFrame,
    frequencies: DataFrame,
    years: Sequence[int] | None = (DEFAULT_YEAR,),
    variables: Sequence[str] | None = None,
    skip_nulls: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """STEM first-major awards per year, award code and count variable, with shares and labels.

    Columns: the ``by`` columns (extra grouping keys of the facts, if any), year, award, variable,
    var_total (sum; NULL cells are skipped, or with ``skip_nulls=False`` make the total NULL), var_frac
    (share of the award code's total over ``variables`` within the same ``by`` values, NULL if that is 0),
    award_label (the year's short label if it is in academic order, else NULL), award_order, race, sex,
    combined.
    """
    spark = facts.sparkSession
    variables = present_columns(facts, variables or race_total_columns())
    first_majors = stem_first_majors(facts, stem_codes, years)
    keys = [*by, "year", "award"]
    sums = wide_sums(first_majors, keys, variables, skip_nulls=skip_nulls)
    long = to_long(sums, keys, variables, "variable", "var_total")
    shares = long.withColumn("var_frac", share_within("var_total", keys))
    key = award_key(frequencies)
    if years is not None:
        key = key.where(F.col("year").isin(list(years)))
    labels = award_labels_by_code(key).select("year", "codevalue", F.col("Award").alias("_label"))
    labelled = lookup(shares, labels, ["year", "award"], ["year", "codevalue"])
    labelled = (
        labelled.withColumn("award_label", in_levels("_label", ACADEMIC_ORDER))
        .withColumn("award_order", position_in("award_label", ACADEMIC_ORDER))
        .drop("_label")
    )
    return lookup(labelled, demographic_key(spark, variables), ["variable"], ["variable"])


def award_race_share(
    facts: DataFrame, stem_codes: DataFrame, frequencies: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The flagship composition of one year, with the public column names."""
    comp = composition(facts, stem_codes, frequencies, [year])
    return comp.select(
        "award", "variable", "var_total", "var_frac",
        "award_label", "award_order", "race", "sex", "combined",
    )


def award_totals(comp: DataFrame) -> DataFrame:
    """Awards per short label (NULL label is one row), with position 1 for the largest."""
    t = comp.groupBy("award_label").agg(F.sum("var_total").alias("total"))
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("award_label").asc_nulls_last())
    return t.select(F.col("award_label").alias("Award"), "total", F.row_number().over(w).alias("position"))


def award_bars(comp: DataFrame) -> DataFrame:
    """Bar length per label, without NULL and Doctor_other, with the bar's place in the chart."""
    kept = comp.where(F.col("award_label").isNotNull() & (F.col("award_label") != "Doctor_other"))
    t = kept.groupBy("award_label").agg(F.sum("var_total").alias("length"))
    return t.select(
        F.col("award_label").alias("Award"), "length", position_in("award_label", BAR_ORDER).alias("bar_order")
    )


def award_race_stack(comp: DataFrame) -> DataFrame:
    """Race segments of each label's bar, stacked in ascending variable order."""
    per = (
        comp.where(F.col("award_label").isNotNull())
        .groupBy("award_label", "variable")
        .agg(F.first("race").alias("race"), F.sum("var_total").alias("var_total"))
    )
    stacked = stack_segments(per, ["award_label"], ["variable"], "var_total")
    return stacked.select(
        F.col("award_label").alias("Award"), "variable", "race", "var_total", "seg_start", "seg_end"
    )


def race_totals(comp: DataFrame) -> DataFrame:
    """Core-degree awards per race, without the omitted groups, largest first."""
    t = (
        comp.where(F.col("award_label").isin(CORE_AWARDS))
        .groupBy("race")
        .agg(F.sum("var_total").alias("val"))
        .where(not_in("race", OMITTED_RACES))
        .withColumn("race_order", position_in("race", RACE_ORDER))
    )
    w = Window.orderBy(
        F.col("val").desc_nulls_last(), F.col("race_order").asc_nulls_last(), F.col("race").asc_nulls_last()
    )
    return t.select("race", "val", "race_order", F.row_number().over(w).alias("position"))


def race_cells(totals: DataFrame) -> DataFrame:
    """``race_totals`` as whole cells out of 100 (largest remainders get the leftover cells)."""
    cells = allocate_cells(totals, "val", ["race_order", "race"], 100, "cells")
    return cells.select("race", "cells")


def award_fractions(comp: DataFrame) -> DataFrame:
    """Each label's share of all awards of the composition, largest first."""
    t = comp.groupBy("award_label").agg(F.sum("var_total").alias("Award_total"))
    w = Window.orderBy(F.col("Award_total").desc_nulls_last(), F.col("award_label").asc_nulls_last())
    return t.select(
        F.col("award_label").alias("Award"),
        "Award_total",
        try_divide(F.col("Award_total"), F.sum("Award_total").over(Window.partitionBy())).alias("Award_frac"),
        F.row_number().over(w).alias("position"),
    )


def award_total_summary(fractions: DataFrame) -> DataFrame:
    """Six-number summary of the per-label award totals."""
    return six_number_summary(fractions, "Award_total")


def abundance_matrix(comp: DataFrame) -> DataFrame:
    """Race variable by award label cross-tab (without Doctor_other), snake-case label columns."""
    labelled = comp.where(F.col("award_label").isNotNull())
    return to_matrix(labelled, "variable", "award_label", "var_total", MATRIX_LEVELS, AWARD_COLUMN_NAMES)


def abundance_margins(matrix: DataFrame) -> DataFrame:
    """Column totals of the cross-tab: one row per label, plus the smallest core-degree total."""
    cols = [AWARD_COLUMN_NAMES[a] for a in MATRIX_LEVELS]
    totals = to_long(column_totals(matrix, cols), [], cols, "_column", "total")
    label = F.create_map(*[F.lit(x) for a in MATRIX_LEVELS for x in (AWARD_COLUMN_NAMES[a], a)])
    with_label = totals.withColumn("Award", label[F.col("_column")])
    core_min = F.min(F.when(F.col("Award").isin(CORE_AWARDS), F.col("total"))).over(Window.partitionBy())
    return with_label.select("Award", "total", core_min.alias("min_total_core"))


def abundance_transpose(matrix: DataFrame) -> DataFrame:
    """The cross-tab turned round: one row per label, one column per race total variable."""
    cols = [AWARD_COLUMN_NAMES[a] for a in MATRIX_LEVELS]
    labels = {AWARD_COLUMN_NAMES[a]: a for a in MATRIX_LEVELS}
    return transpose_matrix(matrix, "variable", cols, "Award", race_total_columns(), labels)


def award_race_share_by_sex(
    facts: DataFrame, stem_codes: DataFrame, frequencies: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The composition over the 18 men and women columns; shares within the award code."""
    comp = composition(facts, stem_codes, frequencies, [year], sex_split_columns())
    return comp.select(
        "award", "variable", "var_total", "var_frac",
        "award_label", "award_order", "race", "sex",
    )


def award_race_share_all_years(facts: DataFrame, stem_codes: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The composition of every report year, each with its own code book, in one pass."""
    comp = composition(facts, stem_codes, frequencies, None)
    return comp.select(
        "year", "award", "variable", "var_total", "var_frac",
        "award_label", "award_order", "race",
    )


def award_race_fill(comp: DataFrame) -> DataFrame:
    """Filled segments of each label's bar after omitting three groups, races in ascending order."""
    per = (
        comp.where(F.col("award_label").isNotNull() & not_in("race", OMITTED_RACES))
        .groupBy("award_label", "race")
        .agg(F.sum("var_total").alias("var_total"))
    )
    filled = fill_segments(per, ["award_label"], ["race"], "var_total")
    return filled.select(F.col("award_label").alias("Award"), "race", "var_total", "fill_start", "fill_end")


def stem_facts(tables: Tables, years: Sequence[int] | None) -> DataFrame:
    """Current STEM first-major facts of ``years`` (all if None), filtered before the revision shuffle."""
    stem = stem_code_list(tables.stem_codes)
    return current_facts(tables.completions, years=years, majornum=1, cip_codes=stem)


def one_year(tables: Tables, year: int = DEFAULT_YEAR) -> DataFrame:
    """The internal composition of ``year`` from the stored tables."""
    return composition(stem_facts(tables, [year]), tables.stem_codes, tables.frequencies, [year])


def run_stem_long(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return stem_long(stem_facts(t, [year]), t.stem_codes, year)


def run_total_awards(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return total_awards(stem_facts(t, [year]), t.stem_codes, year)


def run_award_race_share(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return award_race_share(stem_facts(t, [year]), t.stem_codes, t.frequencies, year)


def run_award_race_share_by_sex(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return award_race_share_by_sex(stem_facts(t, [year]), t.stem_codes, t.frequencies, year)


def run_award_race_share_all_years(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return award_race_share_all_years(stem_facts(t, None), t.stem_codes, t.frequencies)


def run_award_totals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return award_totals(one_year(load_tables(spark, folder), year))


def run_award_bars(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return award_bars(one_year(load_tables(spark, folder), year))


def run_award_race_stack(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return award_race_stack(one_year(load_tables(spark, folder), year))


def run_award_race_fill(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return award_race_fill(one_year(load_tables(spark, folder), year))


def run_race_totals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return race_totals(one_year(load_tables(spark, folder), year))


def run_race_cells(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return race_cells(race_totals(one_year(load_tables(spark, folder), year)))


def run_award_fractions(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return award_fractions(one_year(load_tables(spark, folder), year))


def run_award_total_summary(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return award_total_summary(award_fractions(one_year(load_tables(spark, folder), year)))


def run_abundance_matrix(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return abundance_matrix(one_year(load_tables(spark, folder), year))


def run_abundance_margins(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return abundance_margins(abundance_matrix(one_year(load_tables(spark, folder), year)))


def run_abundance_transpose(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return abundance_transpose(abundance_matrix(one_year(load_tables(spark, folder), year)))


# ---------------------------------------------------------------------------------------------------------
# DuckDB SQL stating the same results over the stored tables (defaults: year 2022).

def composition_sql(year_filter: str, variables: list[str]) -> str:
    cols = ", ".join(variables)
    academic = sql_in(ACADEMIC_ORDER)
    return f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE}, {AWARD_KEY_CTE},
facts AS (
  SELECT * FROM current_facts WHERE MAJORNUM = 1 AND {year_filter} AND cip IN (SELECT cip FROM stem)
),
narrow AS (SELECT year, award, {cols} FROM facts),
long AS (SELECT * FROM narrow UNPIVOT INCLUDE NULLS ("values" FOR variable IN ({cols}))),
sums AS (
  SELECT year, award, variable, CAST(sum("values") AS BIGINT) AS var_total FROM long GROUP BY year, award, variable
),
shares AS (
  SELECT *, CASE WHEN sum(var_total) OVER w <> 0 THEN var_total / sum(var_total) OVER w END AS var_frac
  FROM sums WINDOW w AS (PARTITION BY year, award)
),
labels AS (SELECT year, codevalue, min(Award) AS Award FROM award_key GROUP BY year, codevalue),
comp0 AS (
  SELECT s.*, CASE WHEN l.Award IN {academic} THEN l.Award END AS award_label,
         {race_sql('s.variable')} AS race, {sex_sql('s.variable')} AS sex
  FROM shares s LEFT JOIN labels l ON s.year = l.year AND s.award = l.codevalue
),
comp AS (
  SELECT year, award, variable, var_total, var_frac, award_label,
         CAST(nullif(coalesce(list_position({ACADEMIC_LIST_SQL}, award_label), 0), 0) AS INTEGER) AS award_order,
         race, sex, race || '_' || sex AS combined
  FROM comp0
)"""


COMPOSITION_2022_CTE = composition_sql("year = 2022", race_total_columns())

AWARD_RACE_SHARE_SQL = (
    COMPOSITION_2022_CTE
    + "\nSELECT award, variable, var_total, var_frac, award_label, award_order, race, sex, combined FROM comp"
)

AWARD_RACE_SHARE_BY_SEX_SQL = (
    composition_sql("year = 2022", sex_split_columns())
    + "\nSELECT award, variable, var_total, var_frac, award_label, award_order, race, sex FROM comp"
)

AWARD_RACE_SHARE_ALL_YEARS_SQL = (
    composition_sql("TRUE", race_total_columns())
    + "\nSELECT year, award, variable, var_total, var_frac, award_label, award_order, race FROM comp"
)

STEM_LONG_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
facts AS (
  SELECT * FROM current_facts WHERE MAJORNUM = 1 AND year = 2022 AND cip IN (SELECT cip FROM stem)
),
narrow AS (SELECT UNITID, cip, award, {", ".join(race_count_columns())} FROM facts)
SELECT UNITID, cip, award, variable, "values"
FROM narrow UNPIVOT INCLUDE NULLS ("values" FOR variable IN ({", ".join(race_count_columns())}))"""

TOTAL_AWARDS_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
facts AS (
  SELECT * FROM current_facts WHERE MAJORNUM = 1 AND year = 2022 AND cip IN (SELECT cip FROM stem)
)
SELECT CAST(coalesce(sum({" + ".join(f"coalesce({c}, 0)" for c in race_total_columns())}), 0) AS BIGINT) AS awards
FROM facts"""

AWARD_TOTALS_SQL = (
    COMPOSITION_2022_CTE
    + """
SELECT award_label AS Award, CAST(sum(var_total) AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY sum(var_total) DESC NULLS LAST, award_label ASC NULLS LAST) AS INTEGER)
FROM comp GROUP BY award_label"""
)

AWARD_BARS_SQL = (
    COMPOSITION_2022_CTE
    + f"""
SELECT award_label AS Award, CAST(sum(var_total) AS BIGINT) AS length,
       CAST(nullif(coalesce(list_position({sql_list(BAR_ORDER)}, award_label), 0), 0) AS INTEGER) AS bar_order
FROM comp WHERE award_label IS NOT NULL AND award_label <> 'Doctor_other' GROUP BY award_label"""
)

AWARD_RACE_STACK_SQL = (
    COMPOSITION_2022_CTE
    + """,
per AS (
  SELECT award_label, variable, min(race) AS race, CAST(sum(var_total) AS BIGINT) AS var_total
  FROM comp WHERE award_label IS NOT NULL GROUP BY award_label, variable
)
SELECT award_label AS Award, variable, race, var_total,
       CAST(coalesce(sum(var_total) OVER (PARTITION BY award_label ORDER BY variable
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS seg_start,
       CAST(coalesce(sum(var_total) OVER (PARTITION BY award_label ORDER BY variable
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + coalesce(var_total, 0) AS BIGINT) AS seg_end
FROM per"""
)

_RACE_TOTALS_CTE = f""",
rt AS (
  SELECT race, CAST(sum(var_total) AS BIGINT) AS val FROM comp
  WHERE award_label IN {sql_in(CORE_AWARDS)} GROUP BY race
),
rt2 AS (
  SELECT race, val, CAST(nullif(coalesce(list_position({sql_list(RACE_ORDER)}, race), 0), 0) AS INTEGER) AS race_order
  FROM rt WHERE race IS NULL OR race NOT IN {sql_in(OMITTED_RACES)}
)"""

RACE_TOTALS_SQL = (
    COMPOSITION_2022_CTE
    + _RACE_TOTALS_CTE
    + """
SELECT race, val, race_order,
       CAST(row_number() OVER (ORDER BY val DESC NULLS LAST, race_order ASC NULLS LAST, race ASC NULLS LAST) AS INTEGER)
FROM rt2"""
)

RACE_CELLS_SQL = (
    COMPOSITION_2022_CTE
    + _RACE_TOTALS_CTE
    + """,
parts AS (
  SELECT *, sum(val) OVER () AS t FROM rt2
),
parts2 AS (
  SELECT *, CASE WHEN t <> 0 THEN (100 * val) // t END AS fl, CASE WHEN t <> 0 THEN (100 * val) % t END AS rem
  FROM parts
),
parts3 AS (
  SELECT *, 100 - sum(fl) OVER () AS missing,
         row_number() OVER (ORDER BY rem DESC NULLS LAST, race_order ASC NULLS LAST, race ASC NULLS LAST) AS rk
  FROM parts2
)
SELECT race, CAST(CASE WHEN t <> 0 THEN fl + CASE WHEN rk <= missing THEN 1 ELSE 0 END END AS INTEGER) AS cells
FROM parts3"""
)

AWARD_FRACTIONS_SQL = (
    COMPOSITION_2022_CTE
    + """,
ft AS (SELECT award_label, CAST(sum(var_total) AS BIGINT) AS Award_total FROM comp GROUP BY award_label)
SELECT award_label AS Award, Award_total,
       CASE WHEN sum(Award_total) OVER () <> 0 THEN Award_total / sum(Award_total) OVER () END AS Award_frac,
       CAST(row_number() OVER (ORDER BY Award_total DESC NULLS LAST, award_label ASC NULLS LAST) AS INTEGER)
FROM ft"""
)

AWARD_TOTAL_SUMMARY_SQL = (
    COMPOSITION_2022_CTE
    + """,
ft AS (SELECT award_label, CAST(sum(var_total) AS DOUBLE) AS x FROM comp GROUP BY award_label)
SELECT min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), avg(x), quantile_cont(x, 0.75), max(x) FROM ft"""
)

ABUNDANCE_MATRIX_SQL = (
    COMPOSITION_2022_CTE
    + "\nSELECT variable, "
    + ", ".join(
        f"CAST(sum(var_total) FILTER (WHERE award_label = '{a}') AS BIGINT) AS {AWARD_COLUMN_NAMES[a]}"
        for a in MATRIX_LEVELS
    )
    + "\nFROM comp WHERE award_label IS NOT NULL GROUP BY variable"
)

ABUNDANCE_MARGINS_SQL = (
    COMPOSITION_2022_CTE
    + f""",
m AS (
  SELECT award_label AS Award, CAST(sum(var_total) AS BIGINT) AS total FROM comp
  WHERE award_label IN {sql_in(MATRIX_LEVELS)} GROUP BY award_label
),
levels AS (SELECT unnest({sql_list(MATRIX_LEVELS)}) AS Award)
SELECT l.Award, m.total, min(CASE WHEN l.Award IN {sql_in(CORE_AWARDS)} THEN m.total END) OVER () AS min_total_core
FROM levels l LEFT JOIN m ON l.Award = m.Award"""
)

AWARD_RACE_FILL_SQL = (
    COMPOSITION_2022_CTE
    + f""",
per AS (
  SELECT award_label, race, CAST(sum(var_total) AS BIGINT) AS var_total FROM comp
  WHERE award_label IS NOT NULL AND (race IS NULL OR race NOT IN {sql_in(OMITTED_RACES)})
  GROUP BY award_label, race
),
seg AS (
  SELECT *, coalesce(sum(var_total) OVER (PARTITION BY award_label ORDER BY race
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s,
         sum(var_total) OVER (PARTITION BY award_label) AS bt
  FROM per
)
SELECT award_label AS Award, race, var_total,
       CASE WHEN bt <> 0 THEN s / bt END AS fill_start,
       CASE WHEN bt <> 0 THEN (s + coalesce(var_total, 0)) / bt END AS fill_end
FROM seg"""
)

ABUNDANCE_TRANSPOSE_SQL = (
    COMPOSITION_2022_CTE
    + f""",
per AS (
  SELECT award_label, """
    + ", ".join(f"CAST(sum(var_total) FILTER (WHERE variable = '{v}') AS BIGINT) AS {v}" for v in race_total_columns())
    + f"""
  FROM comp WHERE award_label IN {sql_in(MATRIX_LEVELS)} GROUP BY award_label
),
levels AS (SELECT unnest({sql_list(MATRIX_LEVELS)}) AS Award)
SELECT l.Award, """
    + ", ".join(f"per.{v}" for v in race_total_columns())
    + """
FROM levels l LEFT JOIN per ON per.award_label = l.Award"""
)

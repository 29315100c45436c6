"""Data-quality checks of the completion facts: repeats, revisions, damaged codes and inconsistent totals.

Row-level checks are column expressions evaluated during the scan; per-key checks group on the natural
key, whose partitions stay small however skewed fields or institutions are; per-year reports aggregate
those results once more (a few rows per year).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.codes import canonical_award
from awardlens.functions.vocab import ALL_FIELDS_CIP, RACE_CODES, RACE_NAMES, race_count_columns, race_total_columns
from awardlens.operators.joins import lookup
from awardlens.operators.revisions import latest_per_key
from awardlens.plans.facts import DEALT_BY, DEALT_KEY, FACT_KEY, REVISION_ORDER, current_facts, with_canonical_codes
from awardlens.plans.keys import award_key, award_labels_by_code
from awardlens.plans.sql_common import AWARD_KEY_CTE, CURRENT_FACTS_CTE, pad2_sql
from awardlens.sources.tables import load_tables


def _race_cells(race: str) -> tuple[Column, Column, Column]:
    return F.col(f"C{race}T"), F.col(f"C{race}M"), F.col(f"C{race}W")


def sex_split_broken(race: str) -> Column:
    """True when the race's total, men and women cells are all present and total differs from men + women."""
    t, m, w = _race_cells(race)
    return t.isNotNull() & m.isNotNull() & w.isNotNull() & (t != m + w)


def race_sum() -> Column:
    """Sum of the nine race totals (NULL if any is NULL)."""
    cols = [F.col(c) for c in race_total_columns()]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def total_broken() -> Column:
    """True when all nine race totals are present and the all-races total differs from their sum."""
    all_present = F.lit(True)
    for c in race_total_columns():
        all_present = all_present & F.col(c).isNotNull()
    return all_present & (F.col("CTOTALT") != race_sum())


def broken_sex_splits() -> Column:
    """The race cells of a row whose total disagrees with men + women (cells with a NULL are skipped)."""
    cells = F.array(
        *[
            F.struct(
                F.lit(RACE_NAMES[r]).alias("race"),
                F.col(f"C{r}T").alias("t"),
                F.col(f"C{r}M").alias("m"),
                F.col(f"C{r}W").alias("w"),
            )
            for r in RACE_CODES
        ]
    )
    return F.filter(
        cells, lambda x: x["t"].isNotNull() & x["m"].isNotNull() & x["w"].isNotNull() & (x["t"] != x["m"] + x["w"])
    )


def _listed(checked: DataFrame) -> DataFrame:
    out = checked.where(F.size("_broken") > 0).select(*FACT_KEY, F.inline("_broken"))
    return out.select(*FACT_KEY, "race", "t", "m", "w", (F.col("t") - F.col("m") - F.col("w")).alias("diff"))


def sex_split_mismatches(facts: DataFrame) -> DataFrame:
    """One row per fact and race whose total disagrees with men + women (cells with a NULL are skipped)."""
    return _listed(facts.withColumn("_broken", broken_sex_splits()))


def current_sex_split_mismatches(completions: DataFrame) -> DataFrame:
    """``sex_split_mismatches`` of the current facts, from all releases.

    Each release is checked before the latest one is found, so rows are sorted with their few broken cells only, not
    with all their counts.
    """
    checked = with_canonical_codes(completions).select(*FACT_KEY, *REVISION_ORDER, broken_sex_splits().alias("_broken"))
    return _listed(latest_per_key(checked, DEALT_KEY, REVISION_ORDER, DEALT_BY))


def race_total_mismatches(facts: DataFrame) -> DataFrame:
    """Facts whose all-races total differs from the sum of the nine race totals (all present)."""
    return facts.where(total_broken()).select(
        *FACT_KEY, "CTOTALT", race_sum().alias("race_sum"), (F.col("CTOTALT") - race_sum()).alias("diff")
    )


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, ``_hash`` and ``_hash2``, that together tell rows apart; NULLs count by their place."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("_hash"), F.xxhash64(F.lit(1), *columns, nulls).alias("_hash2")]


def facts_validation_report(completions: DataFrame) -> DataFrame:
    """Per report year: rows, exact repeats, superseded revisions, bad field codes, unpadded award
    codes, NULL race cells, and rows with inconsistent sex splits or all-races totals.

    Exact repeats are counted by grouping on the natural key and a 128-bit hash of the whole row, which
    collapses repeats on the map side before the shuffle, so a row repeated very often never lands whole in
    one task, and the row's many columns stay out of it; the distinct rows are then grouped on the natural key
    (again with partial aggregation) for the revision count.
    """
    rows = with_canonical_codes(completions)
    raw_cols = completions.columns
    null_cells = sum((F.col(c).isNull().cast("long") for c in race_count_columns()), F.lit(0).cast("long"))
    # A test over an array keeps these long expressions out of the code generated for the aggregate, which would grow
    # beyond what the JVM compiles.
    sex_any = F.exists(F.array(*[F.coalesce(sex_split_broken(r), F.lit(False)) for r in RACE_CODES]), lambda broken: broken)
    # Faults of a row, which are the same in its repeats.
    faults = {
        "_bad_cip": F.col("cip").isNull(),
        "_unpadded": F.trim("AWLEVEL").rlike("^[0-9]$"),
        "_nulls": null_cells,
        "_sex": sex_any,
        "_total": F.coalesce(total_broken(), F.lit(False)),
    }
    distinct_rows = (
        rows.select(*FACT_KEY, *row_hashes(raw_cols), *[v.cast("long").alias(c) for c, v in faults.items()])
        .groupBy(*FACT_KEY, "_hash", "_hash2")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in faults])
    )
    per_key = distinct_rows.groupBy(*FACT_KEY).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(c).alias(c) for c in faults],
    )
    return per_key.groupBy("year").agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("repeats"),
        (F.sum("_distinct") - F.count(F.lit(1))).cast("long").alias("revised"),
        F.sum("_bad_cip").cast("long").alias("bad_cip"),
        F.sum("_unpadded").cast("long").alias("unpadded_award"),
        F.sum("_nulls").cast("long").alias("null_cells"),
        F.sum("_sex").cast("long").alias("sex_mismatch"),
        F.sum("_total").cast("long").alias("total_mismatch"),
    )


def revision_deltas(completions: DataFrame) -> DataFrame:
    """Keys released more than once: first and latest extract, their all-races totals and the change."""
    order = F.struct(*[F.col(c) for c in REVISION_ORDER])
    per_key = with_canonical_codes(completions).groupBy(*FACT_KEY).agg(
        F.min("extracted_at").alias("first_at"),
        F.max("extracted_at").alias("last_at"),
        F.min_by("CTOTALT", order).alias("first_total"),
        F.max_by("CTOTALT", order).alias("last_total"),
        F.size(F.collect_set("extracted_at")).alias("versions"),
    )
    return per_key.where(F.col("versions") > 1).select(
        *FACT_KEY,
        "first_at",
        "last_at",
        "first_total",
        "last_total",
        (F.col("last_total") - F.col("first_total")).alias("delta"),
        F.col("versions").cast("int").alias("versions"),
    )


def total_row_check(facts: DataFrame) -> DataFrame:
    """Each all-fields total row against the sum of the same institution's field rows."""
    is_total = F.col("cip") == ALL_FIELDS_CIP
    per = facts.groupBy("UNITID", "MAJORNUM", "award", "year").agg(
        F.max(F.coalesce(is_total, F.lit(False))).alias("_has_total"),
        F.max(F.when(is_total, F.col("CTOTALT"))).alias("reported"),
        F.sum(F.when(F.col("cip").isNotNull() & ~F.coalesce(is_total, F.lit(False)), F.col("CTOTALT"))).alias("_f"),
    )
    return per.where("_has_total").select(
        "UNITID",
        "MAJORNUM",
        "award",
        "year",
        "reported",
        F.coalesce(F.col("_f"), F.lit(0)).cast("long").alias("fields_sum"),
        (F.col("reported") - F.coalesce(F.col("_f"), F.lit(0))).alias("diff"),
    )


def _awards_in_completions(completions: DataFrame) -> DataFrame:
    return completions.groupBy(
        F.col("year").cast("int").alias("year"), canonical_award("AWLEVEL").alias("award")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("MAJORNUM") == 1, F.lit(1))).alias("first_major_rows"),
    )


def code_book_coverage(completions: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Per year and award code used in completions: whether that year's code book labels it."""
    labels = award_labels_by_code(award_key(frequencies)).select(
        "year", "codevalue", F.col("Award").alias("_label"), F.lit(True).alias("_hit")
    )
    joined = lookup(_awards_in_completions(completions), labels, ["year", "award"], ["year", "codevalue"])
    return joined.select(
        "year",
        "award",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("labelled"),
        F.col("_label").alias("award_label"),
        "rows",
    )


def award_levels_present(completions: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Distinct award levels reported per year, with the code book's label and short label."""
    labels = award_labels_by_code(award_key(frequencies)).select(
        "year", "codevalue", "valuelabel", F.col("Award").alias("_label")
    )
    joined = lookup(_awards_in_completions(completions), labels, ["year", "award"], ["year", "codevalue"])
    return joined.select("year", "award", "valuelabel", F.col("_label").alias("award_label"), "first_major_rows")


def run_sex_split_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return current_sex_split_mismatches(load_tables(spark, folder).completions)


def run_race_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return race_total_mismatches(current_facts(load_tables(spark, folder).completions))


def run_facts_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return facts_validation_report(load_tables(spark, folder).completions)


def run_revision_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return revision_deltas(load_tables(spark, folder).completions)


def run_total_row_check(spark: SparkSession, folder: str) -> DataFrame:
    return total_row_check(current_facts(load_tables(spark, folder).completions))


def run_code_book_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return code_book_coverage(t.completions, t.frequencies)


def run_award_levels_present(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return award_levels_present(t.completions, t.frequencies)


# ---------------------------------------------------------------------------------------------------------
# DuckDB SQL stating the same results over the stored tables.

_KEY = ", ".join(FACT_KEY)
_RACE_SUM = " + ".join(race_total_columns())
_ALL_T_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in race_total_columns())

SEX_SPLIT_MISMATCHES_SQL = f"""WITH {CURRENT_FACTS_CTE},
cells AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT {_KEY}, '{RACE_NAMES[r]}' AS race, C{r}T AS t, C{r}M AS m, C{r}W AS w FROM current_facts"
    for r in RACE_CODES
) + """
)
SELECT *, t - m - w AS diff FROM cells
WHERE t IS NOT NULL AND m IS NOT NULL AND w IS NOT NULL AND t <> m + w"""

RACE_TOTAL_MISMATCHES_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT {_KEY}, CTOTALT, {_RACE_SUM} AS race_sum, CTOTALT - ({_RACE_SUM}) AS diff
FROM current_facts WHERE {_ALL_T_PRESENT} AND CTOTALT <> {_RACE_SUM}"""

_SEX_ANY = " OR ".join(
    f"coalesce(C{r}T IS NOT NULL AND C{r}M IS NOT NULL AND C{r}W IS NOT NULL AND C{r}T <> C{r}M + C{r}W, false)"
    for r in RACE_CODES
)
_NULL_CELLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in race_count_columns())

FACTS_VALIDATION_REPORT_SQL = f"""WITH {CURRENT_FACTS_CTE},
d AS (SELECT DISTINCT * FROM canon),
keys AS (SELECT DISTINCT {_KEY} FROM canon),
per_year AS (
  SELECT year, count(*) AS rows,
         sum(CAST(cip IS NULL AS BIGINT)) AS bad_cip,
         sum(CAST(regexp_full_match(trim(AWLEVEL), '[0-9]') AS BIGINT)) AS unpadded_award,
         sum({_NULL_CELLS}) AS null_cells,
         sum(CAST({_SEX_ANY} AS BIGINT)) AS sex_mismatch,
         sum(CAST(coalesce({_ALL_T_PRESENT} AND CTOTALT <> {_RACE_SUM}, false) AS BIGINT)) AS total_mismatch
  FROM canon GROUP BY year
),
dy AS (SELECT year, count(*) AS n FROM d GROUP BY year),
ky AS (SELECT year, count(*) AS n FROM keys GROUP BY year)
SELECT p.year, CAST(p.rows AS BIGINT), CAST(p.rows - dy.n AS BIGINT) AS repeats, CAST(dy.n - ky.n AS BIGINT) AS revised,
       CAST(bad_cip AS BIGINT), CAST(unpadded_award AS BIGINT), CAST(null_cells AS BIGINT),
       CAST(sex_mismatch AS BIGINT), CAST(total_mismatch AS BIGINT)
FROM per_year p JOIN dy ON dy.year = p.year JOIN ky ON ky.year = p.year"""

REVISION_DELTAS_SQL = f"""WITH {CURRENT_FACTS_CTE},
per AS (
  SELECT {_KEY}, min(extracted_at) AS first_at, max(extracted_at) AS last_at,
         arg_min(CTOTALT, (extracted_at, source_file, CIPCODE, AWLEVEL)) AS first_total,
         arg_max(CTOTALT, (extracted_at, source_file, CIPCODE, AWLEVEL)) AS last_total,
         count(DISTINCT extracted_at) AS versions
  FROM canon GROUP BY {_KEY}
)
SELECT {_KEY}, first_at, last_at, first_total, last_total, last_total - first_total AS delta,
       CAST(versions AS INTEGER) FROM per WHERE versions > 1"""

TOTAL_ROW_CHECK_SQL = f"""WITH {CURRENT_FACTS_CTE},
per AS (
  SELECT UNITID, MAJORNUM, award, year,
         bool_or(coalesce(cip = '{ALL_FIELDS_CIP}', false)) AS has_total,
         max(CASE WHEN cip = '{ALL_FIELDS_CIP}' THEN CTOTALT END) AS reported,
         sum(CASE WHEN cip IS NOT NULL AND cip <> '{ALL_FIELDS_CIP}' THEN CTOTALT END) AS f
  FROM current_facts GROUP BY UNITID, MAJORNUM, award, year
)
SELECT UNITID, MAJORNUM, award, year, reported, CAST(coalesce(f, 0) AS BIGINT) AS fields_sum,
       CAST(reported - coalesce(f, 0) AS BIGINT) AS diff
FROM per WHERE has_total"""

_USED = f"""used AS (
  SELECT CAST(year AS INTEGER) AS year, {pad2_sql('AWLEVEL')} AS award, count(*) AS rows,
         count(*) FILTER (WHERE MAJORNUM = 1) AS first_major_rows
  FROM completions GROUP BY ALL
),
labels AS (SELECT year, codevalue, min(Award) AS Award, min(valuelabel) AS valuelabel FROM award_key GROUP BY ALL)"""

CODE_BOOK_COVERAGE_SQL = f"""WITH {AWARD_KEY_CTE}, {_USED}
SELECT u.year, u.award, l.codevalue IS NOT NULL AS labelled, l.Award, CAST(u.rows AS BIGINT)
FROM used u LEFT JOIN labels l ON l.year = u.year AND l.codevalue = u.award"""

AWARD_LEVELS_PRESENT_SQL = f"""WITH {AWARD_KEY_CTE}, {_USED}
SELECT u.year, u.award, l.valuelabel, l.Award, CAST(u.first_major_rows AS BIGINT)
FROM used u LEFT JOIN labels l ON l.year = u.year AND l.codevalue = u.award"""




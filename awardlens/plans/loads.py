"""Jobs that write tables: parsing new extracts, keeping the yearly store, and the whole reports.

Each job writes its intermediate results as tables under a folder it is given (on a cluster, under the
shared checkpoint folder), reads them back and continues from there. That cuts the lineage, so a lost
executor costs a recomputation of one stage rather than of the whole job, and it lets a stopped job be
resumed from what it already wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.vocab import DEFAULT_YEAR, PANEL_FIRST_YEAR, RAREFACTION_DEPTH, race_total_columns
from awardlens.operators.revisions import latest_per_key
from awardlens.plans import composition as comp_plans
from awardlens.plans.census import census_baseline
from awardlens.plans.facts import CURRENT_COLUMNS, DEALT_BY, DEALT_KEY, current_facts, with_canonical_codes
from awardlens.plans.keys import demographic_key
from awardlens.plans.rarefaction import rarefied_composition, rarefied_counts
from awardlens.plans.trends import stem_share_trend
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, cip_sql, pad2_sql
from awardlens.session import job_folder, run_folder
from awardlens.sources.lines import HEADLINE_COUNTS, classify_lines, file_year_tags, parsed_rows, quarantined_lines
from awardlens.sources.store import YearlyStore, source_marks, years_present
from awardlens.sources.tables import Tables, load_tables

NEW_YEARS_LAST = 2024


def load_extract_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw extract lines, writing valid rows to ``root/parsed`` and bad lines to
    ``root/quarantine``; returns both tables as read back. Rerunning replaces both tables.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines)
    parsed_path, quarantine_path = os.path.join(root, "parsed"), os.path.join(root, "quarantine")
    parsed_rows(classified).write.mode("overwrite").parquet(parsed_path)
    quarantined_lines(classified).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(parsed_path), spark.read.parquet(quarantine_path)


def parsed_as_facts(parsed: DataFrame) -> DataFrame:
    """Parsed extract rows in the layout of current facts; a line repeated under the same key counts once."""
    rows = with_canonical_codes(parsed).withColumn("extracted_at", F.lit(None).cast("timestamp"))
    latest = latest_per_key(rows, DEALT_KEY, ["line_id"], DEALT_BY)
    present = set(latest.columns)
    return latest.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in CURRENT_COLUMNS]
    )


def yearly_store_write(completions: DataFrame, store: YearlyStore) -> DataFrame:
    """Write current facts as one partition per year, skipping years stored from the same rows; per-year summary.

    Years that ``completions`` had once and has no more leave the store.
    """
    marks = source_marks(completions)
    pending = store.stale_years(marks)
    if pending:
        store.write_years(current_facts(completions, years=pending), pending, marks)
    store.drop_vanished(marks)
    return store.year_summary()


def new_year_load(completions: DataFrame, lines: DataFrame, store: YearlyStore, work: str) -> DataFrame:
    """Keep the store's current facts and add the years brought by new extract lines (replacing them)."""
    yearly_store_write(completions, store)
    parsed, _ = load_extract_lines(lines, work)
    new_facts = parsed_as_facts(parsed)
    store.write_years(new_facts, years_present(parsed))
    return store.year_summary()


def stem_trend_report(
    tables: Tables,
    root: str,
    first_year: int = PANEL_FIRST_YEAR,
    last_year: int = NEW_YEARS_LAST,
    variable: str = "CBKAAT",
) -> DataFrame:
    """Load new extracts into the yearly store, then the STEM share trend of one race over the store."""
    store = YearlyStore(tables.spark, os.path.join(root, "store"))
    new_year_load(tables.completions, tables.completion_lines, store, os.path.join(root, "extracts"))
    trend = stem_share_trend(store.read(), tables.stem_codes, tables.frequencies, variable, first_year, last_year)
    return trend.select("award", "year", "variable", "TTl", "sum_frac", "valuelabel", "label_order")


# Side tables of the one-year report, each a function of the stored composition and the inputs.
def _side_tables(comp: DataFrame, tables: Tables, depth: int | None, seed: int) -> dict[str, DataFrame]:
    spark = tables.spark
    fractions = comp_plans.award_fractions(comp)
    totals = comp_plans.race_totals(comp)
    demo = demographic_key(spark, race_total_columns())
    return {
        "award_totals": comp_plans.award_totals(comp),
        "award_bars": comp_plans.award_bars(comp),
        "award_race_stack": comp_plans.award_race_stack(comp),
        "race_totals": totals,
        "race_cells": comp_plans.race_cells(totals),
        "award_fractions": fractions,
        "award_total_summary": comp_plans.award_total_summary(fractions),
        "abundance_matrix": comp_plans.abundance_matrix(comp),
        "census_baseline": census_baseline(tables.census_shares),
        "rarefied_composition": rarefied_composition(rarefied_counts(comp, depth, seed), demo),
    }


def one_year_composition_report(
    tables: Tables,
    root: str,
    year: int = DEFAULT_YEAR,
    depth: int | None = RAREFACTION_DEPTH,
    seed: int = 0,
) -> DataFrame:
    """The one-year job: composition from current facts, written once, then every chart table from it.

    Side tables are written to ``root/<name>``; the composition itself is returned.
    """
    spark = tables.spark
    comp_path = os.path.join(root, "composition")
    comp_plans.one_year(tables, year).write.mode("overwrite").parquet(comp_path)
    comp = spark.read.parquet(comp_path)
    for name, df in _side_tables(comp, tables, depth, seed).items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
    return comp.select(
        "award", "variable", "var_total", "var_frac",
        "award_label", "award_order", "race", "sex", "combined",
    )


def run_extract_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    parsed, _ = load_extract_lines(load_tables(spark, folder).completion_lines, run_folder(spark, "extracts"))
    return parsed.select("line_id", "year", "UNITID", "CIPCODE", "MAJORNUM", "AWLEVEL", *HEADLINE_COUNTS)


def run_bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantine = load_extract_lines(load_tables(spark, folder).completion_lines, run_folder(spark, "extracts"))
    return quarantine


def run_file_year_tags(spark: SparkSession, folder: str) -> DataFrame:
    return file_year_tags(load_tables(spark, folder).completion_lines)


def run_yearly_store_write(spark: SparkSession, folder: str) -> DataFrame:
    store = YearlyStore(spark, job_folder(spark, "yearly_store", folder))
    return yearly_store_write(load_tables(spark, folder).completions, store)


def run_new_year_load(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    root = job_folder(spark, "new_year_load", folder)
    store = YearlyStore(spark, os.path.join(root, "store"))
    return new_year_load(t.completions, t.completion_lines, store, os.path.join(root, "extracts"))


def run_stem_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return stem_trend_report(load_tables(spark, folder), job_folder(spark, "stem_trend_report", folder))


def run_one_year_composition_report(spark: SparkSession, folder: str) -> DataFrame:
    return one_year_composition_report(load_tables(spark, folder), run_folder(spark, "one_year_report"))


# ---------------------------------------------------------------------------------------------------------
# DuckDB SQL stating the parse of the raw extract lines.

_LINES_CTE = r"""l AS (SELECT *, regexp_replace(line, '\r\z', '') AS text FROM completion_lines),
h AS (
  SELECT file_name, list_transform(string_split(text, ','), lambda x: trim(regexp_replace(x, '^"(.*)"$', '\1'))) AS hdr
  FROM l WHERE line_number = 1
),
d AS (
  SELECT l.line_id, l.file_name, l.line_number, l.text,
         list_transform(string_split(l.text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f, h.hdr
  FROM l LEFT JOIN h USING (file_name) WHERE l.line_number > 1
),
c AS (
  SELECT *,
    CASE WHEN text = '' THEN 'empty'
         WHEN hdr IS NULL THEN 'no_header'
         WHEN len(f) <> len(hdr) THEN 'field_count'
         WHEN len(list_filter(range(1, len(hdr) + 1), lambda i: hdr[i] LIKE 'C%' AND hdr[i] <> 'CIPCODE'
                  AND NOT regexp_full_match(f[i], '[0-9]+'))) > 0 THEN 'bad_count'
         WHEN NOT coalesce(regexp_full_match(f[list_position(hdr, 'UNITID')], '[+-]?[0-9]+'), false)
           OR NOT coalesce(regexp_full_match(f[list_position(hdr, 'MAJORNUM')], '[+-]?[0-9]+'), false) THEN 'bad_id'
    END AS reason,
    CASE WHEN text = '' THEN 1 ELSE len(f) END AS n_fields
  FROM d
)"""


def _pick(name: str, cast: str | None = None) -> str:
    v = f"f[list_position(hdr, '{name}')]"
    return f"CAST({v} AS {cast}) AS {name}" if cast else f"{v} AS {name}"


EXTRACT_LINES_PARSE_SQL = (
    "WITH "
    + _LINES_CTE
    + "\nSELECT line_id, CAST(regexp_extract(lower(file_name), '^c([0-9]{4})', 1) AS INTEGER) AS year, "
    + ", ".join(
        [_pick("UNITID", "BIGINT"), _pick("CIPCODE"), _pick("MAJORNUM", "INTEGER"), _pick("AWLEVEL")]
        + [_pick(c, "BIGINT") for c in ["CTOTALT", "CBKAAT", "CWHITT", "CHISPT", "CASIAT", "CAIANT", "CNHPIT",
                                        "C2MORT", "CUNKNT", "CNRALT"]]
    )
    + "\nFROM c WHERE reason IS NULL"
)

BAD_LINE_QUARANTINE_SQL = (
    "WITH " + _LINES_CTE + "\nSELECT line_id, file_name, line_number, reason, CAST(n_fields AS INTEGER) FROM c"
    " WHERE reason IS NOT NULL"
)

FILE_YEAR_TAGS_SQL = r"""
SELECT file_name, CAST(regexp_extract(lower(file_name), '^c([0-9]{4})', 1) AS INTEGER) AS year,
       count(*) AS lines,
       count(*) FILTER (WHERE line_number > 1 AND regexp_replace(line, '\r\z', '') <> '') AS data_lines
FROM completion_lines GROUP BY file_name"""

YEARLY_STORE_WRITE_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT CAST(year AS INTEGER) AS year, count(*) AS rows, CAST(sum(CTOTALT) AS BIGINT) AS awards
FROM current_facts GROUP BY year"""



def new_year_facts_cte(counts: list[str]) -> str:
    """Common table expressions ending in ``store``: the facts that ``new_year_load`` leaves, with the given counts."""
    columns = ", ".join(["UNITID", "cip", "MAJORNUM", "award", "CAST(year AS INTEGER) AS year", *counts])
    return f"""{CURRENT_FACTS_CTE}, {_LINES_CTE},
parsed AS (
  SELECT line_id, CAST(regexp_extract(lower(file_name), '^c([0-9]{{4}})', 1) AS INTEGER) AS year,
         {_pick("UNITID", "BIGINT")}, {_pick("CIPCODE")}, {_pick("MAJORNUM", "INTEGER")}, {_pick("AWLEVEL")},
         {", ".join(_pick(c, "BIGINT") for c in counts)}
  FROM c WHERE reason IS NULL
),
new_facts AS (
  SELECT * FROM (SELECT *, {cip_sql('CIPCODE')} AS cip, {pad2_sql('AWLEVEL')} AS award FROM parsed)
  QUALIFY row_number() OVER (PARTITION BY UNITID, cip, MAJORNUM, award, year ORDER BY line_id DESC) = 1
),
store AS (SELECT {columns} FROM current_facts UNION ALL SELECT {columns} FROM new_facts)"""


NEW_YEAR_LOAD_SQL = f"""WITH {new_year_facts_cte(["CTOTALT"])}
SELECT year, count(*) AS rows, CAST(sum(CTOTALT) AS BIGINT) AS awards FROM store GROUP BY year"""

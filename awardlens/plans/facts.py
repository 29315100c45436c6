"""Current completion facts: canonical codes and the latest revision of every natural key.

Everything downstream reads facts through ``current_facts``: raw rows carry damaged field codes,
unpadded award codes, exact repeats and late revisions, and summing them directly would double-count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.codes import canonical_award, canonical_cip
from awardlens.functions.vocab import COUNT_COLUMNS, FLAG_COLUMNS, PANEL_FIRST_YEAR, PANEL_LAST_YEAR
from awardlens.functions.vocab import race_total_columns
from awardlens.operators.joins import keep_codes
from awardlens.operators.revisions import latest_per_key
from awardlens.plans.sql_common import CURRENT_FACTS_CTE
from awardlens.session import job_folder
from awardlens.sources.store import YearlyStore, source_marks
from awardlens.sources.tables import load_tables

# Natural key of a fact: institution, canonical field, major number, canonical award level, report year.
FACT_KEY = ["UNITID", "cip", "MAJORNUM", "award", "year"]

# The same key led by the columns that rows are dealt by, so that facts come out sorted by year and can be written so.
DEALT_BY = ["year", "UNITID"]
DEALT_KEY = DEALT_BY + [c for c in FACT_KEY if c not in DEALT_BY]

# Newest revision first; the file name and raw codes only order rows extracted at the same instant.
REVISION_ORDER = ["extracted_at", "source_file", "CIPCODE", "AWLEVEL"]

# Column order of the current fact table: key, provenance, the headline counts, then the other counts
# and the status flags.
_HEADLINE = ["CTOTALT"] + race_total_columns()
CURRENT_COLUMNS = (
    FACT_KEY
    + ["extracted_at", "source_file"]
    + _HEADLINE
    + [c for c in COUNT_COLUMNS if c not in _HEADLINE]
    + FLAG_COLUMNS
)


def with_canonical_codes(completions: DataFrame) -> DataFrame:
    """Raw rows plus ``cip`` (canonical field code, NULL if invalid) and ``award`` (two-digit level)."""
    return completions.withColumns({"cip": canonical_cip("CIPCODE"), "award": canonical_award("AWLEVEL")})


def current_facts(
    completions: DataFrame,
    *,
    years: Sequence[int] | None = None,
    majornum: int | None = None,
    awards: Sequence[str] | None = None,
    cip_codes: DataFrame | None = None,
) -> DataFrame:
    """One row per natural key from its latest extract, with every count column as stored.

    ``years``, ``majornum``, ``awards`` and ``cip_codes`` (a ``cip`` table of a bounded code domain) restrict
    the result to those keys. They filter the raw rows before the revision shuffle, which is exact because
    they only test key columns, and keeps rows that are dropped later out of the shuffle.
    Columns that the input lacks (an older layout without flags, say) are left out.
    """
    rows = with_canonical_codes(completions)
    missing = {
        c: F.lit(None).cast("timestamp" if c == "extracted_at" else "string")
        for c in REVISION_ORDER
        if c not in completions.columns
    }
    if missing:
        rows = rows.withColumns(missing)
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    if majornum is not None:
        rows = rows.where(F.col("MAJORNUM") == majornum)
    if awards is not None:
        rows = rows.where(F.col("award").isin(list(awards)))
    if cip_codes is not None:
        rows = keep_codes(rows, "cip", cip_codes)
    latest = latest_per_key(rows, DEALT_KEY, REVISION_ORDER, DEALT_BY)
    present = set(latest.columns)
    return latest.select(*[c for c in CURRENT_COLUMNS if c in present])


def require_years(rows: DataFrame, first_year: int, last_year: int) -> None:
    """Raise ``ValueError`` if a year of the inclusive range has no rows in ``rows``.

    Pass raw rows filtered on key columns where possible: every key of the current facts has a raw row,
    so the year set is the same, and the check is then a pruned scan with a partial aggregate.
    """
    in_range = rows.where(F.col("year").between(first_year, last_year))
    present = {r[0] for r in in_range.select("year").distinct().collect()}
    missing = [y for y in range(first_year, last_year + 1) if y not in present]
    if missing:
        raise ValueError(f"no completion rows for years {missing}")


def facts_in_years(facts: DataFrame, first_year: int, last_year: int, check: bool = True) -> DataFrame:
    """Facts of an inclusive year range; with ``check``, a year in the range without rows is an error."""
    if check:
        require_years(facts, first_year, last_year)
    return facts.where(F.col("year").between(first_year, last_year))


def run_completions_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current facts of every year, written as one partition per year and read back from there.

    A rerun finds the store of the last run, replaces the years whose source rows have changed and drops those that
    have none any more.
    """
    completions = load_tables(spark, folder).completions
    store = YearlyStore(spark, job_folder(spark, "completions_current", folder))
    marks = source_marks(completions)
    stale = store.stale_years(marks)
    if stale:
        store.write_years(current_facts(completions, years=stale), stale, marks)
    store.drop_vanished(marks)
    stored = store.read().withColumn("year", F.col("year").cast("int"))
    return stored.select(*[c for c in CURRENT_COLUMNS if c in stored.columns])


def run_year_range_facts(
    spark: SparkSession, folder: str, first_year: int = PANEL_FIRST_YEAR, last_year: int = PANEL_LAST_YEAR
) -> DataFrame:
    """Current facts of the report years ``first_year`` to ``last_year``, both included."""
    completions = load_tables(spark, folder).completions
    require_years(completions, first_year, last_year)
    facts = current_facts(completions, years=range(first_year, last_year + 1))
    lead = FACT_KEY + ["CTOTALT", "CBKAAT"]
    rest = [c for c in facts.columns if c not in lead]
    return facts_in_years(facts, first_year, last_year, check=False).select(*lead, *rest)


COMPLETIONS_CURRENT_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT {", ".join(CURRENT_COLUMNS)} FROM current_facts"""

_RANGE_COLUMNS = FACT_KEY + ["CTOTALT", "CBKAAT"] + [c for c in CURRENT_COLUMNS if c not in FACT_KEY + ["CTOTALT", "CBKAAT"]]

YEAR_RANGE_FACTS_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT {", ".join(_RANGE_COLUMNS)} FROM current_facts WHERE year BETWEEN 2011 AND 2022"""

"""Shared pieces of the DuckDB SQL that states what the analyses return.

Each analysis module keeps, beside its code, a SQL constant over the stored tables registered as views
under their own names (completions, stem_codes, frequencies, census_shares, completion_lines). The SQL
is an independent statement of the result, used by the tests to check the Spark plans; it is not run by
the library.
"""

from __future__ import annotations

from awardlens.functions.vocab import ACADEMIC_ORDER, AWARD_RULES, RACE_NAMES, SEX_NAMES


def sql_list(values) -> str:
    """A SQL list literal of strings."""
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def sql_in(values) -> str:
    """A SQL ``IN`` tuple of strings."""
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def cip_sql(col: str) -> str:
    """Canonical field code of ``col`` in DuckDB SQL (NULL when invalid)."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}(\\.[0-9]{{1,4}})?') THEN "
        f"lpad(regexp_extract({t}, '^([0-9]{{1,2}})', 1), 2, '0') || '.' || "
        f"rpad(regexp_extract({t}, '\\.([0-9]{{1,4}})$', 1), 4, '0') END"
    )


def pad2_sql(col: str) -> str:
    """Trimmed code left-padded to two characters, never truncated."""
    return f"CASE WHEN length(trim({col})) >= 2 THEN trim({col}) ELSE lpad(trim({col}), 2, '0') END"


def award_label_sql(col: str) -> str:
    """Short award label of a code book label."""
    whens = " ".join(
        f"WHEN contains({col}, '{p.replace(chr(39), chr(39) * 2)}') THEN '{label}'" for p, label in AWARD_RULES
    )
    return f"CASE {whens} ELSE {col} END"


def race_sql(col: str) -> str:
    whens = " ".join(f"WHEN substr({col}, 2, 4) = '{k}' THEN '{v}'" for k, v in RACE_NAMES.items())
    return f"CASE {whens} ELSE {col} END"


def sex_sql(col: str) -> str:
    whens = " ".join(f"WHEN right({col}, 1) = '{k}' THEN '{v}'" for k, v in SEX_NAMES.items())
    return f"CASE {whens} ELSE {col} END"


# Raw rows with canonical codes, and the latest revision of each natural key.
CURRENT_FACTS_CTE = f"""
canon AS (
  SELECT *, {cip_sql('CIPCODE')} AS cip, {pad2_sql('AWLEVEL')} AS award FROM completions
),
current_facts AS (
  SELECT * FROM canon
  QUALIFY row_number() OVER (
    PARTITION BY UNITID, cip, MAJORNUM, award, year
    ORDER BY extracted_at DESC NULLS LAST, source_file DESC NULLS LAST,
             CIPCODE DESC NULLS LAST, AWLEVEL DESC NULLS LAST) = 1
)"""

# Distinct canonical STEM codes.
STEM_CTE = f"""
stem AS (
  SELECT cip, min(CAST(CIP_Series AS INTEGER)) AS series
  FROM (SELECT {cip_sql('CIP_Code')} AS cip, CIP_Series FROM stem_codes)
  WHERE cip IS NOT NULL GROUP BY cip
)"""

# The award-level code book with short labels.
AWARD_KEY_CTE = f"""
award_key AS (
  SELECT *, {award_label_sql('valuelabel')} AS Award FROM (
    SELECT DISTINCT CAST(year AS INTEGER) AS year, {pad2_sql('codevalue')} AS codevalue, valuelabel
    FROM frequencies WHERE contains(varname, 'AWLEV'))
)"""

ACADEMIC_LIST_SQL = sql_list(ACADEMIC_ORDER)

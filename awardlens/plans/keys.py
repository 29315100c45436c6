"""Lookup tables that decode the completions data: STEM codes, award labels and race/sex of columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.codes import award_label, canonical_award, canonical_cip
from awardlens.functions.vocab import RACE_NAMES, SEX_NAMES
from awardlens.operators.reshape import COUNT_COLUMN_PATTERN, matching_columns
from awardlens.plans.sql_common import AWARD_KEY_CTE, STEM_CTE, cip_sql, race_sql, sex_sql
from awardlens.sources.tables import load_tables


def stem_code_list(stem_codes: DataFrame) -> DataFrame:
    """Distinct canonical STEM field codes with their series (``cip``, ``series``).

    Series and sub-series headings (``14``, ``14.09``) stay in the set as ``14.0000`` and ``14.0900``:
    membership is exact equality, so they only match facts filed under exactly that code.
    """
    return (
        stem_codes.select(canonical_cip("CIP_Code").alias("cip"), F.col("CIP_Series").cast("int").alias("s"))
        .where(F.col("cip").isNotNull())
        .groupBy("cip")
        .agg(F.min("s").alias("series"))
    )


def award_key(frequencies: DataFrame, varname_marker: str = "AWLEV") -> DataFrame:
    """Award-level lookup per report year: padded code, label as stored and short award label.

    Code book rows are those whose ``varname`` contains ``varname_marker`` (case-sensitive).
    """
    return (
        frequencies.where(F.col("varname").contains(varname_marker))
        .select(
            F.col("year").cast("int").alias("year"),
            canonical_award("codevalue").alias("codevalue"),
            F.col("valuelabel"),
        )
        .distinct()
        .withColumn("Award", award_label("valuelabel"))
    )


def award_labels_by_code(key: DataFrame) -> DataFrame:
    """One row per year and code: the smallest short label and label (codes may carry several)."""
    return key.groupBy("year", "codevalue").agg(
        F.min("Award").alias("Award"), F.min("valuelabel").alias("valuelabel")
    )


def demographic_key(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Race, sex and ``race_sex`` of each per-race count column among ``columns``.

    The key is built from column names, so it costs no scan of the facts.
    """
    rx = re.compile(COUNT_COLUMN_PATTERN)
    rows = []
    for name in columns:
        norm = name.strip().upper()
        if not rx.match(norm) or norm.startswith("CTOTAL"):
            continue
        race = RACE_NAMES.get(norm[1:5], name)
        sex = SEX_NAMES.get(norm[-1], name)
        rows.append((name, race, sex, f"{race}_{sex}"))
    return spark.createDataFrame(rows, "variable string, race string, sex string, combined string")


def demographic_key_of(df: DataFrame) -> DataFrame:
    """``demographic_key`` over the count columns of ``df``."""
    matching_columns(df)
    return demographic_key(df.sparkSession, df.columns)


def cip_code_normalise(completions: DataFrame) -> DataFrame:
    """Every distinct raw field code (NULL included) with its canonical form, validity and row count."""
    return (
        completions.groupBy(F.col("CIPCODE").alias("raw_cip"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("cip", canonical_cip("raw_cip"))
        .select("raw_cip", "cip", F.col("cip").isNotNull().alias("valid"), "rows")
    )


def run_stem_code_list(spark: SparkSession, folder: str) -> DataFrame:
    return stem_code_list(load_tables(spark, folder).stem_codes)


def run_award_key(spark: SparkSession, folder: str) -> DataFrame:
    return award_key(load_tables(spark, folder).frequencies)


def run_demographic_key(spark: SparkSession, folder: str) -> DataFrame:
    return demographic_key_of(load_tables(spark, folder).completions)


def run_cip_code_normalise(spark: SparkSession, folder: str) -> DataFrame:
    return cip_code_normalise(load_tables(spark, folder).completions)


STEM_CODE_LIST_SQL = f"""WITH {STEM_CTE}
SELECT cip, series FROM stem"""

AWARD_KEY_SQL = f"""WITH {AWARD_KEY_CTE}
SELECT year, codevalue, valuelabel, Award FROM award_key"""

CIP_CODE_NORMALISE_SQL = f"""
SELECT CIPCODE AS raw_cip, {cip_sql('CIPCODE')} AS cip, {cip_sql('CIPCODE')} IS NOT NULL AS valid, count(*) AS rows
FROM completions GROUP BY CIPCODE"""

DEMOGRAPHIC_KEY_SQL = f"""
SELECT variable, {race_sql('variable')} AS race, {sex_sql('variable')} AS sex,
       {race_sql('variable')} || '_' || {sex_sql('variable')} AS combined
FROM (SELECT column_name AS variable FROM (DESCRIBE completions))
WHERE regexp_full_match(upper(trim(variable)), 'C[A-Z0-9]{{4}}[TMW]') AND NOT starts_with(upper(variable), 'CTOTAL')"""

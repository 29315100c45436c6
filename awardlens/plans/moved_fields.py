"""STEM fields that changed their code: awards under the present and the former code, year by year.

Descriptions of the STEM list note former codes. Awards reported under a former code that is not itself
listed are missed by every analysis that filters on the list; this table shows how many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.codes import canonical_cip
from awardlens.functions.vocab import race_total_columns
from awardlens.operators.joins import flag_codes
from awardlens.plans.facts import current_facts
from awardlens.plans.keys import stem_code_list
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, STEM_CTE, cip_sql
from awardlens.sources.tables import load_tables

# A note on a former code; any white space may separate its words.
MOVED_FROM = r"Moved\s+from\s+([0-9]{2}\.[0-9]{4})\b"


def moved_fields(stem_codes: DataFrame) -> DataFrame:
    """Distinct pairs of a listed field (``cip``) and a code it had before (``former_cip``)."""
    former = F.explode(F.regexp_extract_all("CIP_description", F.lit(MOVED_FROM), 1))
    pairs = stem_codes.select(canonical_cip("CIP_Code").alias("cip"), former.alias("former_cip"))
    return pairs.where(F.col("cip").isNotNull()).distinct()


def moved_field_series(completions: DataFrame, stem_codes: DataFrame) -> DataFrame:
    """One row per moved field, former code and report year, with the first-major awards under either code.

    A year without rows counts as 0. ``former_listed`` tells whether the STEM list holds the former code too.
    """
    pairs = moved_fields(stem_codes)
    codes = pairs.select(F.explode(F.array("cip", "former_cip")).alias("cip")).distinct()
    cells = sum((F.coalesce(F.col(c), F.lit(0)) for c in race_total_columns()), F.lit(0))
    awards = (
        current_facts(completions, majornum=1, cip_codes=codes)
        .groupBy("cip", "year")
        .agg(F.sum(cells).cast("long").alias("_awards"))
    )
    years = sorted(r[0] for r in completions.select("year").distinct().collect())
    grid = pairs.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    former = awards.select(F.col("cip").alias("former_cip"), "year", F.col("_awards").alias("_former"))
    series = grid.join(awards, ["cip", "year"], "left").join(former, ["former_cip", "year"], "left")
    return flag_codes(series, "former_cip", stem_code_list(stem_codes), "former_listed", "cip").select(
        "cip",
        "former_cip",
        "year",
        F.coalesce("_awards", F.lit(0)).cast("long").alias("current_awards"),
        F.coalesce("_former", F.lit(0)).cast("long").alias("former_awards"),
        "former_listed",
    )


def run_moved_field_series(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return moved_field_series(t.completions, t.stem_codes)


MOVED_FIELD_SERIES_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE},
pairs AS (
  SELECT DISTINCT {cip_sql('CIP_Code')} AS cip, unnest(regexp_extract_all(CIP_description, '{MOVED_FROM}', 1)) AS former
  FROM stem_codes
),
sums AS (
  SELECT cip, year, CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in race_total_columns())}) AS BIGINT) AS n
  FROM current_facts WHERE MAJORNUM = 1 GROUP BY cip, year
)
SELECT p.cip, p.former, y.year, coalesce(c.n, 0), coalesce(f.n, 0), p.former IN (SELECT cip FROM stem)
FROM pairs p, (SELECT DISTINCT year FROM completions) y
LEFT JOIN sums c ON c.cip = p.cip AND c.year = y.year LEFT JOIN sums f ON f.cip = p.former AND f.year = y.year
WHERE p.cip IS NOT NULL"""

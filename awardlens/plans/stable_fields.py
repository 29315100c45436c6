"""Fields of study counted in units that stay comparable although their codes moved, split or merged over the years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import ALL_FIELDS_CIP, race_total_columns
from awardlens.operators.chains import linked_groups
from awardlens.operators.joins import flag_codes
from awardlens.plans.facts import current_facts
from awardlens.plans.keys import stem_code_list
from awardlens.plans.moved_fields import MOVED_FROM, moved_fields
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, STEM_CTE, cip_sql
from awardlens.session import stored
from awardlens.sources.tables import load_tables


def stable_field_series(facts: DataFrame, stem_codes: DataFrame, variable: str = "CBKAAT") -> DataFrame:
    """One row per unit and year: all awards, those of one race group, and its share.

    Codes that a chain of moves links are one unit, named by its smallest code; any other code is a unit by itself.
    ``codes`` and ``stem`` (whether any of them is on the STEM list) also cover codes without awards. ``facts`` are
    first-major facts; total rows over all fields are left out.
    """
    cells = reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)) for c in race_total_columns()])
    sums = (
        facts.where(F.col("cip") != ALL_FIELDS_CIP)
        .groupBy("cip", "year")
        .agg(F.sum(cells).cast("long").alias("_awards"), F.sum(F.coalesce(F.col(variable), F.lit(0))).cast("long").alias("_group"))
    )
    sums = stored(sums, "field-years")
    linked = linked_groups(moved_fields(stem_codes), "cip", "former_cip").withColumnsRenamed({"value": "cip", "first": "unit_cip"})
    alone = sums.select("cip").distinct().join(linked, "cip", "left_anti").withColumn("unit_cip", F.col("cip"))
    members = stored(flag_codes(linked.unionByName(alone), "cip", stem_code_list(stem_codes), "_stem"), "field-units")
    units = members.groupBy("unit_cip").agg(F.count(F.lit(1)).cast("int").alias("codes"), F.max("_stem").alias("stem"))
    awards = (
        sums.join(members, "cip").groupBy("unit_cip", "year").agg(F.sum("_awards").alias("awards"), F.sum("_group").alias("group_awards"))
    )
    return awards.join(units, "unit_cip").select(
        "unit_cip", "year", "codes", "stem", "awards", "group_awards", try_divide("group_awards", "awards").alias("share")
    )


def run_stable_field_series(spark: SparkSession, folder: str, variable: str = "CBKAAT") -> DataFrame:
    t = load_tables(spark, folder)
    return stable_field_series(current_facts(t.completions, majornum=1), t.stem_codes, variable)


STABLE_FIELD_SERIES_SQL = f"""WITH RECURSIVE {CURRENT_FACTS_CTE}, {STEM_CTE},
pairs AS (
  SELECT DISTINCT {cip_sql('CIP_Code')} AS cip, unnest(regexp_extract_all(CIP_description, '{MOVED_FROM}', 1)) AS former
  FROM stem_codes
),
links AS (SELECT cip AS a, former AS b FROM pairs WHERE cip IS NOT NULL UNION SELECT former, cip FROM pairs WHERE cip IS NOT NULL),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
facts AS (SELECT * FROM current_facts WHERE MAJORNUM = 1 AND cip <> '{ALL_FIELDS_CIP}'),
members AS (
  SELECT a AS cip, min(b) AS unit FROM reach GROUP BY a
  UNION SELECT cip, cip FROM facts WHERE cip NOT IN (SELECT a FROM links)
),
units AS (SELECT unit, count(*) AS codes, bool_or(cip IN (SELECT cip FROM stem)) AS stem FROM members GROUP BY unit)
SELECT unit, year, codes, stem, CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in race_total_columns())}) AS BIGINT) AS awards,
       CAST(sum(coalesce(CBKAAT, 0)) AS BIGINT) AS g, g / nullif(awards, 0)
FROM facts JOIN members USING (cip) JOIN units USING (unit) GROUP BY unit, year, codes, stem"""

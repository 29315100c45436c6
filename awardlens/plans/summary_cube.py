"""One table of award counts at every level of detail, from stored facts and new extract lines together."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.vocab import ALL_FIELDS_CIP, race_total_columns
from awardlens.operators.aggregate import wide_sums
from awardlens.operators.joins import flag_codes
from awardlens.plans.institution_types import TYPES_CTE, institution_types
from awardlens.plans.keys import stem_code_list
from awardlens.plans.loads import new_year_facts_cte, new_year_load
from awardlens.plans.sql_common import STEM_CTE
from awardlens.session import job_folder
from awardlens.sources.store import YearlyStore
from awardlens.sources.tables import Tables, load_tables

DIMENSIONS = ["year", "award", "stem", "sector"]


def award_summary_cube(facts: DataFrame, stem_codes: DataFrame, attributes: DataFrame) -> DataFrame:
    """Awards and institutions for every combination of year, award level, STEM or not, and sector, and all totals.

    ``by_year`` and so on tell which dimensions a row is divided by; the columns of the others are NULL. Institutions
    without a known sector form one group, with a NULL sector. Only first majors in valid fields count, total rows over
    all fields do not. Facts are summed by institution first, and each institution's sums are added up for every
    combination where they lie, so only totals of the combinations are shuffled after that.
    """
    races = race_total_columns()
    kept = facts.where((F.col("MAJORNUM") == 1) & (F.col("cip") != ALL_FIELDS_CIP))
    flagged = flag_codes(kept, "cip", stem_code_list(stem_codes), "stem")
    per = wide_sums(flagged, ["UNITID", "year", "award", "stem"], races).fillna(0, races)
    typed = per.join(institution_types(attributes).select("UNITID", "sector"), "UNITID", "left")
    # A combination is a number whose bits tell by which dimensions it is divided.
    divided = lambda i: F.col("_by").bitwiseAND(1 << i) != 0
    combinations = F.explode(F.array(*[F.lit(n) for n in range(1 << len(DIMENSIONS))])).alias("_by")
    sums = [F.sum(c).alias(c) for c in races]
    cube = (
        typed.repartition("UNITID")
        .select("*", combinations)
        .select("UNITID", "_by", *[F.when(divided(i), F.col(d)).alias(d) for i, d in enumerate(DIMENSIONS)], *races)
        .groupBy("UNITID", "_by", *DIMENSIONS).agg(*sums)
        .groupBy("_by", *DIMENSIONS).agg(F.count("UNITID").alias("institutions"), *sums)
        .withColumns({f"by_{d}": divided(i) for i, d in enumerate(DIMENSIONS)})
    )
    awards = reduce(Column.__add__, map(F.col, races)).alias("awards")
    return cube.select(*[f"by_{d}" for d in DIMENSIONS], F.col("year").cast("int").alias("year"), *DIMENSIONS[1:], "institutions", awards, *races)


def award_summary_job(tables: Tables, root: str) -> DataFrame:
    """Load new extracts into the yearly store under ``root``, and write the cube over it to ``root/summary``.

    Invalid lines are quarantined and revisions merged on the way. A rerun replaces the summary.
    """
    store = YearlyStore(tables.spark, os.path.join(root, "store"))
    new_year_load(tables.completions, tables.completion_lines, store, os.path.join(root, "extracts"))
    path = os.path.join(root, "summary")
    award_summary_cube(store.read(), tables.stem_codes, tables.institution_attributes).write.mode("overwrite").parquet(path)
    return tables.spark.read.parquet(path)


def run_award_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    return award_summary_job(load_tables(spark, folder), job_folder(spark, "award_summary_cube", folder))


_SUMS = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in race_total_columns())

AWARD_SUMMARY_CUBE_SQL = f"""WITH {new_year_facts_cte(race_total_columns())}, {STEM_CTE}, {TYPES_CTE},
f AS (
  SELECT s.*, cip IN (SELECT cip FROM stem) AS stem, sector FROM store s LEFT JOIN types USING (UNITID)
  WHERE MAJORNUM = 1 AND cip <> '{ALL_FIELDS_CIP}'
)
SELECT {", ".join(f"grouping({d}) = 0 AS by_{d}" for d in DIMENSIONS)}, {", ".join(DIMENSIONS)}, count(DISTINCT UNITID),
       CAST(coalesce(sum({" + ".join(f"coalesce({c}, 0)" for c in race_total_columns())}), 0) AS BIGINT), {_SUMS}
FROM f GROUP BY CUBE ({", ".join(DIMENSIONS)})"""

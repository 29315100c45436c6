"""Awards by kind of institution: the composition of each kind, institutions beside their peers, and STEM
rates that do not depend on which kind of institution a race group attends.

An institution's types are its sector and its Carnegie class, as labels without surrounding blanks in lower
case. Facts are summed per type before anything else, so only small tables are unpivoted or ranked; the
attribute table is joined by its size, as it grows with the number of institutions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide
from awardlens.functions.vocab import ALL_FIELDS_CIP, DEFAULT_YEAR, race_total_columns
from awardlens.operators.joins import flag_codes
from awardlens.operators.reshape import to_long
from awardlens.plans.composition import composition, composition_sql, stem_facts, stem_first_majors
from awardlens.plans.facts import current_facts
from awardlens.plans.keys import stem_code_list
from awardlens.plans.sql_common import CURRENT_FACTS_CTE, STEM_CTE
from awardlens.sources.tables import load_tables

TYPE_ATTRIBUTES = ["sector", "carnegie_class"]


def institution_types(attributes: DataFrame) -> DataFrame:
    """``UNITID``, ``institution_name`` and the two types of every listed institution; NULL for a blank label."""
    label = lambda c: F.nullif(F.lower(F.trim(F.col(c))), F.lit("")).alias(c)
    return attributes.select("UNITID", "institution_name", *[label(c) for c in TYPE_ATTRIBUTES])


def _sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _all_races() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in race_total_columns()), F.lit(0))


def institution_type_composition(
    facts: DataFrame, stem_codes: DataFrame, frequencies: DataFrame, attributes: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The year's award-by-race composition of STEM awards for every sector and every Carnegie class.

    Columns: attribute, institution_type, award, variable, var_total, var_frac (share of the type's awards of
    that level), award_label, award_order, race. Institutions without a type form one group with a NULL type.
    """
    keys = ["year", "MAJORNUM", "cip", "award"]
    typed = stem_first_majors(facts, stem_codes, [year]).join(institution_types(attributes), "UNITID", "left")
    sums = typed.groupBy(*keys, *TYPE_ATTRIBUTES).agg(*[_sum_or_zero(c).alias(c) for c in race_total_columns()])
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("institution_type")) for a in TYPE_ATTRIBUTES])
    both = sums.select(*keys, *race_total_columns(), F.inline(pairs))
    comp = composition(both, stem_codes, frequencies, [year], by=["attribute", "institution_type"])
    return comp.select(
        "attribute", "institution_type", "award", "variable", "var_total", "var_frac", "award_label", "award_order", "race"
    )


def institution_peer_comparison(
    facts: DataFrame, stem_codes: DataFrame, attributes: DataFrame, year: int = DEFAULT_YEAR, variable: str = "CBKAAT"
) -> DataFrame:
    """Each institution's share of STEM awards that go to one race group, beside the share among its peers.

    Peers have the same sector and Carnegie class; the institution is one of them. Without both types an
    institution has no peers. ``peer_rank`` is 1 for the greatest share, and equal shares have equal ranks.
    """
    per = (
        stem_first_majors(facts, stem_codes, [year])
        .groupBy("UNITID")
        .agg(_sum_or_zero(_all_races()).alias("awards"), _sum_or_zero(variable).alias("group_awards"))
        .join(institution_types(attributes), "UNITID", "left")
        .withColumn("share", try_divide("group_awards", "awards"))
    )
    peers = per.groupBy(*TYPE_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("peers"), try_divide(F.sum("group_awards"), F.sum("awards")).alias("peer_share")
    )
    complete = F.col("sector").isNotNull() & F.col("carnegie_class").isNotNull()
    by_share = Window.partitionBy(*TYPE_ATTRIBUTES).orderBy(F.col("share").desc_nulls_last())
    ranked = per.withColumn("peer_rank", F.when(complete & F.col("share").isNotNull(), F.rank().over(by_share)))
    return ranked.join(peers, TYPE_ATTRIBUTES, "left").select(
        "UNITID",
        "institution_name",
        *TYPE_ATTRIBUTES,
        "awards",
        "group_awards",
        "share",
        F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        "peer_share",
        (F.col("share") - F.col("peer_share")).alias("gap"),
        "peer_rank",
    )


def standardised_stem_rate(facts: DataFrame, stem_codes: DataFrame, attributes: DataFrame) -> DataFrame:
    """How often each race group's awards are in STEM, as it is and with every group spread alike over the classes.

    ``facts`` are first-major facts of one year. ``standard_rate`` averages the group's rates within the Carnegie
    classes, each class weighing as much as all groups' awards in it; ``rate_ratio`` sets it beside the rate of
    all groups together. Total rows over all fields and facts without a valid field are left out.
    """
    fields = facts.where(F.col("cip") != ALL_FIELDS_CIP)
    typed = flag_codes(fields, "cip", stem_code_list(stem_codes), "_stem", "cip").join(
        institution_types(attributes), "UNITID", "left"
    )
    sums = typed.groupBy("carnegie_class", "_stem").agg(*[_sum_or_zero(c).alias(c) for c in race_total_columns()])
    per_class = (
        to_long(sums, ["carnegie_class", "_stem"], race_total_columns(), "variable", "_n")
        .groupBy("carnegie_class", "variable")
        .agg(F.sum("_n").alias("_awards"), _sum_or_zero(F.when(F.col("_stem"), F.col("_n"))).alias("_in_stem"))
        .withColumn("_weight", F.sum("_awards").over(Window.partitionBy("carnegie_class")))
    )
    attended = F.col("_awards") > 0
    rates = per_class.groupBy("variable").agg(
        F.sum("_awards").alias("awards"),
        F.sum("_in_stem").alias("stem_awards"),
        try_divide(
            F.sum(F.when(attended, F.col("_weight") * F.col("_in_stem") / F.col("_awards"))),
            F.sum(F.when(attended, F.col("_weight"))),
        ).alias("standard_rate"),
    )
    everyone = Window.partitionBy()
    overall = try_divide(F.sum("stem_awards").over(everyone), F.sum("awards").over(everyone))
    return rates.select(
        "variable",
        "awards",
        "stem_awards",
        try_divide("stem_awards", "awards").alias("stem_rate"),
        "standard_rate",
        try_divide(F.col("standard_rate"), overall).alias("rate_ratio"),
    )


def run_institution_type_composition(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    facts = stem_facts(t, [year])
    return institution_type_composition(facts, t.stem_codes, t.frequencies, t.institution_attributes, year)


def run_institution_peer_comparison(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    return institution_peer_comparison(stem_facts(t, [year]), t.stem_codes, t.institution_attributes, year)


def run_standardised_stem_rate(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = load_tables(spark, folder)
    facts = current_facts(t.completions, years=[year], majornum=1)
    return standardised_stem_rate(facts, t.stem_codes, t.institution_attributes)


TYPES_CTE = """
types AS (
  SELECT UNITID, institution_name, nullif(lower(trim(sector)), '') AS sector,
         nullif(lower(trim(carnegie_class)), '') AS carnegie_class FROM institution_attributes
)"""

_ANY_RACE = " + ".join(f"coalesce({c}, 0)" for c in race_total_columns())


def _type_part_sql(attribute: str, year: int) -> str:
    cells = ", ".join(race_total_columns())
    return f"""SELECT * FROM ({composition_sql(f"year = {year}", race_total_columns())}, {TYPES_CTE},
typed AS (SELECT t.{attribute} AS kind, award, {cells} FROM facts LEFT JOIN types t USING (UNITID)),
cells AS (SELECT * FROM typed UNPIVOT INCLUDE NULLS (n FOR variable IN ({cells}))),
per AS (SELECT kind, award, variable, CAST(coalesce(sum(n), 0) AS BIGINT) AS n FROM cells GROUP BY ALL)
SELECT '{attribute}' AS attribute, kind, p.award, p.variable, n,
       n / nullif(sum(n) OVER (PARTITION BY kind, p.award), 0) AS var_frac, award_label, award_order, race
FROM per p JOIN comp c ON p.award = c.award AND p.variable = c.variable)"""


INSTITUTION_TYPE_COMPOSITION_SQL = "\nUNION ALL\n".join(_type_part_sql(a, DEFAULT_YEAR) for a in TYPE_ATTRIBUTES)

INSTITUTION_PEER_COMPARISON_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE}, {TYPES_CTE},
per AS (
  SELECT UNITID, CAST(sum({_ANY_RACE}) AS BIGINT) AS awards, CAST(sum(coalesce(CBKAAT, 0)) AS BIGINT) AS group_awards
  FROM current_facts WHERE MAJORNUM = 1 AND year = {DEFAULT_YEAR} AND cip IN (SELECT cip FROM stem) GROUP BY UNITID
),
i AS (SELECT *, group_awards / nullif(awards, 0) AS share FROM per LEFT JOIN types USING (UNITID)),
peers AS (
  SELECT i.UNITID, count(*) AS n, sum(p.group_awards) / nullif(sum(p.awards), 0) AS peer_share,
         1 + count(*) FILTER (WHERE p.share > i.share) AS peer_rank
  FROM i JOIN i p ON p.sector = i.sector AND p.carnegie_class = i.carnegie_class GROUP BY i.UNITID
)
SELECT UNITID, institution_name, sector, carnegie_class, awards, group_awards, share, coalesce(n, 0), peer_share,
       share - peer_share AS gap, CASE WHEN share IS NOT NULL THEN peer_rank END
FROM i LEFT JOIN peers USING (UNITID)"""

STANDARDISED_STEM_RATE_SQL = f"""WITH {CURRENT_FACTS_CTE}, {STEM_CTE}, {TYPES_CTE},
facts AS (
  SELECT coalesce(carnegie_class, '') AS kind, cip IN (SELECT cip FROM stem) AS in_stem, {", ".join(race_total_columns())}
  FROM current_facts LEFT JOIN types USING (UNITID)
  WHERE MAJORNUM = 1 AND year = {DEFAULT_YEAR} AND cip <> '{ALL_FIELDS_CIP}'
),
cells AS (SELECT * FROM facts UNPIVOT (n FOR variable IN ({", ".join(race_total_columns())}))),
per AS (SELECT kind, variable, sum(n) AS a, coalesce(sum(n) FILTER (WHERE in_stem), 0) AS s FROM cells GROUP BY ALL),
weights AS (SELECT kind, sum(a) AS w FROM per GROUP BY kind)
SELECT variable, CAST(sum(a) AS BIGINT) AS awards, CAST(sum(s) AS BIGINT) AS stem_awards, sum(s) / nullif(sum(a), 0),
       sum(w * s / a) FILTER (WHERE a > 0) / sum(w) FILTER (WHERE a > 0) AS standard_rate,
       standard_rate / (SELECT sum(s) / sum(a) FROM per) AS rate_ratio
FROM per JOIN weights USING (kind) GROUP BY variable"""

"""Over how many STEM fields each race group's awards spread, compared at equal numbers of awards (rarefaction curves).

The expected number of fields among ``m`` of a group's ``N`` awards is exact, without drawing any: a field with ``n``
awards is missed with the chance C(N - n, m) / C(N, m).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.functions.vocab import DEFAULT_YEAR, RAREFACTION_DEPTH, race_total_columns
from awardlens.operators.aggregate import wide_sums
from awardlens.operators.reshape import to_long
from awardlens.plans.composition import stem_facts
from awardlens.sources.tables import load_tables

DEPTHS = (1, 10, 100, 1_000, 10_000, RAREFACTION_DEPTH, 100_000, 1_000_000)

# What the logarithm of the gamma function exceeds (z - 1/2) ln z - z + ln(2 pi) / 2 by, for z from 1 to 19.
_SMALL = [math.lgamma(z) - (z - 0.5) * math.log(z) + z - 0.5 * math.log(2 * math.pi) for z in range(1, 20)]


def _excess(z: Column) -> Column:
    """The same for any whole ``z`` of at least 1, by Stirling's series from 20 on."""
    x = z.cast("double")
    series = 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5)) - 1 / (1680 * F.pow(x, 7))
    return F.when(z < 20, F.element_at(F.array(*map(F.lit, _SMALL)), F.least(z, F.lit(19)).cast("int"))).otherwise(series)


def chance_missed(all_units: Column, units: Column, drawn: Column) -> Column:
    """Chance that none of ``units`` is among ``drawn`` of ``all_units``, drawn without replacement.

    The large terms of the four factorials cancel before anything is computed, so the result keeps its precision for
    millions of units.
    """
    top = all_units + 1
    part = lambda less: (top - less - 0.5) * F.log1p(-less / top.cast("double"))
    logarithm = (
        part(units) + part(drawn) - part(units + drawn)
        + _excess(top - units) + _excess(top - drawn) - _excess(top - units - drawn) - _excess(top)
    )
    return F.when(units + drawn > all_units, 0.0).otherwise(F.exp(logarithm))


def field_diversity_curves(facts: DataFrame, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Expected number of different fields (``expected_fields``) for each race total ``variable`` and ``depth``.

    ``facts`` are one year's STEM first majors. A group has a row for each depth that its ``awards`` reach, and one for
    all of them; ``fields`` is the number of fields in which it has awards.
    """
    races = race_total_columns()
    counts = to_long(wide_sums(facts, ["cip"], races), ["cip"], races, "variable", "n").where("n > 0")
    group = Window.partitionBy("variable")
    sized = counts.withColumns({"awards": F.sum("n").over(group), "fields": F.count(F.lit(1)).over(group)})
    listed = F.array(*[F.lit(d).cast("long") for d in depths])
    reached = F.array_union(F.filter(listed, lambda d: d <= F.col("awards")), F.array("awards"))
    missed = chance_missed(F.col("awards"), F.col("n"), F.col("depth"))
    return (
        sized.withColumn("depth", F.explode(reached))
        .groupBy("variable", "depth", "awards", "fields")
        .agg(F.sum(1 - missed).alias("expected_fields"))
    )


def run_field_diversity_curves(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return field_diversity_curves(stem_facts(load_tables(spark, folder), [year]))

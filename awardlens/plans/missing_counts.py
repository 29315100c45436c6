"""Missing race and sex counts restored from the totals of their row.

In a fact, each race's total is its men plus its women, and the row's three totals are the sums over the races. Seen as
a network, a missing total flows into its race and missing men and women flow out of it, and the known numbers fix what
every race and every sum still needs. Missing counts that fit the rules are then the flows that meet all needs, and a
count is certain exactly if no flow can be led round it.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.vocab import RACE_NAMES
from awardlens.plans.facts import FACT_KEY, current_facts
from awardlens.session import run_folder, stored
from awardlens.sources.tables import load_tables

# This module's functions run inside Python workers; they are shipped by value, so executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = ["CTOTALT", "CTOTALM", "CTOTALW"]
# Total, men and women of each race in turn.
CELLS = [f"C{race}{sex}" for race in RACE_NAMES for sex in "TMW"]

OPEN, CONFLICT = -1, -2


def _path(room: list[list[float]], start: int, end: int, nodes: int, blocked: tuple[int, int] | None = None) -> list[int] | None:
    """Nodes of a shortest way from ``start`` to ``end`` over edges with room left."""
    before, reached = {start: start}, [start]
    for node in reached:
        for other in range(nodes):
            if room[node][other] > 0 and other not in before and (node, other) != blocked:
                before[other] = node
                reached.append(other)
    if end not in before:
        return None
    way = [end]
    while way[-1] != start:
        way.append(before[way[-1]])
    return way[::-1]


def solve_counts(cells: list[int | None], totals: list[int]) -> list[int | None]:
    """For each missing cell its only possible number, or ``OPEN`` if several fit, or ``CONFLICT`` if none does.

    ``cells`` are in the order of ``CELLS``. Known cells give None. Only rules with a missing cell apply.
    """
    races = len(cells) // 3
    missing = [i for i, value in enumerate(cells) if value is None]
    source, sink = races + 3, races + 4
    room = [[0.0] * (races + 5) for _ in range(races + 5)]
    conflict = {i: CONFLICT for i in missing}
    answer = lambda found: [found.get(i) for i in range(len(cells))]
    needs = 0
    for race in {i // 3 for i in missing}:
        total, men, women = (cells[3 * race + sex] or 0 for sex in range(3))
        room[race][sink], room[source][race] = max(0, men + women - total), max(0, total - men - women)
        needs += room[race][sink]
    for sex in {i % 3 for i in missing}:
        left = totals[sex] - sum(value or 0 for value in cells[sex::3])
        if left < 0:
            return answer(conflict)
        if sex:
            room[races + sex][sink] = left
            needs += left
        else:
            room[source][races] = left
    if sum(room[source]) != needs:
        return answer(conflict)
    edges = {i: (i // 3, races + i % 3) if i % 3 else (races, i // 3) for i in missing}
    for a, b in edges.values():
        room[a][b] = float("inf")
    while needs > 0:
        way = _path(room, source, sink, races + 5)
        if way is None:
            return answer(conflict)
        flow = min(room[a][b] for a, b in zip(way, way[1:]))
        for a, b in zip(way, way[1:]):
            room[a][b] -= flow
            room[b][a] += flow
        needs -= flow
    found = {}
    for i, (a, b) in edges.items():
        more = _path(room, b, a, races + 3, blocked=(b, a))
        less = room[b][a] > 0 and _path(room, a, b, races + 3, blocked=(a, b))
        found[i] = OPEN if more or less else int(room[b][a])
    return answer(found)


def missing_count_fill(facts: DataFrame, root: str) -> DataFrame:
    """One row per missing race or sex count of ``facts``: ``variable``, ``value`` and ``status``.

    ``status`` is ``filled`` if the totals leave one number, ``open`` if several and ``conflict`` if none. The facts with
    the filled numbers in place are written to ``root/facts``. ``facts`` are current facts and are read twice; only rows
    with a missing count are solved.
    """

    @F.pandas_udf("array<long>")
    def solve(cells: pd.Series, totals: pd.Series) -> pd.Series:
        known = lambda row: [None if pd.isna(x) else int(x) for x in row]
        return pd.Series([solve_counts(known(c), known(t)) for c, t in zip(cells, totals)])

    any_missing = F.greatest(*[F.col(c).isNull() for c in CELLS])
    solved = stored(facts.where(any_missing).withColumn("_solved", solve(F.array(*CELLS), F.array(*TOTALS))), "solved-counts")
    number = lambda i: F.when(F.col("_solved")[i] >= 0, F.col("_solved")[i])
    filled = solved.withColumns({c: F.coalesce(F.col(c), number(i)) for i, c in enumerate(CELLS)}).drop("_solved")
    facts.where(~any_missing).unionByName(filled).write.mode("overwrite").parquet(os.path.join(root, "facts"))

    found = solved.select(*FACT_KEY, F.explode(F.arrays_zip(F.array(*map(F.lit, CELLS)).alias("name"), F.col("_solved").alias("n"))).alias("_c"))
    n = F.col("_c.n")
    status = F.when(n >= 0, "filled").when(n == OPEN, "open").otherwise("conflict")
    return found.where(n.isNotNull()).select(
        *FACT_KEY, F.col("_c.name").alias("variable"), F.when(n >= 0, n).alias("value"), status.alias("status")
    )


def run_missing_count_fill(spark: SparkSession, folder: str) -> DataFrame:
    facts = stored(current_facts(load_tables(spark, folder).completions), "facts-with-gaps")
    return missing_count_fill(facts, run_folder(spark, "filled-counts"))

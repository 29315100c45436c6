"""Missing counts are filled exactly where the totals leave one number. All facts here are made up for the test."""

from __future__ import annotations

import itertools
import os
import random

from awardlens.plans import missing_counts
from awardlens.plans.missing_counts import CELLS, CONFLICT, OPEN, TOTALS, solve_counts


def _fact(rng, races, missing, off):
    cells = []
    for _ in range(races):
        men, women = rng.randint(0, 2), rng.randint(0, 2)
        cells += [men + women, men, women]
    totals = [sum(cells[s::3]) for s in range(3)]
    if off:
        totals[rng.randrange(3)] += rng.choice([-1, 1])
    for i in rng.sample(range(len(cells)), missing):
        cells[i] = None
    return cells, totals


def _tried(cells, totals):
    """Every way to fill the gaps with small numbers, checked against the rules that have a gap."""
    gaps = [i for i, c in enumerate(cells) if c is None]
    fits = []
    for numbers in itertools.product(range(max(0, *totals) + 1), repeat=len(gaps)):
        full = list(cells)
        for i, n in zip(gaps, numbers):
            full[i] = n
        if all(full[3 * r] == full[3 * r + 1] + full[3 * r + 2] for r in {i // 3 for i in gaps}) and all(
            sum(full[s::3]) == totals[s] for s in {i % 3 for i in gaps}
        ):
            fits.append(numbers)
    answer = [None] * len(cells)
    for at, i in enumerate(gaps):
        different = {f[at] for f in fits}
        answer[i] = CONFLICT if not fits else OPEN if len(different) > 1 else different.pop()
    return answer


def test_equals_trying_all_numbers():
    rng = random.Random(8)
    seen = set()
    for _ in range(400):
        cells, totals = _fact(rng, races=2, missing=rng.randint(1, 5), off=rng.random() < 0.2)
        got = solve_counts(cells, totals)
        assert got == _tried(cells, totals), (cells, totals)
        seen |= {min(x, 0) for x in got if x is not None}
    assert seen == {0, OPEN, CONFLICT}


def test_filled_facts_are_written(spark, scratch):
    rng = random.Random(2)
    rows = []
    for unit in range(60):
        cells, totals = _fact(rng, races=9, missing=unit % 5, off=unit % 7 == 0)
        rows.append((unit, None if unit % 3 else "11.0701", 1, "05", 2020, *cells, *totals))
    columns = ["UNITID long", "cip string", "MAJORNUM int", "award string", "year int", *[f"{c} long" for c in CELLS + TOTALS]]
    facts = spark.createDataFrame(rows, ", ".join(columns))
    got = {(r.UNITID, r.variable): (r.value, r.status) for r in missing_counts.missing_count_fill(facts, scratch).collect()}
    stored = {r.UNITID: r for r in spark.read.parquet(os.path.join(scratch, "facts")).collect()}
    assert len(stored) == 60
    names = {OPEN: (None, "open"), CONFLICT: (None, "conflict")}
    expected = {}
    for unit, _, _, _, _, *counts in rows:
        for name, before, answer in zip(CELLS, counts, solve_counts(list(counts[:27]), counts[27:])):
            if answer is not None:
                expected[unit, name] = names.get(answer, (answer, "filled"))
            assert stored[unit][name] == (before if before is not None else answer if answer >= 0 else None)
    assert got == expected

"""Whole jobs without a SQL statement of their result, checked against their own definition."""

from __future__ import annotations

import math
import os

from awardlens.plans.composition import composition, stem_facts
from awardlens.plans.rarefaction import core_counts, run_rarefied_counts_by_year
from awardlens.sources.tables import load_tables

TREND_COLUMNS = ["award", "year", "variable", "TTl", "sum_frac", "valuelabel", "label_order"]


def test_rarefied_counts_by_year_per_year_bounds(spark, sf01):
    depth = 300
    t = load_tables(spark, sf01)
    counts = core_counts(composition(stem_facts(t, None), t.stem_codes, t.frequencies, None), by_year=True)
    whole = {(r.year, r.award_label, r.variable): r.n or 0 for r in counts.collect()}
    drawn = {(r.year, r.Award, r.var): r.val for r in run_rarefied_counts_by_year(spark, sf01, depth, 5).collect()}
    assert set(drawn) == set(whole)
    groups = {(y, a) for y, a, _ in whole}
    assert len({y for y, _ in groups}) > 1
    reduced = 0
    for y, a in groups:
        cats = {v: n for (yy, aa, v), n in whole.items() if (yy, aa) == (y, a)}
        total = sum(cats.values())
        got = {v: drawn[(y, a, v)] for v in cats}
        assert sum(got.values()) == min(depth, total)
        if total <= depth:
            assert got == cats
            continue
        reduced += 1
        for v, n in cats.items():
            assert 0 <= got[v] <= n
            p = n / total
            sd = math.sqrt(depth * p * (1 - p) * (total - depth) / (total - 1))
            assert abs(got[v] - depth * p) <= 6 * sd + 1e-9
    assert reduced > 0

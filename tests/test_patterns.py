"""Analyses without a SQL statement, each compared with a plain recomputation. All rows here are made up for the test."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from awardlens.functions.vocab import race_total_columns
from awardlens.operators.chains import linked_groups
from awardlens.plans import (
    award_map,
    field_diversity,
    institution_clusters,
    quality,
    share_bands,
    summary_cube,
    turning_points,
)

RACES = race_total_columns()


def _shares(spark, table, keys):
    return spark.createDataFrame(pd.DataFrame(table, columns=[*keys, *RACES]))


def test_cube_adds_up_institutions_before_rows_are_multiplied(spark, sf001):
    rows = [(7, 2020, "05", "11.0701", 1, 5), (7, 2021, "05", "11.0701", 1, 2), (8, 2020, "05", "52.0201", 1, 4)]
    facts = spark.createDataFrame(rows, "UNITID long, year int, award string, cip string, MAJORNUM int, n long")
    facts = facts.select("*", *[F.col("n").alias(c) for c in RACES])
    codes = spark.createDataFrame([(11, "11.0701", "x")], "CIP_Series int, CIP_Code string, CIP_description string")
    types = spark.read.parquet(os.path.join(sf001, "institution_attributes.parquet")).limit(0)
    cube = summary_cube.award_summary_cube(facts, codes, types)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    by_year = cube.where("by_year AND NOT by_award AND NOT by_stem AND NOT by_sector").collect()
    assert sorted((r.year, r.institutions, r.awards) for r in by_year) == [(2020, 2, 81), (2021, 1, 18)]
    (total,) = cube.where("NOT by_year AND NOT by_award AND NOT by_stem AND NOT by_sector").collect()
    assert (total.institutions, total.awards) == (2, 99)


def test_row_hashes_tell_where_a_null_is(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, 1), (None, None), (1, None)], "a long, b long")
    for name in ("_hash", "_hash2"):
        assert df.select(*quality.row_hashes(["a", "b"])).select(name).distinct().count() == 4


@pytest.fixture(scope="module")
def points(spark, sf001):
    return award_map._stored_points(spark, sf001)


def test_principal_components(spark, points, scratch):
    got = award_map.award_composition_pca(points, scratch).toPandas().sort_values(["year", "award"])
    x = points.toPandas().sort_values(["year", "award"])[RACES].to_numpy()
    x = x - x.mean(axis=0)
    _, s, v = np.linalg.svd(x, full_matrices=False)
    v = v[:2] * np.sign(v[[0, 1], np.abs(v[:2]).argmax(axis=1)])[:, None]
    assert np.allclose(got[["pc1", "pc2"]], x @ v.T, atol=1e-9)
    loadings = spark.read.parquet(os.path.join(scratch, "loadings")).toPandas()
    assert len(loadings) == 18
    assert np.allclose(sorted(loadings["variance_share"].unique()), sorted((s**2 / (s**2).sum())[:2]))


def test_monotone_fit():
    rng = np.random.default_rng(0)
    for _ in range(50):
        x = rng.normal(size=rng.integers(1, 30))
        # The fit at i is the largest mean of a stretch that ends at or after i, least over where it may end.
        plain = [max(min(x[a : b + 1].mean() for b in range(i, len(x))) for a in range(i + 1)) for i in range(len(x))]
        assert np.allclose(award_map.monotone_fit(x), plain)


def test_ordination(points):
    got = award_map.composition_ordination(points, layouts=12).toPandas()
    xy = got[["nmds1", "nmds2"]].to_numpy()
    assert np.allclose(xy.sum(axis=0), 0, atol=1e-8) and abs((xy[:, 0] * xy[:, 1]).sum()) < 1e-8
    assert xy[:, 0].var() >= xy[:, 1].var() and np.isclose((xy**2).sum(axis=1).mean(), 1)
    table = points.toPandas().set_index(["year", "award"]).loc[list(zip(got["year"], got["award"]))][RACES].to_numpy()
    pairs = np.triu_indices(len(table), 1)
    unlike = np.round(np.abs(table[pairs[0]] - table[pairs[1]]).sum(axis=1) / 2, 12)
    apart = np.sqrt(((xy[pairs[0]] - xy[pairs[1]]) ** 2).sum(axis=1))
    order = np.lexsort((apart, unlike))
    fitted = award_map.monotone_fit(apart[order])
    assert np.isclose(got["stress"].iloc[0], math.sqrt(((apart[order] - fitted) ** 2).sum() / (apart**2).sum()), atol=1e-6)


def test_ordination_recovers_a_plane_and_equal_points(spark):
    rng = np.random.default_rng(4)
    flat = rng.uniform(0.05, 0.3, size=(30, 2))
    rows = [(2000 + i, "05", "BS", a, b, 1 - a - b, *[0.0] * 6) for i, (a, b) in enumerate(flat)]
    got = award_map.composition_ordination(_shares(spark, rows, ["year", "award", "award_label"]), layouts=8).toPandas()
    assert got["stress"].iloc[0] < 0.03
    same = _shares(spark, [(2000 + i, "05", "BS", 1.0, *[0.0] * 8) for i in range(4)], ["year", "award", "award_label"])
    assert {(r.nmds1, r.nmds2, r.stress) for r in award_map.composition_ordination(same).collect()} == {(0.0, 0.0, 0.0)}


@pytest.mark.parametrize("k", [1, 4, 9])
def test_clusters(spark, scratch, k):
    rng = np.random.default_rng(k)
    different = rng.dirichlet(np.full(9, 0.3), size=6)
    table = [(i, 10 + i, *different[i % 6]) for i in range(60)]
    if k == 4:
        table = [(i, 5, *row) for i, row in enumerate(rng.dirichlet(np.full(9, 0.3), size=300))]
    points = _shares(spark, table, ["UNITID", "awards"])
    got = institution_clusters.institution_composition_clusters(points, scratch, k, seed=3).toPandas().sort_values("UNITID")
    again = institution_clusters.institution_composition_clusters(points.repartition(3), scratch, k, seed=3).toPandas()
    assert got["cluster"].tolist() == again.sort_values("UNITID")["cluster"].tolist()
    x = np.array([row[2:] for row in table])
    numbers = sorted(got["cluster"].unique())
    assert numbers == list(range(1, min(k, 6 if k == 9 else k) + 1))
    centres = np.array([x[got["cluster"] == c].mean(axis=0) for c in numbers])
    apart = np.sqrt(((x[:, None] - centres[None]) ** 2).sum(axis=2))
    own = apart[np.arange(len(x)), got["cluster"].to_numpy() - 1]
    assert np.allclose(own, got["distance"], atol=1e-7) and (own <= apart.min(axis=1) + 0.001).all()
    profiles = spark.read.parquet(os.path.join(scratch, "profiles")).toPandas().sort_values("cluster")
    assert np.allclose(profiles[RACES], centres) and profiles["institutions"].sum() == len(x)


def test_expected_fields_are_exact(spark):
    counts = [[1, 2, 30, 400, 5], [7], [0, 0], [20_000, 1, 1, 300_000]]
    rows = [(f"{f:02d}.0000", *[c[f] if f < len(c) else None for c in counts], *[None] * 5) for f in range(5)]
    facts = spark.createDataFrame(rows, ", ".join(["cip string", *[f"{c} long" for c in RACES]]))
    got = field_diversity.field_diversity_curves(facts, depths=(1, 3, 10, 437, 1000, 100_000)).collect()
    found = {(r.variable, r.depth): (r.awards, r.fields, r.expected_fields) for r in got}
    expected = {}
    for variable, c in zip(RACES, counts):
        total = sum(c)
        for depth in {d for d in (1, 3, 10, 437, 1000, 100_000, total) if 0 < d <= total}:
            seen = 0.0
            for n in filter(None, c):
                missed = math.prod((total - depth - i) / (total - i) for i in range(n)) if n + depth <= total else 0
                seen += 1 - missed
            expected[(variable, depth)] = (total, sum(n > 0 for n in c), seen)
    assert found.keys() == expected.keys()
    for key, (awards, fields, seen) in expected.items():
        assert found[key][:2] == (awards, fields) and math.isclose(found[key][2], seen, rel_tol=1e-9), key


@pytest.mark.parametrize("block", [3, 1024])
def test_bands_hold_the_chance_they_name(spark, block):
    counts = {"05": [(5, 1), (2, 9), (40, 3), (7, 7), (1, 30), (6, 2)], "17": [(3, 1)]}
    rows = [(2020, award, i, a, b, *[0] * 7) for award, of in counts.items() for i, (a, b) in enumerate(of)]
    facts = spark.createDataFrame(rows, ", ".join(["year int", "award string", "UNITID long", *[f"{c} long" for c in RACES]]))
    bands = {(r.award, r.variable): r for r in share_bands.share_confidence_bands(facts, 1, block_institutions=block).collect()}
    one = bands[("17", RACES[0])]
    assert one.lower == one.upper == one.share == 0.75 and one.institutions == 1
    shares = [sum(a for a, _ in d) / sum(a + b for a, b in d) for d in itertools.product(counts["05"], repeat=6)]
    band = bands[("05", RACES[0])]
    below, above = (np.mean([f(s) for s in shares]) for f in (lambda s: s < band.lower - 1e-12, lambda s: s > band.upper + 1e-12))
    upto, from_ = (np.mean([f(s) for s in shares]) for f in (lambda s: s <= band.lower + 1e-12, lambda s: s >= band.upper - 1e-12))
    assert below <= 0.06 and above <= 0.06 and upto >= 0.005 and from_ >= 0.005


def test_turning_points(spark):
    rng = np.random.default_rng(5)
    series = {("05", "a"): 12, ("05", "b"): 5, ("17", "a"): 1, ("17", "b"): 9}
    rows = [(a, v, 2000 + 2 * i, float(y)) for (a, v), n in series.items() for i, y in enumerate(rng.normal(size=n).cumsum())]
    rows += [("18", "flat", 2000 + i, 0.5) for i in range(10)] + [("05", "a", 1990, None)]
    trend = spark.createDataFrame(rows, "award string, variable string, year int, sum_frac double")
    got = {}
    for r in turning_points.share_turning_points(trend).orderBy("piece").collect():
        got.setdefault((r.award, r.variable), []).append(r)

    def error(part):
        x, y = np.array(part).T
        return float(((y - np.polyval(np.polyfit(x - x[0], y, 1), x - x[0])) ** 2).sum()) if len(x) > 2 else 0.0

    for key in [*series, ("18", "flat")]:
        points = sorted((y, s) for a, v, y, s in rows if (a, v) == key and s is not None)
        n, pieces = len(points), max(1, min(3, len(points) // 3))
        cuts = [c for c in itertools.combinations(range(1, n), pieces - 1) if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))] or [()]
        errors = {c: sum(error(points[a:b]) for a, b in zip((0, *c), (*c, n))) for c in cuts}
        best = min(c for c in cuts if errors[c] <= min(errors.values()) + 1e-12)
        assert [r.first_year for r in got[key]] == [points[i][0] for i in (0, *best)]
        assert math.isclose(sum(r.error for r in got[key]), errors[best], abs_tol=1e-9)
        assert math.isclose(got[key][0].unsplit_error, error(points), abs_tol=1e-9)
    assert got[("17", "a")][0].slope is None


def test_chains_of_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(5, 90), (90, 7), (3, 3), (None, 4), (60, 7)]
    groups = linked_groups(spark.createDataFrame(chain, "a int, b int"), "a", "b").collect()
    assert {r["value"]: r["first"] for r in groups} == {**{i: 100 for i in range(100, 141)}, 5: 5, 90: 5, 7: 5, 60: 5, 3: 3}

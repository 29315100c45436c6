"""General operators on small tables built here: shares, summaries, cells, segments, reshaping, joins,
revisions and rarefaction."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from awardlens.functions.vocab import race_count_columns
from awardlens.operators.aggregate import share_within, six_number_summary, total
from awardlens.operators.joins import keep_codes, lookup
from awardlens.operators.reshape import matching_columns, to_long, to_matrix, transpose_matrix
from awardlens.operators.revisions import latest_per_key
from awardlens.operators.sampling import draw_without_replacement, rarefy, rarefy_by_hash
from awardlens.operators.segments import allocate_cells, fill_segments, stack_segments
from awardlens.plans.quality import current_sex_split_mismatches


def test_six_number_summary_interpolates(spark):
    df = spark.createDataFrame([(0,), (10,), (30,), (100,)], "x long")
    r = six_number_summary(df, "x").first()
    assert (r["min"], r.q1, r.median, r.mean, r.q3, r["max"]) == (0.0, 7.5, 20.0, 35.0, 47.5, 100.0)


def test_cells_break_ties_by_order(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("c", 1, 3)], "k string, v long, o int")
    got = {r.k: r.cells for r in allocate_cells(df, "v", ["o"]).collect()}
    assert got == {"a": 34, "b": 33, "c": 33}


def test_cells_sum_to_100_and_null_for_zero_total(spark):
    df = spark.createDataFrame([("a", 7, 1), ("b", 13, 2), ("c", 980, 3), ("d", 0, 4)], "k string, v long, o int")
    assert sum(r.cells for r in allocate_cells(df, "v", ["o"]).collect()) == 100
    zero = spark.createDataFrame([("a", 0, 1), ("b", 0, 2)], "k string, v long, o int")
    assert [r.cells for r in allocate_cells(zero, "v", ["o"]).collect()] == [None, None]


def test_shares_sum_to_one_and_null_for_zero(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 0), ("y", 0)], "g string, v long")
    rows = df.select("g", share_within("v", ["g"]).alias("s")).collect()
    assert sum(r.s for r in rows if r.g == "x") == pytest.approx(1.0)
    assert [r.s for r in rows if r.g == "y"] == [None, None]


def test_total_can_propagate_nulls(spark):
    df = spark.createDataFrame([(5,), (None,)], "v long")
    r = df.agg(total("v").alias("a"), total("v", skip_nulls=False).alias("b")).first()
    assert (r.a, r.b) == (5, None)


def test_segments_tile_each_bar(spark):
    df = spark.createDataFrame([("B", "x", 2), ("B", "y", 3), ("A", "x", 0)], "bar string, k string, v long")
    st = {(r.bar, r.k): (r.seg_start, r.seg_end) for r in stack_segments(df, ["bar"], ["k"], "v").collect()}
    assert st[("B", "x")] == (0, 2) and st[("B", "y")] == (2, 5)
    fl = {(r.bar, r.k): (r.fill_start, r.fill_end) for r in fill_segments(df, ["bar"], ["k"], "v").collect()}
    assert fl[("B", "y")] == (0.4, 1.0) and fl[("A", "x")] == (None, None)


def test_count_columns_are_anchored(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, "R")], "CWHITT long, CWHITM long, COUNTY long, CTOTALT long, XCWHITT string")
    assert matching_columns(df) == ["CWHITT", "CWHITM"]
    assert matching_columns(df, suffixes="T") == ["CWHITT"]


def test_pivot_undoes_unpivot(spark):
    wide = spark.createDataFrame([("r1", 1, None), ("r2", 3, 4)], "row string, a long, b long")
    long = to_long(wide, ["row"], ["a", "b"], "col", "val")
    assert long.count() == 4
    back = to_matrix(long, "row", "col", "val", ["a", "b"])
    assert sorted(back.collect()) == sorted(wide.collect())
    flipped = transpose_matrix(wide, "row", ["a", "b"], "col", ["r1", "r2"])
    again = transpose_matrix(flipped, "col", ["r1", "r2"], "row", ["a", "b"])
    assert sorted(again.select("row", "a", "b").collect()) == sorted(wide.collect())


def test_pivot_sums_repeated_levels(spark):
    df = spark.createDataFrame([("v", "< 1 year", 3), ("v", "< 1 year", 4)], "variable string, Award string, n long")
    m = to_matrix(df, "variable", "Award", "n", ["< 1 year", "1 year"], {"< 1 year": "lt_1_year", "1 year": "one_year"})
    r = m.first()
    assert (r.lt_1_year, r.one_year) == (7, None)


def test_heading_is_not_a_prefix_and_repeats_do_not_multiply(spark):
    facts = spark.createDataFrame([("14.0101", 1), ("14.0000", 2), ("11.0701", 3)], "cip string, n long")
    codes = spark.createDataFrame([("14.0000",), ("11.0701",), ("11.0701",)], "cip string")
    kept = sorted(r.n for r in keep_codes(facts, "cip", codes).collect())
    assert kept == [2, 3]


def test_lookup_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v long")
    right = spark.createDataFrame([(None, "none"), ("a", "A")], "key string, label string")
    got = {r.v: r.label for r in lookup(left, right, ["k"], ["key"]).collect()}
    assert got == {1: "none", 2: "A"}


def test_latest_revision_wins(spark):
    df = spark.createDataFrame(
        [(1, 10, 5), (1, 20, 6), (1, 20, 6), (2, 5, 1), (None, 1, 7), (None, 2, 8)], "k long, at long, v long"
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["at"]).collect()}
    assert got == {1: 6, 2: 1, None: 8}


def test_revisions_are_sorted_once_after_they_are_dealt(spark):
    df = spark.createDataFrame([(1, 2, 10), (1, 2, 20), (1, 3, 5)], "k long, g long, at long")
    latest = latest_per_key(df, ["g", "k"], ["at"], ["g"])
    assert latest._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted(map(tuple, latest.collect())) == [(1, 2, 20), (1, 3, 5)]


def test_sex_splits_are_checked_before_revisions_are_sorted(spark):
    releases = spark.createDataFrame(
        [(1, 1, 5, 2, 2), (1, 2, 5, 3, 2), (2, 1, 5, 3, 2), (2, 2, 5, 1, 2), (3, 1, 5, None, 2)],
        "UNITID long, at long, CBKAAT long, CBKAAM long, CBKAAW long",
    )
    others = {c: F.lit(None).cast("long") for c in race_count_columns() if not c.startswith("CBKAA")}
    codes = {"CIPCODE": F.lit("11.0701"), "AWLEVEL": F.lit("5"), "MAJORNUM": F.lit(1), "year": F.lit(2020)}
    named = {"source_file": F.lit("c2020_a.csv"), "extracted_at": F.timestamp_seconds("at")}
    listed = current_sex_split_mismatches(releases.withColumns(others | codes | named))
    assert [(r.UNITID, r.t, r.m, r.w, r["diff"]) for r in listed.collect()] == [(2, 5, 1, 2, 2)]
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert "CBKAAM" not in plan.split("RepartitionByExpression")[0]


def test_rarefy_contract(spark):
    counts = spark.createDataFrame(
        [("g1", "a", 60), ("g1", "b", 40), ("g1", "c", 0), ("g2", "a", 3), ("g2", "b", 2)],
        "g string, cat string, n long",
    )
    out = rarefy(counts, ["g"], "cat", "n", depth=10, seed=3).collect()
    g1 = {r.cat: r.val for r in out if r.g == "g1"}
    g2 = {r.cat: r.val for r in out if r.g == "g2"}
    assert sum(g1.values()) == 10 and g1["c"] == 0 and g1["a"] <= 60 and g1["b"] <= 40
    assert g2 == {"a": 3, "b": 2}
    again = rarefy(counts.repartition(3), ["g"], "cat", "n", depth=10, seed=3).collect()
    assert sorted(out) == sorted(again)


def test_rarefy_default_depth_is_smallest_group(spark):
    counts = spark.createDataFrame([("g1", "a", 6), ("g1", "b", 4), ("g2", "a", 3)], "g string, cat string, n long")
    out = rarefy(counts, ["g"], "cat", "n", depth=None).collect()
    assert sum(r.val for r in out if r.g == "g1") == 3


def test_draw_matches_hypergeometric_moments():
    counts = np.array([500, 300, 200, 0])
    depth = 100
    draws = np.array([draw_without_replacement(counts, depth, np.random.default_rng(s)) for s in range(2000)])
    n = counts.sum()
    p = counts / n
    mean = depth * p
    var = depth * p * (1 - p) * (n - depth) / (n - 1)
    assert np.allclose(draws.mean(axis=0), mean, atol=0.5)
    assert np.allclose(draws.var(axis=0)[:3], var[:3], rtol=0.15)
    assert (draws[:, 3] == 0).all() and (draws.sum(axis=1) == depth).all()


def test_draw_for_populations_beyond_a_billion():
    counts = np.array([2_000_000_000, 1_000_000_000])
    out = draw_without_replacement(counts, 30_000, np.random.default_rng(1))
    assert out.sum() == 30_000 and abs(out[0] - 20_000) < 6 * np.sqrt(30_000 * 2 / 9)


def test_rarefy_rejects_negative_counts():
    with pytest.raises(ValueError):
        draw_without_replacement(np.array([3, -1]), 1, np.random.default_rng(0))



def _hash_order_brute_force(rows, depth, seed):
    """Expand every unit, order each group's units by md5 of seed|group|category|unit, keep the first."""
    import hashlib

    by_group = {}
    for g, c, n in rows:
        by_group.setdefault(g, []).append((c, n or 0))
    out = {}
    for g, cats in by_group.items():
        total = sum(n for _, n in cats)
        if total <= depth:
            out.update({(g, c): n for c, n in cats})
            continue
        units = [
            (hashlib.md5(f"{seed}|{g}|{c}|{u}".encode()).hexdigest(), c, u) for c, n in cats for u in range(1, n + 1)
        ]
        kept = sorted(units)[:depth]
        out.update({(g, c): sum(1 for _, k, _ in kept if k == c) for c, _ in cats})
    return out


@pytest.mark.parametrize("final_units,units_per_chunk", [(1 << 16, 1 << 20), (3, 7), (40, 1000)])
def test_rarefy_by_hash_equals_one_sort_per_group(spark, final_units, units_per_chunk):
    # Groups above and at the depth, a zero count, a NULL count and one category holding most units.
    rows = [("a", "x", 5000), ("a", "y", 37), ("a", "z", 0), ("a", "w", None),
            ("b", "x", 300), ("b", "y", 450), ("c", "x", 80), ("c", "y", 20)]
    df = spark.createDataFrame(rows, "g string, c string, n long")
    got = rarefy_by_hash(df, ["g"], "c", "n", 100, seed=11, final_units=final_units, units_per_chunk=units_per_chunk)
    result = {(r.g, r.c): r.val for r in got.collect()}
    assert result == _hash_order_brute_force(rows, 100, 11)
    assert sum(v for (g, _), v in result.items() if g == "a") == 100


def test_rarefy_by_hash_default_depth_and_seed(spark):
    rows = [("a", "x", 60), ("a", "y", 40), ("b", "x", 10), ("b", "y", 25)]
    df = spark.createDataFrame(rows, "g string, c string, n long")
    first = {(r.g, r.c): r.val for r in rarefy_by_hash(df, ["g"], "c", "n", None, seed=5).collect()}
    again = {(r.g, r.c): r.val for r in rarefy_by_hash(df.repartition(3), ["g"], "c", "n", None, seed=5).collect()}
    assert first == again == _hash_order_brute_force(rows, 35, 5)
    assert first[("b", "x")] == 10 and sum(v for (g, _), v in first.items() if g == "a") == 35


def test_rarefy_by_hash_narrows_twice_on_large_groups(spark):
    # 210,000 units with at most 2 left per group to order: the cut is found in two narrowing steps.
    rows = [("a", "x", 150_000), ("a", "y", 60_000), ("a", "z", 7), ("b", "x", 900), ("b", "y", 100)]
    df = spark.createDataFrame(rows, "g string, c string, n long")
    got = rarefy_by_hash(df, ["g"], "c", "n", 31_382, seed=2, final_units=2, units_per_chunk=40_000)
    assert {(r.g, r.c): r.val for r in got.collect()} == _hash_order_brute_force(rows, 31_382, 2)


def test_rarefy_by_hash_rejects_negative_counts(spark):
    df = spark.createDataFrame([("a", "x", 5), ("a", "y", -1)], "g string, c string, n long")
    with pytest.raises(ValueError):
        rarefy_by_hash(df, ["g"], "c", "n", 3)


def test_rarefy_by_hash_keeps_groups_with_a_null_key(spark):
    rows = [(None, "x", 60), (None, "y", 40), ("b", "x", 10), ("b", "y", 25)]
    df = spark.createDataFrame(rows, "g string, c string, n long")
    got = {(r.g, r.c): r.val for r in rarefy_by_hash(df, ["g"], "c", "n", 35).collect()}
    assert got[("b", "x")] == 10 and got[(None, "x")] + got[(None, "y")] == 35

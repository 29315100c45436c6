"""Regression and property tests for the handling of damaged or ambiguous data. Rows are made up for the test."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from awardlens.functions.codes import award_label, in_levels
from awardlens.functions.vocab import ACADEMIC_ORDER, race_total_columns
from awardlens.operators.aggregate import share_within
from awardlens.operators.segments import allocate_cells
from awardlens.plans.keys import demographic_key
from awardlens.plans.rarefaction import rarefied_composition
from awardlens.plans.trends import measure_columns


def test_panel_measures_never_mix():
    assert all(c[-1] in "MW" for c in measure_columns("by_sex"))
    assert all(c[-1] == "T" for c in measure_columns("totals"))
    with pytest.raises(ValueError):
        measure_columns("both")


def test_unknown_label_has_no_place(spark):
    df = spark.createDataFrame([("Diploma of completion",), ("Bachelor's degree",)], "valuelabel string")
    got = [r.a for r in df.select(in_levels(award_label("valuelabel"), ACADEMIC_ORDER).alias("a")).collect()]
    assert got == [None, "Bachelors"]


def test_rarefied_composition_merges_year_labels_and_drops_postbac(spark):
    rows = [
        ("< 1 year", "CBKAAT", 4), ("1 year", "CBKAAT", 6), ("Postbac", "CBKAAT", 5),
        ("PhD", "CBKAAT", 3), ("PhD", "CWHITT", 9), ("PhD", "C2MORT", 2),
    ]
    rarefied = spark.createDataFrame(rows, "Award string, var string, val long")
    out = rarefied_composition(rarefied, demographic_key(spark, race_total_columns())).collect()
    got = {(r.award_group, r.race): (r.val, r.share, r.group_order) for r in out}
    assert got == {("PhD", "Black"): (3, 0.25, 1), ("PhD", "White"): (9, 0.75, 1)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=9))
def test_cells_always_sum_to_100(spark, values):
    df = spark.createDataFrame([(f"r{i}", v, i) for i, v in enumerate(values)], "k string, v long, o int")
    cells = [r.cells for r in allocate_cells(df, "v", ["o"]).collect()]
    if sum(values) == 0:
        assert all(c is None for c in cells)
    else:
        assert sum(cells) == 100 and all(c >= 0 for c in cells)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(min_value=0, max_value=1000)), min_size=1, max_size=20),
       st.integers(min_value=1, max_value=5))
def test_shares_sum_to_one_whatever_the_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v long").repartition(parts)
    out = df.select("g", "v", share_within("v", ["g"]).alias("s")).collect()
    for g in {r.g for r in out}:
        shares = [r.s for r in out if r.g == g]
        if sum(r.v for r in out if r.g == g) == 0:
            assert all(s is None for s in shares)
        else:
            assert sum(shares) == pytest.approx(1.0)


def test_institution_concentration_counts_ties_nulls_and_second_majors(spark):
    from awardlens.plans.institutions import institution_share_concentration

    # Made-up facts: two institutions tie at the cut, one reports only NULL, one row is a second major
    # and one field is not STEM.
    rows = [
        (1, "14.0101", 1, "05", 2022, 6, 1),
        (1, "14.0102", 1, "05", 2022, 4, None),
        (2, "14.0101", 1, "05", 2022, 5, 0),
        (3, "14.0101", 1, "07", 2022, 5, 0),
        (4, "14.0101", 1, "05", 2022, None, None),
        (5, "14.0101", 2, "05", 2022, 50, 50),
        (6, "52.0201", 1, "05", 2022, 70, 70),
    ]
    facts = spark.createDataFrame(
        rows, "UNITID long, cip string, MAJORNUM long, award string, year int, CBKAAT long, CWHITT long"
    )
    codes = spark.createDataFrame(
        [("14.0101", 14, "a"), ("14.0102", 14, "b")], "CIP_Code string, CIP_Series int, CIP_description string"
    )
    out = {r.variable: r for r in institution_share_concentration(facts, codes, top=2).collect()}
    black = out["CBKAAT"]
    assert (black.institutions, black.awards, black.top_awards) == (3, 20, 15)
    assert black.top_share == pytest.approx(0.75)
    assert black.hhi == pytest.approx((10**2 + 5**2 + 5**2) / 20**2)
    white = out["CWHITT"]
    assert (white.institutions, white.awards, white.top_awards) == (1, 1, 1)
    assert white.race == "White" and white.hhi == pytest.approx(1.0)


def test_leading_institutions_break_ties_by_id_and_put_null_last(spark):
    from awardlens.plans.institutions import leading_institutions

    # Made-up facts: institutions 2 and 3 tie, institution 4 reports only NULL, 5 is a second major.
    rows = [(1, "14.0101", 1, 2022, 9), (2, "14.0101", 1, 2022, 4), (3, "14.0101", 1, 2022, 4),
            (4, "14.0101", 1, 2022, None), (5, "14.0101", 2, 2022, 99), (6, "14.0101", 1, 2021, 99)]
    facts = spark.createDataFrame(rows, "UNITID long, cip string, MAJORNUM long, year int, CBKAAT long")
    codes = spark.createDataFrame([("14.0101", 14, "a")], "CIP_Code string, CIP_Series int, CIP_description string")
    assert [r.UNITID for r in leading_institutions(facts, codes, 2022, "CBKAAT", 2).collect()] == [1, 2]
    assert sorted(r.UNITID for r in leading_institutions(facts, codes, 2022, "CBKAAT", 10).collect()) == [1, 2, 3, 4]


def test_share_change_needs_both_years_and_takes_the_last_label(spark):
    from awardlens.plans.trends import stem_share_change

    rows = [
        ("05", 2011, "CBKAAT", "Black", "Bachelor's", 0.10),
        ("05", 2016, "CBKAAT", "Black", "Bachelor's", 0.50),
        ("05", 2022, "CBKAAT", "Black", "Bachelor's degree", 0.12),
        ("07", 2022, "CBKAAT", "Black", "Master's degree", 0.20),
        ("17", 2011, "CBKAAT", "Black", "Doctor's", None),
        ("17", 2022, "CBKAAT", "Black", "PhD", 0.30),
    ]
    panels = spark.createDataFrame(
        rows, "award string, year int, variable string, race string, valuelabel string, sum_frac double"
    )
    out = {r.award: r for r in stem_share_change(panels, 2011, 2022).collect()}
    assert out["05"].valuelabel == "Bachelor's degree"
    assert out["05"].change == pytest.approx(0.02)
    assert out["07"].first_share is None and out["07"].change is None
    assert out["17"].first_share is None and out["17"].last_share == pytest.approx(0.30) and out["17"].change is None


def test_family_share_counts_core_stem_first_majors_and_skips_null_cells(spark):
    from awardlens.functions.vocab import race_total_columns
    from awardlens.plans.trends import family_share_trend

    cols = race_total_columns()
    base = {c: 0 for c in cols}

    def fact(cip, major, award, black, white):
        counts = dict(base, CBKAAT=black, CWHITT=white)
        return (1, cip, major, award, 2022, *[counts[c] for c in cols])

    rows = [
        fact("14.0101", 1, "05", 3, 7),
        fact("14.0901", 1, "07", None, 10),
        fact("14.0101", 2, "05", 50, 50),
        fact("14.0101", 1, "02", 50, 50),
        fact("11.0701", 1, "05", None, None),
        fact("52.0201", 1, "05", 40, 0),
    ]
    schema = "UNITID long, cip string, MAJORNUM long, award string, year int, " + ", ".join(f"{c} long" for c in cols)
    facts = spark.createDataFrame(rows, schema)
    codes = spark.createDataFrame(
        [("14.0101", 14, "a"), ("14.0901", 14, "b"), ("11.0701", 11, "c")],
        "CIP_Code string, CIP_Series int, CIP_description string",
    )
    out = {r.family: r for r in family_share_trend(facts, codes, "CBKAAT", 2022, 2022, check=False).collect()}
    assert set(out) == {"14", "11"}
    assert (out["14"].awards, out["14"].total) == (3, 20) and out["14"].share == pytest.approx(0.15)
    assert out["11"].awards is None and out["11"].total == 0 and out["11"].share is None

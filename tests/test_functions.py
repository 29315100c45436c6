"""Column expressions: canonical codes, label rules, positions, decoding of column names."""

from __future__ import annotations

from awardlens.functions.codes import (
    award_label,
    canonical_award,
    canonical_cip,
    not_in,
    position_in,
    race_of,
    sex_of,
    year_from_name,
)
from awardlens.functions.vocab import ACADEMIC_ORDER


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_canonical_cip(spark):
    cases = {
        "1.0901": "01.0901",
        "26.021": "26.0210",
        "15": "15.0000",
        "99": "99.0000",
        " 11.0701 ": "11.0701",
        "4.731": "04.7310",
        "14.09": "14.0900",
        "1.23456": None,
        "123.1": None,
        "14.": None,
        "1a.2": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("x", canonical_cip("x").alias("c")).collect()
    assert {r.x: r.c for r in rows} == cases


def test_pad_award_never_truncates(spark):
    rows = one_column(spark, ["5", "05", " 7", "123", "17"]).select(canonical_award("x").alias("a")).collect()
    assert [r.a for r in rows] == ["05", "05", "07", "123", "17"]


def test_award_label_rules(spark):
    cases = {
        "Award of less than 1 year": "< 1 year",
        "Award of at least 1 but less than 2 years": "1 year",
        "Associate's degree": "Associates",
        "Award of at least 2 but less than 4 years": "2+ years, no degree",
        "Bachelor's degree": "Bachelors",
        "Postbaccalaureate certificate": "Postbac",
        "Master's degree": "Masters",
        "Post-master's certificate": "Post-Masters cert",
        "Doctor's degree - research/scholarship": "PhD",
        "Doctor's degree - professional practice": "Doctor(MD, JD, etc.)",
        "Doctor's degree - other": "Doctor_other",
        "Diploma of completion": "Diploma of completion",
        "Award of less than 1 academic year (short)": "< 1 year",
        "bachelor's degree": "bachelor's degree",
    }
    rows = one_column(spark, list(cases)).select("x", award_label("x").alias("a")).collect()
    assert {r.x: r.a for r in rows} == cases


def test_position_in_and_unlisted(spark):
    rows = one_column(spark, ["PhD", "Diploma", None]).select(position_in("x", ACADEMIC_ORDER).alias("p")).collect()
    assert [r.p for r in rows] == [9, None, None]


def test_not_in_keeps_nulls(spark):
    df = one_column(spark, ["White", "MultiRacial", None])
    kept = df.where(not_in("x", ["MultiRacial"])).collect()
    assert sorted((r.x or "") for r in kept) == ["", "White"]


def test_race_and_sex_from_last_character(spark):
    df = one_column(spark, ["CWHITT", "CWHITM", "C2MORT", "CWHITW", "CBKAAW"])
    rows = df.select("x", race_of("x").alias("r"), sex_of("x").alias("s")).collect()
    got = {r.x: (r.r, r.s) for r in rows}
    assert got["CWHITT"] == ("White", "Total")
    assert got["CWHITM"] == ("White", "Male")
    assert got["C2MORT"] == ("MultiRacial", "Total")
    assert got["CBKAAW"] == ("Black", "Woman")


def test_year_from_name(spark):
    df = one_column(spark, ["c2023_a_000.csv", "dir/C2019_A.csv", "/x/y/c2011_a_rv.csv"])
    assert [r.y for r in df.select(year_from_name("x").alias("y")).collect()] == [2023, 2019, 2011]


def test_year_from_name_without_year_fails(spark):
    import pytest

    df = one_column(spark, ["notes.csv"])
    with pytest.raises(Exception):
        df.select(year_from_name("x")).collect()
    assert df.select(year_from_name("x", strict=False).alias("y")).first().y is None


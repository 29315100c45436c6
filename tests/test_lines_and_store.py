"""Raw extract lines, the yearly store and its resumption. All lines and rows here are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from awardlens.plans.facts import current_facts
from awardlens.plans.loads import load_extract_lines, new_year_load, yearly_store_write
from awardlens.sources.store import YearlyStore, source_marks

HEADER_A = "UNITID,CIPCODE,MAJORNUM,AWLEVEL,XCTOTALT,CTOTALT,CBKAAT,CBKAAM,CBKAAW"
HEADER_B = "UNITID,CIPCODE,AWLEVEL,MAJORNUM,CTOTALT,XCTOTALT,CBKAAW,CBKAAM,CBKAAT"

LINES = [
    (1, "c2023_a_000.csv", 1, HEADER_A + "\r"),
    (2, "c2023_a_000.csv", 2, '7,"11.0701",1,05,R,9,3,1,2'),
    (3, "c2023_a_000.csv", 3, "7,11.0701,1,05,R,9,3,1\r"),
    (4, "c2023_a_000.csv", 4, "7,11.0701,1,05,R,9,3,1,2,extra"),
    (5, "c2023_a_000.csv", 5, "7,11.0701,1,05,R,.,3,1,2"),
    (6, "c2023_a_000.csv", 6, "7,11.0701,1,05,R,NA,3,1,2"),
    (7, "c2023_a_000.csv", 7, "x7,11.0701,1,05,R,9,3,1,2"),
    (8, "c2023_a_000.csv", 8, ""),
    (9, "c2023_a_000.csv", 9, "\r"),
    (10, "c2023_a_000.csv", 10, '7,"11.0701",1,05,R,9,3,1,2'),
    (11, "c2024_a_000.csv", 1, HEADER_B),
    (12, "c2024_a_000.csv", 2, "8,4.731,5,1,4,R,1,1,2"),
    (13, "c2024_a_000.csv", 3, "8,4.731,5,1,4,R,n/a,1,2"),
    (14, "c2024_a_000.csv", 4, "8,4.731,5,1,,R,1,1,2"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_id long, file_name string, line_number int, line string")


def test_load_writes_parsed_and_quarantine(lines, scratch):
    parsed, quarantine = load_extract_lines(lines, scratch)
    assert parsed.count() == 3 and quarantine.count() == 9
    assert os.path.isdir(os.path.join(scratch, "quarantine"))


def _facts(spark):
    rows = [
        (1, "11.0701", 1, "05", 2020, "2021-01-01 00:00:00", 5),
        (1, "11.0701", 1, "05", 2020, "2021-06-01 00:00:00", 6),
        (2, "14.0901", 1, "17", 2021, "2022-01-01 00:00:00", 3),
        (3, "15", 1, "3", 2022, "2023-01-01 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "UNITID long, CIPCODE string, MAJORNUM int, AWLEVEL string, year int, at string, CTOTALT long")
    return df.select("*", F.to_timestamp("at").alias("extracted_at"), F.lit("c_a.csv").alias("source_file")).drop("at")


def test_store_resumes_and_replaces_whole_years(spark, scratch):
    completions = _facts(spark)
    store = YearlyStore(spark, scratch)
    store.write_years(current_facts(completions, years=[2020]), [2020])
    assert store.recorded_years() == {2020}
    summary = {r.year: (r.rows, r.awards) for r in yearly_store_write(completions, store).collect()}
    assert summary == {2020: (1, 6), 2021: (1, 3), 2022: (1, None)}
    again = {r.year: (r.rows, r.awards) for r in yearly_store_write(completions, store).collect()}
    assert again == summary
    store.write_years(current_facts(completions, years=[2021]).withColumn("CTOTALT", F.lit(9).cast("long")), [2021])
    after = {r.year: (r.rows, r.awards) for r in store.year_summary().collect()}
    assert after == {2020: (1, 6), 2021: (1, 9), 2022: (1, None)}


def test_store_writes_facts_as_they_are_dealt(spark, scratch):
    facts = spark.range(0, 300, 1, 3).selectExpr("id AS CTOTALT", "2020 AS year")
    store = YearlyStore(spark, scratch)
    store.write_years(facts, [2020])
    assert len([f for f in os.listdir(os.path.join(scratch, "facts", "year=2020")) if f.endswith(".parquet")]) == 3
    assert store.read().count() == 300


def test_new_year_load_is_idempotent(spark, scratch, lines):
    completions = _facts(spark)
    store = YearlyStore(spark, os.path.join(scratch, "store"))
    first = sorted(new_year_load(completions, lines, store, os.path.join(scratch, "work")).collect())
    second = sorted(new_year_load(completions, lines, store, os.path.join(scratch, "work")).collect())
    assert first == second
    assert {r.year: r.rows for r in first} == {2020: 1, 2021: 1, 2022: 1, 2023: 1, 2024: 1}


def test_a_newer_revision_rewrites_its_year_only(spark, scratch):
    key = (1, "11.0701", 1, "05")
    rows = [(*key, 2020, "2021-01-01", 5, "a.csv"), (*key, 2021, "2022-01-01", 7, "b.csv")]
    schema = "UNITID long, CIPCODE string, MAJORNUM int, AWLEVEL string, year int, at string, CTOTALT long, source_file string"
    table = lambda rows: spark.createDataFrame(rows, schema).selectExpr("*", "timestamp(at) AS extracted_at").drop("at")
    store = YearlyStore(spark, os.path.join(scratch, "revised"))
    yearly_store_write(table(rows), store)
    newer = table([*rows, (*key, 2020, "2021-06-01", 57, "a_rv.csv")])
    assert store.stale_years(source_marks(newer)) == [2020]
    summary = yearly_store_write(newer, store).collect()
    assert sorted((r.year, r.rows, r.awards) for r in summary) == [(2020, 1, 57), (2021, 1, 7)]
    assert store.stale_years(source_marks(newer)) == []


def test_a_vanished_year_leaves_the_store_and_may_come_back(spark, scratch, lines):
    completions = _facts(spark)
    store = YearlyStore(spark, os.path.join(scratch, "store"))
    new_year_load(completions, lines, store, os.path.join(scratch, "work"))
    without = completions.where("year <> 2021")
    assert {r.year for r in yearly_store_write(without, store).collect()} == {2020, 2022, 2023, 2024}
    assert store.recorded_years() == {2020, 2022, 2023, 2024} and store.read_years(2021, 2021).count() == 0
    back = {r.year: r.awards for r in yearly_store_write(completions, store).collect()}
    assert back[2021] == 3 and set(back) == {2020, 2021, 2022, 2023, 2024}

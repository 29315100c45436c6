"""Two tiny yearly files and a code list, small enough to check by hand. All rows are made up for the test;
the second year reorders its columns and leaves an award code unpadded."""

from __future__ import annotations

import os

import pytest

from awardlens.plans.composition import award_race_share, stem_long, total_awards
from awardlens.plans.facts import current_facts
from awardlens.plans.keys import stem_code_list
from awardlens.plans.trends import degree_panel, share_trend, stem_share_trend
from awardlens.sources.csv import read_code_list, read_counts

C2019 = """UNITID,CIPCODE,MAJORNUM,AWLEVEL,XCTOTALT,CTOTALT,CBKAAT,CBKAAM,CBKAAW,CWHITT,CWHITM,CWHITW,C2MORT,C2MORM,C2MORW
1,11.0701,1,05,R,50,10,6,4,35,25,10,5,3,2
2,01.0901,1,05,R,30,6,2,4,21,9,12,3,1,2
2,26.0210,1,05,R,20,4,1,3,14,6,8,2,1,1
1,14.0901,1,17,R,10,1,1,0,8,5,3,1,0,1
1,11.0701,2,05,R,4,1,1,0,3,2,1,0,0,0
1,52.0201,1,05,R,100,30,10,20,60,30,30,10,5,5
1,99,1,05,R,150,40,16,24,95,55,40,15,8,7
2,15.0000,1,03,R,0,0,0,0,0,0,0,0,0,0
"""

C2020 = """UNITID,CIPCODE,AWLEVEL,MAJORNUM,XCTOTALT,CTOTALT,CWHITT,CWHITM,CWHITW,CBKAAT,CBKAAM,CBKAAW,C2MORT,C2MORM,C2MORW
1,11.0701,5,1,R,40,26,16,10,10,5,5,4,2,2
1,14.0901,17,1,R,20,15,9,6,4,2,2,1,1,0
"""

STEM = (
    'CIP_Series,CIP_Code,CIP_description\r\n1,1.0901,"Leading zero lost, with a comma"\r\n3,3.0104,Leading zero lost\r\n'
    '11,11.0701,Full code\r\n14,14,SERIES HEADING\r\n14,14.0901,"Text over\ntwo lines"\r\n15,15,All decimals lost\r\n'
    "26,26.021,Trailing zero lost\r\n27,27.0101,Doubled  space\r\n40,40.051,Trailing zero lost"
)

LABELS = [
    ("1", "Award of less than 1 year"),
    ("2", "Award of at least 1 but less than 2 years"),
    ("3", "Associate's degree"),
    ("4", "Award of at least 2 but less than 4 years"),
    ("5", "Bachelor's degree"),
    ("6", "Postbaccalaureate certificate"),
    ("7", "Master's degree"),
    ("8", "Post-master's certificate"),
    ("17", "Doctor's degree - research"),
    ("18", "Doctor's degree - professional"),
    ("19", "Doctor's degree - other"),
]


@pytest.fixture()
def golden(spark, scratch):
    for name, body in [("c2019_a.csv", C2019), ("c2020_a.csv", C2020), ("stem.csv", STEM)]:
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(body)
    facts = current_facts(
        read_counts(spark, [os.path.join(scratch, "c2019_a.csv"), os.path.join(scratch, "c2020_a.csv")])
    )
    codes = read_code_list(spark, os.path.join(scratch, "stem.csv"))
    rows = [(y, "AWLEVEL", c, label, None) for y in (2019, 2020) for c, label in LABELS]
    rows += [(2019, "MAJORNUM", "1", "First major", None)]
    book = spark.createDataFrame(rows, "year int, varname string, codevalue string, valuelabel string, frequency long")
    return facts, codes, book


def test_code_list_keeps_quoted_newlines_and_pads_codes(golden):
    _, codes, _ = golden
    assert codes.count() == 9
    cips = {r.cip for r in stem_code_list(codes).collect()}
    assert {"01.0901", "03.0104", "14.0000", "15.0000", "26.0210", "40.0510", "14.0901"} <= cips


def test_one_year_composition(golden):
    facts, codes, book = golden
    got = {(r.award, r.variable): (r.var_total, r.var_frac) for r in award_race_share(facts, codes, book, 2019).collect()}
    assert got[("05", "CBKAAT")] == (20, pytest.approx(0.2))
    assert got[("05", "CWHITT")] == (70, pytest.approx(0.7))
    assert got[("17", "CWHITT")] == (8, pytest.approx(0.8))
    assert got[("03", "C2MORT")] == (0, None)
    labels = {r.award: r.award_label for r in award_race_share(facts, codes, book, 2019).collect()}
    assert labels["05"] == "Bachelors" and labels["17"] == "PhD"


def test_second_year_maps_columns_by_name(golden):
    facts, codes, book = golden
    got = {(r.award, r.variable): (r.var_total, r.var_frac) for r in award_race_share(facts, codes, book, 2020).collect()}
    assert got[("05", "CBKAAT")] == (10, pytest.approx(0.25))
    assert got[("17", "CWHITT")] == (15, pytest.approx(0.75))


def test_long_rows_and_total(golden):
    facts, codes, _ = golden
    assert stem_long(facts, codes, 2019).count() == 45
    assert total_awards(facts, codes, 2019).first().awards == 110


def test_panel_and_trend(golden):
    facts, codes, book = golden
    assert degree_panel(facts, 2019, 2020).count() == 48
    got = {(r.award, r.year, r.variable): (r.TTl, r.sum_frac) for r in share_trend(facts, book, first_year=2019, last_year=2020).collect()}
    assert got[("05", 2019, "CBKAAM")] == (19, pytest.approx(0.095))
    assert got[("05", 2019, "CBKAAW")] == (31, pytest.approx(0.155))
    stem = {(r.award, r.year): r.sum_frac for r in stem_share_trend(facts, codes, book, "CBKAAT", 2019, 2020).collect()}
    assert stem[("05", 2020)] == pytest.approx(0.25) and stem[("17", 2020)] == pytest.approx(0.2)


def test_missing_year_in_panel_is_an_error(golden):
    facts, _, _ = golden
    with pytest.raises(ValueError):
        degree_panel(facts, 2018, 2020)


def test_missing_cell_can_make_the_total_missing(golden, spark):
    from pyspark.sql import functions as F

    from awardlens.plans.composition import composition

    facts, codes, book = golden
    holed = facts.withColumn(
        "CBKAAT", F.when((F.col("UNITID") == 2) & (F.col("cip") == "01.0901"), None).otherwise(F.col("CBKAAT"))
    )
    skip = {(r.award, r.variable): r.var_total for r in composition(holed, codes, book, [2019]).collect()}
    keep = {(r.award, r.variable): r.var_total for r in composition(holed, codes, book, [2019], skip_nulls=False).collect()}
    assert skip[("05", "CBKAAT")] == 14 and keep[("05", "CBKAAT")] is None
    assert keep[("05", "CWHITT")] == 70


def test_part_files_take_the_year_of_their_folder_without_a_search_in_each_row(spark, scratch):
    folder = os.path.join(scratch, "c2021_a.csv")
    os.mkdir(folder)
    with open(os.path.join(folder, "part-00000.csv"), "w") as fh:
        fh.write('UNITID,AWLEVEL,CTOTALT\n7,05,\n8," 5",""\n')
    rows = read_counts(spark, [folder])
    assert sorted(map(tuple, rows.select("UNITID", "AWLEVEL", "CTOTALT", "source_file", "year").collect())) == [
        (7, "05", None, "c2021_a.csv", 2021),
        (8, " 5", None, "c2021_a.csv", 2021),
    ]
    plan = read_counts(spark, [folder], tag_year=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan

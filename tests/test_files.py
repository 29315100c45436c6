"""Downloaded files: a zip archive holding a yearly CSV and a workbook with shared strings, inline strings,
numbers and skipped cells. The file contents are made up for the test."""

from __future__ import annotations

import os
import zipfile

from awardlens.sources.archives import load_archives
from awardlens.sources.workbooks import read_code_books, read_workbooks

CSV = "UNITID,CIPCODE,MAJORNUM,AWLEVEL,XCTOTALT,CTOTALT,CBKAAT\r\n1,11.0701,1,5,R,4,1\r\n2,14.0901,1,17,R,2,0\r\n"


def test_archives_are_loaded_with_stored_headers(spark, scratch):
    with zipfile.ZipFile(os.path.join(scratch, "C2021_A.zip"), "w") as z:
        z.writestr("c2021_a.csv", CSV + "3,14.0901,1,7,R,,2\r\nbroken\r\n")
    rows, bad = load_archives(spark, scratch, os.path.join(scratch, "loaded"))
    got = rows.select("UNITID", "year", "AWLEVEL", "CTOTALT", "CBKAAT")
    assert sorted(map(tuple, got.collect())) == [(1, 2021, "5", 4, 1), (2, 2021, "17", 2, 0), (3, 2021, "7", None, 2)]
    assert [(r.line_number, r.reason) for r in bad.collect()] == [(5, "field_count")]
    assert any("file-headers" in name for name in rows.inputFiles())


def _workbook(path: str) -> None:
    book = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Notes" sheetId="1" r:id="rId1"/><sheet name="Frequencies" sheetId="2" r:id="rId2"/>'
        "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/>'
        '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="worksheet"/></Relationships>'
    )
    strings = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        "<si><t>varname</t></si><si><t>codevalue</t></si><si><t>valuelabel</t></si><si><t>frequency</t></si>"
        "<si><t>AWLEVEL</t></si><si><r><t>Bachelor's </t></r><r><t>degree</t></r></si></sst>"
    )
    sheet2 = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>3</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="inlineStr"><is><t>5</t></is></c>'
        '<c r="C2" t="s"><v>5</v></c><c r="D2"><v>120</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="C3" t="inlineStr"><is><t>Diploma</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    sheet1 = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData/></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", strings)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_workbook_sheet_by_name(spark, scratch):
    _workbook(os.path.join(scratch, "c2019_a.xlsx"))
    rows = sorted(read_code_books(spark, scratch).collect(), key=lambda r: r.valuelabel)
    assert [(r.year, r.varname, r.codevalue, r.valuelabel, r.frequency) for r in rows] == [
        (2019, "AWLEVEL", "5", "Bachelor's degree", 120),
        (2019, "AWLEVEL", None, "Diploma", None),
    ]
    raw = read_workbooks(spark, scratch, ["valuelabel", "absent"], sheet="Frequencies").collect()
    assert {r.row_number for r in raw} == {2, 3} and all(r.absent is None for r in raw)

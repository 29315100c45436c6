"""Reading sheets of spreadsheet workbooks (``.xlsx``) from a folder, such as code books and census shares.

Spark has no workbook source. The folder is read with the ``binaryFile`` source, one row per workbook,
and ``mapInPandas`` decodes each workbook in the executors with the standard library (a workbook is a zip
of XML parts): the sheet chosen by name or position, shared and inline strings, numbers and booleans,
with skipped cells left empty. The first row of the sheet names the columns. All values come back as
text, to be cast by the caller, so no type is guessed.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from awardlens.functions.codes import year_from_name

# This module's functions run inside Python workers; they are shipped by value, so executors need
# only pandas and NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_part(z: zipfile.ZipFile, sheet: str | int | None) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, str):
        chosen = [s for s in sheets if s.get("name") == sheet]
        if not chosen:
            raise ValueError(f"no sheet named {sheet!r}")
        target_sheet = chosen[0]
    else:
        target_sheet = sheets[sheet or 0]
    rid = target_sheet.get(_REL_ID)
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError(f"sheet relationship {rid} not found")


def _cell_text(cell: ElementTree.Element, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def sheet_rows(content: bytes, sheet: str | int | None = None) -> list[list[str | None]]:
    """All rows of one sheet of a workbook as lists of text cells (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(_sheet_part(z, sheet)))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            cells[_column_index(ref) if ref else i] = _cell_text(cell, strings)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(
    spark: SparkSession, folder: str, columns: Sequence[str], sheet: str | int | None = None
) -> DataFrame:
    """Rows of one sheet of every ``*.xlsx`` in ``folder``, as text columns named by the sheet's header.

    Output columns: ``source_file``, ``row_number`` (2 for the first row under the header), then
    ``columns`` in the given order; a listed column absent from a sheet is NULL.
    """
    columns = list(columns)
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_number", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(content, sheet)
                if not rows:
                    continue
                header = [(h or "").strip() for h in rows[0]]
                where = {name: header.index(name) if name in header else None for name in columns}
                out = []
                for number, row in enumerate(rows[1:], start=2):
                    if not any(v not in (None, "") for v in row):
                        continue
                    picked = [row[where[c]] if where[c] is not None and where[c] < len(row) else None for c in columns]
                    out.append([posixpath.basename(path), number] + picked)
                if out:
                    yield pd.DataFrame(out, columns=schema.fieldNames())

    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return books.select("path", "content").mapInPandas(decode, schema)


def read_code_books(spark: SparkSession, folder: str, sheet: str | int | None = "Frequencies") -> DataFrame:
    """Code books kept as one workbook per report year (the year is in the file name, as in ``c2019_a``)."""
    rows = read_workbooks(spark, folder, ["varname", "codevalue", "valuelabel", "frequency"], sheet)
    return rows.select(
        year_from_name("source_file").alias("year"),
        "varname",
        "codevalue",
        "valuelabel",
        F.col("frequency").try_cast("long").alias("frequency"),
    )


def read_census_shares(spark: SparkSession, folder: str, sheet: str | int | None = 0) -> DataFrame:
    """Census shares kept in workbooks: the race total column each group matches and its population fraction."""
    rows = read_workbooks(spark, folder, ["census_variable", "value"], sheet)
    return rows.select("census_variable", F.col("value").try_cast("double").alias("value"))

"""Reading the yearly CSV member out of each downloaded archive in a folder.

Yearly extracts are published as zip archives holding one CSV each. The folder is read with Spark's
``binaryFile`` source (one row per archive, split across tasks by file), and ``mapInArrow`` unpacks each
archive in the executors, yielding the member's lines in chunks with their file name and line number.
The lines then go through the same parser as any other raw extract lines, so header mapping, validation
and quarantine are shared.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from awardlens.session import stored
from awardlens.sources.lines import file_headers, typed_rows, unreadable_lines

# This module's functions run inside Python workers; they are shipped by value, so executors need
# only PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Member names of the yearly completions extracts, such as c2019_a.csv.
MEMBER_PATTERN = r"(?i)^c[0-9]{4}_a.*\.csv$"

_LINES = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CHUNK_LINES = 50_000


def _member_lines(pattern: str, encoding: str) -> callable:
    rx = re.compile(pattern)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    for member in archive.namelist():
                        base = posixpath.basename(member)
                        if not rx.match(base):
                            continue
                        with archive.open(member) as fh:
                            text = io.TextIOWrapper(fh, encoding=encoding, newline="")
                            first = 1
                            while chunk := [line.rstrip("\n") for line in islice(text, CHUNK_LINES)]:
                                numbers = pa.array(range(first, first + len(chunk)), "int32")
                                names = [pa.repeat(pa.scalar(n, "string"), len(chunk)) for n in (path.as_py(), base)]
                                columns = [*names, numbers, pa.array(chunk, "string")]
                                yield pa.RecordBatch.from_arrays(columns, _LINES.fieldNames())
                                first += len(chunk)

    return extract


def read_archive_lines(
    spark: SparkSession,
    folder: str,
    member_pattern: str = MEMBER_PATTERN,
    encoding: str = "utf-8-sig",
) -> DataFrame:
    """Lines of the matching CSV member of every ``*.zip`` in ``folder``.

    Columns: ``line_id`` (a 64-bit hash of archive, member and line number), ``file_name`` (the member's
    base name, which carries the report year), ``line_number`` (1 is the header) and ``line``.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    lines = archives.select("path", "content").mapInArrow(_member_lines(member_pattern, encoding), _LINES)
    return lines.select(
        F.xxhash64("archive", "file_name", "line_number").alias("line_id"), "file_name", "line_number", "line"
    )


def load_archives(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed completion rows of all archives in ``folder``, and the lines that are none.

    The lines are written to ``root/lines``, so each archive is unpacked once, and the unreadable ones to
    ``root/quarantine``. A rerun replaces both.
    """
    lines_path, quarantine_path = os.path.join(root, "lines"), os.path.join(root, "quarantine")
    read_archive_lines(spark, folder).write.mode("overwrite").parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    headers = stored(file_headers(lines), "file-headers")
    unreadable_lines(lines, headers).write.mode("overwrite").parquet(quarantine_path)
    return typed_rows(lines, headers), spark.read.parquet(quarantine_path)

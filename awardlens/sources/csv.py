"""Reading yearly completions CSV files and the STEM code list CSV.

Yearly files do not share one layout: columns are reordered between years. A single CSV scan over many
files binds columns by position and would silently swap them, so files are grouped by their header line
and each group is scanned with its own header, with ``enforceSchema`` off so that a file disagreeing with
its group fails loudly; the groups are then stacked by column name (``unionByName``). Text is read as
text and cast to declared types, never inferred.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from awardlens.functions.codes import year_from_name
from awardlens.functions.vocab import COUNT_COLUMNS

# Declared types of the yearly completions columns; any other column stays text.
COUNTS_TYPES: dict[str, T.DataType] = {"UNITID": T.LongType(), "MAJORNUM": T.IntegerType()} | {
    c: T.LongType() for c in COUNT_COLUMNS
}


def data_set_name(path: str) -> Column:
    """Base name of a file, or of the folder that a part file lies in; cheap, as it is found anew for each row."""
    name, folder = F.substring_index(path, "/", -1), F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(name.startswith("part-"), folder).otherwise(name)


def read_counts(spark: SparkSession, paths: Sequence[str], *, tag_year: bool = True) -> DataFrame:
    """Yearly completions CSV files stacked by column name, with declared types and ``year`` from the name.

    Each path is a file or a folder of part files that share a header. Only first lines are read to find the
    headers; paths with the same one are then one CSV scan. A column missing from a layout is NULL in its rows,
    and so is an empty cell. Text stays as written, blanks included.
    """
    if not paths:
        raise ValueError("no files to read")
    reader = lambda: spark.read.option("header", True).option("escape", '"')
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        layouts.setdefault(tuple(reader().csv(path).columns), []).append(path)

    def typed(name: str) -> Column:
        cell, clean = F.col(f"`{name}`"), name.lstrip("\ufeff").strip()
        return (cell.try_cast(COUNTS_TYPES[clean]) if clean in COUNTS_TYPES else F.nullif(cell, F.lit(""))).alias(clean)

    parts = []
    for names, group in layouts.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = reader().schema(schema).option("enforceSchema", False).csv(group)
        parts.append(rows.select(*[typed(n) for n in names], data_set_name("_metadata.file_path").alias("source_file")))
    out = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return out.withColumn("year", year_from_name("source_file")) if tag_year else out


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """The STEM code list CSV: quoted fields may hold commas and line breaks, which stay inside their field."""
    schema = "CIP_Series string, CIP_Code string, CIP_description string"
    df = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return df.select(F.col("CIP_Series").try_cast("int").alias("CIP_Series"), "CIP_Code", "CIP_description")

"""The yearly store: current completion facts kept as one Parquet partition per report year.

A write replaces whole year partitions (dynamic partition overwrite), so rewriting one year never
touches the others and a rerun never duplicates rows. After the data of a set of years is committed, a
small ledger records them (year, rows, awards and a mark of the source rows they were made of). A run that
stops part-way is resumed by writing only the years the ledger lacks; a year whose source rows have changed
since is written again. A year whose data was committed but not yet recorded is simply written again,
which replaces it with the same rows.

A year that the source no longer has is marked as gone in the ledger, and its partition is no longer read. Its files
stay until someone cleans up, or until the year comes back and replaces them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from awardlens.session import path_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("awards", T.LongType()),
        T.StructField("mark", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)


# Mark of a year that the source no longer has.
GONE = "gone"


class YearlyStore:
    """A folder holding ``facts/year=Y`` partitions and a ``ledger`` of the years written completely."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts_path = os.path.join(root, "facts")
        self.ledger_path = os.path.join(root, "ledger")

    def recorded_marks(self) -> dict[int, str | None]:
        """Years whose partitions were written completely, with the marks of their source rows."""
        if not path_exists(self.spark, self.ledger_path):
            return {}
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        return {r[0]: r[1] for r in ledger.select("year", "mark").collect()}

    def recorded_years(self) -> set[int]:
        """Years whose partitions were written completely and still count."""
        return {year for year, mark in self.recorded_marks().items() if mark != GONE}

    def stale_years(self, marks: dict[int, str]) -> list[int]:
        """Years of ``marks`` that are not stored yet, or were made of other source rows.

        A year recorded without a mark was not made from this source and is left as it is.
        """
        recorded = self.recorded_marks()
        return sorted(y for y, mark in marks.items() if recorded.get(y, "") not in (mark, None))

    def drop_vanished(self, marks: dict[int, str]) -> list[int]:
        """Drop the years that were made from a source which now has only the years of ``marks``; returns them.

        A year recorded without a mark came from elsewhere and stays.
        """
        gone = sorted(y for y, mark in self.recorded_marks().items() if mark not in (None, GONE) and y not in marks)
        if gone:
            self._record(self.spark.createDataFrame([(0, None, GONE, y) for y in gone], LEDGER_SCHEMA))
        return gone

    def _record(self, ledger: DataFrame) -> None:
        (
            ledger.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(self.ledger_path)
        )

    def write_years(self, facts: DataFrame, years: Iterable[int], marks: dict[int, str] | None = None) -> None:
        """Replace the partitions of ``years`` with the rows of ``facts`` in those years, then record them.

        Rows are written as they are dealt over tasks, without another shuffle; each task adds one file to each year it
        holds.
        """
        years = sorted(set(int(y) for y in years))
        if not years:
            return
        rows = facts.where(F.col("year").isin(years))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(self.facts_path)
        )
        written = self.spark.read.parquet(self.facts_path).where(F.col("year").isin(years))
        summary = written.groupBy("year").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("CTOTALT").cast("long").alias("awards")
        )
        present = {r[0] for r in summary.select("year").collect()}
        empty = [y for y in years if y not in present]
        if empty:
            fill = self.spark.createDataFrame([(0, None, None, y) for y in empty], LEDGER_SCHEMA).drop("mark")
            summary = summary.select("rows", "awards", "year").unionByName(fill)
        noted = self.spark.createDataFrame([(y, (marks or {}).get(y)) for y in years], "year int, mark string")
        self._record(
            summary.withColumn("year", F.col("year").cast("int")).join(noted, "year").select("rows", "awards", "mark", "year")
        )

    def read(self) -> DataFrame:
        """All stored facts (the ``year`` partition column included) but those of years that are gone."""
        gone = [year for year, mark in self.recorded_marks().items() if mark == GONE]
        facts = self.spark.read.parquet(self.facts_path)
        return facts.where(~F.col("year").isin(gone)) if gone else facts

    def read_years(self, first_year: int, last_year: int) -> DataFrame:
        """Stored facts of an inclusive year range; only those partitions are listed and read."""
        return self.read().where(F.col("year").between(first_year, last_year))

    def year_summary(self) -> DataFrame:
        """One row per stored year: rows in its partition and the sum of ``CTOTALT`` (NULLs skipped)."""
        return self.read().groupBy(F.col("year").cast("int").alias("year")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("CTOTALT").cast("long").alias("awards")
        )


def source_marks(df: DataFrame) -> dict[int, str]:
    """A mark for each report year of ``df``: the number of its rows and the sum of their hashes."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    marks = df.where("year IS NOT NULL").groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h"))
    return {int(r["year"]): f"{r['n']}:{r['h']}" for r in marks.collect()}


def years_present(df: DataFrame) -> list[int]:
    """Distinct report years of ``df`` (reads only the year column)."""
    return sorted(int(r[0]) for r in df.select("year").distinct().collect() if r[0] is not None)

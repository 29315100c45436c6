"""The stored input tables of the completions data, read lazily from one folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Tables:
    """Lazy handles on the input tables; nothing is read until a query runs.

    completions: yearly wide count rows (the fact table).
    completion_lines: raw text lines of newer yearly extracts.
    frequencies: the code book (year, varname, codevalue, valuelabel, frequency).
    census_shares: population fraction per race total column.
    stem_codes: the damaged STEM field code list.
    institution_attributes: name, sector and Carnegie class of institutions.
    """

    spark: SparkSession
    folder: str
    _handles: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table ``name``; its files are listed once per handle set."""
        if name not in self._handles:
            self._handles[name] = self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))
        return self._handles[name]

    @property
    def completions(self) -> DataFrame:
        return self.table("completions")

    @property
    def completion_lines(self) -> DataFrame:
        return self.table("completion_lines")

    @property
    def frequencies(self) -> DataFrame:
        return self.table("frequencies")

    @property
    def census_shares(self) -> DataFrame:
        return self.table("census_shares")

    @property
    def stem_codes(self) -> DataFrame:
        return self.table("stem_codes")

    @property
    def institution_attributes(self) -> DataFrame:
        return self.table("institution_attributes")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Handles on the tables stored as ``<folder>/<name>.parquet``."""
    return Tables(spark, folder)

"""Shared pieces of the corpus operators: stored tables, staged results and running totals."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.session import run_folder

# A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from the stored rows, so they agree on them and a lost executor costs only the
    tasks that were running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """The text column with NULL as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words of the text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")


def lowest_hashes(df: DataFrame, column: str, most: int, rows: int) -> DataFrame:
    """At most ``most`` of the ``rows`` rows of ``df``: those whose values of ``column`` have the lowest hashes.

    Only hashes in the part of their range that holds about twice as many rows are sorted.
    """
    order = F.xxhash64(column)
    part = min(1.0, (2 * most + 100) / max(1, rows))
    return df.where(order / F.lit(2.0**64) + 0.5 <= part).orderBy(order).limit(most)


def spread(order: Column, buckets: int) -> Column:
    """Bucket number (0 to ``buckets`` - 1) of a uniform 64-bit hash; buckets keep the order of the hashes."""
    return F.least(F.floor((order / F.lit(2.0**64) + 0.5) * buckets), F.lit(buckets - 1)).cast("long")


def running_total(
    df: DataFrame, groups: Sequence[str], order: str, value: Column, out: str, rows: int | None = None
) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the group's rows that come earlier by ``order``.

    ``order`` is a column of uniform 64-bit hashes without NULLs (equal hashes are told apart arbitrarily
    but each row gets its own place). A group is cut into about sqrt(rows) buckets of hash values: totals
    of the buckets are summed up first, then each bucket on its own, so no task sorts a whole group.
    ``rows`` is the number of rows of ``df`` if the caller knows it.
    """
    rows = df.count() if rows is None else rows
    keys = [f"_g{i}" for i in range(len(groups))]
    flat = df.withColumns(
        {k: F.coalesce(F.col(g).cast("string"), F.lit("\0null")) for k, g in zip(keys, groups)}
        | {"_bucket": spread(F.col(order), max(1, math.isqrt(rows))), "_value": value}
    )
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        flat.groupBy(*keys, "_bucket")
        .agg(F.sum("_value").alias("_sum"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier_buckets), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        flat.join(before, [*keys, "_bucket"])
        .withColumn(out, (F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0))).cast("long"))
        .drop(*keys, "_bucket", "_value", "_before")
    )

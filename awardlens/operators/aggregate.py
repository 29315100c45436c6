"""Totals, shares and summaries over count tables.

Shares are always computed on aggregated rows: sum the counts per group first (partial aggregation on
the map side, then one shuffle of small partial results), and only then divide within a window. A window
over raw facts would shuffle every fact row into a handful of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide


def total(c: str, *, skip_nulls: bool = True) -> Column:
    """Sum of ``c``. With ``skip_nulls=False`` one NULL cell makes the total NULL."""
    s = F.sum(c)
    if skip_nulls:
        return s
    return F.when(F.count(c) == F.count(F.lit(1)), s)


def wide_sums(
    df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str], *, skip_nulls: bool = True
) -> DataFrame:
    """One row per key with the sum of each listed column, keeping the column names."""
    return df.groupBy(*keys).agg(*[total(c, skip_nulls=skip_nulls).alias(c) for c in columns])


def share_within(value: str, within: Sequence[str]) -> Column:
    """``value`` divided by its sum over the rows sharing ``within``; NULL when that sum is 0."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return try_divide(F.col(value), F.sum(value).over(w))


def six_number_summary(df: DataFrame, c: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of ``c`` as doubles; quartiles interpolate linearly."""
    x = F.col(c).cast("double")
    return df.agg(
        F.min(x).alias("min"),
        F.percentile(x, 0.25).alias("q1"),
        F.percentile(x, 0.5).alias("median"),
        F.avg(x).alias("mean"),
        F.percentile(x, 0.75).alias("q3"),
        F.max(x).alias("max"),
    )


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding the sum of each listed column (NULL for a column of NULLs)."""
    return df.agg(*[F.sum(c).alias(c) for c in columns])

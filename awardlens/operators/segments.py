"""The numbers behind bar and grid charts: stacked segments, filled segments and whole cells.

They run on aggregated tables (a few rows per bar), with ordered windows per bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions.codes import try_divide


def _orders(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]


def stack_segments(
    df: DataFrame,
    bar: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    start: str = "seg_start",
    end: str = "seg_end",
) -> DataFrame:
    """Start and end of each row's segment when the rows of a bar are stacked in ``order``."""
    w = Window.partitionBy(*bar).orderBy(*_orders(order)).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long")
    return df.withColumn(start, before).withColumn(end, F.col(start) + F.coalesce(F.col(value), F.lit(0)))


def fill_segments(
    df: DataFrame,
    bar: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    start: str = "fill_start",
    end: str = "fill_end",
) -> DataFrame:
    """Stacked segments rescaled so each bar ends at 1; NULL for a bar whose total is 0."""
    stacked = stack_segments(df, bar, order, value, "_s", "_e")
    bar_total = F.sum(value).over(Window.partitionBy(*bar))
    return (
        stacked.withColumn(start, try_divide(F.col("_s"), bar_total))
        .withColumn(end, try_divide(F.col("_e"), bar_total))
        .drop("_s", "_e")
    )


def allocate_cells(
    df: DataFrame,
    value: str,
    tie_order: Sequence[str | Column],
    cells: int = 100,
    out: str = "cells",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Whole cells out of ``cells`` in proportion to ``value``, by the largest-remainder rule.

    Each row first gets ``floor(cells * value / T)``; the cells still missing go one each to the rows with
    the largest remainders ``cells * value mod T``, ties broken by ``tie_order``. All arithmetic is on
    integers, so the cells add up to exactly ``cells``; when ``T`` is 0 every row gets NULL.
    """
    group_w = Window.partitionBy(*groups) if groups else Window.partitionBy()
    t = F.sum(value).over(group_w)
    scaled = F.col(value).cast("long") * F.lit(cells)
    with_parts = (
        df.withColumn("_t", t)
        .withColumn("_floor", F.when(F.col("_t") != 0, F.floor(scaled / F.col("_t")).cast("long")))
        .withColumn("_rem", F.when(F.col("_t") != 0, F.pmod(scaled, F.col("_t"))))
    )
    missing = F.lit(cells) - F.sum("_floor").over(group_w)
    rank_w = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy(
        F.col("_rem").desc_nulls_last(), *_orders(tie_order)
    )
    ranked = with_parts.withColumn("_missing", missing).withColumn("_rank", F.row_number().over(rank_w))
    return ranked.withColumn(
        out,
        F.when(
            F.col("_t") != 0,
            (F.col("_floor") + F.when(F.col("_rank") <= F.col("_missing"), 1).otherwise(0)).cast("int"),
        ),
    ).drop("_t", "_floor", "_rem", "_missing", "_rank")

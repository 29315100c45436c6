"""Keeping the latest revision of each fact.

Yearly files are re-released with corrected counts; the newest release of a key is the valid one. This is
one shuffle on the natural key followed by a per-key ordering: the key includes the institution and the
field, so no key holds more than its few revisions, however skewed fields or institutions are.
Filters on key columns (year, major number, field) are pushed below the window by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_first: Sequence[str | Column], together: Sequence[str] | None = None
) -> DataFrame:
    """One row per key (NULL keys equal each other): the first row in ``newest_first`` order.

    Name columns to sort descending; pass Column orderings for anything else. Exact repeats are
    interchangeable, so which copy wins does not matter.

    Rows are dealt by ``together`` (some of the keys; all when not given) before they are ordered, so they are sorted
    once, in parts of even size, and not in each input file as well. The result is sorted by ``keys`` within its parts.
    """
    order = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in newest_first]
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = df.repartition(*(together or keys))
    return dealt.withColumn("_revision_rank", F.row_number().over(w)).where("_revision_rank = 1").drop(
        "_revision_rank"
    )

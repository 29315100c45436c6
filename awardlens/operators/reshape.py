"""Moving count tables between wide form (one column per count) and long form (one row per count).

The wide-to-long step is Spark's ``unpivot`` (an ``Expand`` node that never shuffles). Cross-tabs are only
built for output: they are a ``pivot`` over listed values on an already aggregated table.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Count columns: C, four characters of race code, then the sex letter.
COUNT_COLUMN_PATTERN = r"^C[A-Z0-9]{4}[TMW]$"


def matching_columns(
    df: DataFrame,
    pattern: str = COUNT_COLUMN_PATTERN,
    *,
    exclude_prefixes: Sequence[str] = ("CTOTAL",),
    suffixes: str | None = None,
) -> list[str]:
    """Names of ``df``'s columns whose trimmed, upper-cased name matches ``pattern``.

    The pattern is anchored, so flag columns (``XC...``) and unrelated columns (``COUNTY``) never match.
    ``suffixes`` keeps only names ending in one of its letters (``"T"`` for totals, ``"MW"`` for sexes).
    Raises ``ValueError`` when nothing matches.
    """
    rx = re.compile(pattern)
    out = []
    for name in df.columns:
        norm = name.strip().upper()
        if not rx.match(norm) or any(norm.startswith(p) for p in exclude_prefixes):
            continue
        if suffixes is not None and norm[-1] not in suffixes:
            continue
        out.append(name)
    if not out:
        raise ValueError(f"no column matches {pattern!r} among {df.columns}")
    return out


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str = "variable",
    value: str = "values",
) -> DataFrame:
    """Wide to long: one row per input row and listed column; zeros and NULL cells are kept."""
    return df.unpivot(list(ids), list(columns), name, value)


def to_matrix(
    df: DataFrame,
    row: str,
    column: str,
    value: str,
    levels: Sequence[str],
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to cross-tab: one row per ``row`` value, one column per listed ``column`` level.

    Cells are the sum of ``value`` (so repeated level values add up); a level without rows gives a NULL
    cell. ``names`` renames the level columns, for labels that are not valid column names.
    """
    wide = df.groupBy(row).pivot(column, list(levels)).agg(F.sum(value))
    names = names or {}
    return wide.select(row, *[F.col(f"`{lv}`").alias(names.get(lv, lv)) for lv in levels])


def transpose_matrix(
    df: DataFrame,
    row: str,
    columns: Sequence[str],
    new_row: str,
    new_columns: Sequence[str],
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Swap the axes of a cross-tab: unpivot its cells, then pivot on the former row key.

    ``labels`` maps each former column name to the value it takes in ``new_row``.
    """
    long = to_long(df, [row], columns, "_column", "_cell")
    if labels:
        mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
        long = long.withColumn("_column", F.coalesce(mapping[F.col("_column")], F.col("_column")))
    out = long.groupBy(F.col("_column").alias(new_row)).pivot(row, list(new_columns)).agg(F.sum("_cell"))
    return out.select(new_row, *new_columns)


def present_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The listed columns that ``df`` has, in list order (yearly layouts may lack some race groups)."""
    have = set(df.columns)
    out = [c for c in columns if c in have]
    if not out:
        raise ValueError(f"none of {list(columns)} among {df.columns}")
    return out

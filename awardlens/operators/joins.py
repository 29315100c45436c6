"""Lookup and membership joins between fact tables and small code tables.

A code table is broadcast only when its code domain bounds its size (canonical field codes are ``NN.NNNN``, so
at most a million values; award codes per year are a few dozen). For any other table Spark chooses the join by
its size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def keep_codes(df: DataFrame, column: str, codes: DataFrame, code_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of the codes (a semi join: rows are never repeated).

    ``codes`` must hold values of a bounded code domain; it is de-duplicated and broadcast, so the fact
    side is never shuffled for this filter. NULL never matches.
    """
    code_column = code_column or column
    keys = codes.select(F.col(code_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return df.join(F.broadcast(keys), on=column, how="left_semi")


def flag_codes(
    df: DataFrame, column: str, codes: DataFrame, flag: str, code_column: str | None = None
) -> DataFrame:
    """``df`` with a boolean ``flag`` telling whether ``column`` is one of the (bounded) codes."""
    code_column = code_column or column
    keys = (
        codes.select(F.col(code_column).alias("_code"))
        .where(F.col("_code").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    joined = df.join(F.broadcast(keys), df[column] == keys["_code"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_code")


def lookup(
    df: DataFrame,
    table: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Left join on differently named keys (NULL keys match each other); the right keys are dropped.

    ``table`` must have at most one row per key, so facts are never multiplied.
    """
    tmp = [f"_lk{i}" for i in range(len(right_on))]
    names = dict(zip(right_on, tmp))
    renamed = table.select(*[F.col(c).alias(names[c]) if c in names else F.col(c) for c in table.columns])
    side = F.broadcast(renamed) if broadcast else renamed
    cond = None
    for left, t in zip(left_on, tmp):
        c = df[left].eqNullSafe(side[t])
        cond = c if cond is None else cond & c
    return df.join(side, cond, "left").drop(*tmp)

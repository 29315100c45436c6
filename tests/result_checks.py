"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb

def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        table = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows, columns by position."""
    con = duck_for(folder)
    expected = con.execute(sql).fetchall()
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    got = rows_of(df)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or (
                    a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                ), (g, e)
            else:
                assert a == b, (g, e)

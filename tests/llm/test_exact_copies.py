"""Exact deduplication against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import os

import duckdb

from awardlens.llm import exact_dedup


def _expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    out = []
    for r in rows:
        ids = groups[r[1] or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((r[0], keep, len(ids), r[0] == keep, hashlib.sha256((r[1] or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def test_verdicts(make_docs, odd_rows):
    for counters in (1, 3, 1000):  # with few counters most copies take the shuffle, with many the broadcast
        got = exact_dedup.find_copies(make_docs(odd_rows), counters=counters).collect()
        assert sorted(map(tuple, got), key=repr) == _expected(odd_rows)


def test_one_row_of_each_text_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == len({r[1] or "" for r in odd_rows})
    assert {r.doc_id for r in rows} == {e[0] for e in _expected(odd_rows) if e[3]}


def test_empty_table(make_docs):
    assert exact_dedup.find_copies(make_docs([])).count() == 0
    assert exact_dedup.drop_copies(make_docs([])).count() == 0


def test_every_frequent_value_is_found(spark):
    values = ["a"] * 300 + ["b"] * 200 + [f"v{i}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    found = {r.v for r in exact_dedup.frequent_values(df, "v", counters=10).collect()}
    assert {"a", "b"} <= found and len(found) <= 11


def test_stored_documents_match_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf01, 'documents.parquet')}'")
    expected = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.run_exact_copies(spark, sf01).collect())) == sorted(expected)

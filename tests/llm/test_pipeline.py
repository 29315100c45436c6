"""The stages from documents to sequences, one after the other."""

from __future__ import annotations

import os

import corpus_pipeline
from awardlens.llm.mixing import cut_words, mixed_documents


def test_stages(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for _, apply in corpus_pipeline.STAGES[:3]:
        docs = apply(spark, docs, sf01).persist()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.6 * counts[0]
    mixed = corpus_pipeline.mix_sources(spark, docs, sf01)
    assert mixed.columns == columns and mixed.count() > 0


def test_every_stage_takes_odd_rows(spark, make_docs, odd_rows, sf01):
    for rows in (odd_rows, []):
        docs = make_docs(rows, extra="size")
        for _, apply in corpus_pipeline.STAGES:
            assert apply(spark, docs, sf01).count() >= 0


def test_columns_named_like_internal_ones_stay(spark, make_docs, sf01, tmp_path):
    names = ["_digest", "_size", "_keep", "_key", "key", "row", "_slot", "_start", "_words", "_site", "_evidence", "_id", "_host"]
    docs = make_docs([(i, f"some words of text number {i}", "ab"[i % 2]) for i in range(20)])
    docs = docs.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    docs.write.parquet(str(tmp_path / "docs"))
    for table in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        for _, apply in corpus_pipeline.STAGES[:4]:
            result = apply(spark, table, sf01)
            assert result.columns == docs.columns
            assert all(r[n] == f"{n}{r.doc_id}" for r in result.collect() for n in names)


def test_mixed_documents_are_whole_but_for_the_last(make_docs):
    docs = make_docs([(i, f"  a{i} b\tc  d ", "x") for i in range(9)] + [(10 + i, "e f", "y") for i in range(9)])
    rows = mixed_documents(docs, weights=(1, 1)).collect()
    whole = {r.doc_id: r.text for r in docs.collect()}
    cut = [r for r in rows if r.text != whole[r.doc_id]]
    assert len(cut) <= 2 and all(r.n_chars == len(r.text) and r.text in whole[r.doc_id] for r in cut)
    assert abs(sum(len(r.text.split()) for r in rows) - 54) <= 1
    assert cut_words(" one  two\tthree ", 1, 2) == "two\tthree"


def test_mixed_documents_follow_the_schedule(spark, make_docs, tmp_path):
    docs = make_docs([(i, f"w{i} " * 10, "x") for i in range(100)] + [(1000 + i, f"v{i} " * 10, "y") for i in range(500)])
    mixed_documents(docs.coalesce(1), weights=(1, 1), block_words=10).write.parquet(str(tmp_path / "mixed"))
    parts = [[r.doc_id for r in spark.read.parquet(str(p)).collect()] for p in sorted(tmp_path.glob("mixed/*.parquet"))]
    ids = [i for part in parts for i in part]
    assert len(ids) == 600 and sum(i < 1000 for i in ids) == 300  # each of the small source three times
    for start in range(0, 600, 20):
        assert 7 <= sum(i < 1000 for i in ids[start : start + 20]) <= 13
    for i in range(100):
        places = [n for n, x in enumerate(ids) if x == i]
        assert len(places) == 3 and min(b - a for a, b in zip(places, places[1:])) > 150

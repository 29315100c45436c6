"""Streaming ingestion and upserts, including a restart from saved progress. Rows are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from awardlens.operators.revisions import latest_per_key
from awardlens.plans.facts import current_facts
from awardlens.streaming import upserts
from awardlens.streaming.upserts import completions_stream, upsert_completions

HEADER = "UNITID,CIPCODE,MAJORNUM,AWLEVEL,XCTOTALT,CTOTALT,CBKAAT,CBKAAM,CBKAAW"


def _rows(spark):
    rows = [
        (1, "11.0701", 1, "05", 2020, "2021-06-01 00:00:00", 6, "c2020_a_rv.csv"),
        (1, "11.0701", 1, "05", 2020, "2021-01-01 00:00:00", 5, "c2020_a.csv"),
        (1, "11.0701", 1, "05", 2020, "2021-01-01 00:00:00", 5, "c2020_a.csv"),
        (2, "14.0901", 1, "17", 2021, "2022-01-01 00:00:00", 3, "c2021_a.csv"),
        (2, "14.0901 ", 1, "17", 2021, "2022-03-01 00:00:00", 4, "c2021_a_rv.csv"),
    ]
    df = spark.createDataFrame(
        rows, "UNITID long, CIPCODE string, MAJORNUM int, AWLEVEL string, year int, at string, CTOTALT long, source_file string"
    )
    return df.select("*", F.to_timestamp("at").alias("extracted_at")).drop("at")


def test_upserts_keep_the_latest_revision_in_any_order(spark, scratch):
    rows = _rows(spark)
    landing, root, progress = (os.path.join(scratch, p) for p in ("landing", "store", "progress"))
    rows.where("CTOTALT IN (6, 3)").write.mode("append").parquet(landing)
    upsert_completions(completions_stream(spark, landing, rows.schema), root, progress, buckets=4)
    rows.where("CTOTALT NOT IN (6, 3)").repartition(2).write.mode("append").parquet(landing)
    store = upsert_completions(completions_stream(spark, landing, rows.schema), root, progress, buckets=4)
    got = sorted((r.UNITID, r.cip, r.CTOTALT) for r in store.table().collect())
    want = sorted((r.UNITID, r.cip, r.CTOTALT) for r in current_facts(rows).collect())
    assert got == want == [(1, "11.0701", 6), (2, "14.0901", 4)]


def test_a_batch_is_merged_in_one_shuffle(spark, scratch, monkeypatch):
    merges = []
    monkeypatch.setattr(upserts, "latest_per_key", lambda *a: merges.append(1) or latest_per_key(*a))
    store = upserts.UpsertStore(spark, scratch, 4)
    for number, counts in enumerate([(6, 3), (5, 4)]):
        store.process_batch(_rows(spark).where(F.col("CTOTALT").isin(*counts)), number)
    assert len(merges) == 2
    assert sorted((r.UNITID, r.CTOTALT) for r in store.table().collect()) == [(1, 6), (2, 4)]


def test_an_older_progress_folder_may_be_used_again(spark, scratch):
    rows = _rows(spark)
    path = lambda name: os.path.join(scratch, name)
    first = rows.where("UNITID = 1").withColumn("UNITID", F.lit(10).cast("long"))
    steps = [("first", first), ("second", rows.where("UNITID = 1")), ("second", rows.where("UNITID = 2")), ("first", first.withColumn("UNITID", F.lit(11).cast("long")))]
    for name, batch in steps:
        batch.coalesce(1).write.mode("append").parquet(path(f"landing-{name}"))
        stream = completions_stream(spark, path(f"landing-{name}"), rows.schema)
        store = upsert_completions(stream, path("store"), path(f"progress-{name}"), 4)
    assert sorted(r.UNITID for r in store.table().collect()) == [1, 2, 10, 11]

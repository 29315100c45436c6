"""Upserting completion rows that arrive as a stream, so the stored table always holds the latest revision.

The stored table is partitioned by report year and a hash bucket of the natural key. For each
micro-batch, the stored partitions it touches are read and merged with its rows in one shuffle (latest ``extracted_at`` wins, so an older row arriving late never overwrites a newer
one and exact repeats change nothing), and only those partitions are replaced. The merged partitions are
first written to a staging folder named by the batch id and then copied into the table; a batch replayed
after a failure reuses its complete staging folder, so the replay writes the same partitions again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from awardlens.operators.revisions import latest_per_key
from awardlens.plans.facts import CURRENT_COLUMNS, DEALT_BY, DEALT_KEY, FACT_KEY, REVISION_ORDER, with_canonical_codes
from awardlens.session import continued_batch, path_exists

# Raw code columns are kept so that rows extracted at the same instant order the same way as in batch.
STORED_COLUMNS = CURRENT_COLUMNS + ["CIPCODE", "AWLEVEL"]


class UpsertStore:
    """A table of current facts under ``root/table``, partitioned by ``year`` and ``key_bucket``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.table_path = os.path.join(root, "table")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*FACT_KEY), F.lit(self.buckets)).cast("int")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table; safe to run again for the same batch id."""
        spark = batch.sparkSession
        staging = os.path.join(self.root, "staging")
        staged = os.path.join(staging, f"batch_id={continued_batch(spark, self.root, staging, batch_id)}")
        if not path_exists(spark, os.path.join(staged, "_SUCCESS")):
            rows = with_canonical_codes(batch)
            present = set(rows.columns)
            rows = rows.select(*[c for c in STORED_COLUMNS if c in present]).withColumn("key_bucket", self._bucket())
            touched = [f"{r[0]}:{r[1]}" for r in rows.select("year", "key_bucket").distinct().collect()]
            if not touched:
                return
            if path_exists(spark, self.table_path):
                part = F.concat_ws(":", F.col("year"), F.col("key_bucket"))
                current = spark.read.parquet(self.table_path).where(part.isin(touched))
                rows = current.unionByName(rows, allowMissingColumns=True)
            merged = latest_per_key(rows, DEALT_KEY, REVISION_ORDER, DEALT_BY)
            merged.write.mode("overwrite").parquet(staged)
        (
            spark.read.parquet(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "key_bucket")
            .parquet(self.table_path)
        )

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the upserts over ``stream`` (completions rows), saving progress in ``checkpoint``."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def table(self) -> DataFrame:
        """The stored current facts."""
        return self.spark.read.parquet(self.table_path).drop("key_bucket")


def completions_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Completion rows arriving as Parquet files in ``landing``, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def upsert_completions(stream: DataFrame, root: str, checkpoint: str, buckets: int = 16) -> UpsertStore:
    """Apply all rows available now (resuming from ``checkpoint``) and return the store."""
    store = UpsertStore(stream.sparkSession, root, buckets)
    query = store.start(stream, checkpoint)
    query.awaitTermination()
    return store

"""Exact deduplication of texts that stays even when a few texts make up much of the corpus.

Equal texts have equal SHA-256 digests. A Misra-Gries summary of the digests finds the frequent ones; a
second pass counts them exactly and picks their winners. That list is short whatever the corpus holds, so
it is broadcast and copies of frequent texts are settled where they lie. All other digests have few copies
each and go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, stage, text_or_empty

# Counters of the frequency summary: digests held by more than 2 / (COUNTERS + 1) of the rows are found.
COUNTERS = 1000


def _shrink(counts: pd.Series, counters: int) -> pd.Series:
    """At most ``counters`` counts: all are lowered by the largest one that does not fit."""
    if len(counts) <= counters:
        return counts
    counts = counts.sort_values(ascending=False)
    counts = counts - counts.iloc[counters]
    return counts[counts > 0]


def _summaries(column: str, counters: int) -> callable:
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = _shrink(held.add(batch[column].value_counts(), fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({column: held.index.astype(str), "_seen": held.to_numpy()})

    return summarise


def frequent_values(df: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Values of a string column that may be frequent: at most ``counters`` + 1 rows, with column ``column``.

    Every value held by at least 2 / (``counters`` + 1) of the rows is among them. Each partition keeps a
    Misra-Gries summary, which undercounts a value by at most 1 / (``counters`` + 1) of the partition's rows;
    the summaries are then added up.
    """
    rows = df.count()
    parts = df.select(column).mapInPandas(_summaries(column, counters), f"{column} string, _seen long")
    return parts.groupBy(column).agg(F.sum("_seen").alias("_seen")).where(
        F.col("_seen") * (counters + 1) >= rows
    ).select(column)


def frequent_winners(digests: DataFrame, id_column: str, digest: str, counters: int = COUNTERS) -> DataFrame:
    """For each frequent digest, the largest id and the exact number of rows (``_keep``, ``_size``)."""
    candidates = stage(frequent_values(digests, digest, counters), "frequent-digests")
    return stage(
        digests.join(F.broadcast(candidates), digest)
        .groupBy(digest)
        .agg(F.max(id_column).alias("_keep"), F.count(F.lit(1)).alias("_size")),
        "frequent-winners",
    )


def find_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the largest id among documents with the same text, ``group_size`` their number and
    ``kept`` whether the document is the one that stays. A NULL text counts as empty; a NULL id loses
    against any other. Rows repeated with the same id and text count in ``group_size`` and share their
    verdict. Other columns of ``docs`` are not used; an empty table gives an empty result.
    """
    digests = stage(
        docs.select(F.col(id_column), F.sha2(text_or_empty(text_column), 256).alias("text_sha256")), "text-digests"
    )
    winners = F.broadcast(frequent_winners(digests, id_column, "text_sha256", counters))
    frequent = digests.join(winners, "text_sha256")
    # Each map task adds up its copies before they are shuffled, and a large group is joined in several tasks.
    others = digests.join(winners, "text_sha256", "left_anti")
    groups = others.groupBy("text_sha256").agg(F.max(id_column).alias("_keep"), F.count(F.lit(1)).alias("_size"))
    return frequent.unionByName(others.join(groups, "text_sha256")).select(
        id_column,
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col(id_column).eqNullSafe(F.col("_keep")).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    Copies of frequent texts go before the shuffle, by the broadcast list of winners; of rows repeated with
    the same id and text, one stays. The columns are those of ``docs``.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_column).alias("_id"), F.sha2(text_or_empty(text_column), 256).alias("_digest")
    )
    winners = frequent_winners(stage(rows.select("_id", "_digest"), "text-digests"), "_id", "_digest", counters)
    best = Window.partitionBy("_digest").orderBy(F.desc_nulls_last("_id"))
    return (
        rows.join(F.broadcast(winners), "_digest", "left")
        .where(F.col("_size").isNull() | F.col("_id").eqNullSafe(F.col("_keep")))
        .withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("row.*")
    )


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts in the stored documents stays, for every document."""
    return find_copies(read_table(spark, folder, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""

"""Dividing documents into shards that are balanced in bytes, words and rows at once.

Documents with the same text form a group that stays together, unless it exceeds a whole shard's share: then
it is split into parts. Groups are packed by the vector rule: the next group, largest first, goes where the
dot product of its needs with the capacity left is highest. Many small sets of groups are packed into bins at
the same time; the bins, few and well filled, are then packed into the shards. A large group is a bin of its
own there. Bins hold texts of similar length, so that a shard with many copies of a short text can be filled
up with long ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, running_total, spread, stage, text_or_empty, word_count

SHARDS = 8
# A group with more than this part of a shard's bytes, words or rows is a bin of its own. Parts of a group that
# no shard can hold have about this size.
LARGE_GROUP = 1 / 16
# Bins for each shard in every set of groups that is packed on its own, each for texts of another length.
BINS_PER_SHARD = 4

_NEEDS = ["_bytes", "_words", "_rows"]


def pack_vectors(needs: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each row of ``needs``, so that every column's sum is about the same in all bins.

    Rows are placed largest first, each where the dot product with the bin's remaining capacity is highest.
    """
    total = needs.sum(axis=0).astype("float64")
    scaled = needs / np.where(total > 0, total, 1)
    left = np.full((bins, needs.shape[1]), 1 / bins)
    chosen = np.zeros(len(needs), dtype="int32")
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        chosen[i] = bin_ = int(np.argmax(left @ scaled[i]))
        left[bin_] -= scaled[i]
    return chosen


def even_out(sizes: np.ndarray, chosen: np.ndarray, bins: int, most: int = 200) -> np.ndarray:
    """``chosen`` after up to ``most`` swaps between the fullest and the emptiest bin, each making them more alike."""
    chosen = chosen.copy()
    for _ in range(most):
        full = np.bincount(chosen, sizes, bins)
        high, low = int(full.argmax()), int(full.argmin())
        gap = full[high] - full[low]
        ours, theirs = np.flatnonzero(chosen == high), np.flatnonzero(chosen == low)
        if not len(theirs) or gap <= 0:
            break
        theirs = theirs[np.argsort(sizes[theirs], kind="stable")]
        # The best partner of each row is smaller by half the gap; it lies next to that place in the order.
        place = np.searchsorted(sizes[theirs], sizes[ours] - gap / 2)
        partners = np.stack([np.clip(place - 1, 0, len(theirs) - 1), np.clip(place, 0, len(theirs) - 1)])
        left = np.abs(gap - 2 * (sizes[ours] - sizes[theirs[partners]]))
        side, i = np.unravel_index(left.argmin(), left.shape)
        if left[side, i] >= gap:
            break
        chosen[ours[i]], chosen[theirs[partners[side, i]]] = low, high
    return chosen


def _pack_set(shards: int) -> callable:
    def pack(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.assign(_length=groups["_bytes"] / groups["_rows"]).sort_values(["_length", "_digest", "_part"])
        needs = groups[_NEEDS].to_numpy(dtype="float64")
        before = (needs[:, 0].cumsum() - needs[:, 0]) / needs[:, 0].sum()
        length, bins = (before * BINS_PER_SHARD).astype("int32"), np.zeros(len(groups), dtype="int32")
        for i in np.unique(length):
            bins[length == i] = i * shards + pack_vectors(needs[length == i], shards)
        groups["_bin"] = bins
        return groups[["_digest", "_part", *_NEEDS, "_set", "_bin"]]

    return pack


def shard_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = SHARDS
) -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``, ``shard``, ``slot``.

    Shards get nearly equal sums of ``size``, words and rows. ``slot`` numbers a shard's documents from 0
    without gaps. A NULL text counts as empty; repeated rows are separate documents of one group; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    rows = stage(
        docs.select(
            F.col(id_column).alias("_id"),
            F.md5(text).alias("_digest"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            word_count(text_column).alias("_w"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).withColumns({"_row": F.monotonically_increasing_id(), "_order": F.xxhash64("_digest", "_id", "_row")}),
        "shard-sizes",
    )
    sums = [F.sum("size").alias("_bytes"), F.sum("_w").alias("_words"), F.count(F.lit(1)).alias("_rows")]
    total = rows.agg(*sums).first()
    if not total["_rows"]:
        return rows.select(F.col("_id").alias(id_column), "size", "text_crc32", *(F.lit(0).alias(c) for c in ("shard", "slot")))
    share = F.greatest(*(F.col(c) / F.lit(float(max(1, total[c]))) for c in _NEEDS)) * shards
    # Large groups are fewer than 3 * shards / LARGE_GROUP, as each holds that part of some total.
    found = rows.groupBy("_digest").agg(*sums).where(share > LARGE_GROUP).select("_digest", share.alias("_share")).collect()
    sets, large = max(1, math.isqrt(total["_rows"])), []
    own = sets
    for r in sorted(found):
        parts = math.ceil(r["_share"] / LARGE_GROUP) if r["_share"] > 1 else 1
        large.append((r["_digest"], parts, own))
        own += parts
    large = F.broadcast(spark.createDataFrame(large, "_digest string, _parts long, _own long"))
    split = rows.join(large, "_digest", "left").withColumn(
        "_part", F.pmod(F.col("_order"), F.coalesce(F.col("_parts"), F.lit(1))).cast("int")
    )
    groups = split.groupBy("_digest", "_part").agg(*sums, F.first("_own").alias("_own"))
    packed = stage(
        groups.withColumn("_set", F.coalesce(F.col("_own") + F.col("_part"), spread(F.xxhash64("_digest", "_part"), sets)))
        .groupBy("_set")
        .applyInPandas(
            _pack_set(shards),
            "_digest string, _part int, _bytes long, _words long, _rows long, _set long, _bin int",
        ),
        "shard-bins",
    )
    bins = packed.groupBy("_set", "_bin").agg(*(F.sum(c).alias(c) for c in _NEEDS)).toPandas()
    bins = bins.sort_values(["_set", "_bin"], ignore_index=True)
    needs = bins[_NEEDS].to_numpy(dtype="float64")
    bins["shard"] = even_out(needs[:, 0], pack_vectors(needs, shards), shards)
    chosen = packed.join(spark.createDataFrame(bins[["_set", "_bin", "shard"]]), ["_set", "_bin"]).select(
        "_digest", "_part", F.col("shard").cast("int").alias("shard")
    )
    placed = running_total(
        split.join(chosen, ["_digest", "_part"]), ["shard"], "_order", F.lit(1), "slot", rows=total["_rows"]
    )
    return placed.select(F.col("_id").alias(id_column), "size", "text_crc32", "shard", "slot")


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents in eight shards of nearly equal size."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

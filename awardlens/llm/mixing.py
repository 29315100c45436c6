"""Mixing sources of documents to target weights by a low-discrepancy schedule.

A schedule of equal slots decides which source comes next: slot t gets the point frac(t * golden ratio), and
the source in whose share of the unit interval the point falls. Such points spread evenly, so every stretch
of the mix is close to the target weights. Each source's documents are laid out in a shuffled order and cut
into blocks of as many words as a slot holds; its n-th slot takes its n-th block. A source that is wanted
more than once starts over at its beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.llm.common import WORD, read_table, running_total, stage, word_count

BLOCK_WORDS = 2048
MOST_REPEATS = 3
# Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
# Slots per chunk when slots are ranked within their source.
CHUNK_SLOTS = 1 << 16


def share_out(sizes: Sequence[int], weights: Sequence[float], repeats: int = MOST_REPEATS) -> list[float]:
    """Targets that add up to the sum of ``sizes``, in proportion to ``weights``.

    A target stops at ``repeats`` times its source's size; what is over is shared out again among the other
    sources by weight, until no target is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, active = float(sum(sizes)), [i for i in range(len(sizes)) if weights[i] > 0]
    while active:
        total = sum(weights[i] for i in active)
        over = [i for i in active if left * weights[i] / total > repeats * sizes[i]]
        if not over:
            for i in active:
                targets[i] = left * weights[i] / total
            break
        for i in over:
            targets[i] = float(repeats * sizes[i])
        left -= sum(targets[i] for i in over)
        active = [i for i in active if i not in over]
    return targets


def _scheduled(bounds: np.ndarray) -> callable:
    step = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio

    def schedule(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = batch["id"].to_numpy(dtype="int64")
            points = (slots.astype("uint64") + np.uint64(1)) * step
            source = np.searchsorted(bounds, points.astype("float64") / 2.0**64, side="right")
            yield pd.DataFrame({"_slot": slots, "_source": np.minimum(source, len(bounds) - 1).astype("int32")})

    return schedule


def source_schedule(spark: SparkSession, targets: Sequence[float], block_words: int) -> DataFrame:
    """One row for each slot: ``_slot``, the index ``_source`` of its source, and its rank ``_block`` there.

    There are enough slots for every source's target; a source too small to be met by the sequence gets its
    slot at the end.
    """
    total = sum(targets)
    if not total:
        return spark.createDataFrame([], "_slot long, _source int, _block long")
    shares = np.cumsum(targets) / total
    slots = int(-(-total // block_words))
    drawn = spark.range(slots).mapInPandas(_scheduled(shares), "_slot long, _source int")
    chunk = F.floor(F.col("_slot") / CHUNK_SLOTS).alias("_chunk")
    counts = drawn.groupBy("_source", chunk).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_source", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_chunk").orderBy("_slot")
    ranked = (
        drawn.withColumn("_chunk", F.floor(F.col("_slot") / CHUNK_SLOTS))
        .join(before, ["_source", "_chunk"])
        .select("_slot", "_source", (F.col("_before") + F.row_number().over(within) - 1).alias("_block"))
    )
    met = {r["_source"]: r["_n"] for r in counts.groupBy("_source").agg(F.sum("_n").alias("_n")).collect()}
    late, slot = [], slots
    for source, target in enumerate(targets):
        for block in range(met.get(source, 0), int(-(-target // block_words))):
            late.append((slot, source, block))
            slot += 1
    return ranked.unionByName(spark.createDataFrame(late, "_slot long, _source int, _block long"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = WEIGHTS,
    repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    shuffle_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` as two tables: documents and the pieces that the mix takes of them.

    Documents: the id, ``size`` (words), ``source_size``, ``target`` (of the source) and ``_row``, the
    document's own key. Pieces: ``_row``, ``slot`` (place in the mix), ``at`` (the source's words before the
    piece, repeats counted: the order within a slot), ``repeat`` (0 the first time round), ``start`` and
    ``words``. Sources are weighted in the order of their names' code points, NULL last. A NULL
    text has no words and is never taken. Repeated rows are separate documents. Documents of a source are shuffled by
    the hash of ``shuffle_column`` (the id, if not given), so reruns give the same mix. An empty table gives empty ones.
    One row for each source is held on the driver.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_column).alias("_id"),
        F.col(source_column).cast("string").alias("_name"),
        word_count(text_column).alias("size"),
        F.xxhash64(F.lit(seed), shuffle_column or id_column).alias("_by"),
    )
    placed = stage(
        sized.withColumn("_row", F.monotonically_increasing_id()).withColumn(
            "_order", F.xxhash64("_by", "_name", "size")
        ),
        "mix-sizes",
    )
    totals = placed.groupBy("_name").agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows")).collect()
    totals.sort(key=lambda r: (r["_name"] is None, r["_name"]))
    targets = share_out([r["_words"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], repeats)
    known = spark.createDataFrame(
        [(r["_name"], i, r["_words"], t, int(t)) for i, (r, t) in enumerate(zip(totals, targets))],
        "_known string, _source int, source_size long, target double, _taken long",
    )
    line = running_total(
        placed.join(known, F.col("_name").eqNullSafe(F.col("_known"))).drop("_known", "_name"),
        ["_source"], "_order", F.col("size"), "_at", rows=sum(r["_rows"] for r in totals),
    )
    line = stage(line, "mix-lines")
    first = F.col("repeat") * F.col("source_size") + F.col("_at")
    last = F.least(first + F.col("size"), F.col("_taken"))
    block = F.lit(block_words).cast("long")
    blocks = (
        line.where("size > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .where(first < F.col("_taken"))
        .withColumns({"_first": first, "_last": last})
        .withColumn("_block", F.explode(F.sequence(_div(F.col("_first"), block), _div(F.col("_last") - 1, block))))
    )
    start = F.greatest(F.col("_first"), F.col("_block") * block)
    end = F.least(F.col("_last"), (F.col("_block") + 1) * block)
    pieces = blocks.join(source_schedule(spark, targets, block_words), ["_source", "_block"]).select(
        "_row",
        F.col("_slot").alias("slot"),
        start.alias("at"),
        "repeat",
        (start - F.col("_first")).alias("start"),
        (end - start).alias("words"),
    )
    return line.select(F.col("_id").alias(id_column), "size", "source_size", "target", "_row"), pieces


def _div(a: Column, b: Column) -> Column:
    """Whole quotient of two columns of non-negative longs."""
    return F.call_function("div", a, b)


def count_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` of a mix with ``first_slot`` and ``taken``.

    ``first_slot`` is where the mix first takes words of the document (NULL if it never does), ``taken`` the
    number of words that it takes, repeats counted.
    """
    taken = pieces.groupBy("_row").agg(F.min("slot").alias("first_slot"), F.sum("words").alias("taken"))
    return documents.join(taken, "_row", "left").drop("_row").withColumn("taken", F.coalesce("taken", F.lit(0)))


def cut_words(text: str, start: int, words: int) -> str:
    """``words`` words of ``text`` after the first ``start``, with the white space between them."""
    found = islice(re.finditer(WORD, text), start, start + words)
    first = last = next(found)
    for last in found:
        pass
    return text[first.start() : last.end()]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row`` beside ``key``, which tells rows apart however often they are read.

    Rows of stored files are known by their place there; others are written first.
    """
    try:
        place = F.struct("_metadata.file_path", "_metadata.row_index").alias("key")
        return docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), place)
    except AnalysisException:
        row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
        return stage(docs.select(row, F.monotonically_increasing_id().alias("key")), "mix-documents")


def mixed_documents(docs: DataFrame, text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each as often as the mix takes it.

    Rows come in the order of the schedule: partitions hold successive stretches of the mix, and a document
    stands at the first slot that takes words of it. So every stretch is close to the target weights, and
    the copies of a document are as far apart as its source's rounds.

    Where a source's target ends within a document, only the words up to there are kept; a column ``n_chars``
    is then set to the new length. ``options`` are those of ``mix_sources``, which also says what becomes of odd rows.
    """
    keyed = _keyed(docs)
    texts = keyed.select("key", F.col("row")[text_column].alias("text"), F.col("row")[source_column].alias("source"))
    documents, pieces = mix_sources(texts, id_column="key", shuffle_column="text", **options)
    runs = pieces.groupBy("_row", "repeat").agg(
        F.min("start").alias("_start"), F.sum("words").alias("_words"), F.min("slot").alias("_slot"), F.min("at").alias("_at")
    )
    part = (F.col("_words") < F.col("size")).alias("_part")
    runs = stage(runs.join(documents, "_row").select("key", "_start", "_words", "_slot", "_at", part), "mix-runs")

    @F.pandas_udf("string")
    def cut(text: pd.Series, start: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_words(t, s, w) for t, s, w in zip(text, start, words)], dtype=object)

    # Only texts that are cut go through Python.
    shorter = cut(F.when(F.col("_part"), F.col("row")[text_column]), "_start", "_words")
    row = F.col("row").withField(text_column, F.coalesce("_shorter", F.col("row")[text_column]))
    if "n_chars" in docs.columns:
        length = F.length("_shorter").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, F.col("row")["n_chars"]))
    return (
        keyed.join(runs, "key")
        .withColumn("_shorter", shorter)
        .select(row.alias("row"), "_slot", "_at")
        .repartitionByRange("_slot", "_at")
        .sortWithinPartitions("_slot", "_at")
        .select("row.*")
    )


def run_mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each stored document the mix of all sources takes."""
    return count_taken(*mix_sources(read_table(spark, folder, "documents")))

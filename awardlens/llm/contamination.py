"""Finding benchmark passages in training documents by a prefix-filtered join of word shingles.

A document holds a benchmark window (ten consecutive words of an item) exactly if it holds all its shingles in
their order. So it is enough to look for each window's rarest shingle: windows and documents are joined on that one
alone. Where it meets, its place in the window tells where the window would lie, which must be within the text (the
length and positional bounds), and the words there are compared.

Most documents never reach the join. One pass over the texts looks up their shingles in a bitmap of the benchmark's
(of fixed size, whatever the benchmark's) and keeps only stretches with as many hits in a row as a window has
shingles. Equal stretches are searched once.

All tables that grow with the documents are joined by sorting (``hint("merge")``). Their stored files are small and unfold
to many times that size, so Spark would gather them on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, stage, text_or_empty
from awardlens.llm.infill import texts_as_bytes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a run of ASCII letters and digits (letters in lower case) and of any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = np.arange(256, dtype="u1")
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_first : _last + 1] = True

BITMAP_BITS = 1 << 26
# Odd multipliers: of each byte by its place in the word (places beyond the last start over), and of hashes.
_PLACES = np.random.default_rng(2024).integers(0, 2**63, 64, dtype="u8") * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 20


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in the texts that lie in ``data`` from ``starts``."""
    data = _LOWER[data]
    in_word = _IN_WORD[data]
    opens = in_word.copy()
    opens[1:] &= ~in_word[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    opens[edges] = in_word[edges]  # a word never goes on in the next text
    closes = in_word.copy()
    closes[:-1] &= ~in_word[1:] | opens[1:]
    first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.zeros(len(first), dtype="u8")
    # Slices of whole words keep the memory small in long texts.
    cuts = np.searchsorted(end, np.arange(_SLICE, len(data), _SLICE))
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(first))):
        if a < b:
            low, high = first[a], end[b - 1]
            place = np.arange(low, high) - np.repeat(first[a:b], np.diff(np.append(first[a:b], high)))
            parts = (data[low:high].astype("u8") + np.uint64(1)) * _PLACES[place & 63] * in_word[low:high]
            hashes[a:b] = np.add.reduceat(parts, first[a:b] - low)
    return hashes * _MIX, first, end


def _shingle_bits(hashes: np.ndarray, window: int) -> np.ndarray:
    """Bit in the bitmap of the shingle that starts at each word, for windows of ``window`` words."""
    words = min(SHINGLE_WORDS, window)
    mixed = np.full(max(0, len(hashes) - words + 1), window, dtype="u8")
    for i in range(words):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _MIX) >> np.uint64(64 - BITMAP_BITS.bit_length() + 1)


def _bits_of_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, starts in texts_as_bytes(batch.column(0)):
            hashes, first, _ = _word_hashes(data, starts)
            sizes = np.diff(np.searchsorted(first, starts))
            upto = np.cumsum(sizes)
            found = [_shingle_bits(hashes[i - n : i], n) for i, n in zip(upto, sizes)]
            bits = np.unique(np.concatenate(found)).astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(bits)], ["bit"])


def shingle_bitmap(windows: DataFrame) -> np.ndarray:
    """Bitmap of all shingles of the windows' ``text``: 8 MB whatever their number."""
    bits = windows.select("text").mapInArrow(_bits_of_windows, "bit long")
    of_word = F.expr("shiftleft(1L, cast(bit & 63 AS int))")
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(of_word).alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype="i8")
    bitmap[cells["cell"].to_numpy("i8")] = cells["bits"].to_numpy("i8")
    return bitmap.view("u1")


def _candidate_words(hashes: np.ndarray, bitmap: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Marks of the words that may lie in a window: all its shingles follow each other in the bitmap."""
    marked = np.zeros(len(hashes) + 1, dtype="i4")
    for window in lengths:
        bits = _shingle_bits(hashes, window)
        hit = (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype("u1")) & 1
        edges = np.diff(np.concatenate([[0], hit.astype("i1"), [0]]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        words = min(SHINGLE_WORDS, window)
        long = last - first + words - 1 >= window
        np.add.at(marked, first[long], 1)
        np.add.at(marked, last[long] + words - 1, -1)
    return np.cumsum(marked[:-1]) > 0


def _stretches(shared: Broadcast, lengths: list[int]) -> callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            for a, b, data, starts in texts_as_bytes(batch.column(1)):
                hashes, first, end = _word_hashes(data, starts)
                word_starts = np.searchsorted(first, starts)
                found = []
                for i, j in zip(word_starts, word_starts[1:]):
                    edges = np.diff(np.concatenate([[0], _candidate_words(hashes[i:j], bitmap, lengths).astype("i1"), [0]]))
                    found.append(
                        [
                            {"at": int(x), "text": b" ".join(_LOWER[data[first[k] : end[k]]].tobytes() for k in range(i + x, i + y)).decode()}
                            for x, y in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
                        ]
                    )
                columns = [batch.column(0)[a:b], pa.array(np.diff(word_starts)), pa.array(found, _STRETCHES)]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "n_words", "stretches"])

    return find


_STRETCHES = pa.list_(pa.struct([("at", pa.int64()), ("text", pa.string())]))


def _shingles(words: str, size: Column, around: int = 0) -> Column:
    """Shingles of ``size`` words of an array column: ``place`` (words before it), ``shingle`` and ``near``.

    ``near`` holds the words around the shingle, from ``around`` before it to as many after its start.
    """
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    low = lambda i: F.greatest(F.lit(0), i - around)
    return F.transform(
        places,
        lambda i: F.struct(
            i.alias("place"),
            F.array_join(F.slice(words, i + 1, size), " ").alias("shingle"),
            F.slice(words, low(i) + 1, i - low(i) + around).alias("near"),
        ),
    )


def item_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``item`` (the id as a string), ``text`` and ``length`` of every window of every item.

    A window is ``size`` consecutive words; an item with fewer words, but not none, is one window.
    """
    lower = F.translate(F.col(text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select(F.col(id_column).cast("string").alias("item"), F.regexp_extract_all(lower, F.lit(WORD), 0).alias("_words"))
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_words") - size + 1))
    return (
        words.where(F.size("_words") > 0)
        .select("item", "_words", F.explode(places).alias("_at"))
        .select("item", F.slice("_words", F.col("_at"), size).alias("_words"))
        .select("item", F.array_join("_words", " ").alias("text"), F.size("_words").alias("length"))
        .distinct()
    )


def find_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the ``windows`` (``text``, ``length``) lie in ``texts`` (a ``text`` of words with single spaces).

    One row for each occurrence: ``text``, ``at`` (words before it), ``window`` (its text) and ``length``.
    """
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # as many as a window has words at most
    longest, size = max(lengths, default=1), F.least(F.lit(SHINGLE_WORDS), "length")
    sizes = F.array(*[F.lit(n) for n in sorted({min(SHINGLE_WORDS, n) for n in lengths})]).cast("array<int>")
    split = texts.select("text", F.split("text", " ").alias("_words"), F.explode(sizes).alias("_size"))
    held = split.select("text", F.size("_words").alias("_n"), F.inline(_shingles("_words", F.col("_size"), longest)))
    frequency = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("_times"))
    # A window with a shingle that no text holds is left to its other shingles and fails the comparison.
    unique = windows.select(F.col("text").alias("window"), "length", F.split("text", " ").alias("_words")).distinct()
    rarest = F.min(F.struct("_times", "shingle", "place")).alias("_least")
    prefix = (
        unique.select("window", "length", F.inline(_shingles("_words", size)))
        .join(frequency.hint("merge"), "shingle")
        .groupBy("window", "length")
        .agg(rarest)
        .select("window", "length", "_least.shingle", F.col("_least.place").alias("_offset"))
    )
    at = F.col("place") - F.col("_offset")
    within = F.least("place", F.lit(longest)) - F.col("_offset")
    return (
        held.hint("merge").join(prefix, "shingle")
        .where((at >= 0) & (at + F.col("length") <= F.col("_n")))
        .where(F.array_join(F.slice("near", within + 1, F.col("length")), " ") == F.col("window"))
        .select("text", at.alias("at"), "window", "length")
    )


def find_benchmark_words(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Words of each document that lie in passages of the benchmark ``items``.

    Returns one row for each document: the id, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` and ``items`` (ids of the items that windows come from, as strings in their order). A NULL text has no
    words. Repeated rows and NULL ids are documents of their own; other columns are not used. Without items nothing
    is hit; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    windows = stage(item_windows(items, item_column, item_text_column, window_words), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    shared = spark.sparkContext.broadcast(shingle_bitmap(windows))
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"_id {id_type}, n_words long, stretches array<struct<at: long, text: string>>"
    scanned = docs.select(F.col(id_column).alias("_id"), text_or_empty(text_column)).mapInArrow(_stretches(shared, lengths), schema)
    documents = stage(scanned.withColumn("_row", F.monotonically_increasing_id()), "benchmark-stretches")

    stretches = documents.select("_row", F.inline("stretches"))
    texts = stretches.select("text").distinct()
    found = stage(find_windows(texts, windows), "benchmark-found")
    # One row for each distinct stretch: where windows lie in it, and the items they come from.
    of_items = found.hint("merge").join(windows.select(F.col("text").alias("window"), "item"), "window")
    items_of = of_items.groupBy("text").agg(F.collect_set("item").alias("_items"))
    spans_of = found.groupBy("text").agg(F.collect_set(F.struct("at", F.col("length").cast("long").alias("length"))).alias("_spans"))
    hits = stretches.hint("merge").join(spans_of.hint("merge").join(items_of, "text"), "text").drop("text")

    # Words of overlapping windows count once.
    spans = hits.select("_row", F.col("at").alias("_from"), F.inline("_spans")).select(
        "_row", (F.col("_from") + F.col("at")).alias("_first"), (F.col("_from") + F.col("at") + F.col("length")).alias("_end")
    )
    earlier = Window.partitionBy("_row").orderBy("_first", "_end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("_first"), F.coalesce(F.max("_end").over(earlier), F.lit(0)))
    n_hit = (
        spans.select("_row", F.greatest(F.lit(0), F.col("_end") - covered).alias("_new"))
        .groupBy("_row").agg(F.sum("_new").alias("n_hit"))
    )
    named = hits.groupBy("_row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items"))
    named_items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        documents.drop("stretches")
        .join(n_hit.hint("merge").join(named, "_row").hint("merge"), "_row", "left")
        .select(
            F.col("_id").alias(id_column),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(named_items).cast("long").alias("n_items"),
            named_items.alias("items"),
        )
    )


def run_benchmark_words(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents hold passages of the stored benchmark, and how many of their words."""
    found = find_benchmark_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, (F.col("n_hit") > 0).alias("contaminated"))

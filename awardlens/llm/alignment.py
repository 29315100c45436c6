"""Aligning the tokens that two tokenizers make of the same texts.

Two tokens are linked where both end at the same byte; these bytes also cut the two token sequences into groups that
cover the same text. To find them, the ends of both sequences are merged by merge path: binary searches along
diagonals divide the merge into pieces of equal work whatever the token lengths, each piece finds its own links,
and a link that a cut has split is put back at the boundary.

Neither tokenizer joins a word with a space after it, so texts are aligned word by word. Each distinct word is aligned
once, together with all other new words of its batch, and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from awardlens.llm.common import read_table, stage, text_or_empty
from awardlens.llm.tokens import SPACE, Encoder, read_vocabulary

PIECES = "piece_bpe_32k.model"

# A space with all up to the next space that follows a word.
_WORDS = re.compile(f" +[^ ]*(?:(?<=[{SPACE}]) [^ ]*)*")
# Token ends merged in one piece.
_PIECE_WORK = 1 << 14
# Bytes of results sent at a time.
_BATCH = 8 << 20


def read_pieces(path: str | None = None) -> bytes:
    """The sentencepiece model at ``path``, or the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` numbers of the merged rising arrays come from ``a`` (first, if equal)."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        at = np.where(open_, middle, 0)
        taken = open_ & (a[at] <= b[np.where(open_, diagonals - 1 - middle, 0)])
        low = np.where(taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = _PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` (strictly rising) of the numbers that both hold."""
    if not len(a) or not len(b):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    cut_a = merge_path(a, b, diagonals)
    cut_b = diagonals - cut_a
    found = []
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        if a0 < a1 and b0 < b1:
            place = b0 + np.minimum(np.searchsorted(b[b0:b1], a[a0:a1]), b1 - b0 - 1)
            same = np.flatnonzero(b[place] == a[a0:a1])
            found.append((a0 + same, place[same]))
        if a1 and b1 < len(b) and a[a1 - 1] == b[b1]:  # the cut lies between two equal ends
            found.append((np.array([a1 - 1]), np.array([b1])))
    if not found:
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    return tuple(np.concatenate(x) for x in zip(*found))


class Aligner:
    """Aligns the tokens of both tokenizers in texts, with a space put before each text.

    ``align`` gives for each text the numbers of tokens and groups, the groups as text and the links; all zero or
    empty for a text that either tokenizer changes.
    """

    nothing = (0, 0, 0, "", b"")

    def __init__(self, vocabulary: str, pieces: bytes, remembered: int = 250_000):
        self.first = Encoder(vocabulary, remembered, special_tokens=False)
        self.second = SentencePieceProcessor(model_proto=pieces)
        first_size, size = id_ranges(self.first.tokenizer, self.second)
        self.pair_type = pair_type(first_size, size)
        self.first_sizes = np.zeros(first_size, "i8")
        for token, i in self.first.tokenizer.get_vocab().items():
            self.first_sizes[i] = len(token)  # one character for each byte
        names = self.second.id_to_piece(list(range(size)))
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(names)
        ]
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.space = self.second.piece_to_id("▁")
        self.remembered = remembered
        # Two generations of words; those in use move to the newer.
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}

    def _learn(self, words: list[str]) -> None:
        # The second tokenizer puts a space before what it is given.
        seconds = self.second.encode([w[1:] for w in words], num_threads=1)
        same, first, second = [], [], []
        for word, ids, found in zip(words, self.first.encode(words), seconds):
            found = found or [self.space]
            if b"".join(map(self.second_bytes.__getitem__, found)) == word.encode():
                same.append(word)
                first.append(np.frombuffer(ids, dtype="u4"))
                second.append(found)
            else:
                self.known[word] = None
        if not same:
            return
        a, b = np.concatenate(first).astype("i8"), np.concatenate(second).astype("i8")
        at_a, at_b = common_ends(np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b]))
        pairs = (a[at_a] * len(self.second_sizes) + b[at_b]).astype(self.pair_type)
        ends_a = np.cumsum([len(x) for x in first])
        # Both sequences end together at the end of each word, so no group crosses from one to the next.
        upto = np.searchsorted(at_a, ends_a).tolist()
        text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups, i, j = [], 0, 0
        for x, y in zip((at_a + 1).tolist(), (at_b + 1).tolist()):
            groups.append(f"{','.join(text_a[i:x])}|{','.join(text_b[j:y])}")
            i, j = x, y
        start = 0
        for word, ids, found, stop in zip(same, first, second, upto):
            own = ";".join(groups[start:stop])
            self.known[word] = (len(ids), len(found), stop - start, own, pairs[start:stop].tobytes())
            start = stop

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        split = [_WORDS.findall(f" {text}") if text else [] for text in texts]
        words = set().union(*split)
        if len(self.known) > self.remembered:
            self.known, self.before = {}, self.known
        new = words - self.known.keys()
        self.known.update((word, self.before[word]) for word in new & self.before.keys())
        new -= self.before.keys()
        if new:
            self._learn(list(new))
        results = []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                results.append(self.nothing)
            else:
                n_a, n_b, n_groups, groups, links = zip(*found)
                results.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
        return results


def id_ranges(first: Tokenizer, second: SentencePieceProcessor) -> tuple[int, int]:
    """One more than the largest token id of each tokenizer."""
    return max(first.get_vocab().values()) + 1, second.get_piece_size()


def pair_type(first: int, second: int) -> str:
    """The unsigned type that holds a pair of ids as one number: the first id times the second size plus the second."""
    return "<u4" if first * second < 2**32 else "<u8"


def _aligned(shared: Broadcast) -> callable:
    schema = pa.schema(
        [("n_a", "int64"), ("n_b", "int64"), ("n_groups", "int64"), ("groups", "string"), ("links", "binary")]
    )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "aligner" not in held:  # kept by the worker process for later tasks
            held["aligner"] = Aligner(held["vocabulary"], held["pieces"])
        for batch in batches:
            texts = batch.column(1)
            start = 0
            while start < len(texts):
                # About as much text as fits a batch of results, one text at least.
                stop, size = start, 0
                chosen = []
                while stop < len(texts) and (not chosen or size < _BATCH // 8):
                    chosen.append(texts[stop].as_py())
                    size += len(chosen[-1])
                    stop += 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*held["aligner"].align(chosen)), schema)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *columns], ["_id", *schema.names])
                start = stop

    return apply


def align_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Both tokenizers' tokens of each document, aligned.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` and ``links``. ``groups`` lists the token ids
    of each group as ``a1,a2|b1;a3|b2,b3``. ``links`` holds for each pair of tokens that end together one number,
    as ``pair_type`` says. A text is aligned with a space before it and strings of special tokens are ordinary
    text. A NULL or empty text, or one that a tokenizer does not give back byte by byte, has no tokens. Repeated rows
    are aligned each; other columns are not used; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(vocabulary), "pieces": read_pieces(pieces)}
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("_id"), text_or_empty(text_column))
        .mapInArrow(_aligned(shared), f"_id {id_type}, n_a long, n_b long, n_groups long, groups string, links binary")
        .withColumnRenamed("_id", id_column)
    )


def _count_pairs(kind: str) -> callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, kind), np.zeros(0, "i8")
        for batch in batches:
            found, times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind), return_counts=True)
            both, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            total = np.zeros(len(both), "i8")
            np.add.at(total, place, np.concatenate([counts, times]))
            pairs, counts = both, total
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype("i8")), pa.array(counts)], ["pair", "n"])

    return count


def count_links(aligned: DataFrame, kind: str) -> pd.DataFrame:
    """How often each pair of token ids is linked in all documents (``pair``, ``n``, in the order of the pairs).

    The table is small for any corpus: of two tokens that end together, one is the end of the other, so there are at
    most as many pairs as both vocabularies have bytes (about half a million for vocabularies of 50,000 tokens).
    """
    parts = aligned.select("links").mapInArrow(_count_pairs(kind), "pair long, n long")
    return parts.groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair", ignore_index=True)


def _rated(shared: Broadcast, kind: str) -> callable:
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            totals = []
            for links in batch.column("links"):
                at = np.searchsorted(pairs, np.frombuffer(links.as_buffer(), dtype=kind))
                totals.append((len(at), int(best[at].sum()), int(counts[at].sum())))
            rest = batch.drop_columns(["links"])
            sums = [pa.array(c, "int64") for c in zip(*totals)] if totals else [pa.array([], "int64")] * 3
            yield pa.RecordBatch.from_arrays([*rest.columns, *sums], [*rest.schema.names, "n_links", "n_best", "count_sum"])

    return rate


def rate_links(aligned: DataFrame, first_size: int, second_size: int) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts as often as the whole corpus links it. ``count_sum`` adds up the counts of a document's links;
    ``n_best`` is the number of links whose count is the highest of all pairs with the same second id, ties included.
    ``aligned`` is read twice.
    """
    kind = pair_type(first_size, second_size)
    table = count_links(aligned, kind)
    pairs, counts = table["pair"].to_numpy("i8"), table["n"].to_numpy("i8")
    highest = np.zeros(second_size, "i8")
    np.maximum.at(highest, pairs % second_size, counts)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pairs.astype(kind), counts, counts == highest[pairs % second_size])
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.drop("links").schema)
    return aligned.mapInArrow(_rated(shared, kind), f"{fields}, n_links long, n_best long, count_sum long")


def run_aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each stored document, with a digest of the groups."""
    aligned = align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = stage(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned", compression="zstd")
    sizes = id_ranges(Tokenizer.from_str(read_vocabulary()), SentencePieceProcessor(model_proto=read_pieces()))
    return rate_links(kept, *sizes).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

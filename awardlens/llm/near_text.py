"""Near-duplicate texts: MinHash candidates, verified step by step and then exactly.

A text is the set of its word shingles. Texts with equal sets form one class, and only the classes are
compared. Signatures of minimum hashes are cut into bands; classes that share a band are candidates. A
candidate pair is verified batch by batch of its signatures: as soon as the posterior probability that its
similarity reaches the threshold is below a chosen miss probability, it is dropped. What survives is
compared on the full sets.

A large group of copies never yields all its pairs. First every class is compared with just one other, and
the links found join most of a group. Candidates still in different components then meet in blocks of bounded
size: a task compares the classes of its block in memory and returns only the links that join components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, stage
from awardlens.llm.links import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bands and hashes in each. At a similarity of 0.8 a pair shares no band with probability below 1e-4.
BANDS = 30
BAND_HASHES = 6
# Largest probability with which a pair may be dropped although it reaches the threshold.
MISS_PROBABILITY = 1e-6
# Minimum hashes that are compared at a time.
BATCH_HASHES = 20
# A shared band with more texts or shingles than this is compared in several blocks.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 4_000_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype="uint64")


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; A to Z count as a to z.

    A text with fewer words than a shingle has its whole sequence as one; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype="uint64")
    size = min(size, len(words))
    found = np.fromiter(map(hashes.__getitem__, words), dtype="uint64", count=len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, dtype="uint64")
    for i in range(size):
        mixed = (mixed ^ found[i : i + n]) * _MIX[i % 3]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set under each hash function."""
    least = np.full(len(factors), 0xFFFFFFFF, dtype="uint64")
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        least = np.minimum(least, ((part * factors[:, None] + shifts[:, None]) >> np.uint64(32)).min(axis=1))
    return least.astype("<u4")


def least_matches(hashes: int, similarity: float, miss: float) -> int:
    """Fewest matching hashes, of ``hashes`` compared, with which a pair is still worth comparing.

    With every similarity equally likely beforehand, m matches of n leave a posterior probability of reaching
    s of P(Binomial(n + 1, s) <= m).
    """
    below = 0.0
    for m in range(hashes + 1):
        below += math.comb(hashes + 1, m) * similarity**m * (1 - similarity) ** (hashes + 1 - m)
        if below >= miss:
            return m
    return hashes


def _sign(size: int, bands: int, band_hashes: int) -> callable:
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**63, bands * band_hashes, dtype="uint64") * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, bands * band_hashes, dtype="uint64")

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, size, hashes)
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles, factors, shifts).tobytes() if len(shingles) else None)
                if len(hashes) > 500_000:
                    hashes.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, "int64"), pa.array(sets, "binary"), pa.array(signatures, "binary")],
                names=["_id", "_size", "_set", "_signature"],
            )

    return sign


class _Verifier:
    """Tells which pairs of signatures agree enough after every batch of their hashes."""

    def __init__(self, similarity: float, miss: float, hashes: int, batch_hashes: int):
        self.similarity, self.hashes = similarity, hashes
        ends = range(batch_hashes, hashes + 1, batch_hashes)
        self.steps = [(end, least_matches(end, similarity, miss)) for end in ends]

    def sizes_fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes can be similar enough."""
        return np.minimum(a, b) >= (self.similarity - 1e-9) * np.maximum(a, b)

    def matrix(self, signatures: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), dtype="<u4").reshape(-1, self.hashes)

    def agreeing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Numbers of the rows in which the signatures ``a`` and ``b`` agree enough."""
        left, matches, start = np.arange(len(b)), np.zeros(len(b), dtype="int64"), 0
        for end, least in self.steps:
            matches[left] += (a[left, start:end] == b[left, start:end]).sum(axis=1)
            left, start = left[matches[left] >= least], end
        return left


def _verify_pairs(verifier: _Verifier) -> callable:
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            pairs = pairs[verifier.sizes_fit(pairs["_na"], pairs["_nb"])]
            if len(pairs):
                yield pairs[["a", "b"]].iloc[verifier.agreeing(*(verifier.matrix(pairs[c]) for c in ("_sa", "_sb")))]

    return verify


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of one block at a time. The first three columns name the block, and its rows come together."""
    held = None
    for batch in batches:
        rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held:
            rows = [np.concatenate(parts) for parts in zip(held, rows)]
        names = np.stack(rows[:3])
        cuts = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield [column[start:end] for column in rows]
        held = [column[cuts[-1] :] for column in rows]
    if held and len(held[0]):
        yield held


_OPEN = pa.schema(
    [("_key", "int64"), ("_i", "int64"), ("_j", "int64"), ("_rep", "int64"), ("_component", "int64")]
    + [("_others", pa.list_(pa.int64()))]
)


def _verify_blocks(verifier: _Verifier) -> callable:
    """Texts of a block that agree enough with one of another component, each with those that follow it.

    A pair counts only in the first band that it shares.
    """

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, i, j, own, rep, component, size, signatures in _blocks(batches):
            signatures, others = verifier.matrix(signatures), {}
            bands = signatures.reshape(len(rep), BANDS, BAND_HASHES)
            for a in range(len(rep) - 1):
                apart = (component[a + 1 :] != component[a]) & verifier.sizes_fit(size[a + 1 :], size[a])
                if i[0] != j[0]:
                    apart &= own[a + 1 :] != own[a]
                b = np.flatnonzero(apart) + a + 1
                b = b[verifier.agreeing(np.broadcast_to(signatures[a], (len(b), verifier.hashes)), signatures[b])]
                b = b[(bands[b] == bands[a]).all(axis=2).argmax(axis=1) == key[0] & 31]
                if len(b):
                    others.setdefault(a, []).extend(rep[b].tolist())
                    for x in b.tolist():
                        others.setdefault(x, [])
            if others:
                at = np.fromiter(others, dtype="int64")
                columns = [column[at] for column in (key, i, j, rep, component)] + [list(others.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OPEN)], schema=_OPEN)

    return verify


def _link_blocks(percent: int) -> callable:
    """Links of similar sets within a block, as many as join its components."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, rep, component, others, sets in _blocks(batches):
            sizes = np.array([len(s) // 8 for s in sets])
            distinct, numbers = np.unique(np.frombuffer(b"".join(sets), dtype="uint64"), return_inverse=True)
            sets, component, links = np.split(numbers, np.cumsum(sizes)[:-1]), component.copy(), []
            held = np.zeros(len(distinct), dtype=bool)
            for a in range(len(rep)):
                b = np.flatnonzero((component != component[a]) & np.isin(rep, others[a])) if len(others[a]) else ()
                if not len(b):
                    continue
                held[sets[a]] = True
                starts = np.cumsum(sizes[b]) - sizes[b]
                both = np.add.reduceat(held[np.concatenate([sets[x] for x in b])], starts, dtype="int64")
                held[sets[a]] = False
                for x in b[100 * both >= percent * (sizes[a] + sizes[b] - both)]:
                    if component[x] != component[a]:
                        links.append((rep[a], rep[x]))
                        component[component == component[x]] = component[a]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, "int64") for c in zip(*links)], names=["a", "b"])

    return link


def _sets(size: int) -> callable:
    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text, size, hashes).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, "binary")], names=["_id", "_shingles"])
            if len(hashes) > 500_000:
                hashes.clear()

    return make


def _compare_sets(percent: int) -> callable:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            linked = []
            for a, b in zip(pairs["_xa"], pairs["_xb"]):
                a, b = np.frombuffer(a, dtype="uint64"), np.frombuffer(b, dtype="uint64")
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pairs.loc[linked, ["a", "b"]]

    return compare


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    miss: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the similarity (Jaccard) of their shingle sets is at least ``similarity``, taken
    to whole percents. ``component_id`` is the smallest id reachable by links and ``kept`` marks the document
    that has it. A document without words is linked with nothing. A NULL id stands alone with its row kept; rows that repeat an id count as one document with several texts.
    """
    percent = round(100 * similarity)
    hashes = BANDS * BAND_HASHES
    rows = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
    signed = stage(
        rows.mapInArrow(_sign(shingle_words, BANDS, BAND_HASHES), "_id long, _size long, _set binary, _signature binary"),
        "signatures",
    )
    # Equal signatures of equal sets: any of them stands for the class, which is named by its smallest id.
    classes = stage(
        signed.where("_set IS NOT NULL AND _id IS NOT NULL")
        .groupBy("_set")
        .agg(F.min("_id").alias("_rep"), F.first("_size").alias("_n"), F.first("_signature").alias("_sig")),
        "text-classes",
    )
    width = 4 * BAND_HASHES
    # The lowest five bits of a key tell the band.
    banded = classes.select(
        "_rep",
        "_n",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("_sig", i * width + 1, F.lit(width)))
        ).alias("_band", "_part"),
    ).select("_rep", "_n", F.shiftleft(F.xxhash64("_part"), 5).bitwiseOR(F.col("_band").cast("long")).alias("_key"))
    shared = banded.groupBy("_key").agg(F.count(F.lit(1)).alias("_held")).where("_held > 1")
    buckets = stage(banded.join(shared.drop("_held"), "_key"), "shared-bands")

    verifier = _Verifier(similarity, miss, hashes, BATCH_HASHES)

    def sets_of(ids: DataFrame, name: str) -> DataFrame:
        """The full shingle sets of the texts with these ids."""
        return stage(rows.join(ids.distinct(), "_id").mapInArrow(_sets(shingle_words), "_id long, _shingles binary"), name)

    # Every class is compared with one other: of the first classes of its bands, the one it shares most bands with.
    lowest = buckets.groupBy("_key").agg(F.min("_rep").alias("a"))
    closest = (
        buckets.join(lowest, "_key")
        .where("_rep <> a")
        .groupBy(F.col("_rep").alias("b"), "a")
        .agg(F.count(F.lit(1)).alias("_shared"))
        .groupBy("b")
        .agg(F.max_by("a", F.struct("_shared", -F.col("a"))).alias("a"))
    )
    side = lambda x: classes.select(F.col("_rep").alias(x), F.col("_n").alias(f"_n{x}"), F.col("_sig").alias(f"_s{x}"))
    closest = stage(
        closest.join(side("a"), "a").join(side("b"), "b").mapInPandas(_verify_pairs(verifier), "a long, b long"),
        "closest-pairs",
    )
    sets = sets_of(closest.select(F.explode(F.array("a", "b")).alias("_id")), "closest-sets")
    shingles = lambda x: sets.select(F.col("_id").alias(x), F.col("_shingles").alias(f"_x{x}"))
    links = closest.join(shingles("a"), "a").join(shingles("b"), "b").mapInPandas(_compare_sets(percent), "a long, b long")
    known = components(links).withColumnsRenamed({"node": "_rep", "component": "_component"})

    # Bands that still hold several components are compared in blocks; a large one is cut into several.
    parts = stage(
        buckets.join(known, "_rep", "left").withColumn("_component", F.coalesce("_component", "_rep")), "open-bands"
    )
    cuts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("_n") / BLOCK_SHINGLES))
    mixed = (
        parts.groupBy("_key")
        .agg(F.min("_component").alias("_x"), F.max("_component").alias("_y"), cuts.alias("_cuts"))
        .where("_x < _y")
        .select("_key", "_cuts")
    )
    block = ["_key", "_i", "_j"]
    in_blocks = lambda df: df.repartition(*block).sortWithinPartitions(*block)
    apart = (
        parts.join(mixed, "_key")
        .withColumn("_own", F.pmod(F.xxhash64("_rep"), "_cuts"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_cuts") - 1)))
        .withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})
        .join(classes.select("_rep", "_sig"), "_rep")
        .select(*block, "_own", "_rep", "_component", "_n", "_sig")
    )
    near = stage(
        in_blocks(apart).mapInArrow(
            _verify_blocks(verifier), "_key long, _i long, _j long, _rep long, _component long, _others array<long>"
        ),
        "near-texts",
    )
    sets = sets_of(near.select(F.col("_rep").alias("_id")), "near-sets").withColumnRenamed("_id", "_rep")
    compared = near.join(sets, "_rep").select(*block, "_rep", "_component", "_others", "_shingles")
    links = stage(in_blocks(compared).mapInArrow(_link_blocks(percent), "a long, b long"), "near-links")
    if not links.isEmpty():
        links = links.unionByName(known.select(F.col("_component").alias("a"), F.col("_rep").alias("b")))
        known = components(links).withColumnsRenamed({"node": "_rep", "component": "_component"})
    named = classes.select("_set", "_rep").join(known, "_rep", "left")
    return (
        signed.join(named, "_set", "left")
        .withColumn("component_id", F.coalesce("_component", "_rep", "_id"))
        .select(
            F.col("_id").alias(id_column),
            F.col("_size").alias("n_shingles"),
            "component_id",
            F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Rows without id stay; rows that share an id stay together if any of them does. ``options`` are those of
    ``near_copies``.
    """
    verdicts = near_copies(docs, id_column, **options)
    dropped = verdicts.groupBy(id_column).agg(F.max("kept").alias("_kept")).where("NOT _kept")
    return docs.join(dropped.select(id_column), id_column, "left_anti").select(*docs.columns)


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: shingles of three words, a similarity of 0.85."""
    return near_copies(read_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)

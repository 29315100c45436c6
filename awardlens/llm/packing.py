"""Packing tokenised documents into training sequences of fixed length, with few open sequences at a time.

Each partition keeps a fixed number of open windows. A piece goes to the window it fits best; when it fits
none, the fullest window is closed and a fresh one opened. What the partitions still hold open at the end is
merged in a second, much smaller step.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, stage, text_or_empty
from awardlens.llm.tokens import END_ID, encoder_in_task, shared_encoder

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 32
# A gap shorter than this stays as padding; a longer one is filled with the head of the piece at hand.
SHORTEST_PIECE = 16
# Partitions whose open windows are merged in one task.
MERGED_PARTITIONS = 64

_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema(
    [(n, "int64") for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", "binary"), ("open", "bool")]
)


class WindowPacker:
    """Places pieces into at most ``windows`` open sequences of ``size`` tokens.

    ``place`` returns the sequences that it closed, each a list of pieces (document, start, document's
    tokens, ids) in their order; ``rest`` returns those still open.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS, shortest: int = SHORTEST_PIECE):
        self.size, self.windows, self.shortest = size, windows, shortest
        self.rooms: list[tuple[int, int]] = []  # free tokens and number of each open window, fullest first
        self.held: dict[int, list[tuple]] = {}
        self.opened = 0

    def _put(self, room: int, number: int, piece: tuple) -> None:
        self.held[number].append(piece)
        insort(self.rooms, (room - len(piece[3]) // 4, number))

    def _open(self) -> tuple[int, int]:
        self.opened += 1
        self.held[self.opened] = []
        return self.size, self.opened

    def place(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> list[list[tuple]]:
        closed = []
        while len(ids) >= 4 * self.size:
            closed.append([(doc_id, start, doc_tokens, ids[: 4 * self.size])])
            ids, start = ids[4 * self.size :], start + self.size
        while ids:
            length = len(ids) // 4
            best = bisect_left(self.rooms, (length, -1))
            if best < len(self.rooms):
                self._put(*self.rooms.pop(best), (doc_id, start, doc_tokens, ids))
                break
            if len(self.rooms) < self.windows:
                self._put(*self._open(), (doc_id, start, doc_tokens, ids))
                break
            room, fullest = self.rooms.pop(0)
            if room >= self.shortest:
                self.held[fullest].append((doc_id, start, doc_tokens, ids[: 4 * room]))
                ids, start = ids[4 * room :], start + room
            closed.append(self.held.pop(fullest))
        return closed

    def rest(self) -> list[list[tuple]]:
        return [self.held[number] for _, number in self.rooms]


def _rows(sequence: list[tuple], number: int, is_open: bool) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in sequence:
        yield doc_id, start, len(ids) // 4, doc_tokens, number, offset, ids, is_open
        offset += len(ids) // 4


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _pack(encoder: Broadcast, size: int, windows: int, shortest: int) -> callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(size, windows, shortest)
        number, rows = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder_in_task(encoder).encode(batch.column(1).to_pylist())):
                ids += struct.pack("<I", END_ID)
                for sequence in packer.place(doc_id, 0, len(ids) // 4, ids):
                    rows += _rows(sequence, number, False)
                    number += 1
                if len(rows) > 2000:
                    yield _batch(rows)
                    rows = []
        for sequence in packer.rest():
            rows += _rows(sequence, number, True)
            number += 1
        if rows:
            yield _batch(rows)

    return pack


def _merge(size: int, shortest: int) -> callable:
    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        """Pieces of open windows in new sequences, longest first, so that all but one end nearly full."""
        columns = ["doc_id", "start", "doc_tokens", "ids"]
        pieces = pieces.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True])
        packer = WindowPacker(size, 1, shortest)
        number, rows = (1 << 62) + (int(key[0]) << 32), []
        for doc_id, start, doc_tokens, ids in zip(*(pieces[c] for c in columns)):
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            for sequence in packer.place(doc_id, int(start), int(doc_tokens), bytes(ids)):
                rows += _rows(sequence, number, False)
                number += 1
        for sequence in packer.rest():
            rows += _rows(sequence, number, False)
        out = pd.DataFrame(rows, columns=_ARROW.names).drop(columns="open")
        return out.astype({"doc_id": "Int64"})

    return merge


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    size: int = SEQUENCE_TOKENS,
    windows: int = OPEN_WINDOWS,
    shortest: int = SHORTEST_PIECE,
) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``size`` tokens.

    One row for each piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and the bytes ``ids`` (little-endian
    unsigned 32-bit). Every document ends with id 0 and each of its tokens lies in exactly one piece. A NULL
    text counts as empty; repeated rows are packed as often as they come; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("_text"))
    pack = _pack(shared_encoder(docs.sparkSession, vocabulary), size, windows, shortest)
    placed = stage(rows.mapInArrow(pack, f"{_PIECE}, open boolean"), "packed", compression="zstd")
    group = F.shiftright("sequence_id", 32).cast("long") / MERGED_PARTITIONS
    merged = (
        placed.where("open").groupBy(F.floor(group).alias("_group")).applyInPandas(_merge(size, shortest), _PIECE)
    )
    return placed.where("NOT open").drop("open").unionByName(merged)


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents packed into sequences, with the CRC-32 of each piece's ids."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32`` in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

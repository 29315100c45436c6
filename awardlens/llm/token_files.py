r"""Token ids of a corpus in compressed binary files that can be read in parts.

A file holds the ids of consecutive documents as one stream, cut into frames of equal length. Each frame is
an independent zstandard frame. Two skippable frames follow, so any zstandard tool still unpacks the file:

- the document table: ids and token counts of the documents (itself compressed), then its own size;
- the seek table of the public zstandard seekable format: for each frame its compressed size, its plain
  size and the low 32 bits of the XXH64 checksum of its plain bytes.

A reader fetches both tables from the end of the file and then only the frames its documents lie in.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, stage, text_or_empty
from awardlens.llm.tokens import END_ID, encoder_in_task, shared_encoder
from awardlens.session import run_folder

FRAME_TOKENS = 1 << 16
FILE_TOKENS = 1 << 28

_SKIPPABLE = 0x184D2A50  # magic number of the document table's frame
_SEEK_FRAME = 0x184D2A5E  # magic number of the seek table's frame
_SEEK_END = 0x8F92EAB1  # last four bytes of a seekable file
_CHECKSUMS = 0x80  # descriptor bit: the seek table holds checksums
_DOC = np.dtype([("doc_id", "<i8"), ("null", "u1"), ("tokens", "<u8")])


class TokenFileWriter:
    """Writes documents' token ids to one open binary file."""

    def __init__(self, out, frame_tokens: int = FRAME_TOKENS, level: int = 1):
        self.out = out
        self.frame_bytes = 4 * frame_tokens
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.pending: list[bytes] = []
        self.pending_bytes = 0
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document; ``ids`` are little-endian unsigned 32-bit integers."""
        self.docs.append((doc_id or 0, doc_id is None, len(ids) // 4))
        self.tokens += len(ids) // 4
        self.pending.append(ids)
        self.pending_bytes += len(ids)
        if self.pending_bytes >= self.frame_bytes:
            data = b"".join(self.pending)
            whole = len(data) - len(data) % self.frame_bytes
            for start in range(0, whole, self.frame_bytes):
                self._frame(data[start : start + self.frame_bytes])
            self.pending, self.pending_bytes = [data[whole:]], len(data) - whole

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.out.write(packed)

    def finish(self) -> None:
        """Write the last frame and both tables."""
        if self.pending_bytes:
            self._frame(b"".join(self.pending))
        table = self.compressor.compress(np.array(self.docs, dtype=_DOC).tobytes())
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + 4) + table + struct.pack("<I", len(table)))
        seek = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        end = struct.pack("<IBI", len(self.frames), _CHECKSUMS, _SEEK_END)
        self.out.write(struct.pack("<II", _SEEK_FRAME, len(seek) + len(end)) + seek + end)


class TokenFileReader:
    """Reads documents from one seekable binary file."""

    def __init__(self, file, size: int):
        self.file = file
        frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEK_END:
            raise ValueError("not a token file: it has no seek table")
        seek_start = size - 9 - 12 * frames
        self.frames = np.frombuffer(self._at(seek_start, 12 * frames), dtype="<u4").reshape(frames, 3).astype("i8")
        self.packed_start = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.plain_start = np.concatenate([[0], np.cumsum(self.frames[:, 1])])
        table_end = seek_start - 8
        (length,) = struct.unpack("<I", self._at(table_end - 4, 4))
        table = zstandard.ZstdDecompressor().decompress(self._at(table_end - 4 - length, length))
        self.docs = np.frombuffer(table, dtype=_DOC)
        self.doc_start = np.concatenate([[0], np.cumsum(self.docs["tokens"].astype("i8"))])
        self.decompressor = zstandard.ZstdDecompressor()
        self.held: tuple[int, bytes] = (-1, b"")

    def _at(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def _plain(self, frame: int) -> bytes:
        if self.held[0] != frame:
            packed = self._at(int(self.packed_start[frame]), int(self.frames[frame, 0]))
            data = self.decompressor.decompress(packed, max_output_size=int(self.frames[frame, 1]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames[frame, 2]:
                raise ValueError(f"frame {frame} is damaged: its checksum differs")
            self.held = (frame, data)
        return self.held[1]

    def ids(self, index: int) -> bytes:
        """Token ids of the file's ``index``-th document; unpacks only the frames it lies in."""
        start, end = 4 * int(self.doc_start[index]), 4 * int(self.doc_start[index + 1])
        parts = []
        frame = int(np.searchsorted(self.plain_start, start, side="right")) - 1
        while start < end:
            base = int(self.plain_start[frame])
            part = self._plain(frame)[start - base : end - base]
            parts.append(part)
            start += len(part)
            frame += 1
        return b"".join(parts)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or local path, as tasks on any executor see it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _writer(folder: str, encoder: Broadcast, frame_tokens: int, file_tokens: int) -> callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        writer, out, manifest = None, None, []

        def close() -> None:
            writer.finish()
            out.close()
            manifest[-1] |= {"documents": len(writer.docs), "tokens": writer.tokens}

        for batch in batches:
            orders, doc_ids, texts = (batch.column(i).to_pylist() for i in range(3))
            for order, doc_id, ids in zip(orders, doc_ids, encoder_in_task(encoder).encode(texts)):
                if writer is None or writer.tokens >= file_tokens:
                    if writer is not None:
                        close()
                    # Each attempt of a task writes files of its own; the manifest names those that count.
                    name = f"{uuid.uuid4().hex}.tokens.zst"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(out, frame_tokens)
                    manifest.append({"file": f"{folder}/{name}", "first": order})
                writer.add(doc_id, ids + struct.pack("<I", END_ID))
        if writer is not None:
            close()
            yield pa.RecordBatch.from_pylist(
                [{"part": i, **m} for i, m in enumerate(manifest)],
                schema=pa.schema(
                    [("part", "int32"), ("file", "string"), ("first", "int32"), ("documents", "int64"), ("tokens", "int64")]
                ),
            )

    return write


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    frame_tokens: int = FRAME_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write the token ids of ``docs`` to files in ``folder``, in ascending order of the ids.

    Returns the manifest: ``file``, ``documents``, ``tokens`` and ``start``, the number of tokens in earlier
    files. Each document ends with id 0. A NULL text counts as empty, a NULL id comes first, and rows that
    share an id follow each other in the order of their texts' hashes. An empty table writes no file.
    """
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("_id"), text_or_empty(text_column).alias("_text"))
        .withColumn("_tie", F.xxhash64("_text"))
        .repartitionByRange("_id", "_tie")
        .sortWithinPartitions("_id", "_tie")
        .select(F.spark_partition_id().alias("_part"), "_id", "_text")
    )
    write = _writer(folder, shared_encoder(docs.sparkSession, vocabulary), frame_tokens, file_tokens)
    schema = "part int, file string, first int, documents long, tokens long"
    manifest = stage(ordered.mapInArrow(write, schema), "token-manifest")
    earlier = Window.orderBy("first", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return manifest.select(
        "file", "documents", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start")
    )


def _reader(wanted: list[int] | None) -> callable:
    schema = pa.schema([("doc_id", "int64"), ("start", "int64"), ("n_tokens", "int64"), ("ids", "binary")])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    reader = TokenFileReader(file, file.size())
                    docs = reader.docs
                    chosen = np.arange(len(docs))
                    if wanted is not None:
                        chosen = chosen[np.isin(docs["doc_id"], wanted) & (docs["null"] == 0)]
                    rows, held = [], 0
                    for i in chosen.tolist():
                        ids = reader.ids(i)
                        doc_id = None if docs["null"][i] else int(docs["doc_id"][i])
                        rows.append((doc_id, start + int(reader.doc_start[i]), len(ids) // 4, ids))
                        held += len(ids)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return read


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """Documents of the files in ``manifest``: ``doc_id``, ``start``, ``n_tokens`` and the bytes ``ids``.

    ``start`` counts the tokens of all documents before it. With ``wanted``, a list of document ids, only
    the frames that hold those documents are unpacked.
    """
    files = manifest.select("file", "start")
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(_reader(wanted), "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents written as token files and read back: place, length and CRC-32 of each document's ids."""
    manifest = write_token_files(read_table(spark, folder, "documents"), run_folder(spark, "token-files"))
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

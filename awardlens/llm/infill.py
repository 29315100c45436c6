"""Fill-in-the-middle training texts: the middle of a document moves behind its prefix and suffix.

Texts are rearranged a whole batch at a time. The batch is one array of bytes. A difference array holds, at the
first byte of each part, how far that part moves compared with the one before it; its cumulative sum is every
byte's displacement, and one scatter puts all bytes in place. Restoring reads the parts off the markers in an
output and gathers the bytes back through displacements built the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, text_or_empty

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Bytes of text rearranged at a time, and displacements held at a time (a single text may be longer).
_CHUNK = 1 << 22
_SLICE = 1 << 20


def texts_as_bytes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A string column without NULLs in stretches: first row, row after the last, bytes, and where each text starts.

    A stretch holds about 4 MB of text or one longer text; its list of starts ends with its length.
    """
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype="i8")[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, "i8")
    data = np.frombuffer(data, dtype="u1") if data is not None and data.size else np.zeros(0, "u1")
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, side="right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def bytes_as_texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The string column of the texts that lie in ``data`` from ``starts``, which ends with the whole length."""
    buffers = [None, pa.py_buffer(starts.astype("i4")), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(starts) - 1, buffers)


def _displaced(starts: np.ndarray, moves: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For slices of ``length`` bytes, where each byte goes. The part from ``starts[i]`` on moves by ``moves[i]``.

    Parts may be empty: the last of several with one start decides.
    """
    steps = np.diff(moves, prepend=0)
    moved = 0
    for low in range(0, length, _SLICE):
        high = min(low + _SLICE, length)
        a, b = np.searchsorted(starts, [low, high])
        difference = np.zeros(high - low, dtype="i8")
        np.add.at(difference, starts[a:b] - low, steps[a:b])
        difference[0] += moved
        shift = np.cumsum(difference)
        moved = int(shift[-1])
        yield low, high, np.arange(low, high) + shift


def _markers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a marker starts, and the number of the text that holds it."""
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    found = found[np.isin(data[found + 1], [m[1] for m in (PREFIX, SUFFIX, MIDDLE)])]
    owner = np.searchsorted(starts, found, side="right") - 1
    whole = found + 3 <= starts[owner + 1]
    return found[whole], owner[whole]


def _layout(psm: np.ndarray, first: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> tuple:
    """Where the markers and parts of outputs start (marker before each part), from the lengths of the parts."""
    at_prefix = np.where(psm, first, first + 3 + suffix)
    at_suffix = np.where(psm, first + 3 + prefix, first)
    return at_prefix, first + 6 + prefix + suffix, at_suffix


def rearrange(data: np.ndarray, starts: np.ndarray, picks: np.ndarray, rate: int, spm_rate: int) -> tuple:
    """Outputs of the texts in ``data``: lines, form, bytes, their starts, and code points of prefix and middle.

    ``picks`` holds four random numbers a text: two choose the cuts between lines, the third whether the text is
    rearranged at all, the fourth in which order.
    """
    begin, end = starts[:-1], starts[1:]
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, begin)
    full = np.searchsorted(breaks, end) - before
    closed = np.zeros(len(begin), dtype=bool)
    closed[end > begin] = data[end[end > begin] - 1] == 10
    lines = full + ((end > begin) & ~closed)

    marked = np.zeros(len(begin), dtype=bool)
    marked[_markers(data, starts)[1]] = True
    plain = (end == begin) | marked | (picks[:, 2] % 100 >= rate)
    psm = picks[:, 3] % 100 >= spm_rate

    def cut(after: np.ndarray) -> np.ndarray:
        """The byte after that many lines."""
        place = np.where((after > 0) & (after <= full), before + after - 1, 0)
        at = breaks[place] + 1 if len(breaks) else place
        return np.where(after == 0, begin, np.where(after <= full, at, end))

    chosen = picks[:, :2] % (lines + 1)[:, None]
    low = np.where(plain, end, cut(chosen.min(axis=1)))
    high = np.where(plain, end, cut(chosen.max(axis=1)))
    size = end - begin + np.where(plain, 0, 9)
    out_starts = np.concatenate([[0], np.cumsum(size)])
    first = out_starts[:-1]
    marks = _layout(psm, first, low - begin, high - low, end - high)
    # A plain text is a prefix without a marker.
    moves = np.stack([np.where(plain, first, marks[0] + 3) - begin, marks[1] + 3 - low, marks[2] + 3 - high], axis=1)
    parts = np.stack([begin, low, high], axis=1)
    out = np.empty(int(out_starts[-1]), dtype="u1")
    for a, b, target in _displaced(parts.ravel(), moves.ravel(), len(data)):
        out[target] = data[a:b]
    for mark, at in zip((PREFIX, MIDDLE, SUFFIX), marks):
        out[at[~plain][:, None] + np.arange(3)] = np.frombuffer(mark, dtype="u1")

    heads = (data & 0xC0) != 0x80  # first bytes of code points
    points = [[int(np.count_nonzero(heads[a:b])) for a, b in zip(*ends)] for ends in ((begin, low), (low, high))]
    form = np.where(plain, PLAIN, np.where(psm, PSM, SPM))
    return lines, form, out, out_starts, *(pa.array(p, "int64", mask=plain) for p in points)


def restore(data: np.ndarray, starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts behind the outputs in ``data``, and where each starts."""
    plain, psm = form == PLAIN, form == PSM
    begin, end = starts[:-1], starts[1:]
    found, owner = _markers(data, starts)
    marks = np.repeat(begin[:, None], 3, axis=1)
    marks[~plain] = found[~plain[owner]].reshape(-1, 3)
    one, two, three = marks[:, 0] + 3, marks[:, 1] + 3, marks[:, 2] + 3
    prefix_at = np.where(plain, begin, np.where(psm, one, two))
    suffix_at = np.where(psm, two, one)
    prefix = np.where(plain, end - begin, np.where(psm, two - one, three - two) - 3)
    suffix = np.where(plain, 0, np.where(psm, three - two, two - one) - 3)
    middle = np.where(plain, 0, end - three)
    text_starts = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    first = text_starts[:-1]
    parts = np.stack([first, first + prefix, first + prefix + middle], axis=1)
    moves = np.stack([prefix_at, three, suffix_at], axis=1) - parts
    text = np.empty(int(text_starts[-1]), dtype="u1")
    for a, b, source in _displaced(parts.ravel(), moves.ravel(), len(text)):
        text[a:b] = data[source]
    return text, text_starts


def _rearranged(rate: int, spm_rate: int) -> callable:
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picks = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2, 6)], axis=1)
            for a, b, data, starts in texts_as_bytes(batch.column(1)):
                lines, form, out, out_starts, prefix, middle = rearrange(data, starts, picks[a:b], rate, spm_rate)
                columns = [batch.column(0)[a:b], pa.array(lines), pa.array(form), bytes_as_texts(out, out_starts), prefix, middle]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "n", "form", "output", "prefix_chars", "middle_chars"])

    return apply


def _restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.names.index("output")
        forms = batch.column("form").to_numpy(zero_copy_only=False).astype(str)
        for a, b, data, starts in texts_as_bytes(batch.column(at)):
            text = bytes_as_texts(*restore(data, starts, forms[a:b]))
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([*part.columns, text], [*batch.schema.names, "restored"])


def _random_numbers(key: Column) -> list[Column]:
    """Four unsigned 32-bit numbers that depend only on ``key``."""
    digest = F.sha2(key, 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"_h{i}") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rate: int = 100,
    spm_rate: int = 50,
    seed: int = 7,
) -> DataFrame:
    """Each document cut between lines into prefix, middle and suffix, and written with the middle last.

    Returns the id, ``n`` (lines), ``form``, ``output``, and ``prefix_chars`` and ``middle_chars`` (code points).
    ``rate`` percent of the documents are rearranged, and of those ``spm_rate`` percent put the suffix first
    (``spm``), the others the prefix (``psm``). The rest stay as they are (``plain``), as do empty texts and texts
    that hold a marker; their character counts are NULL. Cuts depend on the seed and the id alone, so rows that
    repeat an id are cut by the same numbers. A NULL text counts as empty and a NULL id as the empty string. Other
    columns of ``docs`` are not used; an empty table gives an empty result.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_column).alias("_id"), text_or_empty(text_column).alias("_text"), *_random_numbers(key))
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"_id {id_type}, n long, form string, output string, prefix_chars long, middle_chars long"
    return rows.mapInArrow(_rearranged(rate, spm_rate), schema).withColumnRenamed("_id", id_column)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` with ``restored``: the document's text, rebuilt from its ``output`` and ``form`` alone."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outputs.schema)
    return outputs.mapInArrow(_restored, f"{fields}, restored string")


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each stored document was cut, with digests of its output and of the text restored from it."""
    return restore_texts(fill_in_middle(read_table(spark, folder, "documents"))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )

"""Rearranged texts equal a plain text-by-text version and can be restored exactly."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from awardlens.llm import infill


def _expected(doc_id, text, rate=100, spm_rate=50):
    """The same cut made on one text with ordinary string operations."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", text, None, None
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < spm_rate:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


# Made-up texts with markers, parts of markers at their ends, and unusual line breaks.
ODD_TEXTS = ["<P>", "a<", "P>b", "<S", ">", "\n", "\n\n\n", "one\ntwo", "été\r\nñ u\n", "<M\n>", "x\n<", "S>\ny", "a <M> b\n", "🙂\n" * 50]


@pytest.mark.parametrize("rate", [100, 60])
def test_outputs_equal_plain_version(make_docs, odd_rows, rate, monkeypatch):
    rows = odd_rows + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS * 5)]
    outputs = infill.fill_in_middle(make_docs(rows, extra="output"), rate=rate)
    got = infill.restore_texts(outputs).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    key = lambda r: repr(tuple(r))
    expected = [(r[0], *_expected(r[0], r[1], rate), r[1] or "") for r in rows]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_long_texts_are_displaced_slice_by_slice(monkeypatch):
    monkeypatch.setattr(infill, "_SLICE", 7)
    texts = ["line one\nline two\n\nlast", "", "<", "P>\n", "abc\n" * 9]
    data = np.frombuffer("".join(texts).encode(), dtype="u1")
    starts = np.cumsum([0] + [len(t) for t in texts])
    rng = np.random.default_rng(1)
    for _ in range(50):
        picks = rng.integers(0, 2**32, (len(texts), 4))
        _, form, out, out_starts, _, _ = infill.rearrange(data, starts, picks, 80, 50)
        back, back_starts = infill.restore(out, out_starts, form)
        assert bytes(back) == bytes(data) and list(back_starts) == list(starts)


def test_empty_table(make_docs):
    assert infill.restore_texts(infill.fill_in_middle(make_docs([]))).count() == 0

"""Aligned tokens equal a brute-force comparison of both tokenizers' whole outputs."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from awardlens.llm import alignment
from awardlens.llm.tokens import VOCABULARY, read_vocabulary


@pytest.fixture(scope="module")
def expected():
    """Groups of one text, from whole encodings and sets of byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))

    def plain_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a = first.encode(f" {text}", add_special_tokens=False)
        b = second.encode(text)
        if b"".join(map(plain_bytes, b)) != f" {text}".encode():
            return []
        ends_a = {int(end): i for i, end in enumerate(np.cumsum([len(t) for t in a.tokens]), start=1)}
        ends_b = {int(end): i for i, end in enumerate(np.cumsum([len(plain_bytes(i)) for i in b]), start=1)}
        found, i, j = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            x, y = ends_a[end], ends_b[end]
            found.append((a.ids[i:x], b[j:y]))
            i, j = x, y
        return found

    return groups


def _written(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(read_vocabulary(), alignment.read_pieces(), remembered=40)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab1,.'s{} \n\t\r\x85\xa0▁　é漢🙂<|>")) | st.text())
def test_words_align_like_whole_texts(aligner, expected, text):
    (got,) = aligner.align([text])
    groups = expected(text)
    assert got[3] == _written(groups)
    assert got[:3] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))


@given(
    a=st.lists(st.integers(0, 60), unique=True).map(sorted), b=st.lists(st.integers(0, 60), unique=True).map(sorted),
    work=st.integers(1, 9),
)
def test_common_ends_do_not_depend_on_the_cuts(a, b, work):
    at_a, at_b = alignment.common_ends(np.array(a, "i8"), np.array(b, "i8"), work)
    assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))


def test_counts_cover_the_corpus(make_docs, odd_rows, expected):
    rows = odd_rows + [(300, "a <|endoftext|> b"), (301, "made up▁ text"), (302, "tab\tand\r\nbreak ")]
    aligned = alignment.align_tokens(make_docs(rows, extra="links").repartition(4)).cache()
    first_size, second_size = 50_257, 32_000
    got = alignment.rate_links(aligned, first_size, second_size).collect()
    groups = {r[1]: expected(r[1]) for r in rows}
    counts = Counter((a[-1], b[-1]) for r in rows for a, b in groups[r[1]])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for r in rows:
        links = [(a[-1], b[-1]) for a, b in groups[r[1]]]
        best = sum(counts[x] == highest[x[1]] for x in links)
        want.append((r[0], _written(groups[r[1]]), len(links), best, sum(counts[x] for x in links)))
    assert sorted(((r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in got), key=repr) == sorted(want, key=repr)


def test_empty_table(make_docs):
    assert alignment.rate_links(alignment.align_tokens(make_docs([])), 50_257, 32_000).count() == 0

"""Token ids in files and in packed sequences are the tokenizer's own, whole and in place."""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections import defaultdict

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from awardlens.llm import packing, token_files
from awardlens.llm.tokens import VOCABULARY, Encoder, read_vocabulary


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary(), remembered=50)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab1,.'s \n\t\r\x0b\x1c\x85\xa0 　é漢🙂<|>")) | st.text())
def test_words_encode_like_whole_texts(encoder, plain, text):
    (ids,) = encoder.encode([text])
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain(text)


def test_special_token_in_a_text(encoder, plain):
    text = "one  <|endoftext|> two"
    assert next(encoder.encode([text])) == struct.pack(f"<{len(plain(text))}I", *plain(text))


def test_files_round_trip(make_docs, odd_rows, plain, tmp_path):
    manifest = token_files.write_token_files(make_docs(odd_rows), str(tmp_path), frame_tokens=64, file_tokens=5000)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in odd_rows), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in odd_rows}
    start = 0
    for r in rows:
        ids = plain(texts[r.doc_id]) + [0]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert manifest.count() > 1
    some = token_files.read_token_files(manifest, wanted=[7, 204]).collect()
    assert {r.doc_id: r.ids for r in some} == {r.doc_id: r.ids for r in rows if r.doc_id in (7, 204)}


def test_empty_table_writes_no_file(make_docs, tmp_path):
    manifest = token_files.write_token_files(make_docs([]), str(tmp_path / "none"))
    assert manifest.count() == 0 and token_files.read_token_files(manifest).count() == 0


def test_reader_unpacks_only_what_it_needs_and_notices_damage():
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file, frame_tokens=16)
    docs = [struct.pack(f"<{n}I", *range(n)) for n in (0, 5, 40, 3, 16, 100)]
    for i, ids in enumerate(docs):
        writer.add(i, ids)
    writer.finish()
    data = file.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(docs)
    damaged = bytearray(data)
    damaged[20] ^= 255  # in the first frame
    reader = token_files.TokenFileReader(io.BytesIO(bytes(damaged)), len(data))
    assert reader.ids(5) == docs[5]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.ids(1)


def test_packed_pieces_cover_each_document_once(make_docs, odd_rows, plain):
    rows = packing.pack_documents(make_docs(odd_rows).repartition(5), size=256, windows=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    texts = defaultdict(list)
    for r in odd_rows:
        texts[r[0]].append(r[1])
    for doc_id, of in texts.items():
        ids = plain(of[0]) + [0]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids) * len(of)
        if len(of) == 1:
            assert b"".join(r.ids for r in pieces) == struct.pack(f"<{len(ids)}I", *ids)
            assert all(r.doc_tokens == len(ids) for r in pieces)
    used = 0
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
        used += end
    assert used / (256 * len(by_sequence)) > 0.97


def test_packing_keeps_few_windows_open():
    packer = packing.WindowPacker(size=100, windows=3, shortest=10)
    closed = []
    for i in range(500):
        closed += packer.place(i, 0, 37, b"\0" * 4 * 37)
        assert len(packer.rooms) <= 3
    assert all(sum(len(p[3]) for p in s) > 4 * 90 for s in closed)


def test_checksums_are_of_the_pieces(make_docs):
    rows = packing.with_checksums(packing.pack_documents(make_docs([(1, "a b c"), (2, None)]))).collect()
    assert {r.doc_id: r.ids_crc32 for r in rows}[2] == zlib.crc32(b"\0\0\0\0")
    assert packing.pack_documents(make_docs([])).count() == 0

"""Encoding texts with a stored byte-level BPE vocabulary inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

# White space as the tokenizer's split pattern understands it (Unicode White_Space).
SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# ASCII punctuation but the apostrophe, which may belong to the word before it.
_MARKS = r"!-&(-/:-@\[-`{-~"
# A text may be encoded in these pieces: the tokenizer never joins a letter or digit with such a mark after it, nor
# a word with the white space after it.
_PIECES = re.compile(f" ?[^\\W_]+(?=[{SPACE}{_MARKS}]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Pieces of letters alone, which the tokenizer's split pattern leaves whole: the merges alone decide their tokens.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# The vocabulary writes each byte as one character: those without a visible one in Latin-1 from U+0100 on.
_UNSEEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(_UNSEEN)}


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file at ``path``, or the byte-level one in the folder that TOKENIZER_DIR names.

    Read on the driver and sent along with the job, so executors need no such folder.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class _Memory(dict):
    """Ids of the pieces met so far; an unknown piece is encoded when it is first asked for."""

    def __init__(self, encode: callable, before: dict[str, bytes]):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        self[piece] = ids = self.encode(piece) if ids is None else ids
        return ids


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, the same as encoding each text whole.

    Most words of a corpus recur, so each distinct word is encoded once and remembered. The memory is
    bounded: it holds two generations of about ``remembered`` words, and words in use move to the newer.
    Without ``special_tokens``, their strings in a text are ordinary text.
    """

    def __init__(self, vocabulary: str, remembered: int = 500_000, special_tokens: bool = True):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = not special_tokens
        added = self.tokenizer.get_added_tokens_decoder().values() if special_tokens else ()
        self.special = [t.content for t in added]
        self.merges = self.tokenizer.model
        self.remembered = remembered
        self.known = _Memory(self._encode, {})

    def _encode(self, text: str) -> bytes:
        if _LETTERS(text):
            written = text.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return array("I", [t.id for t in self.merges.tokenize(written)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn. A text that spells a special token is encoded in one go."""
        for text in texts:
            if any(s in text for s in self.special):
                yield self._encode(text)
                continue
            yield b"".join(map(self.known.__getitem__, _PIECES.findall(text)))
            if len(self.known) > self.remembered:
                self.known.before = {}
                self.known = _Memory(self._encode, self.known)


def shared_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary for ``encoder_in_task``. Only plain data is sent, so executors need not have this package."""
    return spark.sparkContext.broadcast({"vocabulary": read_vocabulary(path)})


def encoder_in_task(shared: Broadcast) -> Encoder:
    """The worker process's encoder, built by its first task and kept, with all it has learnt, for later ones."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = Encoder(held["vocabulary"])
    return held["encoder"]

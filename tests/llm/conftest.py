"""Small tables of documents that the tests of the corpus operators build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from (doc_id, text) or (doc_id, text, source) tuples, with an extra column."""

    def make(rows, extra="kept"):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
        df = spark.createDataFrame(full, SCHEMA)
        return df.selectExpr("*", f"'x' AS {extra}") if extra else df

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with the odd cases: NULLs, empty and very long texts, copies, repeated rows."""
    rng = random.Random(5)
    words = ["alpha", "beta,", "gamma", "delta.", "été", "ñu", "x" * 300, " ", "end\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, "abc"[i % 3]) for i, t in enumerate(texts)]
    rows += [(100 + i, "the same text again", "a") for i in range(40)]
    rows += [(200, None, None), (201, None, "b"), (202, "", "c"), (203, " \t\n ", "a"), (None, "no id", "b")]
    rows += [(204, "word " * 30_000, "c"), (205, "twice", "b"), (205, "twice", "b"), (206, "a <|endoftext|>  b", "a")]
    return rows

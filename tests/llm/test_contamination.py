"""Benchmark words found in documents equal a window-by-window search."""

from __future__ import annotations

import random
import re

import pytest

from awardlens.llm import contamination


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(contamination.WORD, lower)


def _expected(text, items, size=10):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        of = _words(item_text)
        for start in range(max(1, len(of) - size + 1) if of else 0):
            window = of[start : start + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), sorted(found)


@pytest.fixture(scope="module")
def cases():
    """Made-up documents over few words, with passages of made-up items in them."""
    rng = random.Random(3)
    vocabulary = ["red", "Blue", "GREEN", "été", "漢字", "7", "x1", "on", "x" * 70, "x" * 69 + "y"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.randint(11, 40))) for i in range(30)]
    items += [(100, "red blue"), (101, "X1"), (102, ""), (103, None), (104, "on 7 red"), (105, items[0][1]), (106, " . ")]
    items += [(107, "never seen"), (108, "on on on on on on on on on on on on")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)]
    for i in range(150, 260):
        of = _words(items[rng.randrange(30)][1])
        start = rng.randrange(len(of))
        docs.append((i, text(5) + " ".join(of[start : start + rng.randint(5, 25)]).upper().replace("ÉTÉ", "été") + "." + text(5)))
    docs += [(300, None), (301, ""), (302, "on " * 300), (303, items[3][1] + items[3][1]), (303, items[3][1]), (None, items[4][1])]
    docs += [(400 + i, "the start " + items[5][1]) for i in range(50)]
    return docs, items


@pytest.mark.parametrize("short_items", [True, False])
def test_words_equal_plain_search(spark, make_docs, cases, short_items, monkeypatch):
    monkeypatch.setattr(contamination, "_SLICE", 50)
    docs, items = cases
    items = [i for i in items if short_items or i[0] < 100]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_benchmark_words(make_docs(docs, extra="items").repartition(5), table)
    key = lambda r: repr(tuple(r))
    expected = [(d, *_expected(t, items)) for d, t in docs]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_benchmark_words(make_docs([]), none).count() == 0
    (row,) = contamination.find_benchmark_words(make_docs([(1, "two words")]), none).collect()
    assert tuple(row) == (1, 2, 0, 0, [])


def test_no_growing_table_is_gathered_on_the_driver(spark, make_docs, cases):
    docs, items = cases
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = spark.createDataFrame([(" ".join(_words(t)),) for _, t in docs if t], "text string")
    for df in (
        contamination.find_windows(texts, contamination.item_windows(table)),
        contamination.find_benchmark_words(make_docs(docs), table),
    ):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()

"""Near-duplicate texts and vectors against plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from awardlens.llm import embeddings, near_text
from awardlens.llm.links import components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    links += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {
        n: r for n, r in _roots({n for link in links for n in link}, links).items() if n in nodes
    }
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_block_pair_returns_fewer_links_than_vectors():
    rng = np.random.default_rng(5)
    units = np.repeat(rng.normal(size=(4, 16)), 50, axis=0) + rng.normal(scale=0.09, size=(200, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = pd.DataFrame({"_side": 0, "_rep": np.arange(200) * 3, "_weight": 1, "_unit": [u.tobytes() for u in units]})
    found = embeddings._count_block_pair(0.98)(rows)
    linked = units @ units.T >= 0.98
    pairs = [(3 * int(a), 3 * int(b)) for a, b in zip(*np.nonzero(np.triu(linked, 1)))]
    links, counts = found[found["a"] != found["b"]], found[found["a"] == found["b"]]
    assert len(pairs) > 1000 and 0 < len(links) < 200
    assert _roots(range(0, 600, 3), links[["a", "b"]].to_numpy().tolist()) == _roots(range(0, 600, 3), pairs)
    assert dict(zip(counts["a"], counts["n"])) == {3 * i: n - 1 for i, n in enumerate(linked.sum(axis=0)) if n > 1}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_copies_of_texts(make_docs, odd_rows, monkeypatch):
    rng = random.Random(11)
    rows = [r for r in odd_rows if r[0] is not None and r[0] != 205]
    for group in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(40, 300))]
        edits = len(words) // rng.choice([15, 40, 60, 100])
        rows += [(1000 + 50 * group + i, _edited(rng, words, edits)) for i in range(rng.randint(2, 40))]
    sets = {}
    for r in rows:
        words = (r[1] or "").encode().lower().split()
        size = min(3, len(words))
        sets[r[0]] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    ids = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    roots = _roots(ids, links)
    got = near_text.near_copies(make_docs(rows, extra="component_id"), shingle_words=3, similarity=0.85)
    assert sorted(map(tuple, got.collect())) == [(i, len(sets[i]), roots[i], roots[i] == i) for i in ids]
    monkeypatch.setattr(near_text, "BLOCK_TEXTS", 5)  # the larger bands are then cut into several blocks
    kept = near_text.drop_near_copies(make_docs(rows), shingle_words=3, similarity=0.85)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in ids if roots[i] == i]


def test_odd_ids_and_empty_tables(make_docs):
    rows = [(None, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "a b c d"), (3, None)]
    got = sorted(map(tuple, near_text.near_copies(make_docs(rows)).collect()), key=repr)
    assert got == sorted([(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True), (None, 1, 1, False)], key=repr)
    assert near_text.near_copies(make_docs([])).count() == 0


def test_fewest_matches_follow_the_miss_probability():
    assert near_text.least_matches(20, 0.8, 1e-6) < near_text.least_matches(20, 0.8, 1e-2) < 20
    assert near_text.least_matches(180, 0.8, 1e-6) > 100


def _vectors(rng):
    centres = rng.normal(size=(30, 16))
    rows = []
    for i in range(400):
        base = centres[rng.integers(0, 30)]
        rows.append((i, (base + rng.normal(size=16) * rng.choice([0.02, 0.15, 1.0])).tolist(), int(i % 3)))
    rows += [(500 + i, rows[0][1], 0) for i in range(30)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [None] + [1.0] * 15, 0), (603, [float("nan")] * 16, 1)]
    rows += [(604, rows[0][1], None), (605, [1.0, 2.0], 0), (606, [2.0, 4.0], 0), (607, [float("inf")] * 16, 1), (608, [], 1)]
    return rows


def test_near_vectors(spark):
    rows = _vectors(np.random.default_rng(2))
    valid = {}
    for i, v, label in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v):
            valid[i] = (label, np.array(v, dtype="float32").astype("float64"))
    links = []
    for a, (la, x) in valid.items():
        for b, (lb, y) in valid.items():
            if a < b and la == lb and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links.append((a, b))
    roots = _roots([r[0] for r in rows], links)
    partners = {r[0]: sum(r[0] in link for link in links) for r in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS n_links")
    for block in (50, 2048):
        got = embeddings.near_vectors(df, block_vectors=block).collect()
        assert sorted(map(tuple, got)) == [(i, partners[i], roots[i], roots[i] == i) for i in sorted(partners)]
    assert embeddings.near_vectors(df.limit(0)).count() == 0


def test_far_branches_are_not_opened():
    rng = np.random.default_rng(1)
    x = np.concatenate([c + rng.normal(size=(200, 8)) * 0.001 for c in np.eye(8)])
    x /= np.linalg.norm(x, axis=1)[:, None]
    counts, _, _ = embeddings.count_links(x, None, np.ones(len(x), dtype="int64"), None, 0.98)
    assert (counts == 200).all()
    tree = embeddings.cover_tree(x, np.arange(len(x)))
    assert len(tree.centres) == 8 and sum(map(len, tree.members)) == len(x)

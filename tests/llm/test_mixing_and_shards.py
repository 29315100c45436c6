"""Mixing reaches its targets and shards are balanced, also with one very frequent text."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

from awardlens.llm import mixing, sharding
from awardlens.llm.common import WORD


def _words(text):
    return len(re.findall(WORD, text or ""))


def test_targets_stop_at_three_times_the_source():
    targets = mixing.share_out([10, 1000, 1000], [1, 1, 1])
    assert targets[0] == 30 and abs(sum(targets) - 2010) < 1e-6 and targets[1] == targets[2]
    assert mixing.share_out([], []) == [] and mixing.share_out([0, 0], [1, 2]) == [0, 0]


def test_mix_meets_targets(make_docs, odd_rows):
    docs = make_docs(odd_rows, extra="size")
    for block_words in (7, 2048):
        rows = mixing.count_taken(*mixing.mix_sources(docs, block_words=block_words)).collect()
        assert sorted(r["size"] for r in rows) == sorted(_words(r[1]) for r in odd_rows)
        assert all(r.taken <= 3 * r["size"] for r in rows)
        taken, targets = defaultdict(int), {}
        for r in rows:
            taken[r.target] += r.taken
        assert all(abs(t - n) <= 1 for t, n in taken.items()), targets
    again = mixing.count_taken(*mixing.mix_sources(docs.repartition(3))).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)


def test_first_slots_of_a_source_spread_over_the_mix(make_docs):
    docs = make_docs([(i, "a b", "x") for i in range(50)] + [(100 + i, "c d", "y") for i in range(50)] + [(200, None, "y")])
    rows = mixing.count_taken(*mixing.mix_sources(docs, weights=(1, 1), block_words=2)).collect()
    assert [r.first_slot for r in rows if not r.taken] == [None]
    assert sorted(r.first_slot for r in rows if r.taken) == list(range(100))
    assert 20 <= sum(r.first_slot < 50 for r in rows if r.taken and r.doc_id < 100) <= 30


def test_schedule_is_even_at_every_length(spark):
    rows = mixing.source_schedule(spark, [100.0, 300.0, 600.0], 1).orderBy("_slot").collect()
    seen = [0, 0, 0]
    for n, r in enumerate(rows, start=1):
        assert r._block == seen[r._source]
        seen[r._source] += 1
        assert all(abs(seen[i] - n * share) < 4 for i, share in enumerate((0.1, 0.3, 0.6)))


def test_empty_and_wordless_tables(make_docs):
    assert mixing.count_taken(*mixing.mix_sources(make_docs([]))).count() == 0
    (row,) = mixing.count_taken(*mixing.mix_sources(make_docs([(1, None)]))).collect()
    assert (row["size"], row.taken) == (0, 0)


def test_shards(make_docs, odd_rows):
    rows = odd_rows[:-4] + [(300 + i, f"text {i} " * (i % 9 + 1), "a") for i in range(800)]
    got = sharding.shard_documents(make_docs(rows, extra="shard"), shards=4).collect()
    assert sorted((r["size"], r.text_crc32) for r in got) == sorted(
        (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows
    )
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    together = defaultdict(set)
    for r in got:
        together[r.text_crc32].add(r.shard)
    assert len(together[zlib.crc32(b"text 5 " * 6)]) == 1
    assert sharding.shard_documents(make_docs([])).count() == 0


def test_a_text_that_fills_the_corpus_is_split(make_docs):
    got = sharding.shard_documents(make_docs([(i, "copy " * 9) for i in range(1000)]), shards=4).collect()
    counts = defaultdict(int)
    for r in got:
        counts[r.shard] += 1
    assert len(counts) == 4 and max(counts.values()) < 1.1 * min(counts.values())


def test_copies_that_fit_into_a_shard_stay_together(make_docs):
    rows = [(i, f"text {i} " * (i % 40 + 1), "a") for i in range(4000)]
    rows += [(5000 + i, "a short text with copies", "a") for i in range(80)] + [(6000 + i, "long copy " * 60, "a") for i in range(30)]
    text = {r[0]: r[1] for r in rows}
    together, sums = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for r in sharding.shard_documents(make_docs(rows)).collect():
        together[r.text_crc32].add(r.shard)
        sums[r.shard] = [a + b for a, b in zip(sums[r.shard], (r["size"], _words(text[r.doc_id]), 1))]
    assert all(len(shards) == 1 for shards in together.values())
    assert len(sums) == 8 and all(max(x) < 1.1 * min(x) for x in zip(*sums.values()))


def test_stored_documents_are_within_one_percent(spark, sf001):
    sizes = defaultdict(int)
    for r in sharding.run_document_shards(spark, sf001).collect():
        sizes[r.shard] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())

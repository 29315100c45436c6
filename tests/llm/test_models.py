"""The trained models: languages, quality and language-model scores."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from awardlens.llm import language, language_model, text_quality


@pytest.fixture(scope="module")
def two_languages():
    """Made-up languages: words built from different syllables."""
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "re", "sul"], "bb": ["schö", "ung", "ver", "lich", "än"]}
    word = lambda s: "".join(rng.choices(s, k=rng.randint(1, 4)))
    return [(i, " ".join(word(s) for _ in range(rng.randint(5, 80))), lang) for i in range(200) for lang, s in [rng.choice(list(syllables.items()))]]


def test_languages(spark, two_languages):
    rows = two_languages + [(900, None, "aa"), (901, "123 !!", "bb"), (902, "", None), (903, "ung " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    content = language.sample_languages(docs.where("doc_id < 100"))
    assert set(content) == {"aa", "bb"}
    got = {r.doc_id: r for r in language.identify_languages(docs, content, ["doc_id"]).collect()}
    truth = {r[0]: r[2] for r in rows}
    assert all(got[i].lang_pred == truth[i] for i in range(100, 200))
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (900, 901, 902))
    assert got[903].lang_pred == "bb" and all(0 <= r.score <= 1 for r in got.values())
    nothing = language.identify_languages(docs, language.sample_languages(docs.limit(0)), ["doc_id"]).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_a_text_with_many_copies_is_learnt_once(spark, two_languages):
    rows = [(0, "dies ist ein einziger satz", "one")] * 3000 + [r for r in two_languages if r[2] == "aa"]
    rows += [(1, "ver" * 5000 + " " + "ung " * 5000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    content = language.sample_languages(docs)
    assert content["one"] == b"dies ist ein einziger satz\n" and len(content["long"]) <= language.SAMPLE_CHARACTERS + 1
    (got,) = language.identify_languages(docs.limit(1), content, ["doc_id"]).collect()
    assert got.lang_pred == "one"
    marks = spark.createDataFrame([(1, "½ ² 3")], "doc_id long, text string")
    assert language.identify_languages(marks, content, ["doc_id"]).first().lang_pred == "und"


def test_held_out_languages_of_stored_documents(spark, sf01):
    got = language.run_languages(spark, sf01).where("held_out")
    truth = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    right, n = got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_quality_of_stored_documents(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = text_quality.run_quality(spark, sf01).join(labels, "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    assert sum(clean) > 0.97 * len(clean)
    assert sum(r.kept for r in rows if r.quality == 0) < 0.1 * sum(r.quality == 0 for r in rows)


def test_quality_without_labels_and_with_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows, extra="_site_name")
    model = text_quality.fit_quality(docs.limit(0), "text", F.lit(True))
    assert text_quality.keep_good(docs, model, least=0.0).count() == len(odd_rows)
    assert text_quality.keep_good(docs, model, least=0.0).columns == docs.columns
    assert text_quality.keep_good(docs.limit(0), model).count() == 0


def test_sparse_sites_lean_on_the_corpus(spark):
    class Fixed:
        base = 0.5

        def probability(self, texts):
            return texts.map({"good": 0.9, "bad": 0.1}).to_numpy()

    rows = [("good", f"h{i}", "p") for i in range(10) for _ in range(300)]
    rows += [("bad", f"b{i}", "p") for i in range(10) for _ in range(300)] + [("bad", "few", "p"), ("bad", "b0", "new")]
    docs = spark.createDataFrame(rows, "text string, host string, path string")
    got = text_quality.score_quality(docs, Fixed(), "text", F.col("host"), F.col("path"), ["host", "path"])
    site = {(r.host, r.path): r._site for r in got.distinct().collect()}
    assert site["h0", "p"] > 0.85 and site["b0", "p"] < 0.15
    assert site["b0", "p"] < site["few", "p"] < 0.5 and site["b0", "new"] < site["few", "p"]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = language_model.Network.new(np.arange(1.0, 8.0), state=3, classes=3)
    assert len(network.bounds) == 4 and max(np.diff(network.bounds)) > 1
    before, after = rng.integers(0, 7, (5, 4)), rng.integers(0, 7, (5, 4))
    mask, state = (rng.random((5, 4)) < 0.8).astype("float32"), rng.normal(size=(3, 4)).astype("float32") * 0.3

    def loss():
        states, _ = network.run(before, state)
        likely = network.log_probability(states.transpose(0, 2, 1).reshape(-1, 3), after.reshape(-1))
        return -float((likely.astype("float64") * mask.reshape(-1)).sum() / mask.sum())

    found, _ = network.gradients(before, after, mask, state)
    for array, gradient in zip(network.arrays, found):
        for place in [tuple(rng.integers(0, n) for n in array.shape) for _ in range(6)]:
            kept = array[place]
            array[place] = kept + 0.01
            above = loss()
            array[place] = kept - 0.01
            below = loss()
            array[place] = kept
            assert abs((above - below) / 0.02 - gradient[place]) < 2e-3


def test_a_document_scores_the_same_alone_and_among_others():
    network = language_model.Network.new(np.arange(1.0, 8.0))
    rng = np.random.default_rng(1)
    documents = [np.append(rng.integers(1, 7, n), 0) for n in rng.integers(0, 90, 40)]  # each has its end
    together = language_model.score_documents(network, documents, width=6)
    assert np.allclose(together, [language_model.score_documents(network, [d])[0] for d in documents], atol=1e-3)


def test_scores(spark, two_languages, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 20)  # most words then take the join
    rows = [r[:2] for r in two_languages] + [(900, None), (901, "never seen before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 150")
    model = language_model.fit_language_model(training)
    got = {r._row: r for r in language_model.score_texts(docs, model, F.col("doc_id")).collect()}
    counts = Counter()
    for i, text in rows:
        if i < 150:
            counts.update([*text.encode().lower().split(), b"\n"])
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (n, v) and len(got) == len(rows)
    for i, text in rows:
        tokens = [*(text or "").encode().lower().split(), b"\n"]
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
    held_out = [got[i] for i in range(150, 200)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    empty = language_model.fit_language_model(docs.limit(0))
    assert language_model.score_texts(docs, empty, F.col("doc_id")).count() == len(rows)


def test_every_stored_row_gets_its_own_score(spark, make_docs, odd_rows, tmp_path):
    make_docs(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    rows = language_model.run_text_scores(spark, str(tmp_path)).collect()
    tokens = lambda text: len((text or "").encode().split()) + 1
    assert sorted(((r.doc_id, r.n_tokens) for r in rows), key=repr) == sorted(((r[0], tokens(r[1])) for r in odd_rows), key=repr)
    assert all(r.score < 0 for r in rows)


def test_shares_of_a_symbol_add_up_to_one(spark, two_languages, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 30)
    model = language_model.fit_language_model(spark.createDataFrame([r[:2] for r in two_languages], "doc_id long, text string"))
    share = np.zeros(model.symbols.number)
    for r in model.words.collect():
        share[r["symbol"]] += (r["n"] - language_model.HELD_BACK) / model.symbol_tokens[r["symbol"]]
    used = model.symbol_tokens > 0
    unseen = language_model.HELD_BACK * model.symbol_types[used] / model.symbol_tokens[used]
    assert np.allclose(share[used] + unseen, 1)


def _plain_score(network, symbols):
    """Natural log probability of a sequence of symbols, one step and one symbol at a time."""
    size, state, before, total = len(network.memory), np.zeros(len(network.memory)), 0, 0.0
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    for symbol in symbols:
        given, held = network.inputs[before].astype("float64"), state @ network.memory
        update, reset = sigmoid(given[:size] + held[:size]), sigmoid(given[size : 2 * size] + held[size : 2 * size])
        state = update * state + (1 - update) * np.tanh(given[2 * size :] + reset * held[2 * size :])
        class_ = int(np.searchsorted(network.bounds, symbol, side="right")) - 1
        first, last = network.bounds[class_], network.bounds[class_ + 1]
        within = softmax(network.words[first:last] @ state + network.word_bias[first:last])
        total += math.log(softmax(state @ network.output + network.bias)[class_]) + math.log(within[symbol - first])
        before = symbol
    return total


def test_scores_equal_a_plain_recomputation():
    rng = np.random.default_rng(2)
    documents = [np.append(rng.integers(1, 60, n), 0) for n in rng.integers(0, 70, 30)]
    network = language_model.Network.new(np.arange(60.0, 0, -1), classes=7)
    network = language_model.train(network, documents, 0.05, epochs=3, width=8)
    assert max(np.diff(network.bounds)) > 5
    assert np.allclose(language_model.score_documents(network, documents), [_plain_score(network, d) for d in documents], atol=1e-2)


def test_words_of_a_class_are_told_apart_by_what_came_before():
    """Symbols 3 and 4 are equally frequent and share a class; each follows another word."""
    rng = np.random.default_rng(3)
    documents = [np.append(np.repeat(rng.integers(0, 2, 30), 2) + np.tile([1, 3], 30), 0) for _ in range(200)]
    network = language_model.Network.new(np.array([1, 15, 15, 15, 15]), classes=2)
    assert network.class_of[3] == network.class_of[4]
    network = language_model.train(network, documents, 0.03, epochs=20, width=20)
    right, wrong = (network.log_probability(network.run(np.array([[1]]), np.zeros((language_model.STATE, 1), "float32"))[0][:, :, 0], np.array([i])) for i in (3, 4))
    assert right > math.log(0.9) and wrong < math.log(0.1)

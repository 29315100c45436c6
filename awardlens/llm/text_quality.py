"""Quality of documents from their text and from where they come from.

A logistic model judges each text by itself: its shape (symbols, capitals, repetition) and the words that
tell acceptable from unacceptable documents. Sites are then judged by their documents. The rate of good
documents of a host is shrunk towards the rate of the corpus, and that of a path on the host towards the
host's, the more so the fewer documents there are and the less sites differ (empirical Bayes). The path's
rate is the prior of its documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import lowest_hashes, read_table, stage

# Bound of the sample of labelled documents that the text model is fitted on.
TRAINING_DOCS = 20_000
# Words that the text model looks for.
MODEL_WORDS = 300
# Documents with a lower probability of being good are rejected.
LEAST_QUALITY = 0.5

_LETTERS = re.compile(r"[^\W\d_]+")
_SHAPES = 8
_LIMIT = 1e-6


def text_shape(text: str, tokens: list[str], words: Counter) -> list[float]:
    """Numbers that describe how a text looks, each roughly between 0 and 1."""
    n = max(1, len(tokens))
    letters = max(1, sum(len(w) * c for w, c in words.items()))
    total = max(1, sum(words.values()))
    return [
        min(1.0, np.log1p(len(tokens)) / 10),
        sum(1 for t in tokens if len(t) > 2 and not t[-2].isalnum() and not t[-1].isalnum()) / n,
        sum(1 for t in tokens if not any(map(str.isalnum, t[:3]))) / n,
        sum(1 for t in tokens if t.isupper() and len(t) > 1) / n,
        max(words.values(), default=0) / total,
        min(1.0, np.log1p(total / max(1, len(words))) / 5),
        min(1.0, letters / total / 20),
        1 - letters / max(1, len(text)),
    ]


def _features(texts: pd.Series, index: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(texts), _SHAPES + len(index)), dtype="float32")
    for row, text in enumerate(texts):
        text = text or ""
        words = Counter(_LETTERS.findall(text.lower()))
        out[row, :_SHAPES] = text_shape(text, text.split(), words)
        for word in words.keys() & index.keys():
            out[row, _SHAPES + index[word]] = 1
    return out


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    good, all_ = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["_text"], batch["_good"]):
            words = set(_LETTERS.findall((text or "").lower()))
            all_.update(words)
            if label:
                good.update(words)
    yield pd.DataFrame({"word": list(all_), "n": list(all_.values()), "good": [good[w] for w in all_]})


class QualityModel:
    """Logistic regression on text features; ``probability`` gives the chance that a text is good."""

    def __init__(self, words: list[str], weights: np.ndarray, base: float):
        self.index = {w: i for i, w in enumerate(words)}
        self.weights, self.base = weights, base

    def probability(self, texts: pd.Series) -> np.ndarray:
        x = _features(texts, self.index)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Weights and intercept (last) by Newton's method with a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))]).astype("float64")
    ridge = np.full(x.shape[1], penalty)
    ridge[:_SHAPES], ridge[-1] = penalty / 10, 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_quality(labelled: DataFrame, text_column: str, good: Column, most: int = TRAINING_DOCS) -> QualityModel:
    """The text model, fitted on at most ``most`` labelled documents (those with the lowest hashes).

    ``good`` tells which documents are acceptable; rows where it is NULL are ignored. With no labelled
    document, or only one kind, every text gets the same probability.
    """
    known = labelled.select(F.col(text_column).alias("_text"), good.cast("int").alias("_good")).where("_good IS NOT NULL")
    sample = stage(lowest_hashes(known, "_text", most, known.count()), "quality-sample")
    rows, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("_good"), F.lit(0))).first()
    base = (positive + 0.5) / (rows + 1)
    if positive in (0, rows):
        return QualityModel([], np.array([0.0] * _SHAPES + [np.log(base / (1 - base))]), base)
    expected = F.col("n") * F.lit(positive / rows)
    telling = (
        sample.repartition(max(1, rows // 1000))
        .mapInPandas(_word_counts, "word string, n long, good long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        .where(F.col("n") >= 5)
        .orderBy(F.desc(F.pow(F.col("good") - expected, 2) / F.col("n")), "word")
        .limit(MODEL_WORDS)
    )
    words = [r["word"] for r in telling.collect()]
    index = {w: i for i, w in enumerate(words)}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _features(batch["_text"], index)
            yield pd.DataFrame({"x": [r.tobytes() for r in x], "_good": batch["_good"]})

    data = sample.repartition(max(1, rows // 1000)).mapInPandas(features, "x binary, _good int").toPandas()
    x = np.frombuffer(b"".join(map(bytes, data["x"])), dtype="float32").reshape(len(data), -1)
    return QualityModel(words, fit_logistic(x, data["_good"].to_numpy("float64")), base)


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(_LIMIT), F.least(F.lit(1 - _LIMIT), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, n: str, good: str, mean: Column) -> float:
    """How many documents the prior of these groups is worth, from how much their rates differ.

    Method of moments: the spread of the rates beyond what chance alone makes of groups of these sizes.
    """
    n_all, spread, chance = groups.agg(
        F.sum(n), F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - mean, 2)), F.sum(mean * (1 - mean))
    ).first()
    if not n_all or not chance:
        return 1.0
    variance = max(0.0, spread - chance) / n_all
    average = chance / groups.count()
    return min(1e6, max(1.0, average / variance - 1)) if variance else 1e6


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str, host: Column, path: Column, keep: list[str]
) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``_evidence``, ``_site`` and ``_quality``, each between 0 and 1.

    ``_evidence`` is the probability that the text alone is good, ``_site`` the shrunken rate of the other documents of its path and
    ``_quality`` both combined. A NULL host or path is a site of its own; a NULL text counts as empty.
    """

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(texts))

    rows = stage(
        docs.withColumns(
            {
                "_evidence": probability(F.col(text_column)),
                "_host": F.coalesce(host.cast("string"), F.lit("")),
                "_path": F.coalesce(path.cast("string"), F.lit("")),
            }
        ).select(*keep, "_evidence", "_host", "_path"),
        "quality-evidence",
    )
    paths = stage(
        rows.groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("_n"), F.sum("_evidence").alias("_good")),
        "quality-paths",
    )
    hosts = paths.groupBy("_host").agg(F.sum("_n").alias("_hn"), F.sum("_good").alias("_hgood"))
    n, good = paths.agg(F.sum("_n"), F.sum("_good")).first()
    overall = F.lit(float(good / n) if n else model.base)
    host_k = _strength(hosts, "_hn", "_hgood", overall)
    hosts = hosts.withColumn("_hrate", (F.col("_hgood") + host_k * overall) / (F.col("_hn") + host_k))
    sites = paths.join(hosts, "_host")
    path_k = _strength(sites, "_n", "_good", F.col("_hrate"))
    # A document does not vouch for itself: its site's rates are those of the other documents there.
    others = lambda good, n, k, prior: (F.col(good) - F.col("_evidence") + k * prior) / (F.col(n) - 1 + k)
    site = others("_good", "_n", path_k, others("_hgood", "_hn", host_k, overall))
    odds = _logit(F.col("_evidence")) + _logit(F.col("_site")) - _logit(overall)
    return (
        rows.join(sites.drop("_hrate"), ["_host", "_path"])
        .withColumn("_site", site)
        .withColumn("_quality", 1 / (1 + F.exp(-odds)))
        .select(*keep, "_evidence", "_site", "_quality")
    )


def fit_stored_labels(spark: SparkSession, folder: str) -> QualityModel:
    """The text model of the stored labels: good documents are of high quality and not toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    labels = labels.where(F.col("quality").isNotNull() | F.col("toxic").isNotNull())
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return fit_quality(read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"), "text", good)


def keep_good(docs: DataFrame, model: QualityModel, least: float = LEAST_QUALITY) -> DataFrame:
    """The rows of ``docs`` (columns text, source and lang) that are good enough, with their own columns.

    A NULL text counts as empty, a NULL source or lang as a site of its own; repeated rows share their verdict. An empty
    table stays empty.
    """
    rows = docs.select(F.struct("*").alias("row"), "text", "source", "lang")
    scored = score_quality(rows, model, "text", F.col("source"), F.col("lang"), ["row"])
    return scored.where(F.col("_quality") >= least).select("row.*")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every stored document, with its source as host and the source's languages as paths."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    scored = score_quality(docs, fit_stored_labels(spark, folder), "text", F.col("source"), F.col("lang"), ["doc_id"])
    return scored.select(
        "doc_id",
        F.col("_quality").alias("score"),
        (F.col("_quality") >= LEAST_QUALITY).alias("kept"),
        F.col("_evidence").alias("text_score"),
        F.col("_site").alias("site_prior"),
    )

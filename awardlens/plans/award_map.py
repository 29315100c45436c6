"""Award levels of all years as points on a plane, by the racial composition of their STEM awards.

A point is one year and award code with its nine race shares. ``award_composition_pca`` projects the points on the two
directions in which they differ most. ``composition_ordination`` lays them out so that the order of their distances
follows the order of their dissimilarities (non-metric multidimensional scaling).
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions.vocab import race_total_columns
from awardlens.plans.composition import composition, stem_facts
from awardlens.session import run_folder, stored
from awardlens.sources.tables import load_tables

# This module's functions run inside Python workers; they are shipped by value, so executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Layouts tried: the first starts from the classical solution, the others from random places.
LAYOUTS = 32
_STEPS = 1000


def composition_points(comp: DataFrame) -> DataFrame:
    """One row per year and award code with any awards: its label and the share of each race (0 for NULL)."""
    share = lambda v: F.coalesce(F.max(F.when(F.col("variable") == v, F.col("var_frac"))), F.lit(0.0)).alias(v)
    points = comp.groupBy("year", "award").agg(
        F.max("award_label").alias("award_label"), F.sum("var_total").alias("_awards"), *map(share, race_total_columns())
    )
    return points.where("_awards > 0").drop("_awards")


def principal_components(points: DataFrame, columns: Sequence[str], count: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean of each column, unit-length loadings of the first ``count`` components, and their shares of the variance.

    The covariances are aggregated in Spark, so only a square table of the columns reaches the driver. A component's
    loading of largest size is positive. Without variance the shares are 0.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    row = points.agg(*[F.avg(c) for c in columns], *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    means = np.array([x or 0.0 for x in row[: len(columns)]])
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, row[len(columns) :]):
        covariance[i, j] = covariance[j, i] = value or 0.0
    variances, vectors = np.linalg.eigh(covariance)
    loadings = vectors[:, ::-1][:, :count].T
    loadings = loadings * np.sign(loadings[np.arange(count), np.abs(loadings).argmax(axis=1)])[:, None]
    total = variances.sum()
    return means, loadings, variances[::-1][:count] / total if total > 0 else np.zeros(count)


def award_composition_pca(points: DataFrame, root: str) -> DataFrame:
    """``pc1`` and ``pc2`` of every point; the loadings are written to ``root/loadings``.

    That table has one row per component and race variable: ``component``, ``variable``, ``loading`` and
    ``variance_share`` (of the component).
    """
    columns = race_total_columns()
    means, loadings, shares = principal_components(points, columns)
    rows = [(k + 1, c, float(loadings[k, i]), float(shares[k])) for k in range(2) for i, c in enumerate(columns)]
    table = points.sparkSession.createDataFrame(rows, "component int, variable string, loading double, variance_share double")
    table.write.mode("overwrite").parquet(os.path.join(root, "loadings"))
    place = [sum((F.col(c) - float(m)) * float(w) for c, m, w in zip(columns, means, weights)) for weights in loadings]
    return points.select("year", "award", "award_label", place[0].alias("pc1"), place[1].alias("pc2"))


def monotone_fit(values: np.ndarray) -> np.ndarray:
    """The never falling numbers closest to ``values`` by least squares (pool adjacent violators)."""
    means, sizes = [], []
    for value in values.tolist():
        size = 1
        while means and means[-1] >= value:
            other = sizes.pop()
            value = (value * size + means.pop() * other) / (size + other)
            size += other
        means.append(value)
        sizes.append(size)
    return np.repeat(means, sizes)


def _distances(places: np.ndarray, pairs: tuple) -> np.ndarray:
    return np.sqrt(((places[pairs[0]] - places[pairs[1]]) ** 2).sum(axis=1))


def lay_out(unlike: np.ndarray, start: np.ndarray, steps: int = _STEPS) -> tuple[float, np.ndarray]:
    """Stress and places of the layout reached from ``start`` for a square table of dissimilarities.

    Each step fits never falling distances to the present ones and moves the points towards them by
    majorisation, which never raises the stress.
    """
    n = len(unlike)
    pairs = np.triu_indices(n, 1)
    wanted = unlike[pairs]
    places, best = start, (np.inf, start)
    for _ in range(steps):
        apart = _distances(places, pairs)
        size = (apart**2).sum()
        if size == 0:
            break
        order = np.lexsort((apart, wanted))  # equally dissimilar pairs may differ in distance
        fitted = np.empty_like(apart)
        fitted[order] = monotone_fit(apart[order])
        stress = float(np.sqrt(((apart - fitted) ** 2).sum() / size))
        gain = best[0] - stress
        if stress < best[0]:
            best = stress, places
        if gain < 1e-7:
            break
        scaled = fitted * np.sqrt(size / max((fitted**2).sum(), 1e-300))
        pull = np.zeros((n, n))
        pull[pairs] = np.where(apart > 0, scaled / np.where(apart > 0, apart, 1), 0)
        pull += pull.T
        places = (np.diag(pull.sum(axis=1)) - pull) @ places / n
    return best


def _classical(unlike: np.ndarray) -> np.ndarray:
    """Places whose distances are near the dissimilarities themselves."""
    centre = np.eye(len(unlike)) - 1 / len(unlike)
    values, vectors = np.linalg.eigh(-centre @ unlike**2 @ centre / 2)
    return vectors[:, -2:] * np.sqrt(np.maximum(values[-2:], 1e-12))


def standard_places(places: np.ndarray) -> np.ndarray:
    """Places centred, turned to their main axes and scaled to a mean squared distance of 1 from the centre."""
    places = places - places.mean(axis=0)
    places = places @ np.linalg.eigh(places.T @ places)[1][:, ::-1]
    places = places * np.sign(places[np.abs(places).argmax(axis=0), [0, 1]] + 1e-300)
    return places / np.sqrt((places**2).sum(axis=1).mean())


def composition_ordination(points: DataFrame, seed: int = 0, layouts: int = LAYOUTS) -> DataFrame:
    """``nmds1``, ``nmds2`` of every point and the ``stress`` of the layout, the best of ``layouts`` tried.

    Each layout is a task of its own. The points reach every task: there are as many as years times award codes,
    whatever the number of facts.
    """
    spark = points.sparkSession
    table = points.toPandas().sort_values(["year", "award"], ignore_index=True)
    shares = table[race_total_columns()].to_numpy("float64")
    # Rounded, so that pairs which are equally dissimilar are seen as such.
    unlike = np.round(np.abs(shares[:, None] - shares[None]).sum(axis=2) / 2, 12)
    if len(table) > 1 and unlike.max() > 1e-12:
        shared = spark.sparkContext.broadcast(unlike)

        def attempt(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for number in batch["id"].tolist():
                    unlike = shared.value
                    random = np.random.default_rng([seed, number]).normal(size=(len(unlike), 2))
                    stress, places = lay_out(unlike, random if number else _classical(unlike))
                    yield pd.DataFrame({"number": [number], "stress": [stress], "places": [places.ravel().tolist()]})

        tried = spark.range(0, layouts, 1, layouts).mapInPandas(attempt, "number long, stress double, places array<double>")
        best = tried.orderBy("stress", "number").first()
        places, stress = standard_places(np.array(best["places"]).reshape(-1, 2)), best["stress"]
    else:
        places, stress = np.zeros((len(table), 2)), 0.0
    labels = table["award_label"].where(table["award_label"].notna(), None)
    rows = [
        (int(year), award, label, float(x), float(y), stress)
        for year, award, label, (x, y) in zip(table["year"], table["award"], labels, places)
    ]
    return spark.createDataFrame(rows, "year int, award string, award_label string, nmds1 double, nmds2 double, stress double")


def _stored_points(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    comp = composition(stem_facts(t, None), t.stem_codes, t.frequencies, None)
    return stored(composition_points(comp), "award-points")


def run_award_composition_pca(spark: SparkSession, folder: str) -> DataFrame:
    return award_composition_pca(_stored_points(spark, folder), run_folder(spark, "award-composition-pca"))


def run_composition_ordination(spark: SparkSession, folder: str) -> DataFrame:
    return composition_ordination(_stored_points(spark, folder))

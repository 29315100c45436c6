"""Years in which the trend of a race group's share of STEM awards turned, per award level.

A series is cut into pieces, each with its own straight line, so that the squared errors add up to the least.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from awardlens.functions.vocab import PANEL_FIRST_YEAR, PANEL_LAST_YEAR, race_total_columns
from awardlens.plans.trends import panel_source, stem_share_panels
from awardlens.plans.keys import stem_code_list
from awardlens.sources.tables import load_tables

# This module's functions run inside Python workers; they are shipped by value, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = 3
SHORTEST = 3
# Cuts whose errors differ by no more than this are equally good.
EQUAL = 1e-12


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float | None, float]:
    """Slope and summed squared error of the line of least squares; a single point has no slope."""
    if len(x) < 2:
        return None, 0.0
    x, y = x - x.mean(), y - y.mean()
    slope = float((x * y).sum() / (x * x).sum())
    return slope, float(((y - slope * x) ** 2).sum())


def best_cut(x: np.ndarray, y: np.ndarray, pieces: int) -> list[int]:
    """Where each piece starts in the cut with the least error; of equally good ones the earliest starts.

    A table of the least error of every rest of the series is filled from its end, then read from its start.
    """
    n = len(x)
    pieces = max(1, min(pieces, n // SHORTEST))
    error = {(i, j): fit_line(x[i:j], y[i:j])[1] for i in range(n) for j in range(i + 1, n + 1)}
    least = {(i, 1): error[i, n] for i in range(n)}
    for count in range(2, pieces + 1):
        for i in range(n - SHORTEST * count + 1):
            ends = range(i + SHORTEST, n - SHORTEST * (count - 1) + 1)
            least[i, count] = min(error[i, j] + least[j, count - 1] for j in ends)
    starts, spent = [0], 0.0
    for count in range(pieces, 1, -1):
        i = starts[-1]
        ends = range(i + SHORTEST, n - SHORTEST * (count - 1) + 1)
        j = next(j for j in ends if spent + error[i, j] + least[j, count - 1] <= least[0, pieces] + EQUAL)
        spent += error[i, j]
        starts.append(j)
    return starts


def share_turning_points(trend: DataFrame, pieces: int = PIECES) -> DataFrame:
    """One row for each piece of each series of ``trend`` (columns award, variable, year and sum_frac).

    Pieces hold at least three successive points; a shorter series has as many pieces as it has full threes, one at
    least. Years without a share are left out. Columns: award, variable, piece, first_year, last_year, slope, error
    and unsplit_error (of one line through the whole series).
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year")
        x, y = series["year"].to_numpy("float64"), series["sum_frac"].to_numpy("float64")
        starts = best_cut(x, y, pieces)
        rows = []
        for number, (i, j) in enumerate(zip(starts, [*starts[1:], len(x)]), start=1):
            slope, error = fit_line(x[i:j], y[i:j])
            rows.append((series["award"].iloc[0], series["variable"].iloc[0], number, int(x[i]), int(x[j - 1]), slope, error))
        out = pd.DataFrame(rows, columns=["award", "variable", "piece", "first_year", "last_year", "slope", "error"])
        return out.assign(slope=out["slope"].astype("float64"), unsplit_error=fit_line(x, y)[1])

    known = trend.where("sum_frac IS NOT NULL").select("award", "variable", "year", "sum_frac")
    return known.groupBy("award", "variable").applyInPandas(
        cut,
        "award string, variable string, piece int, first_year int, last_year int, slope double, error double, unsplit_error double",
    )


def run_share_turning_points(
    spark: SparkSession, folder: str, first_year: int = PANEL_FIRST_YEAR, last_year: int = PANEL_LAST_YEAR
) -> DataFrame:
    t = load_tables(spark, folder)
    facts = panel_source(t.completions, first_year, last_year, stem_code_list(t.stem_codes))
    panels = stem_share_panels(facts, t.stem_codes, t.frequencies, race_total_columns(), first_year, last_year, check=False)
    return share_turning_points(panels)

"""Hyperbolic decline curves of monthly oil, fitted to many wells at a time.

The rate after t months is ``qi / (1 + b * di * t) ** (1 / b)``, and
``qi * exp(-di * t)`` where b is 0.  How far a curve misses a well depends only on the
count, mean and spread of oil in each month, so Spark reduces every well to one entry a
month before a task sees it, however often its months were reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DI, MAX_B = 1.0, 2.0
LIFE_MONTHS = 360
CELLS = 60_000  # wells times months fitted together
STEPS = 60
SETTLED = 1e-8  # a step this small, next to di or in b, ends a search
TINY = 1e-300

CURVE_SCHEMA = "well_id string, n bigint, qi double, di double, b double, rmse double, oil_360mo double"


def shape(t: np.ndarray, di: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rate after ``t`` months as a share of the first."""
    return np.exp(-np.where(b > 0, np.log1p(b * di * t) / np.maximum(b, 1e-12), di * t))


def _slopes(t: np.ndarray, di: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the logarithm of the shape changes with ``di`` and with ``b``."""
    x = di * t
    y = b * x
    with np.errstate(divide="ignore", invalid="ignore"):
        by_b = (np.log1p(y) - y / (1 + y)) / (b * b)
    return -t / (1 + y), np.where(y < 1e-3, x * x * (0.5 - 2 * y / 3), by_b)


def _first_rate(f: np.ndarray, n: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The best ``qi`` of 0 or more for each shape."""
    return np.maximum((n * mean * f).sum(-1), 0) / np.maximum((n * f * f).sum(-1), TINY)


def _missed(t: np.ndarray, n: np.ndarray, mean: np.ndarray, weight: np.ndarray, di: np.ndarray, b: np.ndarray) -> tuple:
    """Shape, best first rate, weighted misses and their sum of squares of each row's curve."""
    f = shape(t, di[:, None], b[:, None])
    qi = _first_rate(f, n, mean)
    rest = weight * (mean - qi[:, None] * f)
    return f, qi, rest, (rest * rest).sum(-1)


def fit(t: np.ndarray, n: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least-squares ``qi``, ``di`` and ``b`` of wells (rows) with ``n`` reports of ``mean`` oil in month ``t``.

    For each of several values of b the best di of a grid starts a damped Gauss-Newton
    search in di and b, with qi solved for at each step; the best end counts.  A search
    ends once its steps no longer move the curve.
    """
    rates = np.concatenate([[0.0], np.geomspace(1e-4, MAX_DI, 60)])
    bends = np.linspace(0.0, MAX_B, 5)
    grid = shape(t, rates[:, None, None], bends[:, None]).reshape(-1, len(t))
    explained = np.maximum((n * mean) @ grid.T, 0) ** 2 / np.maximum(n @ (grid * grid).T, TINY)
    start = rates[explained.reshape(len(n), len(rates), len(bends)).argmax(1)]
    well = np.repeat(np.arange(len(n)), len(bends))
    n, mean, di, b = n[well], mean[well], start.ravel(), np.tile(bends, len(start))
    weight, damping, left = np.sqrt(n), np.full(len(well), 1e-3), np.arange(len(well))
    f, qi, rest, error = _missed(t, n, mean, weight, di, b)
    ends = np.stack([qi, di, b, error])
    for _ in range(STEPS):
        along = weight * f
        along /= np.sqrt(np.maximum((along * along).sum(-1), TINY))[:, None]
        pull, pulls, curves = [], [], []
        for slope, value, top in zip(_slopes(t, di[:, None], b[:, None]), (di, b), (MAX_DI, MAX_B)):
            change = weight * qi[:, None] * f * slope
            change -= along * (along * change).sum(-1)[:, None]
            towards = (change * rest).sum(-1)
            stuck = ((value <= 0) & (towards < 0)) | ((value >= top) & (towards > 0))
            pull.append(np.where(stuck[:, None], 0.0, change))
            pulls.append(np.where(stuck, 0.0, towards))
            curves.append((pull[-1] ** 2).sum(-1) * (1 + damping) + TINY)
        cross = (pull[0] * pull[1]).sum(-1)
        area = np.maximum(curves[0] * curves[1] - cross * cross, TINY)
        new_di = np.clip(di + (pulls[0] * curves[1] - pulls[1] * cross) / area, 0, MAX_DI)
        new_b = np.clip(b + (pulls[1] * curves[0] - pulls[0] * cross) / area, 0, MAX_B)
        moving = (np.abs(new_di - di) > SETTLED * di) | (np.abs(new_b - b) > SETTLED)
        tried = _missed(t, n, mean, weight, new_di, new_b)
        better = tried[3] < error
        di, b = np.where(better, new_di, di), np.where(better, new_b, b)
        f, rest = (np.where(better[:, None], new, old) for new, old in ((tried[0], f), (tried[2], rest)))
        qi, error = np.where(better, tried[1], qi), np.where(better, tried[3], error)
        damping = np.clip(np.where(better, damping / 5, damping * 4), 1e-12, 1e12)
        ends[:, left] = qi, di, b, error
        if not moving.any():
            break
        if not moving.all():
            n, mean, weight, f, rest, di, b, qi, error, damping, left = (
                a[moving] for a in (n, mean, weight, f, rest, di, b, qi, error, damping, left))
    qi, di, b, error = ends.reshape(4, *start.shape)
    best = np.arange(len(start)), error.argmin(1)
    return qi[best], di[best], b[best]


def _fit_batch(wells: pd.DataFrame) -> pd.DataFrame:
    t, place = np.unique(np.concatenate(wells["t"].to_list()), return_inverse=True)
    row = np.repeat(np.arange(len(wells)), wells["t"].map(len))
    n, mean = np.zeros((2, len(wells), len(t)))
    n[row, place] = np.concatenate(wells["reports"].to_list())
    mean[row, place] = np.concatenate(wells["mean"].to_list())
    qi, di, b = fit(t, n, mean)
    off = mean - qi[:, None] * shape(t, di[:, None], b[:, None])
    rmse = np.sqrt(((n * off * off).sum(1) + wells["within"].to_numpy()) / wells["n"].to_numpy())
    life = qi * shape(np.arange(LIFE_MONTHS), di[:, None], b[:, None]).sum(1)
    return pd.DataFrame({"well_id": wells["well_id"].to_numpy(), "n": wells["n"].to_numpy(), "qi": qi, "di": di,
                         "b": b, "rmse": rmse, "oil_360mo": life})


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for wells in batches:
        wells = wells.iloc[np.argsort(-wells["t"].map(max).to_numpy(float))]  # wells of like age share most months
        while len(wells):
            size = max(1, CELLS // int(wells["t"].map(len).max()))
            yield _fit_batch(wells.iloc[:size])
            wells = wells.iloc[size:]


def decline_curves(rows: DataFrame, min_months: int = 12) -> DataFrame:
    """The best curve of every well that reports finite oil in at least ``min_months`` different months.

    ``n`` counts the well's reports, ``rmse`` is how far they lie from the curve and
    ``oil_360mo`` is what the curve yields in 30 years.
    """
    month, oil = F.col("month_no"), F.col("oil")
    finite = oil.isNotNull() & ~F.isnan(oil) & (F.abs(oil) < float("inf")) & (month == F.floor(month))
    monthly = rows.where(finite).groupBy("well_id", "month_no").agg(
        F.count("*").alias("reports"), F.avg(oil).alias("mean"), (F.var_pop(oil) * F.count("*")).alias("within"))
    wells = monthly.groupBy("well_id").agg(
        F.collect_list(F.struct((month - 1).alias("t"), F.col("reports").cast("double").alias("reports"), "mean")).alias("_m"),
        F.sum("reports").alias("n"), F.sum("within").alias("within"),
    ).where(F.size("_m") >= min_months)
    return wells.select("well_id", "n", "within", "_m.t", "_m.reports", "_m.mean").mapInPandas(_fit_batches, CURVE_SCHEMA)

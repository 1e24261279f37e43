"""Decline curves against known curves and a fine search over all allowed ones."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import panel, row
from wellcast.operators import decline


def _least_errors(t, n, mean):
    """Each well's least squared error over a fine grid of allowed shapes."""
    di = np.concatenate([[0], np.geomspace(1e-5, 1, 500)])[:, None, None]
    f = decline.shape(t, di, np.linspace(0, 2, 101)[:, None]).reshape(-1, len(t))
    explained = np.maximum(f @ (n * mean).T, 0) ** 2 / np.maximum((f * f) @ n.T, 1e-300)
    return (n * mean * mean).sum(1) - explained.max(0)


def test_no_allowed_curve_is_closer():
    rng = np.random.default_rng(5)
    t = np.arange(90.0)
    true = [(rng.uniform(10, 9e4), rng.uniform(0, 1) ** 3, rng.choice([0, rng.uniform(0, 2), 2])) for _ in range(40)]
    mean = np.array([qi * decline.shape(t, np.array(di), np.array(b)) for qi, di, b in true])
    mean[10:] *= rng.lognormal(sigma=rng.uniform(0.05, 0.8, size=(30, 1)), size=(30, 90))
    odd = np.array([np.zeros(90), np.full(90, 7.0), t * 10, np.where(t == 50, 1e4, 0), np.where(t < 60, 0, 500.0)])
    mean = np.concatenate([mean, odd])
    n = rng.integers(0, 3, size=mean.shape).astype(float)
    n[:, ::4] = 1
    qi, di, b = decline.fit(t, n, mean)
    assert (qi >= 0).all() and ((0 <= di) & (di <= 1)).all() and ((0 <= b) & (b <= 2)).all()
    error = (n * (mean - qi[:, None] * decline.shape(t, di[:, None], b[:, None])) ** 2).sum(1)
    rmse = np.sqrt(error / n.sum(1))
    least = np.sqrt(np.maximum(_least_errors(t, n, mean), 0) / n.sum(1))
    assert (rmse <= np.maximum(least * 1.001, least + 0.01)).all()
    assert (rmse[:10] < 0.01).all()


def test_a_search_ends_when_its_curve_is_found(monkeypatch):
    t, drawn, shape = np.arange(60.0), [], decline.shape
    mean = np.array([5000 * shape(t, np.array(di), np.array(0.9)) for di in np.linspace(0.02, 0.4, 50)])

    def counted(t, di, b):
        drawn.append(di.size)
        return shape(t, di, b)

    monkeypatch.setattr(decline, "shape", counted)
    decline.fit(t, np.ones_like(mean), mean)
    assert sum(drawn[1:]) < 30 * 5 * len(mean)  # curves tried for each well from five starts


def test_wells_with_repeats_gaps_and_too_few_months(spark):
    def oil(m):
        return 5000 / (1 + 0.9 * 0.08 * (m - 1)) ** (1 / 0.9)

    rows = [row(well_id="A", month_no=float(m), oil=oil(m)) for m in range(1, 40) if m % 5]
    rows += [row(well_id="B", month_no=float(m), oil=o) for m in range(1, 14) for o in (90.0, 110.0)]
    rows += [row(well_id="C", month_no=float(m), oil=80.0) for m in range(1, 12)] * 2
    rows += [row(well_id="C", month_no=m, oil=o) for m, o in ((12.5, 80.0), (13.0, None), (14.0, float("nan")))]
    got = {r["well_id"]: r for r in decline.decline_curves(panel(spark, rows)).collect()}
    assert sorted(got) == ["A", "B"]
    a, b = got["A"], got["B"]
    assert a["n"] == 32 and a["rmse"] < 0.01
    assert (a["qi"], a["di"], a["b"]) == pytest.approx((5000, 0.08, 0.9), rel=1e-3)
    assert a["oil_360mo"] == pytest.approx(sum(oil(m) for m in range(1, 361)), rel=1e-3)
    assert b["n"] == 26 and b["rmse"] == pytest.approx(10) and b["oil_360mo"] == pytest.approx(36_000, rel=1e-6)

"""Shift of newer wells' features against a fitted preparation state."""

from __future__ import annotations

import pytest

from tests.test_transforms import _wells
from wellcast.operators import transforms
from wellcast.operators.drift import feature_drift
from wellcast.schema import NUMERIC_FEATURES


def test_shift_is_counted_in_fitted_deviations(spark):
    wells = transforms._as_double(_wells(spark)).fillna(0.0)
    state = transforms.fit_state(wells)
    mean, scale = state.moments["lateral_length"]
    moved = wells.withColumn("lateral_length", wells["lateral_length"] + 2 * scale)
    rows = {r["feature"]: r for r in feature_drift(moved, state).collect()}
    assert set(rows) == set(NUMERIC_FEATURES)
    assert rows["lateral_length"]["shift"] == pytest.approx(2.0) and rows["lateral_length"]["shifted"]
    assert rows["lateral_length"]["fitted_mean"] == mean
    assert rows["oil_month_1"]["shift"] == pytest.approx(0.0) and not rows["oil_month_1"]["shifted"]


def test_no_newer_wells(spark):
    wells = _wells(spark)
    rows = feature_drift(transforms._as_double(wells).limit(0), transforms.fit_state(wells)).collect()
    assert len(rows) == len(NUMERIC_FEATURES)
    assert all(r["n"] == 0 and r["mean"] is None and r["p50"] is None and r["shifted"] is False for r in rows)

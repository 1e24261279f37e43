"""Medians, label codes and scaling of the per-well table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellcast.operators import transforms
from wellcast.schema import NUMERIC_FEATURES, WELL_FEATURE_COLUMNS

# Four made-up wells.  Columns that a test checks are written out; the others count up by well.
GIVEN = {
    "oil_month_1": [310.0, None, 450.0, 380.0],
    "cum_oil_6mo": [1500.0, 2100.0, None, None],
    "cum_oil_12mo": [3100.0, 4150.0, 2900.0, 5200.0],
    "total_proppant": [2.2e6, None, 3.4e6, 5e6],
    "reservoir": ["SLATE HILL", "UNKNOWN", "AMBER SAND", "SLATE HILL"],
    "landing_zone": ["UPPER AMBER", None, "UPPER AMBER", "SLATE"],
    "production_type": ["OIL", "O&G", "OIL", "OIL"],
    "well_status": ["INACTIVE", "ACTIVE", "ACTIVE", "TA"],
    "well_id": ["N1", "N2", "N3", "N4"],
    "operator": ["Q"] * 4,
    "vintage_year": [2009, 2013, 2013, 2021],
}
IDS = GIVEN["well_id"]
ROWS = [{c: GIVEN[c][i] if c in GIVEN else float(n + i * i) for n, c in enumerate(WELL_FEATURE_COLUMNS)}
        for i in range(4)]
DDL = ", ".join(
    f"{c} {'string' if c in ('well_id', 'reservoir', 'landing_zone', 'production_type', 'well_status', 'operator') else ('int' if c == 'vintage_year' else 'double')}"
    for c in WELL_FEATURE_COLUMNS
)


def _wells(spark, rows=ROWS):
    return spark.createDataFrame([tuple(r[c] for c in WELL_FEATURE_COLUMNS) for r in rows], DDL)


def test_medians_and_codes(spark):
    state = transforms.fit_state(_wells(spark))
    assert state.medians["oil_month_1"] == 380.0
    assert state.medians["cum_oil_6mo"] == 1800.0
    assert state.medians["total_proppant"] == 3.4e6
    out = {r["well_id"]: r for r in transforms.transform(_wells(spark), state).collect()}
    assert [out[w]["reservoir"] for w in IDS] == [1, 2, 0, 1]
    assert [out[w]["landing_zone"] for w in IDS] == [2, 1, 2, 0]
    assert [out[w]["production_type"] for w in IDS] == [1, 0, 1, 1]
    assert [out[w]["well_status"] for w in IDS] == [1, 0, 0, 2]
    assert [out[w]["cum_oil_12mo"] for w in IDS] == GIVEN["cum_oil_12mo"]


def test_scaled_features_have_mean_zero_and_population_sd_one(spark):
    state = transforms.fit_state(_wells(spark))
    out = transforms.transform(_wells(spark), state)
    for c in NUMERIC_FEATURES:
        m, s = out.agg(F.avg(c), F.stddev_pop(c)).collect()[0]
        assert m == pytest.approx(0.0, abs=1e-9)
        assert s == pytest.approx(1.0, abs=1e-9) or s == pytest.approx(0.0, abs=1e-12)


def test_constant_column_scales_to_zero(spark):
    rows = [dict(r, perf_interval=6.5) for r in ROWS]
    state = transforms.fit_state(_wells(spark, rows))
    vals = [r[0] for r in transforms.transform(_wells(spark, rows), state).select("perf_interval").collect()]
    assert vals == [0.0] * 4


def test_median_of_an_even_count(spark):
    df = spark.createDataFrame([(7.0,), (None,), (3.0,), (12.0,), (4.0,)], "total_proppant double")
    assert transforms.compute_medians(df, ["total_proppant"])["total_proppant"] == 5.5


def test_unseen_label_takes_unknown_code(spark):
    state = transforms.fit_state(_wells(spark))
    new = _wells(spark, [dict(ROWS[0], well_id="N9", reservoir="LATE FIND")])
    assert transforms.transform(new, state).collect()[0]["reservoir"] == 2


def test_unseen_label_without_unknown_raises(spark):
    rows = [dict(r, reservoir="SLATE HILL") for r in ROWS]
    state = transforms.fit_state(_wells(spark, rows))
    new = _wells(spark, [dict(ROWS[0], well_id="N9", reservoir="LATE FIND")])
    with pytest.raises(transforms.UnseenLabelError, match="reservoir"):
        transforms.transform(new, state).collect()


def test_state_round_trips_through_its_table(spark, scratch):
    state = transforms.fit_state(_wells(spark))
    path = f"{scratch}/state-roundtrip"
    state.to_table().write.mode("overwrite").parquet(path)
    again = transforms.PreparationState.from_table(spark.read.parquet(path))
    a = transforms.transform(_wells(spark), state).orderBy("well_id").collect()
    b = transforms.transform(_wells(spark), again).orderBy("well_id").collect()
    assert a == b


def test_zero_target_is_dropped_after_fitting(spark):
    rows = ROWS + [dict(ROWS[0], well_id="Z", cum_oil_12mo=0.0)]
    state = transforms.fit_state(_wells(spark, rows))
    ids = {r["well_id"] for r in transforms.transform(_wells(spark, rows), state).collect()}
    assert ids == set(IDS)

"""Per-well features: pivot cells, first known values, formulas, the cohort."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import panel, row, well_months
from wellcast.operators import cleaning, features


def _wells(spark, rows):
    return {r["well_id"]: r for r in features.well_features(cleaning.clean_panel(panel(spark, rows))).collect()}


def test_reference_well_values(spark):
    w = _wells(spark, well_months("A", 15))["A"]
    assert w["cum_oil_3mo"] == pytest.approx(8400)
    assert w["cum_oil_6mo"] == pytest.approx(14300)
    assert w["cum_oil_12mo"] == pytest.approx(19700)
    assert w["peak_monthly_oil"] == pytest.approx(3300)
    assert w["decline_rate_m1_to_m6"] == pytest.approx(0.285714, abs=1e-6)
    assert w["avg_gor_12mo"] == pytest.approx(3)
    assert w["oil_per_perf_ft_m1"] == pytest.approx(5)
    assert w["vintage_year"] == 2015


def test_duplicate_month_resolves_by_earliest_report_then_value(spark):
    rows = well_months("A", 12)
    rows.append(row(well_id="A", month_no=1.0, oil=1.0, reported_at=dt.datetime(2030, 1, 1)))
    rows.append(row(well_id="A", month_no=2.0, oil=7.0, reported_at=dt.datetime(2015, 1, 1)))
    rows.append(row(well_id="A", month_no=2.0, oil=3.0, reported_at=dt.datetime(2015, 1, 1)))
    wide = features.monthly_wide(features.well_aggregate(cleaning.clean_panel(panel(spark, rows)))).collect()
    assert len(wide) == 1
    assert wide[0]["oil_month_1"] == 2100.0
    assert wide[0]["oil_month_2"] == 3.0


def test_static_is_first_non_null_in_month_order(spark):
    rows = well_months("A", 14, total_proppant=None)
    rows[13] = row(**{**dict(zip(["well_id"], ["A"])), "month_no": 14.0, "total_proppant": 123.0,
                   "production_date": dt.date(2016, 2, 1)})
    assert _wells(spark, rows)["A"]["total_proppant"] == 123.0


def test_decline_edge_cases(spark):
    zero = well_months("Z", 12, oil=lambda m: 0.0 if m == 1 else 100.0)
    no6 = [r for r in well_months("N", 12) if r[2] != 6.0]
    up = well_months("U", 12, oil=lambda m: 100.0 if m == 1 else 500.0)
    w = _wells(spark, zero + no6 + up)
    assert w["Z"]["decline_rate_m1_to_m6"] is None
    assert w["N"]["decline_rate_m1_to_m6"] is None
    assert w["U"]["decline_rate_m1_to_m6"] == -1.0


def test_all_null_oil_gives_null_target(spark):
    rows = [row(**{"well_id": "A", "month_no": float(m), "oil": None, "gas": 10.0}) for m in range(1, 13)]
    w = _wells(spark, rows)["A"]
    assert w["cum_oil_12mo"] is None and w["cum_oil_3mo"] is None and w["peak_monthly_oil"] is None


def test_well_without_month_one_has_null_vintage(spark):
    rows = [r for r in well_months("A", 13) if r[2] != 1.0]
    assert _wells(spark, rows)["A"]["vintage_year"] is None


def test_cohort_counts_rows_and_repeats(spark):
    full = well_months("FULL", 12)
    gappy = [r for r in well_months("GAP", 13) if r[2] != 5.0]
    dup = well_months("DUP", 11) + [well_months("DUP", 11)[0]]
    cohort = {r["well_id"]: r for r in features.first_year_cohort(panel(spark, full + gappy + dup)).collect()}
    assert set(cohort) == {"FULL", "DUP"}
    assert cohort["DUP"]["cum_oil_12mo"] == pytest.approx(21200)
    assert cohort["FULL"]["landing_zone"] == "KESTREL"


def test_cohort_fills_unknown_landing_zone(spark):
    cohort = features.first_year_cohort(panel(spark, well_months("A", 12, landing_zone=None))).collect()
    assert cohort[0]["landing_zone"] == "UNKNOWN"

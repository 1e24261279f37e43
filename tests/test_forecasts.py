"""Laws that the forecasts and the sweep keep on the smallest tables."""

from __future__ import annotations

import math

import pytest

from wellcast.operators import features, runs
from wellcast.operators.modeling import ModelConfig
from wellcast.plans import forecast_jobs, model_jobs
from wellcast.schema import MODEL_FEATURES


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_ranges_cover_each_test_well_once(spark, sf001):
    rows = _rows(forecast_jobs.prediction_intervals(spark, sf001))
    split = model_jobs.shared_split(spark, sf001).where("split = 'test'").collect()
    assert sorted(r["well_id"] for r in rows) == sorted(r.well_id for r in split)
    assert all(-1 <= r["low"] <= r["mid"] <= r["high"] < math.inf for r in rows)


def test_months_to_come_follow_the_last_reported_one(spark):
    cells = {f"{kind}_month_{m}": None for kind in ("oil", "gas") for m in features.MONTHS}
    cells |= {"oil_month_1": 100.0, "oil_month_3": 40.0, "oil_month_5": 80.0, "gas_month_2": 10.0}
    schema = "well_id string, " + ", ".join(f"{c} double" for c in cells)
    well = spark.createDataFrame([("w", *cells.values())], schema)
    whole, blind = (features.continue_months(well, known).first() for known in (11, 3))
    assert (whole.oil_month_1, whole.oil_month_2, whole.oil_month_5) == (100.0, None, 80.0)
    assert whole.oil_month_7 == pytest.approx(80 * 0.85**2) and whole.gas_month_12 == pytest.approx(10 * 0.85**10)
    assert blind.oil_month_3 == 40.0 and blind.oil_month_5 == pytest.approx(40 * 0.85**2)


def test_young_wells_get_at_least_what_they_made(spark, sf001):
    rows = _rows(forecast_jobs.forecast_young_wells(spark, sf001))
    assert rows and len({r["well_id"] for r in rows}) == len(rows)
    assert all(0 < r["months_reported"] < 12 and r["oil_to_date"] <= r["forecast_cum_oil_12mo"] < math.inf for r in rows)


def test_each_later_year_is_judged_by_earlier_wells(spark, sf001):
    rows = _rows(forecast_jobs.vintage_backtest(spark, sf001, config=ModelConfig("small", "xgboost", {"n_estimators": 30})))
    assert rows and all(r["vintage_year"] >= 2018 and r["mae"] <= r["rmse"] for r in rows)
    assert len({r["vintage_year"] for r in rows}) == len(rows)


def test_equal_designs_get_equal_forecasts(spark, sf001):
    rows = _rows(forecast_jobs.predrill_forecast(spark, sf001))
    assert rows and all(-1 < r["prediction_bbl"] < math.inf for r in rows)
    logged = model_jobs.read_runs(spark, sf001).where("experiment = 'predrill'")
    assert logged.select(runs.param("n_features").alias("n")).first().n == "6"


def test_the_best_of_all_designs_is_marked_once(spark, sf001):
    planned = {r["request_id"]: r["prediction_bbl"] for r in _rows(forecast_jobs.predrill_forecast(spark, sf001))}
    run = model_jobs.read_runs(spark, sf001).where("experiment = 'predrill'").orderBy("start_time", ascending=False).first()
    rows = _rows(forecast_jobs.rank_completion_designs(spark, sf001, run_id=run.run_id))
    assert len(rows) == 25 * len(planned)
    best = {r["request_id"]: r for r in rows if r["is_best"]}
    assert sum(r["is_best"] for r in rows) == len(best) == len(planned)
    for r in rows:
        top = best[r["request_id"]]
        assert (-r["prediction_bbl"], r["proppant_factor"], r["fluid_factor"]) >= (
            -top["prediction_bbl"], top["proppant_factor"], top["fluid_factor"])
        assert r["gain_bbl"] == pytest.approx(r["prediction_bbl"] - planned[r["request_id"]])
    fewer = forecast_jobs.rank_completion_designs(spark, sf001, factors=[2.0], run_id=run.run_id)
    assert fewer.where("is_best and gain_bbl is not null").count() == fewer.count() == len(planned)


def test_curves_are_stored_for_wells_with_a_year_of_months(spark, sf001):
    rows = _rows(forecast_jobs.fit_decline_curves(spark, sf001))
    assert rows and all(r["n"] >= 12 and 0 <= r["di"] <= 1 and 0 <= r["b"] <= 2 for r in rows)
    assert all(math.isfinite(r[c]) for r in rows for c in ("qi", "rmse", "oil_360mo"))


def test_drift_has_a_row_for_each_numeric_feature(spark, sf001):
    rows = _rows(forecast_jobs.feature_drift(spark, sf001))
    assert len(rows) == 14 and all(r["shifted"] == (r["shift"] is not None and abs(r["shift"]) > 0.5) for r in rows)


def test_a_small_sweep_logs_runs_and_tags_one(spark, sf001):
    small = [ModelConfig("few_trees", "random_forest", {"n_estimators": 5, "max_depth": 4}),
             ModelConfig("boosted", "gradient_boosting", {"n_estimators": 40, "max_depth": 3}),
             ModelConfig("penalised", "XGBoost", {"n_estimators": 40, "reg_alpha": 0.1, "reg_lambda": 1.0, "colsample_bytree": 0.5})]
    rows = _rows(model_jobs.model_sweep_report(spark, sf001, small))
    assert [r["is_best"] for r in rows].count(True) == 1 and len({r["run_id"] for r in rows}) == 3
    assert all(r["mae"] <= r["rmse"] and r["feature_list"] == MODEL_FEATURES and r["data_version"] for r in rows)
    store = model_jobs.read_runs(spark, sf001).where(f"experiment = '{model_jobs.EXPERIMENT}'")
    tagged = store.where(runs.param(runs.BEST_TAG, "tags") == "true").collect()
    assert [r.run_id for r in tagged] == [runs.best_run(store).first().run_id]

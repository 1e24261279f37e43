"""The run store after a refresh."""

from __future__ import annotations

import datetime as dt

from wellcast.operators import runs
from wellcast.schema import IMPORTANCE_SCHEMA, RUN_SCHEMA

DAY = dt.datetime(2024, 5, 1)


def _run(run_id, metrics, tags):
    return (run_id, "oil", "FINISHED", DAY, DAY, "forest", "rf", [], metrics, tags)


def test_refresh_sets_metrics_and_tags_once(spark):
    logged = spark.createDataFrame([
        _run("a", [("test_r2", 0.9), None, (None, 1.0), ("fi_Old", 0.7), ("test_r2", 0.1)], None),
        _run("b", [("test_r2", 0.8), ("fi_Kept", 0.2)], [("team", "x"), ("best_model", "true")]),
        _run("c", None, [None]),
    ], RUN_SCHEMA)
    importances = spark.createDataFrame(
        [("a", "Gas/Oil", 0.25), ("a", "Gas Oil", 0.5), ("a", "Depth", 0.12345678), ("gone", "Depth", 1.0)],
        IMPORTANCE_SCHEMA)
    once = runs.refresh(logged, importances)
    found = {r["run_id"]: (dict(r["metrics"]), dict(r["tags"])) for r in once.collect()}
    assert found == {
        "a": ({"fi_Depth": 0.123457, "fi_Gas_Oil": 0.5, "test_r2": 0.9}, {"best_model": "true"}),
        "b": ({"fi_Kept": 0.2, "test_r2": 0.8}, {"team": "x"}),
        "c": ({}, {}),
    }
    assert once.schema.simpleString() == logged.schema.simpleString()
    assert sorted(runs.refresh(once, importances).collect()) == sorted(once.collect())

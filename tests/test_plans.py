"""Plan shapes: one shuffle per well table, pruned scans, no Python in the hot paths."""

from __future__ import annotations

import re

from wellcast.operators import cleaning, features
from wellcast.plans import exploration_jobs, request_jobs
from wellcast.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_takes_one_shuffle_by_well(spark, sf001):
    clean = cleaning.clean_panel(tables.read_panel(spark, sf001))
    plan = _plan(features.well_features(clean))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,)]*)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("well_id")


def test_cohort_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.first_year_cohort(tables.read_panel(spark, sf001)))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = {c.split("#")[0] for c in read.split(",")}
    assert {"well_id", "oil", "month_no"} <= cols
    assert not cols & {"remarks", "county", "operator", "production_date"}


def test_no_python_evaluation_in_job_plans(spark, sf001):
    jobs = [
        exploration_jobs.null_profile(spark, sf001),
        exploration_jobs.negative_audit(spark, sf001),
        exploration_jobs.categorical_summary(spark, sf001),
        exploration_jobs.available_features(spark, sf001),
        exploration_jobs.target_correlation(spark, sf001),
        request_jobs.parse_request_json(spark, sf001),
        request_jobs.route_requests(spark, sf001),
        features.well_features(cleaning.clean_panel(tables.read_panel(spark, sf001))),
    ]
    for df in jobs:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    panel = tables.read_panel(spark, sf001)
    a = features.well_features(cleaning.clean_panel(panel)).orderBy("well_id").collect()
    b = features.well_features(cleaning.clean_panel(panel.repartition(13))).orderBy("well_id").collect()
    assert a == b

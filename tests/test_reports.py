"""Production totals and well headers on small panels."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import exchanges, panel, row
from wellcast.operators import features, reports


def test_report_counts_wells_and_finds_the_year_before(spark):
    rows = [
        row(well_id="A", production_date=dt.date(2019, 3, 1), oil=10.0, county="Elm", operator="Heron, Inc"),
        row(well_id="A", production_date=dt.date(2020, 3, 9), oil=30.0, county=" elm\t", operator="HERON  INC"),
        row(well_id="B", production_date=dt.date(2020, 3, 1), oil=90.0, county=None, operator="Teal"),
        row(well_id="B", production_date=dt.date(2020, 4, 1), oil=0.0, gas=None, county=None, operator="Teal"),
        row(well_id="B", production_date=None, oil=5.0),
    ]
    got = {(str(r.month), r.level, r.name): r for r in reports.production_report(panel(spark, rows)).collect()}
    basin, elm = got["2020-03-01", "basin", "ALL"], got["2020-03-01", "county", "ELM"]
    assert (basin.wells, basin.oil, basin.oil_share, basin.oil_year_ago) == (2, 120.0, 1.0, 10.0)
    assert (elm.wells, elm.oil, elm.oil_share, elm.oil_year_ago) == (1, 30.0, 0.25, 10.0)
    assert got["2020-03-01", "operator", "HERON INC"].oil_year_ago == 10.0
    unknown = got["2020-04-01", "county", "UNKNOWN"]
    assert (unknown.gas, unknown.oil_share, unknown.oil_year_ago) == (0.0, None, None)


def test_report_moves_no_row_once_for_each_level(spark, monkeypatch):
    monkeypatch.setattr(reports, "ROWS_PER_PARTITION", 1, raising=False)
    dealt = exchanges(reports.production_report(panel(spark, [row()])))
    assert any("well_id" in d for d in dealt)
    assert not any("well_id" in d and "level" in d for d in dealt)


def test_short_numbers_rejoin_their_well_and_gaps_are_filled(spark):
    full, pool = "11-222-33333-00-00", reports.POOL_ID
    rows = [
        row(well_id=full, month_no=2.0, county="LATER", perf_interval=None, total_fluid=float("nan"), oil_per_perf_ft=None),
        row(well_id="11-222-33333", month_no=1.0, county=None, perf_interval=480.0, total_fluid=9.0),
        row(well_id=full, month_no=None, county="LAST", perf_interval=0.0),
        row(well_id=pool, county=None, oil_per_perf_ft=None),
        row(well_id=pool, county="POOL"),
        row(well_id="11-222-33333 ", county=None),
    ]
    before = reports.full_well_ids(panel(spark, rows))
    after = reports.merge_headers(before, reports.well_headers(before))
    got = sorted((r.well_id, r.month_no or 0, r.county or "", r.perf_interval, r.total_fluid, r.oil_per_perf_ft)
                 for r in after.collect())
    assert got == sorted([
        (full, 2.0, "LATER", 480.0, 9.0, 0.5), (full, 1.0, "LATER", 480.0, 9.0, 0.01), (full, 0, "LAST", 0.0, 7.1e4, 0.01),
        (pool, 1.0, "", 7300.0, 7.1e4, None), (pool, 1.0, "POOL", 7300.0, 7.1e4, 0.01),
        ("11-222-33333 ", 1.0, "", 7300.0, 7.1e4, 0.01)])
    again = reports.merge_headers(after, reports.well_headers(after))
    assert sorted(map(str, again.collect())) == sorted(map(str, after.collect()))


def test_rows_of_the_pool_are_spread_over_tasks(spark):
    rows = [row(well_id=reports.POOL_ID, oil=float(i), county=None) for i in range(80)] + [row(county=None), row(county="ELM")]
    before = panel(spark, rows)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    was = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = reports.merge_headers(before, reports.well_headers(before))
        got = merged.select("well_id", "county", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in was.items():
            spark.conf.set(k, v)
    pool = [r for r in got if r.well_id == reports.POOL_ID]
    assert len(pool) == 80 and all(r.county is None for r in pool) and len({r.task for r in pool}) > 4
    assert [r.county for r in got if r.well_id == "W1"] == ["ELM", "ELM"]

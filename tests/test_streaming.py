"""Streams end with the batch results and resume from their checkpoints."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from wellcast.operators import cleaning, features
from wellcast.plans import request_jobs
from wellcast.sources import tables
from wellcast.streaming import panel_streams, request_stream


def _split_table(src_file: str, out_dir: str, parts: int, seed: int, sort_by: str | None = None) -> list[str]:
    """Write the table's rows, shuffled (or sorted), as ``parts`` files of a table folder."""
    t = pq.read_table(src_file)
    df = t.to_pandas()
    df = df.sort_values(sort_by, kind="stable") if sort_by else df.sample(frac=1.0, random_state=seed)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    step = -(-len(df) // parts)
    for i in range(parts):
        chunk = df.iloc[i * step:(i + 1) * step]
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(type(t).from_pandas(chunk, schema=t.schema, preserve_index=False), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed(sf001, scratch):
    root = os.path.join(scratch, "feed")
    _split_table(os.path.join(sf001, "well_months.parquet"), os.path.join(root, "well_months.parquet"), 4, 1)
    _split_table(os.path.join(sf001, "advisor_requests.parquet"), os.path.join(root, "advisor_requests.parquet"),
                 3, 2, sort_by="received_at")
    return root


def test_stream_clean_panel_holds_no_batch_in_memory(spark, feed, scratch, monkeypatch):
    def persist(*_):
        raise AssertionError("a batch may be the whole panel")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert panel_streams.stream_clean_panel(spark, feed, output_dir=os.path.join(scratch, "stream-unheld")).count()


def test_stream_clean_panel_equals_batch_and_resumes(spark, feed, scratch):
    out = os.path.join(scratch, "stream-clean")
    streamed = panel_streams.stream_clean_panel(spark, feed, max_files=1, output_dir=out)
    batch = cleaning.clean_panel(tables.read_panel(spark, feed))
    assert_same_rows(streamed, batch.toPandas())
    again = panel_streams.stream_clean_panel(spark, feed, max_files=1, output_dir=out)
    assert again.count() == batch.count()


def test_late_file_updates_the_negative_rule(spark, feed, scratch):
    import pandas as pd
    src = os.path.join(scratch, "feed-late")
    wm = os.path.join(src, "well_months.parquet")
    files = _split_table(os.path.join(feed, "well_months.parquet", "part-000.parquet"), wm, 2, 3)
    out = os.path.join(scratch, "stream-late")
    panel_streams.stream_clean_panel(spark, src, output_dir=out)
    # An invented late row with negative water arrives after the first run.
    t = pq.read_table(files[0])
    late = t.slice(0, 1).to_pandas()
    late["water"] = -1.0
    late["production_type"] = "OIL"
    pq.write_table(type(t).from_pandas(pd.DataFrame(late), schema=t.schema, preserve_index=False),
                   os.path.join(wm, "part-late.parquet"))
    streamed = panel_streams.stream_clean_panel(spark, src, output_dir=out)
    batch = cleaning.clean_panel(tables.read_panel(spark, src))
    assert_same_rows(streamed, batch.toPandas())


def test_stream_first_year_target_equals_cohort(spark, feed, scratch):
    out = os.path.join(scratch, "stream-target")
    streamed = panel_streams.stream_first_year_target(spark, feed, max_files=1, output_dir=out)
    cohort = features.first_year_cohort(tables.read_panel(spark, feed)).select("well_id", "cum_oil_12mo")
    assert_same_rows(streamed, cohort.toPandas())


def test_stream_panel_audit_counts_every_row(spark, feed, scratch):
    out = os.path.join(scratch, "stream-audit")
    audit = panel_streams.stream_panel_audit(spark, feed, max_files=2, output_dir=out)
    total = tables.read_panel(spark, feed).count()
    assert audit.agg({"n_rows": "sum"}).collect()[0][0] == total
    assert audit.where("month is null").count() <= 1


def test_stream_scoring_equals_batch(spark, feed, scratch):
    out = os.path.join(scratch, "stream-score")
    streamed = request_stream.stream_score_requests(spark, feed, max_files=1, output_dir=out)
    batch = request_jobs.score_requests(spark, feed)
    assert_same_rows(streamed, batch.toPandas())
    assert streamed.select("request_id").distinct().count() == streamed.count()


def test_late_requests_are_answered_once_in_the_default_folder(spark, feed, scratch):
    src = os.path.join(scratch, "feed-requests")
    files = _split_table(os.path.join(feed, "advisor_requests.parquet", "part-002.parquet"),
                         os.path.join(src, "advisor_requests.parquet"), 1, 5)
    os.symlink(os.path.join(feed, "well_months.parquet"), os.path.join(src, "well_months.parquet"))
    first = request_stream.stream_score_requests(spark, src).count()
    # Older requests and a second delivery of the first file arrive after the newest ones.
    old = pq.read_table(os.path.join(feed, "advisor_requests.parquet", "part-000.parquet"))
    for name, table in (("part-old", old), ("part-again", pq.read_table(files[0]))):
        pq.write_table(table, os.path.join(src, "advisor_requests.parquet", f"{name}.parquet"))
    answers = request_stream.stream_score_requests(spark, src)
    asked = tables.read_requests(spark, src).select("request_id").distinct().count()
    assert answers.count() == answers.select("request_id").distinct().count() == asked > first

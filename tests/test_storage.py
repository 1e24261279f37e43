"""Derived-table locations and reuse of committed tables only."""

from __future__ import annotations

import os

from wellcast import storage


def test_only_committed_tables_are_reused(spark, scratch):
    path = os.path.join(scratch, "partial-table")
    os.makedirs(path, exist_ok=True)
    assert storage.path_exists(spark, path) and not storage.table_complete(spark, path)
    spark.range(3).write.mode("overwrite").parquet(path)
    assert storage.table_complete(spark, path)


def test_fingerprint_follows_the_inputs(spark, sf001, sf01):
    a = storage.table_path(spark, sf001, "x")
    assert a == storage.table_path(spark, sf001, "x")
    assert a != storage.table_path(spark, sf01, "x")
    assert a.startswith(storage.tables_root(spark))

"""Jobs over the model-tracking store and its logged feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast import storage
from wellcast.operators import runs
from wellcast.sources import tables

RUN_TABLES = ["model_runs", "run_importances"]


def _store_path(spark: SparkSession, source_dir: str) -> str:
    return storage.table_path(spark, source_dir, "model_runs", RUN_TABLES)


def refresh_run_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run store with current ``fi_`` metrics and best-model tags, written where the run jobs read it.

    It is written once for each state of the logged runs and importances.
    """
    path = _store_path(spark, source_dir)
    if storage.table_complete(spark, path):
        return spark.read.parquet(path)
    logged = tables.read_runs(spark, source_dir)
    return storage.write_table(runs.refresh(logged, tables.read_importances(spark, source_dir)), path)


def read_run_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refreshed run store where there is one, else the runs as logged."""
    path = _store_path(spark, source_dir)
    if storage.table_complete(spark, path):
        return spark.read.parquet(path)
    return tables.read_runs(spark, source_dir)


def best_run(
    spark: SparkSession,
    source_dir: str,
    experiment: str = "first_year_oil",
    metric: str = "test_r2",
    higher_is_better: bool = True,
) -> DataFrame:
    return runs.best_run(read_run_store(spark, source_dir), experiment, metric, higher_is_better)


def run_comparison(
    spark: SparkSession,
    source_dir: str,
    experiment: str = "first_year_oil",
    metric: str = "test_r2",
    higher_is_better: bool = True,
) -> DataFrame:
    return runs.run_comparison(read_run_store(spark, source_dir), experiment, metric, higher_is_better)


def tag_best_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each run is its experiment's best; the tag is also set in the run store."""
    return runs.tag_best_run(refresh_run_store(spark, source_dir))


def top_features(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return runs.top_features(tables.read_importances(spark, source_dir), k)


def importance_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top ten importances of every run as ``fi_`` metrics, which the run store then holds too.

    All importances are stored in the importances table.
    """
    imps = tables.read_importances(spark, source_dir)
    storage.write_table(imps.distinct(), storage.table_path(spark, source_dir, "importances", RUN_TABLES))
    refresh_run_store(spark, source_dir)
    return runs.importance_metrics(runs.top_features(imps, 10))

"""Queries over a model-tracking store: best run, comparisons, tags, importances.

The store is a table with one row per run; parameters, metrics and tags are
arrays of ``(key, value)`` structs.  A metric is read as the first entry with
its key.  All rankings are per experiment (or per run) windows over this
small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.schema import RUN_METRIC_KEYS


BEST_TAG = "best_model"


class RunNotFoundError(LookupError):
    """No experiment, run or candidate matches the request."""


def metric(name: str, col: str = "metrics") -> Column:
    """Value of the first entry with key ``name`` (null when absent)."""
    hits = F.filter(F.col(col), lambda e: e["key"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["value"]


def param(name: str, col: str = "params") -> Column:
    hits = F.filter(F.col(col), lambda e: e["key"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["value"]


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _order(value: Column, higher_is_better: bool) -> list[Column]:
    first = value.desc_nulls_last() if higher_is_better else value.asc_nulls_last()
    return [first, F.col("start_time").desc_nulls_last(), F.col("run_id").asc()]


def candidates(runs: DataFrame, experiment: str | None, metric_name: str) -> DataFrame:
    finished = runs.where(F.col("status") == "FINISHED")
    if experiment is not None:
        finished = finished.where(F.col("experiment") == experiment)
    value = metric(metric_name)
    return finished.withColumn("metric_value", value).where(_usable(F.col("metric_value")))


def best_run(
    runs: DataFrame,
    experiment: str = "first_year_oil",
    metric_name: str = "test_r2",
    higher_is_better: bool = True,
) -> DataFrame:
    """The best finished run of ``experiment``; raises when there is none."""
    if runs.where(F.col("experiment") == experiment).limit(1).count() == 0:
        raise RunNotFoundError(f"no experiment named {experiment!r}")
    cand = candidates(runs, experiment, metric_name)
    top = cand.orderBy(*_order(F.col("metric_value"), higher_is_better)).limit(1)
    rows = top.select("run_id", "model_name", "algorithm", "metric_value", "start_time").collect()
    if not rows:
        raise RunNotFoundError(f"experiment {experiment!r} has no finished run with metric {metric_name!r}")
    spark = runs.sparkSession
    return spark.createDataFrame(
        rows, "run_id string, model_name string, algorithm string, metric_value double, start_time timestamp"
    )


def run_comparison(
    runs: DataFrame,
    experiment: str = "first_year_oil",
    metric_name: str = "test_r2",
    higher_is_better: bool = True,
) -> DataFrame:
    finished = runs.where((F.col("status") == "FINISHED") & (F.col("experiment") == experiment))
    value = metric(metric_name)
    ranked_value = F.when(_usable(value), value)
    w = Window.partitionBy("experiment").orderBy(
        ranked_value.isNull().asc(),
        *_order(ranked_value, higher_is_better),
    )
    return finished.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "run_id",
        "model_name",
        "algorithm",
        *[metric(k).alias(k) for k in RUN_METRIC_KEYS],
    )


def tag_best_run(runs: DataFrame, metric_name: str = "test_r2") -> DataFrame:
    """For every run: whether it is its experiment's current best by ``metric_name``."""
    value = metric(metric_name)
    is_candidate = (F.col("status") == "FINISHED") & _usable(value)
    w = Window.partitionBy("experiment").orderBy(
        is_candidate.desc(), *_order(F.when(is_candidate, value), True)
    )
    return runs.select(
        "run_id",
        "experiment",
        ((F.row_number().over(w) == 1) & is_candidate).alias("best_model"),
    )


def top_features(importances: DataFrame, k: int | None = 10) -> DataFrame:
    rows = importances.select("run_id", "feature", "importance").distinct()
    w = Window.partitionBy("run_id").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = rows.select("run_id", F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def importance_metrics(top: DataFrame, *keep: str) -> DataFrame:
    """Run metrics ``fi_<feature>`` (spaces and slashes become underscores), 6 decimals."""
    return top.select(
        "run_id",
        *keep,
        F.concat(F.lit("fi_"), F.translate(F.col("feature"), " /", "__")).alias("metric_key"),
        F.bround(F.col("importance"), 6).alias("value"),
    )


def _by_key(entries: Column) -> Column:
    """The first entry of every key, in key order; entries without a key go."""
    named = F.filter(F.coalesce(entries, F.array()), lambda e: e["key"].isNotNull())
    keys = F.transform(named, lambda e: e["key"])
    return F.array_sort(F.filter(named, lambda e, i: F.array_position(keys, e["key"]) == i + 1))


def refresh(runs: DataFrame, importances: DataFrame, k: int = 10) -> DataFrame:
    """``runs`` with each run's top importances among its metrics and the best runs tagged.

    Current ``fi_`` metrics replace those stored before, and current
    ``best_model`` tags all earlier ones.  A second refresh changes nothing.
    """
    top = importance_metrics(top_features(importances, k), "rank").groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "metric_key", "value"))).alias("_top"))
    best = tag_best_run(runs).where("best_model").select("run_id", F.lit(True).alias("_best"))
    fi = F.transform("_top", lambda e: F.struct(e["metric_key"].alias("key"), e["value"].alias("value")))
    other = F.filter("metrics", lambda e: ~e["key"].startswith("fi_"))
    metrics = F.when(F.col("_top").isNull(), F.col("metrics")).otherwise(F.concat(fi, F.coalesce(other, F.array())))
    tag = F.array(F.struct(F.lit(BEST_TAG).alias("key"), F.lit("true").alias("value")))
    tags = F.coalesce(F.filter("tags", lambda e: e["key"] != BEST_TAG), F.array())
    return (
        runs.join(top, "run_id", "left").join(best, "run_id", "left")
        .withColumn("metrics", _by_key(metrics))
        .withColumn("tags", _by_key(F.when(F.col("_best"), F.concat(tags, tag)).otherwise(tags)))
        .select(*runs.columns)
    )

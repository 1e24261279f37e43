"""Batch advisor jobs over the request log.

Scoring loads one stored model and its preparation state once per job, builds
the feature vectors of every ready request with projections and vocabulary
joins, and scores them in one ``transform``.  Requests that cannot be scored
keep their status with a null prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import storage
from wellcast.functions.text import norm
from wellcast.operators import requests, runs, transforms
from wellcast.plans import exploration_jobs, model_jobs, prep_jobs
from wellcast.sources import tables

SCORED_COLUMNS = ["request_id", "status", "missing", "prediction_bbl", "prediction_kbbl"]


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.parse_replies(tables.read_requests(spark, source_dir))


def parse_request_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.parsed_view(_parsed(spark, source_dir))


def route_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.route(_parsed(spark, source_dir)).select("request_id", "status", "missing")


def derive_early_features(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = _parsed(spark, source_dir).where(~F.col("parse_error") & ~F.col("off_topic") & ~F.col("greeting"))
    return requests.derive_early(parsed).select("request_id", *requests.DERIVED_FIELDS)


class ScoringContext:
    """A stored model and the preparation state it was trained with, loaded once."""

    def __init__(self, spark: SparkSession, source_dir: str, run_id: str | None = None):
        self.run_id = run_id or model_jobs.default_model_run(spark, source_dir)
        mdir = model_jobs.model_dir(spark, source_dir, self.run_id)
        self.model = model_jobs.load_model(spark, source_dir, self.run_id)
        state_table = storage.reliable_checkpoint(spark.read.parquet(f"{mdir}/state"))
        self.state = transforms.PreparationState.from_table(state_table)


def ready_features(state: transforms.PreparationState, routed: DataFrame, fill: str = "zero") -> DataFrame:
    ready = requests.derive_early(routed.where(F.col("status") == "predict"))
    return requests.request_features(ready, state.medians, state.moments, state.vocabularies, fill)


def build_request_features(spark: SparkSession, source_dir: str, fill: str = "zero") -> DataFrame:
    state = prep_jobs.stored_state(spark, source_dir)
    return ready_features(state, requests.route(_parsed(spark, source_dir)), fill)


def _scored(ctx: ScoringContext, derived: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and prediction of routed requests; only those ready to predict get one.

    All requests pass through the model, so none has to be joined back.
    """
    state = ctx.state
    vectors = requests.request_features(derived, state.medians, state.moments, state.vocabularies,
                                        keep=["status", "missing", *keep])
    barrels = F.when(F.col("status") == "predict", F.expm1("prediction"))
    return ctx.model.transform(vectors).select(
        "request_id", "status", "missing", barrels.alias("prediction_bbl"),
        (barrels / 1000.0).alias("prediction_kbbl"), *keep)


def score(ctx: ScoringContext, request_rows: DataFrame) -> DataFrame:
    """Status, missing fields and prediction for every request in ``request_rows``."""
    return _scored(ctx, requests.derive_early(requests.route(requests.parse_replies(request_rows))))


def score_requests(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Score the whole request log with one stored model; the result is written as a table."""
    ctx = ScoringContext(spark, source_dir, run_id)
    scored = score(ctx, tables.read_requests(spark, source_dir))
    path = storage.table_path(spark, source_dir, "scored_requests", ["well_months", "advisor_requests"])
    return storage.write_table(scored, path)


def explanation_context(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Facts behind each prediction: fields, derived values, top features and benchmarks."""
    ctx = ScoringContext(spark, source_dir, run_id)
    routed = requests.route(_parsed(spark, source_dir)).where(F.col("status") == "predict")
    imps = model_jobs.read_importances(spark, source_dir).where(F.col("run_id") == ctx.run_id)
    top3 = [r["feature"] for r in runs.top_features(imps, 3).orderBy("rank").collect()]
    bench = stored_benchmarks(spark, source_dir).collect()[0]
    fields = ["lateral_length", "total_proppant", "total_fluid", "perf_interval", "reservoir", "landing_zone",
              "oil_month_1", "oil_month_2", "oil_month_3"]
    supplied = F.to_json(F.struct(*[F.col(c) for c in fields]))
    derived_only = F.to_json(F.struct(*[
        F.when(F.col(f"_given_{k}").isNull(), F.col(k)).alias(k) for k in requests.DERIVED_FIELDS
    ]))
    facts = requests.derive_early(routed).withColumns({"supplied": supplied, "derived": derived_only})
    return _scored(ctx, facts, "supplied", "derived").select(
        "request_id", "prediction_bbl", "prediction_kbbl", "supplied", "derived",
        F.array(*[F.lit(f) for f in top3]).cast("array<string>").alias("top_features"),
        *[F.lit(bench[k]).cast("double").alias(k) for k in ("p25", "p50", "p75", "p90", "mean", "max")],
    )


def stored_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort benchmarks of these inputs, computed from the panel once and then reused."""
    path = storage.table_path(spark, source_dir, "cohort_benchmarks")
    if storage.table_complete(spark, path):
        return spark.read.parquet(path)
    return storage.write_table(exploration_jobs.cohort_benchmarks(spark, source_dir), path)


def response_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.response_text(score_requests(spark, source_dir))


def extract_request_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well fields read straight from the message text, reservoirs matched to the panel's names."""
    names = tables.read_panel(spark, source_dir).select(norm("reservoir").alias("name")).where("name <> ''").distinct()
    return requests.extract_fields(tables.read_requests(spark, source_dir), names)


__all__ = [
    "parse_request_json", "route_requests", "derive_early_features", "build_request_features",
    "score_requests", "explanation_context", "response_text", "extract_request_fields", "stored_benchmarks",
]

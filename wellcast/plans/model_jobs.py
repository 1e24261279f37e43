"""Training, evaluation and scoring jobs.

The run store lives under the shared ``wellcast`` folder of the input's
fingerprint: a runs table in the same layout as a tracking store, an
importances table, the shared split and one folder per run holding the fitted
model and a copy of the preparation state it was trained with.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import storage
from wellcast.operators import modeling, runs
from wellcast.operators.modeling import CONFIGS_BY_NAME, SWEEP_CONFIGS, ModelConfig
from wellcast.plans import prep_jobs
from wellcast.schema import FEATURE_DISPLAY_NAMES, MODEL_FEATURES, RUN_SCHEMA, TARGET, IMPORTANCE_SCHEMA

log = logging.getLogger(__name__)

EXPERIMENT = "first_year_oil"
DEFAULT_MODEL = "random_forest_baseline"
TEST_SIZE = 0.2
SEED = 42
TRIM_P = 0.99


def _path(spark: SparkSession, source_dir: str, name: str) -> str:
    return storage.table_path(spark, source_dir, name)


def runs_path(spark, source_dir):
    return _path(spark, source_dir, "runs")


def model_dir(spark: SparkSession, source_dir: str, run_id: str) -> str:
    return _path(spark, source_dir, f"models/{run_id}")


# --- stand-in predictions for the metric jobs --------------------------------


def standin_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """actual = cum_oil_12mo, predicted = 2 * cum_oil_6mo for wells with both."""
    wells = prep_jobs.well_features(spark, source_dir)
    return wells.where(F.col(TARGET).isNotNull() & F.col("cum_oil_6mo").isNotNull()).select(
        "well_id", F.col(TARGET).alias("actual"), (F.col("cum_oil_6mo") * 2.0).alias("predicted")
    )


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.regression_metrics(standin_predictions(spark, source_dir))


def residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.residuals(standin_predictions(spark, source_dir))


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.quality_gate(standin_predictions(spark, source_dir))


# --- trim and split --------------------------------------------------------


def trim_target_quantile(spark: SparkSession, source_dir: str, p: float = TRIM_P) -> DataFrame:
    prepared = prep_jobs.ml_ready_table(spark, source_dir)
    return modeling.trim_target_quantile(prepared, p).select("well_id", TARGET, "cap")


def train_test_split(spark: SparkSession, source_dir: str, test_size: float = TEST_SIZE,
                     seed: int = SEED) -> DataFrame:
    trimmed = trim_target_quantile(spark, source_dir)
    return modeling.train_test_split(trimmed, test_size, seed)


def shared_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The split every run of this input uses, computed once and stored."""
    path = _path(spark, source_dir, "split")
    if storage.table_complete(spark, path):
        return spark.read.parquet(path)
    return storage.write_table(train_test_split(spark, source_dir), path)


def training_data(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prep_jobs.ml_ready_table(spark, source_dir)
    trimmed = modeling.trim_target_quantile(prepared, TRIM_P).drop("cap")
    trimmed = storage.reliable_checkpoint(trimmed)
    data = modeling.training_frame(trimmed).join(shared_split(spark, source_dir), "well_id")
    return storage.reliable_checkpoint(modeling.placed(data, trimmed.count()))


# --- one run ---------------------------------------------------------------


def _kv(items: dict) -> list[tuple[str, str]]:
    return [(str(k), str(v)) for k, v in items.items()]


def _write_entry(df: DataFrame, table_path: str, run_id: str) -> None:
    """Add one run's rows to a store table; each run owns a sub-folder, so concurrent runs never collide."""
    df.write.mode("overwrite").parquet(f"{table_path}/{run_id}")


def read_store(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All rows of a store table written by ``_write_entry`` (empty when none)."""
    if not storage.path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_path}/*")


def read_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_store(spark, runs_path(spark, source_dir), RUN_SCHEMA)


def read_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_store(spark, _path(spark, source_dir, "importances"), IMPORTANCE_SCHEMA)


def fit_and_log(spark: SparkSession, source_dir: str, config: ModelConfig, data: DataFrame,
                experiment: str = EXPERIMENT, features: list[str] = MODEL_FEATURES) -> tuple[str, list]:
    """Fit one configuration to ``features`` on the shared split, store the model and log the run."""
    algo = config.normalized_algorithm()
    train = data.where(F.col("split") == "train")
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t0 = time.perf_counter()
    model = modeling.build_pipeline(config, features).fit(train)
    fit_seconds = time.perf_counter() - t0
    scored = modeling.predict_barrels(model, data, keep=("split",))
    metrics_rows = modeling.regression_metrics(
        scored.withColumnRenamed(TARGET, "actual"), group_cols=["split"]
    ).collect()
    run_id = uuid.uuid4().hex
    mdir = model_dir(spark, source_dir, run_id)
    modeling.save_model(spark, model, f"{mdir}/model")
    spark.read.parquet(prep_jobs.state_path(spark, source_dir)).write.mode("overwrite").parquet(f"{mdir}/state")
    names = [FEATURE_DISPLAY_NAMES.get(c, c) for c in features]
    imps = modeling.feature_importances(model, names)
    if imps:
        _write_entry(spark.createDataFrame([(run_id, f, float(v)) for f, v in imps], IMPORTANCE_SCHEMA),
                     _path(spark, source_dir, "importances"), run_id)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metric_items = []
    for r in metrics_rows:
        for k in ("r2", "mae", "rmse", "mape"):
            if r[k] is not None:
                metric_items.append((f"{r['split']}_{k}", float(r[k])))
    metric_items.append(("fit_time_sec", round(fit_seconds, 3)))
    for f, v in imps[:10]:
        metric_items.append(("fi_" + f.replace(" ", "_").replace("/", "_"), round(float(v), 6)))
    n_split = {r["split"]: int(r["n"]) for r in metrics_rows}
    fixed = {
        "test_size": TEST_SIZE, "random_state": SEED, "log_transform": True, "outlier_cap_pct": TRIM_P,
        "n_train": n_split.get("train", 0), "n_test": n_split.get("test", 0),
        "n_features": len(features), "algorithm": algo,
        "features": ",".join(names),
    }
    params = dict(config.params)
    params.update(fixed)
    record = (
        run_id, experiment, "FINISHED", start, end, config.name, algo,
        _kv(params), metric_items, _kv({"model_name": config.name, "algorithm": algo,
             "data_version": storage.source_fingerprint(spark, source_dir, ["well_months"])}),
    )
    _write_entry(spark.createDataFrame([record], RUN_SCHEMA), runs_path(spark, source_dir), run_id)
    return run_id, metrics_rows


def _metric_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows,
        "run_id string, model_name string, algorithm string, split string, n bigint, "
        "mae double, rmse double, r2 double, mape double",
    )


def train_one_run(spark: SparkSession, source_dir: str, config: ModelConfig | None = None) -> DataFrame:
    """Fit one configuration (by default the baseline forest) and report both splits."""
    config = config or CONFIGS_BY_NAME[DEFAULT_MODEL]
    algo = config.normalized_algorithm()
    data = training_data(spark, source_dir)
    run_id, rows = fit_and_log(spark, source_dir, config, data)
    out = [(run_id, config.name, algo, r["split"], r["n"], r["mae"], r["rmse"], r["r2"], r["mape"])
           for r in sorted(rows, key=lambda r: r["split"] != "train")]
    return _metric_frame(spark, out)


def model_sweep(spark: SparkSession, source_dir: str, configs: list[ModelConfig] | None = None,
                parallelism: int = 6) -> DataFrame:
    """Train every configuration on one shared split and report the best by test R squared."""
    configs = configs or SWEEP_CONFIGS
    for c in configs:
        c.normalized_algorithm()
    data = training_data(spark, source_dir)
    # Independent fits run as concurrent Spark jobs on the same cluster, the
    # costliest first so the longest fit starts at once.
    def cost(c: ModelConfig) -> float:
        return float(c.params.get("n_estimators", 100)) * float(c.params.get("max_depth", 3))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {c.name: pool.submit(fit_and_log, spark, source_dir, c, data)
                   for c in sorted(configs, key=cost, reverse=True)}
        results = [(c, futures[c.name].result()) for c in configs]
    rows = []
    for c, (run_id, metrics_rows) in results:
        test = next((r for r in metrics_rows if r["split"] == "test"), None)
        rows.append((c.name, c.normalized_algorithm(), run_id,
                     test["mae"] if test else None, test["rmse"] if test else None,
                     test["r2"] if test else None, test["mape"] if test else None))
    tag_store(spark, source_dir)
    sweep_ids = [r[2] for r in rows]
    store = read_runs(spark, source_dir).where(F.col("run_id").isin(sweep_ids))
    best = runs.best_run(store, EXPERIMENT, "test_r2", True).collect()[0]["run_id"]
    return spark.createDataFrame(
        [r + (r[2] == best,) for r in rows],
        "model_name string, algorithm string, run_id string, mae double, rmse double, r2 double, "
        "mape double, is_best boolean",
    )


def model_sweep_report(spark: SparkSession, source_dir: str, configs: list[ModelConfig] | None = None) -> DataFrame:
    """Train every configuration and return what the run store then says about the runs."""
    swept = model_sweep(spark, source_dir, configs)
    logged = read_runs(spark, source_dir).join(swept.select("run_id", "is_best"), "run_id")
    return logged.select(
        "model_name", "algorithm", "run_id", runs.param("data_version", "tags").alias("data_version"),
        F.array(*[F.lit(c) for c in MODEL_FEATURES]).alias("feature_list"),
        *[runs.metric(f"test_{m}").alias(m) for m in ("mae", "rmse", "r2", "mape")], "is_best")


def tag_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move the best-model tag to each experiment's best run, in the run's own record."""
    current = read_runs(spark, source_dir)
    tags = storage.write_table(runs.tag_best_run(current), _path(spark, source_dir, "run_tags"))
    tagged = F.exists("tags", lambda t: t["key"] == runs.BEST_TAG)
    moved = current.join(tags.select("run_id", "best_model"), "run_id").where(tagged != F.col("best_model"))
    for record in moved.collect():  # at most two runs of each experiment
        others = [t for t in record["tags"] if t["key"] != runs.BEST_TAG]
        values = {**record.asDict(), "tags": others + [(runs.BEST_TAG, "true")] * record["best_model"]}
        row = spark.createDataFrame([tuple(values[c] for c in RUN_SCHEMA.names)], RUN_SCHEMA)
        _write_entry(row, runs_path(spark, source_dir), record["run_id"])
    return tags


# --- stored models -----------------------------------------------------------


def load_model(spark: SparkSession, source_dir: str, run_id: str):
    """The fitted model of a run."""
    model = modeling.load_model(spark, f"{model_dir(spark, source_dir, run_id)}/model")
    if model is None:
        raise runs.RunNotFoundError(f"no stored model for run {run_id!r}")
    return model


def default_model_run(spark: SparkSession, source_dir: str, model_name: str = DEFAULT_MODEL) -> str:
    """Run id of the latest stored run of ``model_name``, training one when there is none."""
    path = runs_path(spark, source_dir)
    if storage.path_exists(spark, path):
        rows = (
            read_runs(spark, source_dir)
            .where((F.col("model_name") == model_name) & (F.col("status") == "FINISHED"))
            .orderBy(F.col("start_time").desc(), F.col("run_id"))
            .select("run_id").limit(1).collect()
        )
        if rows and storage.table_complete(spark, f"{model_dir(spark, source_dir, rows[0][0])}/model/metadata"):
            return rows[0][0]
    result = train_one_run(spark, source_dir, CONFIGS_BY_NAME[model_name])
    return result.first()["run_id"]


def evaluate_saved_model(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Metrics of a stored model over the whole stored model-ready table (not a hold-out score)."""
    if run_id is None:
        path = runs_path(spark, source_dir)
        if not storage.path_exists(spark, path):
            raise runs.RunNotFoundError(f"no experiment named {EXPERIMENT!r}")
        run_id = runs.best_run(read_runs(spark, source_dir), EXPERIMENT).first()["run_id"]
    model = load_model(spark, source_dir, run_id)
    prepared = prep_jobs.ml_ready_table(spark, source_dir)
    scored = modeling.predict_barrels(model, prepared).withColumnRenamed(TARGET, "actual")
    scored = storage.reliable_checkpoint(scored)
    storage.write_table(modeling.residuals(scored), _path(spark, source_dir, f"residuals/{run_id}"))
    return modeling.regression_metrics(scored).select(F.lit(run_id).alias("run_id"), "*")


def evaluate_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the best stored run, training the default model first if the store is empty."""
    default_model_run(spark, source_dir)
    return evaluate_saved_model(spark, source_dir, None)


def predict_wells(spark: SparkSession, source_dir: str, run_id: str | None = None,
                  prepared: DataFrame | None = None) -> DataFrame:
    """Predicted first-year oil in barrels for every prepared well."""
    run_id = run_id or default_model_run(spark, source_dir)
    model = load_model(spark, source_dir, run_id)
    wells = prepared if prepared is not None else prep_jobs.ml_ready_table(spark, source_dir)
    return modeling.predict_barrels(model, wells).select(
        "well_id", F.col("predicted").alias("predicted_cum_oil_12mo")
    )

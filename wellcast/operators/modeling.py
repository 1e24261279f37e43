"""Training data, tree regressors and error metrics.

Models learn ``ln(1 + cum_oil_12mo)`` from the 18 prepared features with
random forests or boosted trees, trained on executors.  Predictions are turned back to
barrels with ``exp(x) - 1`` before any metric.  The split is a seeded hash
order of the well key, so it is reproducible for any partitioning, and its
exact test size comes from a distributed global rank.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.ranking import exact_quantiles, global_row_rank
from wellcast.operators.boosting import BoostedTrees, Boosting, BoostingParams
from wellcast.operators.forest import Forest, ForestParams
from wellcast.schema import MODEL_FEATURES, TARGET
from wellcast.storage import table_complete

ALGORITHMS = ("random_forest", "gradient_boosting", "xgboost")


class UnknownAlgorithmError(ValueError):
    """The configuration names an algorithm this engine cannot train."""


@dataclass
class ModelConfig:
    """One regressor configuration: a name, an algorithm and its hyperparameters."""

    name: str
    algorithm: str
    params: dict = field(default_factory=dict)

    def normalized_algorithm(self) -> str:
        algo = (self.algorithm or "").strip().lower()
        if algo not in ALGORITHMS:
            raise UnknownAlgorithmError(f"unknown algorithm {self.algorithm!r}; expected one of {ALGORITHMS}")
        return algo


# The project's six configurations.
SWEEP_CONFIGS = [
    ModelConfig("random_forest_baseline", "random_forest",
                {"n_estimators": 200, "max_depth": 12, "min_samples_leaf": 4, "max_features": "sqrt",
                 "random_state": 42}),
    ModelConfig("random_forest_deep", "random_forest",
                {"n_estimators": 500, "max_depth": 20, "min_samples_leaf": 2, "max_features": 0.6,
                 "random_state": 42}),
    ModelConfig("gradient_boosting_conservative", "gradient_boosting",
                {"n_estimators": 300, "learning_rate": 0.05, "max_depth": 4, "min_samples_leaf": 10,
                 "subsample": 0.8, "random_state": 42}),
    ModelConfig("gradient_boosting_aggressive", "gradient_boosting",
                {"n_estimators": 500, "learning_rate": 0.10, "max_depth": 6, "min_samples_leaf": 5,
                 "subsample": 0.9, "random_state": 42}),
    ModelConfig("xgboost_tuned", "xgboost",
                {"n_estimators": 600, "learning_rate": 0.05, "max_depth": 6, "min_child_weight": 5,
                 "subsample": 0.8, "colsample_bytree": 0.7, "reg_alpha": 0.1, "reg_lambda": 1.0,
                 "random_state": 42}),
    ModelConfig("xgboost_deep", "xgboost",
                {"n_estimators": 800, "learning_rate": 0.03, "max_depth": 8, "min_child_weight": 3,
                 "subsample": 0.85, "colsample_bytree": 0.8, "reg_alpha": 0.0, "reg_lambda": 0.5,
                 "random_state": 42}),
]
CONFIGS_BY_NAME = {c.name: c for c in SWEEP_CONFIGS}

WELLS_PER_PARTITION = 50_000


def columns_of_node(value: str | float | None, n_features: int) -> int:
    """How many features a node may split on: all, their square root or a share."""
    if value in (None, "all"):
        return n_features
    if value in ("auto", "sqrt"):
        return math.ceil(math.sqrt(n_features)) if value == "sqrt" else math.ceil(n_features / 3)
    return max(1, math.ceil(float(value) * n_features))


def training_partitions(wells: int) -> int:
    """Partitions of a training set, from its size alone."""
    return max(4, -(-wells // WELLS_PER_PARTITION))


def placed(data: DataFrame, wells: int) -> DataFrame:
    """``data`` with every row in a place that only its ``well_id`` and the number of wells decide.

    Bins are laid out from quantiles of each partition, so a fixed seed repeats a fit
    only where the partitions are the same again, on any number of cores.
    """
    return data.repartition(training_partitions(wells), "well_id").sortWithinPartitions("well_id")


def boosting_params(config: ModelConfig) -> BoostingParams:
    """The configuration's settings by the names that either kind of boosting gives them."""
    p = config.params
    return BoostingParams(
        rounds=int(p.get("n_estimators", 100)), rate=float(p.get("learning_rate", 0.1)), depth=int(p.get("max_depth", 3)),
        least_child=float(p.get("min_child_weight", p.get("min_samples_leaf", 1))), subsample=float(p.get("subsample", 1.0)),
        columns=float(p.get("colsample_bytree", 1.0)), alpha=float(p.get("reg_alpha", 0.0)),
        reg_lambda=float(p.get("reg_lambda", 0.0)), seed=int(p.get("random_state", 42)))


def forest_params(config: ModelConfig, n_features: int) -> ForestParams:
    p = config.params
    return ForestParams(
        trees=int(p.get("n_estimators", 100)), depth=int(p.get("max_depth", 5)),
        least_child=int(p.get("min_samples_leaf", 1)), columns=columns_of_node(p.get("max_features", "auto"), n_features),
        seed=int(p.get("random_state", 42)))


def training_frame(prepared: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Features, label ``ln(1 + target)`` and the key, in a deterministic row placement."""
    return prepared.select(
        "well_id", *[F.col(c).cast("double").alias(c) for c in features],
        F.col(TARGET).cast("double").alias(TARGET),
        F.log1p(F.col(TARGET)).alias("label"),
    )


def build_pipeline(config: ModelConfig, features: list[str] = MODEL_FEATURES) -> Pipeline | Boosting:
    """What ``fit`` turns training rows into a model with."""
    if config.normalized_algorithm() != "random_forest":
        return Boosting(features, boosting_params(config))
    return Pipeline(stages=[Forest(features, forest_params(config, len(features)))])


def save_model(spark: SparkSession, model: PipelineModel | BoostedTrees, path: str) -> None:
    if isinstance(model, BoostedTrees):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel | BoostedTrees | None:
    """The model stored whole at ``path``, if there is one."""
    if table_complete(spark, f"{path}/features"):
        return BoostedTrees.load(spark, path)
    return PipelineModel.load(path) if table_complete(spark, f"{path}/metadata") else None


def predict_barrels(model: PipelineModel | BoostedTrees, prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``well_id``, the target when present, ``keep`` and ``predicted`` = exp(model output) - 1."""
    scored = model.transform(prepared)
    columns = ["well_id", *([TARGET] if TARGET in prepared.columns else []), *keep]
    return scored.select(*columns, F.expm1(F.col("prediction")).alias("predicted"))


def feature_importances(model: PipelineModel | BoostedTrees, names: list[str]) -> list[tuple[str, float]]:
    values = (model if isinstance(model, BoostedTrees) else model.stages[-1]).importances
    return sorted(zip(names, values), key=lambda kv: (-kv[1], kv[0]))


# ---------------------------------------------------------------------------
# Trim and split
# ---------------------------------------------------------------------------


def target_cap(prepared: DataFrame, p: float = 0.99) -> float | None:
    rows = exact_quantiles(prepared, TARGET, {"cap": p}).collect()
    return rows[0]["cap"] if rows else None


def trim_target_quantile(prepared: DataFrame, p: float = 0.99) -> DataFrame:
    """Wells whose target is at most the ``p`` quantile of all targets; nothing is clipped."""
    cap = target_cap(prepared, p)
    kept = prepared.where(F.col(TARGET) <= F.lit(cap)) if cap is not None else prepared.limit(0)
    return kept.withColumn("cap", F.lit(cap).cast("double"))


def split_key(seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col("well_id"))


def train_test_split(wells: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``well_id, split``: exactly ceil(test_size * n) wells are 'test'."""
    keyed = wells.select("well_id", split_key(seed).alias("_h"))
    n = keyed.count()
    n_test = int(math.ceil(test_size * n))
    ranked = global_row_rank(keyed, ["_h", "well_id"], rank_col="_r")
    return ranked.select(
        "well_id", F.when(F.col("_r") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


# ---------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------


def metric_columns(actual: str = "actual", predicted: str = "predicted", rounded: bool = True) -> list[Column]:
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    n = F.count(F.lit(1))
    ss_res = F.sum(err * err)
    ss_tot = F.var_pop(a) * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - ss_res / ss_tot)
    )
    mae = F.avg(F.abs(err))
    rmse = F.sqrt(F.avg(err * err))
    mape = F.lit(100.0) * F.avg(F.when(a > 0, F.abs(err) / a))
    if rounded:
        return [
            n.cast("long").alias("n"),
            F.bround(mae, 2).alias("mae"),
            F.bround(rmse, 2).alias("rmse"),
            F.bround(r2, 4).alias("r2"),
            F.bround(mape, 2).alias("mape"),
        ]
    return [n.cast("long").alias("n"), mae.alias("mae"), rmse.alias("rmse"), r2.alias("r2"), mape.alias("mape")]


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       group_cols: list[str] | None = None) -> DataFrame:
    cols = metric_columns(actual, predicted)
    if group_cols:
        return scored.groupBy(*group_cols).agg(*cols)
    return scored.agg(*cols)


def residuals(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return scored.select(
        "well_id",
        a.alias("actual"),
        p.alias("predicted"),
        (p - a).alias("residual"),
        (a / 1000.0).alias("actual_k"),
        (p / 1000.0).alias("predicted_k"),
        ((p - a) / 1000.0).alias("residual_k"),
    )


def quality_gate(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                 min_r2: float = 0.60, max_rmse_ratio: float = 0.40,
                 test_min_r2: float = 0.50, test_max_mape: float = 40.0) -> DataFrame:
    m = scored.agg(
        *metric_columns(actual, predicted)[3:],
        *[c.alias("_raw_" + name) for c, name in zip(metric_columns(actual, predicted, rounded=False)[2:3], ["rmse"])],
        F.avg(actual).alias("_mean"),
    )
    ratio = F.try_divide(F.col("_raw_rmse"), F.col("_mean"))
    return m.select(
        "r2",
        "mape",
        ratio.alias("rmse_ratio"),
        F.coalesce((F.col("r2") >= min_r2) & (ratio <= max_rmse_ratio), F.lit(False)).alias("passes_config"),
        F.coalesce((F.col("r2") >= test_min_r2) & (F.col("mape") <= test_max_mape), F.lit(False)).alias(
            "passes_tests"
        ),
    )

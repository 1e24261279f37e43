"""Preparation jobs: the model-ready per-well table and its fitted state.

``build_ml_ready_table`` fits medians, vocabularies and scaling statistics on
all qualifying wells, saves them as one state table and writes the model-ready
table, replacing earlier ones.  ``apply_ml_ready_table`` prepares a new batch
of wells with a stored state instead of fitting one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import storage
from wellcast.operators import cleaning, features, transforms
from wellcast.schema import TARGET
from wellcast.sources import tables

log = logging.getLogger(__name__)


def well_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.well_features(cleaning.clean_panel(tables.read_panel(spark, source_dir)))


def state_path(spark: SparkSession, source_dir: str) -> str:
    return storage.table_path(spark, source_dir, "prep_state")


def ml_ready_path(spark: SparkSession, source_dir: str) -> str:
    return storage.table_path(spark, source_dir, "ml_ready")


def fit_and_save_state(spark: SparkSession, source_dir: str, wells: DataFrame | None = None) -> DataFrame:
    wells = wells if wells is not None else well_features(spark, source_dir)
    state = transforms.fit_state(wells)
    return storage.write_table(state.to_table(), state_path(spark, source_dir))


def transform_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted state (codes, medians, means, scales) written as a reusable table."""
    return fit_and_save_state(spark, source_dir)


def build_ml_ready_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, save the state and write the model-ready table; returns the stored table."""
    wells = storage.reliable_checkpoint(well_features(spark, source_dir))
    state_table = fit_and_save_state(spark, source_dir, wells)
    state = transforms.PreparationState.from_table(state_table)
    prepared = transforms.transform(wells, state, keep_positive_target=False)
    kept = prepared.where(F.col(TARGET) > 0)
    out = storage.write_table(kept, ml_ready_path(spark, source_dir))
    dropped = wells.count() - out.count()
    log.info("build_ml_ready_table: %d wells dropped for a null or zero target", dropped)
    save_state_views(spark, source_dir, state_table, dropped)
    return out


def save_state_views(spark: SparkSession, source_dir: str, state_table: DataFrame, dropped: int) -> None:
    """The state as a vocabulary table (column, label, code), a scaler table and the drop report."""
    vocab = state_table.where(F.col("kind") == "code").select(
        "column", "label", F.col("value").cast("int").alias("code")
    )
    vocab.write.mode("overwrite").parquet(storage.table_path(spark, source_dir, "vocabularies"))
    scalars = state_table.where(F.col("kind") != "code").groupBy("column").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("value"))).alias(k) for k in ("median", "mean", "scale")]
    )
    scalars.write.mode("overwrite").parquet(storage.table_path(spark, source_dir, "scalers"))
    spark.createDataFrame([("null_or_zero_target", int(dropped))], "reason string, wells bigint").write.mode(
        "overwrite"
    ).parquet(storage.table_path(spark, source_dir, "ml_ready_report"))


def ml_ready_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored model-ready table, built first when absent."""
    path = ml_ready_path(spark, source_dir)
    if storage.table_complete(spark, path) and storage.table_complete(spark, state_path(spark, source_dir)):
        return spark.read.parquet(path)
    return build_ml_ready_table(spark, source_dir)


def stored_state(spark: SparkSession, source_dir: str) -> transforms.PreparationState:
    ml_ready_table(spark, source_dir)
    return transforms.PreparationState.from_table(spark.read.parquet(state_path(spark, source_dir)))


def apply_ml_ready_table(spark: SparkSession, source_dir: str, split_year: int = 2018) -> DataFrame:
    """Prepare the wells first produced in or after ``split_year`` with the state fitted before it.

    Medians are recomputed on the new batch; vocabularies, means and scales
    are the fitted batch's.  Nothing is saved.
    """
    wells = storage.reliable_checkpoint(well_features(spark, source_dir))
    fitted = wells.where(F.col("vintage_year") < split_year)
    new = wells.where(F.col("vintage_year") >= split_year)
    state = transforms.fit_state(fitted)
    state = transforms.PreparationState.from_table(storage.reliable_checkpoint(state.to_table()))
    new_medians = transforms.compute_medians(transforms._as_double(new))
    return transforms.transform(new, state, medians=new_medians, unseen="error")

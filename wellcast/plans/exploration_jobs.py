"""Exploration jobs: data-quality profiles of the raw panel and cohort statistics.

Every job reads the tables in ``source_dir`` and returns a DataFrame.  The
profiles run on the panel as stored (or after the exploration's row rules);
the cohort statistics run on the wells of ``first_year_cohort``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import storage
from wellcast.functions.text import company_name
from wellcast.operators import cleaning, cohort_stats, features, profiling
from wellcast.plans import panel_jobs
from wellcast.schema import PANEL_DOUBLE_COLUMNS, PANEL_TEXT_COLUMNS, VOLUME_COLUMNS
from wellcast.sources import tables

DESCRIBED_COLUMNS = [c for c in PANEL_DOUBLE_COLUMNS]


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_panel(spark, source_dir)


def _cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored cohort of these inputs; it is built from the panel where there is none."""
    path = storage.table_path(spark, source_dir, "cohort")
    if storage.table_complete(spark, path):
        return spark.read.parquet(path)
    return panel_jobs.first_year_cohort_table(spark, source_dir)


def _valid_volume_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel(spark, source_dir).where(cleaning.volumes_valid())


def _exploration_kept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with valid volumes and positive days (any production type)."""
    return _valid_volume_rows(spark, source_dir).where(F.col("days") > 0)


# --- profiles of the raw panel ---------------------------------------------


def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.dataset_overview(_panel(spark, source_dir), "well_id", "production_date")


def dataset_overview_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.dataset_overview(_panel(spark, source_dir), "well_id", "production_date", approx=True)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_profile(tables.read_panel_raw(spark, source_dir))


def top_missing_columns(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return profiling.top_missing_columns(null_profile(spark, source_dir), k=k)


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_rows(tables.read_panel_raw(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_numeric(_panel(spark, source_dir), DESCRIBED_COLUMNS)


def describe_numeric_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_numeric(_panel(spark, source_dir), DESCRIBED_COLUMNS, approx=True)


def negative_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.negative_audit(_panel(spark, source_dir), VOLUME_COLUMNS)


def days_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.days_audit(_valid_volume_rows(spark, source_dir))


def categorical_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.categorical_summary(_exploration_kept(spark, source_dir), PANEL_TEXT_COLUMNS)


def value_counts(
    spark: SparkSession,
    source_dir: str,
    column: str = "reservoir",
    k: int | None = 15,
    include_null: bool = False,
) -> DataFrame:
    return profiling.value_counts(_exploration_kept(spark, source_dir), column, k, include_null)


def preview_rows(
    spark: SparkSession, source_dir: str, n: int = 5, condition: Column | None = None
) -> DataFrame:
    raw = tables.read_panel_raw(spark, source_dir)
    cond = condition if condition is not None else (F.col("days") == 0)
    return profiling.preview_rows(raw, cond, n)


def _oil_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.exploration_rows(_panel(spark, source_dir))


def decline_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.decline_curve(_oil_rows(spark, source_dir))


def decline_curve_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.decline_curve(_oil_rows(spark, source_dir), approx=True)


def restatement_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.restatement_audit(_panel(spark, source_dir))


# --- cohort statistics ------------------------------------------------------


def available_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.available_features(_cohort(spark, source_dir))


def box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.box_summary(_cohort(spark, source_dir))


def reservoir_ranking(
    spark: SparkSession, source_dir: str, min_wells: int = 30, k: int = 15
) -> DataFrame:
    return cohort_stats.reservoir_ranking(_cohort(spark, source_dir), min_wells, k)


def cohort_by_operator(spark: SparkSession, source_dir: str, min_wells: int = 30, k: int = 15) -> DataFrame:
    """Operators ranked by median first-year oil, whatever the spelling of their names."""
    panel = _panel(spark, source_dir).withColumn("operator", company_name("operator"))
    wells = storage.reliable_checkpoint(features.cohort_with_years(panel, statics=["operator"]))
    return cohort_stats.target_ranking(wells, "operator", min_wells, k)


def landing_zone_box(spark: SparkSession, source_dir: str, min_wells: int = 20) -> DataFrame:
    return cohort_stats.landing_zone_box(_cohort(spark, source_dir), min_wells)


def vintage_trend(spark: SparkSession, source_dir: str, first: int = 2005, last: int = 2024) -> DataFrame:
    years = storage.reliable_checkpoint(features.cohort_with_years(_panel(spark, source_dir)))
    return cohort_stats.vintage_trend(years, first, last)


def quantile_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.quantile_bins(_cohort(spark, source_dir))


def histogram(spark: SparkSession, source_dir: str, bins: int = 80) -> DataFrame:
    return cohort_stats.histogram(_cohort(spark, source_dir), bins)


def qq_normal(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.qq_normal(_cohort(spark, source_dir))


def skewness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.skewness_report(_cohort(spark, source_dir))


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.iqr_outliers(_cohort(spark, source_dir))


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.target_correlation(_cohort(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.correlation_matrix(_cohort(spark, source_dir))


def top_wells(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return cohort_stats.top_wells(_cohort(spark, source_dir), k)


def cohort_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_stats.cohort_benchmarks(_cohort(spark, source_dir))


def sample_rows(spark: SparkSession, source_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    return cohort_stats.sample_rows(_cohort(spark, source_dir), n, seed)


def linear_trend(spark: SparkSession, source_dir: str, x: str = "total_proppant") -> DataFrame:
    return cohort_stats.linear_trend(_cohort(spark, source_dir), x)


def pearson_test(spark: SparkSession, source_dir: str, x: str = "lateral_length") -> DataFrame:
    return cohort_stats.pearson_test(_cohort(spark, source_dir), x)

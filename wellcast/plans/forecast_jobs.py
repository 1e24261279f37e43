"""Forecasts built on the training data: ranges, young wells, planned wells, and how well they hold over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast import storage
from wellcast.functions.ranking import exact_quantiles
from wellcast.operators import cleaning, decline, drift, features, modeling, requests, transforms
from wellcast.operators.modeling import CONFIGS_BY_NAME, ModelConfig
from wellcast.plans import model_jobs, prep_jobs, request_jobs
from wellcast.schema import TARGET
from wellcast.sources import tables

#: What is decided before a well is drilled.
DESIGN_FEATURES = ["total_proppant", "total_fluid", "perf_interval", "lateral_length", "reservoir", "landing_zone"]
RANGE_CONFIG = CONFIGS_BY_NAME["gradient_boosting_conservative"]
RANGE = {"low": 0.1, "mid": 0.5, "high": 0.9}
CALIBRATED = 4  # one training well of so many sets the ranges instead of the model
KNOWN_MONTHS = 3


def _write(df: DataFrame, source_dir: str, name: str) -> DataFrame:
    return storage.write_table(df, storage.table_path(df.sparkSession, source_dir, name))


def prediction_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """A low, middle and high estimate (10, 50 and 90 percent) of each test well's first-year oil.

    A quarter of the training wells is kept out of the fit; how far the model misses
    them sets the ranges.  The model, the misses (``interval_offsets``) and the share
    of test wells inside their range (``interval_coverage``) are stored.
    """
    data = model_jobs.training_data(spark, source_dir)
    train = data.where("split = 'train'")
    aside = F.pmod(F.xxhash64(F.lit("range"), "well_id"), F.lit(CALIBRATED)) == 0
    model = modeling.build_pipeline(RANGE_CONFIG).fit(train.where(~aside))
    modeling.save_model(spark, model, storage.table_path(spark, source_dir, "models/intervals"))
    misses = model.transform(train.where(aside)).select((F.col("label") - F.col("prediction")).alias("miss"))
    offsets = _write(exact_quantiles(misses, "miss", RANGE), source_dir, "interval_offsets").first()
    scored = model.transform(data.where("split = 'test'"))
    out = _write(scored.select("well_id", TARGET, *[
        F.expm1(F.col("prediction") + F.lit(float(offsets[name]) if offsets else 0.0)).alias(name) for name in RANGE]),
        source_dir, "intervals")
    inside = F.col(TARGET).between(F.col("low"), F.col("high"))
    _write(out.agg(F.count("*").alias("wells"), F.avg(inside.cast("double")).alias("inside"),
                   F.avg((F.col(TARGET) < F.col("mid")).cast("double")).alias("below_mid")), source_dir, "interval_coverage")
    return out


def _forecast(spark: SparkSession, source_dir: str, run_id: str, months: DataFrame) -> DataFrame:
    """``well_id`` and ``predicted`` first-year oil from filled month cells, by a stored run."""
    state = transforms.PreparationState.from_table(
        spark.read.parquet(f"{model_jobs.model_dir(spark, source_dir, run_id)}/state"))
    prepared = transforms.transform(
        features.engineer_features(months), state, unseen="first", keep_positive_target=False)
    return modeling.predict_barrels(model_jobs.load_model(spark, source_dir, run_id), prepared).select("well_id", "predicted")


def forecast_young_wells(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """First-year oil expected of every well with less than a year of production.

    Months to come count as 0.85 times the month before.  The error of the same
    forecast for test wells, of which only the first three months are read, is
    stored as ``young_forecast_error``.
    """
    run_id = run_id or model_jobs.default_model_run(spark, source_dir)
    clean = cleaning.clean_panel(tables.read_panel(spark, source_dir))
    oil = [F.col(f"oil_month_{m}") for m in features.MONTHS[:11]]
    reported = sum((c.isNotNull().cast("int") for c in oil), F.lit(0))
    so_far = sum((F.coalesce(c, F.lit(0.0)) for c in oil), F.lit(0.0))
    young = storage.reliable_checkpoint(
        features.well_aggregate(clean, 0, below=12).withColumn("months_reported", reported)
        .withColumn("oil_to_date", so_far).where("months_reported > 0"))
    expected = _forecast(spark, source_dir, run_id, features.continue_months(young, 11))
    out = _write(young.join(expected, "well_id").select(
        "well_id", "months_reported", "oil_to_date",
        F.greatest("predicted", "oil_to_date").alias("forecast_cum_oil_12mo")), source_dir, "young_forecasts")

    held = model_jobs.shared_split(spark, source_dir).where("split = 'test'").select("well_id")
    known = features.well_aggregate(clean).join(held, "well_id")
    first_year = features.engineer_features(known).select("well_id", F.col(TARGET).alias("actual"))
    started = known.where(F.coalesce(*oil[:KNOWN_MONTHS]).isNotNull())
    blind = _forecast(spark, source_dir, run_id, features.continue_months(started, KNOWN_MONTHS))
    _write(modeling.regression_metrics(blind.join(first_year, "well_id")), source_dir, "young_forecast_error")
    return out


def vintage_backtest(spark: SparkSession, source_dir: str, cut: int = 2018,
                     config: ModelConfig = CONFIGS_BY_NAME[model_jobs.DEFAULT_MODEL]) -> DataFrame:
    """How a model of wells first produced before ``cut`` predicts those of each later year, beside a naive guess."""
    wells = storage.reliable_checkpoint(
        prep_jobs.well_features(spark, source_dir).where(F.col("vintage_year").isNotNull() & (F.col(TARGET) > 0)))
    earlier = modeling.trim_target_quantile(wells.where(F.col("vintage_year") < cut), model_jobs.TRIM_P).drop("cap")
    fitted = transforms.fit_state(earlier).to_table()
    state = transforms.PreparationState.from_table(storage.reliable_checkpoint(fitted))
    train = storage.reliable_checkpoint(modeling.training_frame(transforms.transform(earlier, state, unseen="first")))
    median = exact_quantiles(train, TARGET, {"median": 0.5}).first()
    later = wells.where(F.col("vintage_year") >= cut)
    if median is None:
        return spark.createDataFrame([], "vintage_year int, n bigint, mae double, rmse double, r2 double, mape double, naive_mae double")
    model = modeling.build_pipeline(config).fit(modeling.placed(train, train.count()))
    scored = modeling.predict_barrels(model, transforms.transform(later, state, unseen="first"))
    scored = scored.join(later.select("well_id", "vintage_year"), "well_id").withColumnRenamed(TARGET, "actual")
    naive = F.avg(F.abs(F.col("actual") - F.lit(median["median"]))).alias("naive_mae")
    return scored.groupBy("vintage_year").agg(*modeling.metric_columns(), naive)


def _design_model(spark: SparkSession, source_dir: str) -> request_jobs.ScoringContext:
    """A model of completion design alone, logged as experiment ``predrill`` with its features and test metrics."""
    config = ModelConfig("design_boosting", "gradient_boosting", RANGE_CONFIG.params)
    run_id, _ = model_jobs.fit_and_log(
        spark, source_dir, config, model_jobs.training_data(spark, source_dir), "predrill", DESIGN_FEATURES)
    return request_jobs.ScoringContext(spark, source_dir, run_id)


def _planned_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = requests.parse_replies(tables.read_requests(spark, source_dir))
    return storage.reliable_checkpoint(requests.route(parsed).where("status = 'predict'"))


def _predict_designs(context: request_jobs.ScoringContext, designs: DataFrame, *keep: str) -> DataFrame:
    """``request_id``, the ``keep`` columns and predicted barrels of each design."""
    state = context.state
    rows = requests.request_features(
        requests.derive_early(designs), state.medians, state.moments, state.vocabularies, "median", keep)
    return context.model.transform(rows.select("request_id", *keep, *DESIGN_FEATURES)).select(
        "request_id", *keep, F.expm1("prediction").alias("prediction_bbl"))


def predrill_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-year oil of each planned well in the request log, from its design alone."""
    planned = _planned_wells(spark, source_dir)
    predicted = _predict_designs(_design_model(spark, source_dir), planned)
    return planned.select("request_id", "lateral_length", "total_proppant", "reservoir").join(predicted, "request_id")


def rank_completion_designs(
    spark: SparkSession, source_dir: str, factors: Sequence[float] = (0.5, 0.75, 1.0, 1.25, 1.5),
    run_id: str | None = None,
) -> DataFrame:
    """Each planned well under smaller and larger proppant and fluid volumes, the best design marked.

    ``gain_bbl`` is the difference from the design as planned.  ``run_id`` names a
    stored design model; without one a new model is fitted.
    """
    context = request_jobs.ScoringContext(spark, source_dir, run_id) if run_id else _design_model(spark, source_dir)
    scales = F.array(*[F.lit(float(f)) for f in sorted({*factors, 1.0})])
    usual_fluid = F.lit(context.state.medians.get("total_fluid"))
    designs = (
        _planned_wells(spark, source_dir)
        .withColumn("proppant_factor", F.explode(scales)).withColumn("fluid_factor", F.explode(scales))
        .withColumn("total_proppant", F.col("total_proppant") * F.col("proppant_factor"))
        .withColumn("total_fluid", F.coalesce("total_fluid", usual_fluid) * F.col("fluid_factor"))
        .withColumns({"proppant": F.col("total_proppant"), "fluid": F.col("total_fluid")}))
    predicted = _predict_designs(context, designs, "proppant_factor", "fluid_factor", "proppant", "fluid")
    oil, pair = F.col("prediction_bbl"), ["proppant_factor", "fluid_factor"]
    request = Window.partitionBy("request_id")  # one row for each pair of factors
    planned = F.max(F.when((F.col(pair[0]) == 1) & (F.col(pair[1]) == 1), oil)).over(request)
    ranked = predicted.select(
        "request_id", *pair, F.col("proppant").alias("total_proppant"), F.col("fluid").alias("total_fluid"), oil,
        (oil - planned).alias("gain_bbl"))
    asked = [F.col(c).isin([float(f) for f in factors]) for c in pair]
    return ranked.where(asked[0] & asked[1]).withColumn(
        "is_best", F.row_number().over(request.orderBy(oil.desc(), *pair)) == 1)


def fit_decline_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decline curve of every well with a year of production and its yield in 30 years, written as a table."""
    rows = cleaning.clean_panel(tables.read_panel(spark, source_dir))
    return _write(decline.decline_curves(rows), source_dir, "decline_curves")


def feature_drift(spark: SparkSession, source_dir: str, split_year: int = 2018, threshold: float = 0.5) -> DataFrame:
    """Which numeric features of wells first produced in or after ``split_year`` have moved from the earlier ones."""
    wells = storage.reliable_checkpoint(prep_jobs.well_features(spark, source_dir))

    def part(condition: Column) -> DataFrame:
        return transforms._as_double(wells.where(condition))

    fitted = transforms.fit_state(part(F.col("vintage_year") < split_year))
    new = part(F.col("vintage_year") >= split_year)
    filled = transforms.impute(new, transforms.compute_medians(new)).where(F.col(TARGET) > 0)
    return drift.feature_drift(storage.reliable_checkpoint(filled), fitted, threshold)

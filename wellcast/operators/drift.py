"""How far the features of newer wells have moved from those a preparation state was fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.functions.ranking import exact_quantiles
from wellcast.operators.profiling import unpivot_values
from wellcast.operators.transforms import PreparationState
from wellcast.schema import NUMERIC_FEATURES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def feature_drift(wells: DataFrame, state: PreparationState, threshold: float = 0.5) -> DataFrame:
    """One row per numeric feature: its fitted statistics, those of ``wells``, and the shift between them.

    ``wells`` has filled, unscaled features.  ``shift`` is the change of the mean in
    fitted standard deviations, and ``shifted`` marks one beyond ``threshold``.
    Without wells or without a fitted statistic the values are null and
    ``shifted`` is false.
    """
    spark = wells.sparkSession
    now = wells.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in NUMERIC_FEATURES]).first()
    means = spark.createDataFrame(
        [(c, now["n"], state.moments[c][0], state.medians.get(c), state.moments[c][1], now[c])
         for c in NUMERIC_FEATURES],
        "feature string, n bigint, fitted_mean double, fitted_median double, fitted_scale double, mean double")
    quartiles = exact_quantiles(
        unpivot_values(wells, NUMERIC_FEATURES, name="feature"), "value", QUARTILES, ["feature"]).drop("n")
    shift = (F.col("mean") - F.col("fitted_mean")) / F.col("fitted_scale")
    return means.join(quartiles, "feature", "left").select(
        *means.columns, *QUARTILES, shift.alias("shift"),
        F.coalesce(F.abs(shift) > threshold, F.lit(False)).alias("shifted"))

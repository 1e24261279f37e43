"""Column names, types and the project's fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Panel columns in export order, with their Spark types.
PANEL_FIELDS = [
    ("well_id", T.StringType()),
    ("production_date", T.DateType()),
    ("month_no", T.DoubleType()),
    ("oil", T.DoubleType()),
    ("gas", T.DoubleType()),
    ("water", T.DoubleType()),
    ("boe", T.DoubleType()),
    ("days", T.DoubleType()),
    ("oil_per_perf_ft", T.DoubleType()),
    ("production_type", T.StringType()),
    ("well_status", T.StringType()),
    ("reservoir", T.StringType()),
    ("landing_zone", T.StringType()),
    ("total_proppant", T.DoubleType()),
    ("total_fluid", T.DoubleType()),
    ("perf_interval", T.DoubleType()),
    ("lateral_length", T.DoubleType()),
    ("operator", T.StringType()),
    ("county", T.StringType()),
    ("reported_at", T.TimestampType()),
    ("remarks", T.StringType()),
]
PANEL_COLUMNS = [name for name, _ in PANEL_FIELDS]
PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])
PANEL_DOUBLE_COLUMNS = [n for n, t in PANEL_FIELDS if isinstance(t, T.DoubleType)]
PANEL_TEXT_COLUMNS = [n for n, t in PANEL_FIELDS if isinstance(t, T.StringType)]

# Headers of the original monthly CSV export, mapped to panel column names.
SOURCE_HEADERS = {
    "API/UWI": "well_id",
    "Monthly Production Date": "production_date",
    "Producing Month Number": "month_no",
    "Monthly Oil": "oil",
    "Monthly Gas": "gas",
    "Monthly Water": "water",
    "Monthly BOE": "boe",
    "Days": "days",
    "Monthly Oil Per perforated Ft": "oil_per_perf_ft",
    "Production Type": "production_type",
    "Well Status": "well_status",
    "Reservoir": "reservoir",
    "DI Landing Zone": "landing_zone",
    "Total Proppant": "total_proppant",
    "Total Fluid": "total_fluid",
    "Gross Perforated Interval": "perf_interval",
    "DI Lateral Length": "lateral_length",
    "Operator Company Name": "operator",
    "County": "county",
    "Reported At": "reported_at",
    "Remarks": "remarks",
}

VOLUME_COLUMNS = ["oil", "gas", "water", "boe"]

# Production types that count as oil wells (after normalisation).
OIL_PRODUCTION_TYPES = ["OIL", "O&G", "OIL & GAS"]

# Completion attributes of a well.
COMPLETION_COLUMNS = ["total_proppant", "total_fluid", "perf_interval", "lateral_length"]

# Static attributes carried onto the per-well feature table (first known value).
STATIC_COLUMNS = COMPLETION_COLUMNS + [
    "reservoir",
    "landing_zone",
    "production_type",
    "well_status",
    "operator",
]

CATEGORICAL_FEATURES = ["reservoir", "landing_zone", "production_type", "well_status"]

# The 14 numeric model features, in model order.
NUMERIC_FEATURES = [
    "total_proppant",
    "total_fluid",
    "perf_interval",
    "lateral_length",
    "oil_month_1",
    "oil_month_2",
    "oil_month_3",
    "cum_oil_3mo",
    "cum_oil_6mo",
    "peak_monthly_oil",
    "decline_rate_m1_to_m6",
    "avg_gor_12mo",
    "oil_per_perf_ft_m1",
    "vintage_year",
]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGET = "cum_oil_12mo"

# Names of the model features as they appear in the source export and in
# logged feature importances.
FEATURE_DISPLAY_NAMES = {
    "total_proppant": "Total Proppant",
    "total_fluid": "Total Fluid",
    "perf_interval": "Gross Perforated Interval",
    "lateral_length": "DI Lateral Length",
    "reservoir": "Reservoir",
    "landing_zone": "DI Landing Zone",
    "production_type": "Production Type",
    "well_status": "Well Status",
}

UNKNOWN = "UNKNOWN"

# Column order of the per-well feature table.
WELL_FEATURE_COLUMNS = [
    "well_id",
    "oil_month_1",
    "oil_month_2",
    "oil_month_3",
    "cum_oil_3mo",
    "cum_oil_6mo",
    "cum_oil_12mo",
    "peak_monthly_oil",
    "decline_rate_m1_to_m6",
    "avg_gor_12mo",
    "oil_per_perf_ft_m1",
    "total_proppant",
    "total_fluid",
    "perf_interval",
    "lateral_length",
    "reservoir",
    "landing_zone",
    "production_type",
    "well_status",
    "operator",
    "vintage_year",
]

# Numeric columns that preparation imputes with medians: the 14 features and the target.
IMPUTED_COLUMNS = NUMERIC_FEATURES[:]
IMPUTED_COLUMNS.insert(NUMERIC_FEATURES.index("cum_oil_6mo") + 1, TARGET)

# Metric keys of a logged run, in report order.
RUN_METRIC_KEYS = [
    "test_r2",
    "test_mae",
    "test_rmse",
    "test_mape",
    "train_r2",
    "train_mae",
    "train_rmse",
    "train_mape",
    "fit_time_sec",
]

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("experiment", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("algorithm", T.StringType(), True),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
            True,
        ),
        T.StructField(
            "metrics",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())]
                )
            ),
            True,
        ),
        T.StructField(
            "tags",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
            True,
        ),
    ]
)

IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("importance", T.DoubleType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("reply", T.StringType(), True),
    ]
)

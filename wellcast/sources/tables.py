"""Typed readers for the project's tables.

Every reader uses an explicit schema, so a file with a drifting or inferred
type fails loudly instead of silently changing the plan.  Parquet scans keep
predicate pushdown and column pruning: callers select and filter after reading
and Catalyst moves both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcast.functions.text import nan_to_null, strip_ws
from wellcast.schema import (
    IMPORTANCE_SCHEMA,
    PANEL_COLUMNS,
    PANEL_FIELDS,
    PANEL_SCHEMA,
    REQUEST_SCHEMA,
    RUN_SCHEMA,
    SOURCE_HEADERS,
)


def table_file(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_panel_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly panel exactly as stored (NaN kept)."""
    return spark.read.schema(PANEL_SCHEMA).parquet(table_file(source_dir, "well_months"))


def typed_panel(raw: DataFrame) -> DataFrame:
    """Map source headers to column names and coerce every column to its type.

    Numbers that are NaN or unparseable text become null; dates and text dates
    become the first day of their month; text is kept byte for byte.
    """
    renamed = raw
    for header, name in SOURCE_HEADERS.items():
        if header in renamed.columns and header != name:
            renamed = renamed.withColumnRenamed(header, name)
    cols = []
    present = set(renamed.columns)
    for name, dtype in PANEL_FIELDS:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        src_type = renamed.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.DoubleType):
            if isinstance(src_type, T.StringType):
                c = strip_ws(c).try_cast("double")
            elif not isinstance(src_type, T.DoubleType):
                c = c.try_cast("double")
            c = nan_to_null(c)
        elif isinstance(dtype, T.DateType):
            if isinstance(src_type, T.StringType):
                s = strip_ws(c)
                c = F.coalesce(
                    F.try_to_date(s, "yyyy-MM-dd"),
                    F.try_to_date(s, "M/d/yyyy"),
                    F.try_to_date(s, "yyyy-MM"),
                    F.try_to_date(s, "M/d/yyyy H:mm"),
                )
            elif not isinstance(src_type, T.DateType):
                c = c.cast("date")
            c = F.trunc(c, "month")
        elif isinstance(dtype, T.TimestampType):
            if isinstance(src_type, T.StringType):
                c = F.try_to_timestamp(strip_ws(c))
            elif not isinstance(src_type, T.TimestampType):
                c = c.cast("timestamp")
        else:
            if not isinstance(src_type, T.StringType):
                c = c.cast("string")
        cols.append(c.alias(name))
    return renamed.select(*cols)


def read_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed monthly panel: NaN and unparseable numbers are null."""
    return typed_panel(read_panel_raw(spark, source_dir))


#: Cells of an export that mean "no value", exactly as written here.
MISSING_CELLS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_monthly_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read a headed monthly CSV export with an explicit all-text schema, then type it.

    Large files are split over tasks.  With ``line_breaks`` quoted cells may hold
    line breaks; a file then cannot be split, so export such data in several files.
    """
    header = spark.read.option("header", True).csv(path).columns
    text_schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    reader = spark.read.schema(text_schema).option("header", True).option("escape", '"')
    if line_breaks:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    cells = {h: F.col(f"`{h}`") for h in header}
    return typed_panel(reader.csv(path).select(
        *[F.when(~c.isin(MISSING_CELLS), c).alias(h) for h, c in cells.items()]))


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_file(source_dir, "advisor_requests"))


def read_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(table_file(source_dir, "model_runs"))


def read_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(IMPORTANCE_SCHEMA).parquet(table_file(source_dir, "run_importances"))


__all__ = [
    "PANEL_COLUMNS",
    "read_panel",
    "read_panel_raw",
    "typed_panel",
    "read_monthly_csv",
    "read_requests",
    "read_runs",
    "read_importances",
    "table_file",
]

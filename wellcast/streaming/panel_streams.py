"""Structured Streaming jobs over the monthly production feed.

Rows arrive as Parquet files in any order and batch size.  Each job keeps a
checkpoint, so a restart resumes without losing or repeating input, and every
micro-batch writes its output under a folder named by its batch id
(overwriting on replay), which makes the sinks idempotent.

* ``stream_clean_panel`` stages rows that pass the row-local rules and keeps
  a tiny running count of volume patterns (at most 81 groups).  The data-
  dependent negative-volume rule is resolved from those counts whenever the
  cleaned panel is read, so it always reflects every arrived row.
* ``stream_first_year_target`` and ``stream_panel_audit`` are stateful
  aggregations in update mode; each batch appends the changed keys to a
  change log, and the current table is the latest entry per key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import storage
from wellcast.operators import cleaning
from wellcast.operators.cleaning import NegativeRule, resolve_negative_rule
from wellcast.schema import PANEL_COLUMNS, PANEL_SCHEMA, VOLUME_COLUMNS
from wellcast.sources.tables import typed_panel


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath, fs = storage._hadoop_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def read_table_stream(spark: SparkSession, source_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a table stored as ``<source_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def stream_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Where a job keeps its progress and output: one place for each source path, whatever files arrive there."""
    source = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{storage.tables_root(spark)}/streams/{source}/{job}"


def _run(query_builder, checkpoint: str, trigger: dict | None):
    trig = trigger or {"availableNow": True}
    q = query_builder.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        q.awaitTermination()
    return q


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def _read_batches(spark: SparkSession, out_dir: str, schema_ddl: str) -> DataFrame:
    if not storage.path_exists(spark, out_dir):
        return spark.createDataFrame([], schema_ddl + ", batch bigint")
    return spark.read.option("basePath", out_dir).parquet(out_dir)


# ---------------------------------------------------------------------------
# Cleaned panel
# ---------------------------------------------------------------------------

PATTERN_DDL = "s_oil string, s_gas string, s_water string, s_boe string, n bigint"


def _state(c: str):
    col = F.col(c)
    return F.when(col.isNull(), F.lit("null")).when(col < 0, F.lit("neg")).otherwise(F.lit("ok"))


def stream_clean_panel(
    spark: SparkSession, source_dir: str, trigger: dict | None = None, max_files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the cleaning stream over the feed and return the current cleaned panel."""
    root = output_dir or stream_root(spark, source_dir, "clean_panel")
    rows_dir, patterns_dir = f"{root}/rows", f"{root}/patterns"
    feed = typed_panel(read_table_stream(spark, source_dir, "well_months", PANEL_SCHEMA, max_files))
    typed = cleaning.type_rule(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.where(cleaning.days_rule() & cleaning.month_rule()).select(*PANEL_COLUMNS)
        staged.write.mode("overwrite").parquet(f"{rows_dir}/batch={batch_id}")
        patterns = batch.groupBy(*[_state(c).alias(f"s_{c}") for c in VOLUME_COLUMNS]).agg(
            F.count(F.lit(1)).alias("n")
        )
        patterns.write.mode("overwrite").parquet(f"{patterns_dir}/batch={batch_id}")

    _run(typed.writeStream.foreachBatch(write), f"{root}/_checkpoint", trigger)
    return current_clean_panel(spark, root)


def current_rule(spark: SparkSession, root: str) -> NegativeRule:
    pats = _read_batches(spark, f"{root}/patterns", PATTERN_DDL)
    rows = pats.groupBy(*[f"s_{c}" for c in VOLUME_COLUMNS]).agg(F.sum("n").alias("n")).collect()
    return resolve_negative_rule([(tuple(r[f"s_{c}"] for c in VOLUME_COLUMNS), int(r["n"])) for r in rows])


def current_clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned panel over every row that has arrived so far."""
    rule = current_rule(spark, root)
    staged_dir = f"{root}/rows"
    if not storage.path_exists(spark, staged_dir):
        return spark.createDataFrame([], PANEL_SCHEMA)
    staged = spark.read.schema(PANEL_SCHEMA).option("basePath", staged_dir).parquet(staged_dir)
    return staged.where(rule.predicate()).select(*PANEL_COLUMNS)


# ---------------------------------------------------------------------------
# Change-log aggregations
# ---------------------------------------------------------------------------


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The most recent change-log entry of every key (keys may be null)."""
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_first_year_target(
    spark: SparkSession, source_dir: str, trigger: dict | None = None, max_files: int | None = None,
    output_dir: str | None = None, min_rows: int = 12,
) -> DataFrame:
    """Maintain each well's first-year oil; wells enter once their twelfth first-year row arrives."""
    root = output_dir or stream_root(spark, source_dir, "first_year_target")
    changes_dir = f"{root}/changes"
    feed = typed_panel(read_table_stream(spark, source_dir, "well_months", PANEL_SCHEMA, max_files))
    first_year = cleaning.exploration_rows(feed).where((F.col("month_no") >= 1) & (F.col("month_no") <= 12))
    agg = first_year.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("n_first_year"), F.sum("oil").alias("cum_oil_12mo")
    )
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_writer(changes_dir)),
         f"{root}/_checkpoint", trigger)
    changes = _read_batches(spark, changes_dir, "well_id string, n_first_year bigint, cum_oil_12mo double")
    latest = latest_per_key(changes, ["well_id"], ["n_first_year", "cum_oil_12mo"])
    return latest.where(F.col("n_first_year") >= min_rows).select("well_id", "cum_oil_12mo")


AUDIT_COLUMNS = ["n_rows", "negative_oil", "negative_gas", "negative_water", "negative_boe", "invalid_days"]


def stream_panel_audit(
    spark: SparkSession, source_dir: str, trigger: dict | None = None, max_files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Running row, negative-volume and invalid-day counts per production month."""
    root = output_dir or stream_root(spark, source_dir, "panel_audit")
    changes_dir = f"{root}/changes"
    feed = typed_panel(read_table_stream(spark, source_dir, "well_months", PANEL_SCHEMA, max_files))
    d = F.col("days")
    agg = feed.groupBy(F.col("production_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c) < 0, 1)).alias(f"negative_{c}") for c in VOLUME_COLUMNS],
        F.count(F.when(d.isNull() | (d <= 0), 1)).alias("invalid_days"),
    )
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_writer(changes_dir)),
         f"{root}/_checkpoint", trigger)
    ddl = "month date, " + ", ".join(f"{c} bigint" for c in AUDIT_COLUMNS)
    changes = _read_batches(spark, changes_dir, ddl)
    return latest_per_key(changes, ["month"], AUDIT_COLUMNS)


__all__ = [
    "stream_clean_panel",
    "current_clean_panel",
    "stream_first_year_target",
    "stream_panel_audit",
    "read_table_stream",
]

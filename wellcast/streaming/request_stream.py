"""Score advisor requests as they arrive.

Requests may arrive in any order and again.  Every micro-batch leaves out the
requests that earlier batches have answered, so each is answered once however late
it comes; a batch that is replayed overwrites its own answers.
The model and its preparation state are loaded once when the stream starts;
every micro-batch is scored with them and appended to the results table
under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.plans.request_jobs import SCORED_COLUMNS, ScoringContext, score
from wellcast.schema import REQUEST_SCHEMA
from wellcast.streaming.panel_streams import _read_batches, _run, read_table_stream, stream_root


def stream_score_requests(
    spark: SparkSession, source_dir: str, run_id: str | None = None, trigger: dict | None = None,
    max_files: int | None = None, output_dir: str | None = None,
) -> DataFrame:
    """Answer each request once and return every answer so far."""
    root = output_dir or stream_root(spark, source_dir, "score_requests")
    results_dir = f"{root}/results"
    ctx = ScoringContext(spark, source_dir, run_id)
    feed = read_table_stream(spark, source_dir, "advisor_requests", REQUEST_SCHEMA, max_files)
    ddl = "request_id bigint, status string, missing array<string>, prediction_bbl double, prediction_kbbl double"

    def write(batch: DataFrame, batch_id: int) -> None:
        answered = _read_batches(spark, results_dir, ddl).where(F.col("batch") < batch_id).select("request_id")
        new = batch.dropDuplicates(["request_id"]).join(answered, "request_id", "left_anti")
        score(ctx, new.select(*batch.columns)).write.mode("overwrite").parquet(f"{results_dir}/batch={batch_id}")

    _run(feed.writeStream.foreachBatch(write), f"{root}/_checkpoint", trigger)
    answers = _read_batches(spark, results_dir, ddl)
    return answers.select(*SCORED_COLUMNS).where(F.col("request_id").isNotNull())

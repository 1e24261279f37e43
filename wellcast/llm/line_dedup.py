"""Lines that repeat earlier text, found by overlapping windows of lines.

A single repeated line is often harmless; a run of lines that appears again is a
copied block.  Every run of ``window`` consecutive lines is hashed, a window that
occurs anywhere earlier (smaller ``doc_id``, then smaller line number) is a repeat,
and the lines under all repeats of a document are removed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Hash, first and last line number of each run of ``window`` lines, blank lines passed over."""
    hashed = F.transform(_lines(F.col("text")), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(F.trim(line)).alias("hash")))
    solid = docs.select("doc_id", F.filter(hashed, lambda x: x.hash != F.xxhash64(F.lit(""))).alias("solid"))
    starts = F.sequence(F.lit(0), F.size("solid") - window)

    def run(i: Column) -> Column:
        lines = [F.get("solid", i + n) for n in range(window)]
        return F.struct(F.xxhash64(*[x.hash for x in lines]).alias("hash"),
                        lines[0].at.alias("first"), lines[-1].at.alias("last"))

    return solid.where(F.size("solid") >= window).select(
        "doc_id", F.explode(F.transform(starts, run)).alias("w")).select("doc_id", "w.*")


def repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Line numbers (from 0) that repeated windows cover: ``doc_id``, ``lines``.

    Where a block repeats within one document and overlaps its own first
    occurrence, the lines of that first occurrence stay.
    """
    found = _windows(docs, window)
    origin = found.groupBy("hash").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("origin")).where("n > 1")
    begin = F.when(F.col("doc_id") == F.col("origin.doc_id"), F.greatest(
        "first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return (
        found.join(origin, "hash")
        .where(F.struct("doc_id", "first", "last") > F.col("origin"))
        .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence(begin, "last")))).alias("lines"))
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with repeated blocks cut from ``text``, and counts ``n_lines`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; every row and every other column is
    kept.  Texts with fewer than ``window`` solid lines have no window and stay
    as they are, as do null and empty texts.  A text whose lines are all repeats
    becomes empty.
    """
    covered = repeated_lines(docs, window).select(
        F.col("doc_id").alias("_doc"), F.col("lines").alias("_repeats"))
    lines = F.col("_lines")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeats"))
    kept = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return (
        docs.join(covered, docs["doc_id"] == covered["_doc"], "left")
        .withColumn("_lines", _lines(F.col("text")))
        .withColumn("n_lines", F.when(F.coalesce("text", F.lit("")) == "", 0).otherwise(F.size(lines)))
        .withColumn("n_removed", F.coalesce(F.size("_repeats"), F.lit(0)))
        .withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(kept))
        .drop("_doc", "_repeats", "_lines")
    )

"""Documents drawn in proportion to how much they resemble a target text set.

Runs of words fall into hashed buckets.  A bucket's gain is how much commoner it is in
the target than in the corpus, on a log scale; a document's weight is the mean gain of
its runs.  Adding Gumbel noise to the weights and taking the highest sums draws without
replacement, in proportion to the weights' exponentials.

Exact ranks come from parallel sorting by regular sampling: every partition sorts its
own rows and gives keys at regular steps; from these come splitters, rows go to the
segment between two splitters, and the counts of earlier segments complete the places
within a segment.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored
from wellcast.llm.words import chunks, plain_words

GAIN_STEPS = 1000
#: A segment of the sort holds about this many rows at most, some 50 bytes each.
SEGMENT_ROWS = 2_000_000
#: Keys sampled for each segment; the driver sorts so many times the number of segments.
OVERSAMPLE = 64


def hashed_runs(text: bytes | None, longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words."""
    words = plain_words(text)
    spaced = [b" " + w for w in words]
    runs = list(map(crc32, words))
    found = [runs]
    for n in range(1, longest):
        runs = list(map(crc32, spaced[n:], runs))  # the checksum of a longer run goes on from that of the shorter one
        found.append(runs)
    return np.fromiter((h for f in found for h in f), np.uint32, sum(map(len, found))) % np.uint32(buckets)


def bucketed(texts: DataFrame, longest: int, buckets: int, columns: str = "") -> DataFrame:
    """``columns`` (with types) of ``texts``, ``n_words``, ``n_features`` and ``runs`` (buckets as 32-bit integers)."""
    kept = [c.split()[0] for c in columns.split(",") if c.strip()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = [hashed_runs(t.as_py(), longest, buckets) for t in part.column("text").cast(pa.binary())]
                sizes = np.array([len(f) for f in found], np.int64)
                yield pa.RecordBatch.from_pydict({
                    **{c: part.column(c) for c in kept}, "n_features": sizes,
                    "runs": pa.array([f.astype(np.uint16 if buckets <= 1 << 16 else np.uint32).tobytes() for f in found], pa.binary())})

    return texts.select(*kept, "text").mapInArrow(
        run, ", ".join(filter(None, [columns, "n_features long", "runs binary"])))


def _numbers(batch: pa.RecordBatch, buckets: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("runs").to_pylist()), np.uint16 if buckets <= 1 << 16 else np.uint32)


def bucket_counts(table: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket has over the whole table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch, buckets), minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": there, "n": total[there]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in table.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to the weight, in thousandths, smoothed by one run a bucket."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(GAIN_STEPS * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, decided by the id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-GAIN_STEPS * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(table: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every row of ``bucketed`` texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("n_features"))
            total = np.concatenate(([0], np.cumsum(gain[_numbers(batch, len(gain))])))
            ends = np.cumsum(sizes)
            weight = (total[ends] - total[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_features": sizes, "weight": weight,
                "score": weight + np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64)})

    return table.mapInArrow(run, "doc_id long, n_features long, weight long, score long")


def ranked(rows: DataFrame, most: int, total: int) -> DataFrame:
    """``rows`` with ``rank`` (from 1) by falling ``score``, then ``doc_id``, then ``row``; null beyond ``most``.

    ``rows`` is a stored table of ``total`` rows with a unique ``row``.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = max(parts, -(-total // SEGMENT_ROWS))
    step = max(1, total // (segments * OVERSAMPLE))

    def keys(batch: pa.RecordBatch) -> list[tuple]:
        ids = batch.column("doc_id")
        return list(zip(np.negative(np.asarray(batch.column("score"))).tolist(), np.asarray(ids.is_null()).tolist(),
                        np.asarray(ids.fill_null(0)).tolist(), batch.column("row").to_pylist()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if at is None and len(batch):  # runs start at different places, so that their errors cancel out
                at = batch.column("row")[0].as_py() * 2654435761 % step
            if len(batch):
                yield batch.take(pa.array(np.flatnonzero((np.arange(len(batch)) + at) % step == 0)))
                at = (at + len(batch)) % step

    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    columns = "score long, doc_id long, row long"
    picked = rows.select("score", "doc_id", "row").sortWithinPartitions(*order).mapInArrow(sample, columns).toArrow()
    picked = sorted(k for batch in picked.to_batches() for k in keys(batch))
    splitters = picked[OVERSAMPLE // 2::OVERSAMPLE]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.array([bisect_left(splitters, k) for k in keys(batch)], np.int32)
            yield batch.append_column("segment", pa.array(segment))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = stored(rows.mapInArrow(deal, f"{schema}, segment int"))
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for segment, n in dealt.groupBy("segment").count().collect():
        sizes[segment] = n
    before = np.cumsum(sizes) - sizes
    needed = int(np.searchsorted(before, most))  # segments that hold any of the first rows
    offsets = F.element_at(F.lit(before.tolist() or [0]), F.col("segment") + 1)
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + offsets
    first = dealt.where(F.col("segment") < needed).withColumn("rank", place)
    return first.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).union(
        dealt.where(F.col("segment") >= needed).withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    Returns every row of ``docs`` (``doc_id``, ``text``) as ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null for those not drawn.  Documents of
    fewer than ``least_words`` words are never drawn and do not count; null and empty
    texts have weight 0.  Ties go to the smaller ``doc_id``; a null one comes last.
    The same seed draws the same documents from any partitioning.
    """
    table = stored(bucketed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), longest, buckets, "doc_id long"))
    gain = gains(bucket_counts(table, buckets), bucket_counts(bucketed(target.select("text"), longest, buckets), buckets))
    rows = stored(scored(table, gain, seed).withColumn("row", F.monotonically_increasing_id()))
    # A text of n words has n runs of one word, n - 1 of two, and so on.
    least = sum(max(0, least_words - n) for n in range(longest))
    long_enough = rows.where(F.col("n_features") >= max(least, 0))
    total = long_enough.count()
    drawn = ranked(long_enough, percent * total // 100, total)
    short = rows.where(F.col("n_features") < max(least, 0)).withColumn("rank", F.lit(None).cast("long"))
    return drawn.union(short).select("doc_id", "n_features", "weight", "score", "rank")

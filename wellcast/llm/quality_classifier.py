"""A text quality score learned from labelled documents.

Every document becomes a short row of statistics.  Random Fourier features turn a
linear model over these rows into one with a Gaussian kernel.  Each partition adds up
its share of the normal equations, so the fit needs one pass and one small matrix,
whatever the number of labels.  Isotonic regression on labelled documents that the fit
has not seen turns the linear score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored
from wellcast.llm.words import chunks, split_words, utf8, word_hashes

STATISTICS = (
    "log_words", "log_lines", "word_length", "upper", "digit", "symbol", "beyond_ascii",
    "repeated_next", "distinct", "bare_symbol_words", "symbol_ends", "upper_words",
)
FEATURES, WIDTH, RIDGE, BINS, SEED = 256, 3.0, 1e-3, 2000, 17
NEUTRAL = 0.5

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT & ~np.isin(_CODES, list(b".,;:'\"?-()"))


def _rows_statistics(column: pa.Array) -> np.ndarray:
    words, (_, offsets) = split_words(column), utf8(column)
    per_text = np.diff(offsets)
    counts = np.diff(words.rows)

    def over(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[edges[1:]] - total[edges[:-1]]

    chars, some = np.maximum(per_text, 1), np.maximum(counts, 1)
    hashes = word_hashes(words)
    row = np.repeat(np.arange(len(counts)), counts)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((hashes, row))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    ends = _SYMBOL[words.data[words.ends - 1]] if len(hashes) else np.zeros(0, bool)
    single = words.ends - words.starts == 1
    letters = np.concatenate(([0], np.cumsum(_LETTER[words.data])))
    uppers = np.concatenate(([0], np.cumsum(_UPPER[words.data])))
    upper = uppers[words.ends] - uppers[words.starts]
    shout = (upper > 1) & (2 * upper > letters[words.ends] - letters[words.starts])
    return np.stack([
        np.log1p(counts), np.log1p(over(words.data == 10, offsets)), np.log1p(per_text / some),
        over(_UPPER[words.data], offsets) / chars, over(_DIGIT[words.data], offsets) / chars,
        over(_SYMBOL[words.data], offsets) / chars, over(words.data >= 128, offsets) / chars,
        over(same, words.rows) / some, over(new, words.rows) / np.sqrt(some) / np.sqrt(np.maximum(counts, 100)),
        over(ends & single, words.rows) / some, over(ends & ~single, words.rows) / some, over(shout, words.rows) / some,
    ], axis=1)


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every whole ``text``; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                values = _rows_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, values.T.astype(np.float64))], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(batch.column(s), np.float64) for s in STATISTICS], axis=1)


class Model(NamedTuple):
    """A fitted scorer; small enough to travel with each task."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(SEED)
        turns = draw.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES))
        shift = draw.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((values - self.centre) / self.scale @ turns + shift) * np.sqrt(2 / FEATURES)
        return np.column_stack((waves, np.ones(len(values))))

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.steps, self.levels)


def isotonic(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The non-decreasing values nearest to ``means`` in weighted squares."""
    blocks: list[list[float]] = []
    for weight, mean in zip(weights, means):
        blocks.append([float(weight), float(mean), 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w, m, n = blocks.pop()
            last = blocks[-1]
            last[1] = (last[0] * last[1] + w * m) / (last[0] + w)
            last[0] += w
            last[2] += n
    return np.repeat([b[1] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame, calibrate: Column) -> Model | None:
    """Learn ``label`` (0 or 1) from the statistics of ``labelled``; None without labels.

    Rows where ``calibrate`` holds shape the probabilities, the others the score.
    All rows are used; the driver receives one matrix and at most ``BINS`` counts.
    """
    rows = stored(labelled.where("label is not null").select(
        *STATISTICS, F.col("label").cast("double").alias("label"), calibrate.alias("calibrate")))
    summary = rows.agg(F.count("*"), *[f(s) for s in STATISTICS for f in (F.avg, F.stddev_pop)]).first()
    if not summary[0]:
        return None
    moments = np.array(summary[1:], np.float64).reshape(-1, 2)
    blank = Model(moments[:, 0], np.maximum(moments[:, 1], 1e-6), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = blank.features(_matrix(batch))
            total += z.T @ np.column_stack((z, np.asarray(batch.column("label"))))
        yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()], pa.binary())})

    parts = rows.where("not calibrate").mapInArrow(equations, "part binary").rdd
    total = parts.map(lambda r: np.frombuffer(r.part)).treeReduce(np.add).reshape(FEATURES + 1, -1)
    ridge = RIDGE * max(1.0, total[-1, -2]) * np.eye(FEATURES + 1)
    ridge[-1, -1] = 1e-9
    model = blank._replace(weights=np.linalg.solve(total[:, :-1] + ridge, total[:, -1]))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip((model.raw(_matrix(batch)) + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"bin": bins, "label": batch.column("label")})

    bins = rows.where("calibrate").mapInArrow(scores, "bin int, label double").groupBy("bin").agg(
        F.count("*"), F.avg("label")).orderBy("bin").collect()
    if not bins:
        return model._replace(steps=np.array([0.0, 1.0]), levels=np.array([0.0, 1.0]))
    places, counts, means = np.array(bins, np.float64).T
    return model._replace(steps=(places + 0.5) * 2 / BINS - 0.5, levels=isotonic(counts, means))


def score(measured: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for rows of ``statistics``.

    Without a model (no labels) every document scores ``NEUTRAL``.
    """
    if model is None:
        return measured.select("doc_id", F.lit(NEUTRAL).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "score": np.clip(model.score(_matrix(batch)), 0.0, 1.0)})

    return measured.mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every document with a model fitted on the labels of all folds but the first.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``.
    The fold is ``crc32(doc_id as text) mod folds``; fold 0 (``held_out``) is never
    learned from, the last fold calibrates.  Returns ``doc_id``, ``held_out`` and ``score``.
    """
    measured = stored(statistics(docs))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    labelled = measured.join(
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")), "doc_id")
    model = fit(labelled.where(fold != 0), fold == folds - 1)
    return score(measured, model).select("doc_id", (fold == 0).alias("held_out"), "score")

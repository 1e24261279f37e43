"""Repeated passages of texts, found by seeding and extending.

A *window* is a run of ``window`` consecutive words of one document.  A window
is repeated when its words also start anywhere else, in the same document too.

1. *Seeds.*  Every window is represented by the smallest hash among its
   ``seed`` -word runs (winnowing), so equal windows have equal seeds.
   Consecutive windows with one seed form a *stretch*.
2. *Join.*  Only stretches whose seed occurs again can hold repeats; in periodic
   text that may be within the stretch itself.
3. *Extend.*  Stretches with the same words on both sides of the seed are
   repeats as a whole and stand for each other from here on.  Where the
   surroundings of a seed differ, one copy of each different stretch compares
   its windows with those of the others, which finds how far the match reaches.
4. The repeated windows of a document merge into its maximal repeated spans.

Equal stretches are combined before windows are compared, so a passage copied a
million times costs as much as one copied twice; no pairs are built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored
from wellcast.llm.words import Runs, chunks, sliding, split_words, spread, word_hashes

SEED_WORDS = 12


def _stretches(window: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                first = np.repeat(words.rows[:-1], np.diff(words.rows))
                last = np.repeat(words.rows[1:], np.diff(words.rows))
                starts = np.arange(max(0, len(first) - window + 1))
                starts = starts[starts + window <= last[starts]]
                if not len(starts):
                    continue
                runs = Runs(word_hashes(words))
                width = window - seed + 1
                grams = runs.of(np.arange(len(first) - seed + 1), seed)
                seeds = sliding(grams, width, np.minimum)[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (seeds[1:] != seeds[:-1]) | (first[starts[1:]] != first[starts[:-1]])
                cut = np.flatnonzero(new)
                windows = np.diff(np.append(cut, len(starts)))
                begin = starts[cut]
                row = np.searchsorted(words.rows, begin, side="right") - 1
                reach = windows + width - 1
                hits = grams[spread(begin, reach)] == np.repeat(seeds[cut], reach)
                hits = np.add.reduceat(hits.astype(np.int32), np.cumsum(reach) - reach)
                yield pa.RecordBatch.from_pydict({
                    "seed": seeds[cut].view(np.int64),
                    "stretch": runs.of(begin, windows + window - 1).view(np.int64),
                    "doc_id": part.column("doc_id").take(pa.array(row)),
                    "start": (begin - first[begin]).astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "periodic": hits > 1,
                })

    return find


def _window_hashes(window: int):
    """Hashes of the windows of the stretches listed with each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                runs = Runs(word_hashes(words))
                lists = part.column("samples")
                each = lists.flatten()
                row = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
                counts = np.asarray(each.field("windows"), np.int64)
                begin = np.asarray(each.field("start"), np.int64) + words.rows[row]
                for a in range(0, len(counts), 4096):
                    n = counts[a: a + 4096]
                    yield pa.RecordBatch.from_pydict({
                        "words": runs.of(spread(begin[a: a + 4096], n), window).view(np.int64),
                        "stretch": np.repeat(np.asarray(each.field("stretch"))[a: a + 4096], n),
                        "place": spread(np.zeros(len(n), np.int64), n).astype(np.int32),
                    })

    return find


def repeated_spans(docs: DataFrame, window: int, seed: int = SEED_WORDS) -> DataFrame:
    """Where each document holds repeated windows: ``doc_id``, ``spans``.

    ``docs`` needs a unique ``doc_id`` (long) and ``text``; other columns are
    ignored.  ``spans`` lists structs ``start`` and ``windows``: that many
    consecutive windows from word ``start`` are repeated.  Documents without
    repeats, null and short texts have no row.
    """
    if not 1 <= seed <= window:
        raise ValueError("a seed must hold at least one word and at most a window")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(texts.mapInArrow(
        _stretches(window, seed), "seed long, stretch long, doc_id long, start int, windows int, periodic boolean"))
    again = found.groupBy("seed").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic")).where(
        "n > 1 or periodic").select("seed")
    found = stored(found.join(again, "seed", "left_semi"))

    kinds = found.groupBy("seed", "stretch").agg(
        F.count("*").alias("copies"), F.max("periodic").alias("periodic"),
        F.min(F.struct("doc_id", "start", "windows")).alias("sample"))
    mixed = kinds.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1").select("seed")
    open_kinds = kinds.join(mixed.withColumn("mixed", F.lit(True)), "seed", "left").where(
        F.col("mixed").isNotNull() | (F.col("periodic") & (F.col("copies") == 1)))
    samples = open_kinds.groupBy(F.col("sample.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("stretch", F.col("sample.start"), F.col("sample.windows"))).alias("samples"))
    hashes = stored(texts.join(samples, "doc_id").select("text", "samples").mapInArrow(
        _window_hashes(window), "words long, stretch long, place int"))
    repeated = hashes.groupBy("words").count().where("count > 1").select("words")
    partial = hashes.join(repeated, "words", "left_semi").groupBy("stretch").agg(
        F.sort_array(F.collect_list("place")).alias("places"))

    whole = kinds.where("copies > 1").select("stretch", F.lit(None).cast("array<int>").alias("places"))
    single = kinds.where("copies = 1").select("stretch").join(partial, "stretch")
    return (
        found.join(whole.unionByName(single), "stretch")
        .select("doc_id", F.when(F.col("places").isNull(), F.array(F.struct("start", "windows"))).otherwise(
            F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).alias("windows")))
        ).alias("spans"))
        .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _without_spans(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                kept, totals, removed = [], [], []
                for text, spans in zip(part.column("text").cast(pa.binary()), part.column("spans")):
                    words = (text.as_py() or b"").split()
                    totals.append(len(words))
                    if spans.is_valid:
                        edges = np.zeros(len(words) + 1, np.int64)
                        starts = np.asarray(spans.values.field("start"), np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + np.asarray(spans.values.field("windows")) + window - 1, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    removed.append(totals[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_words": pa.array(totals, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                })

    return cut


def drop_repeats(docs: DataFrame, window: int, seed: int = SEED_WORDS) -> DataFrame:
    """Every document without the words that a repeated window covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by one space.  Null and empty texts have no words and keep an empty text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(repeated_spans(docs, window, seed), "doc_id", "left").mapInArrow(
        _without_spans(window), "doc_id long, n_words long, n_removed long, kept string")

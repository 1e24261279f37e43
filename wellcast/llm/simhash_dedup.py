"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their 8 bytes.  An inverted index over bytes and their positions
therefore finds every such pair by counting shared entries.  Lists of single bytes
would each hold a 256th of the corpus, so entries are triples of positional bytes,
chosen such that any four agreeing positions contain one of the 20 triples.

* Equal fingerprints are one entry, however many documents have them.
* A list is compared in tiles of bounded size, each pair of tiles on its own, so a
  long list spreads over many tasks.
* A tile pair returns a spanning forest of its links, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.components import connected_components
from wellcast.llm.scratch import stored
from wellcast.llm.words import chunks

SEED = 42
TILE = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _cover() -> list[tuple[int, ...]]:
    """Triples of the positions 0-7 of which any four positions contain one."""
    part = [0, 0, 0, 1, 1, 1, 2, 2]

    def wanted(triple: tuple[int, ...]) -> bool:
        parts = [part[i] for i in triple]
        return len(set(parts)) == 1 or any(parts.count(p) == 2 and parts.count((p + 1) % 3) == 1 for p in range(3))

    return [t for t in combinations(range(8), 3) if wanted(t)]


COVER = _cover()


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the text's word shingles; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 65536):
        part = hashes[a: a + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part.column("text").cast(pa.binary())
                prints = [fingerprint(t.as_py() or b"", shingle) for t in texts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "fingerprint": np.array(prints, np.uint64).view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _linked(max_bits: int):
    """Links within tile pairs; rows arrive sorted by ``entry``, ``low`` and ``high``."""

    def forest(prints: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        at, lag = np.arange(len(prints)), 1
        while len(at := at[at + lag < ends[at]]):
            other = at + lag
            differ = prints[at] ^ prints[other]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            left.append(at[near])
            right.append(other[near])
            lag += 1
        a, b = np.concatenate(left or [at]), np.concatenate(right or [at])
        label = np.arange(len(prints))
        while True:
            least = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == label).all():
                break
            label = new
        joined = np.flatnonzero(label != np.arange(len(prints)))
        return pa.RecordBatch.from_pydict({
            "a": prints[joined].view(np.int64), "b": prints[label[joined]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([np.asarray(table.column(c)) for c in ("entry", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            done = int(cuts[-1]) if len(cuts) else 0
            if done:
                yield whole(table.slice(0, done), np.append(cuts[:-1], done))
            rest = table.slice(done)
        if rest is not None and len(rest):
            yield whole(rest, np.array([len(rest)]))

    def whole(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        ends = np.repeat(cuts, np.diff(np.concatenate(([0], cuts))))
        return forest(np.asarray(table.column("print")).view(np.uint64), ends)

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has different ``print`` values.  The links form the same components
    as the full set of near pairs.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds fingerprints that differ in 0 to 4 bits")

    def byte(i: int):
        return F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(255))

    entries = F.array(*[
        F.lit(n << 24) + F.shiftleft(byte(i), 16) + F.shiftleft(byte(j), 8) + byte(k)
        for n, (i, j, k) in enumerate(COVER)])
    index = prints.select("print", F.explode(entries).alias("entry"))
    shared = index.groupBy("entry").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE)
    tiled = index.join(shared, "entry").withColumn("tiles", tiles).withColumn(
        "tile", F.pmod(F.xxhash64("print"), "tiles")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return (
        tiled.select("entry", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "print")
        .repartition("entry", "low", "high").sortWithinPartitions("entry", "low", "high")
        .mapInArrow(_linked(max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Letters A-Z
    count as lower case.  A text with fewer than ``shingle`` words is one shingle;
    null texts and texts without words have fingerprint 0 and are linked like others.
    """
    found = stored(fingerprints(docs, shingle))
    prints = stored(found.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_links(prints.select("print"), max_bits))
    named = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(least, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

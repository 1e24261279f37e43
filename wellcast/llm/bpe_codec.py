"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are cut before each space that a word follows, where the tokenizer's pattern
always splits; each different part is split by the pattern and merged once.
Pieces of similar length form the rows of one padded matrix of token ids.  In every
round each row merges its leftmost pair of lowest rank; all rows lose one column by
that, so the matrix closes up, and rows without a mergeable pair leave it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.words import chunks, spread

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(PATTERN)
_PARTS = regex.compile(r"(?s).+?(?= \S|\Z)")
_WIDE_SPACE = regex.compile(r"\s ")
NONE = np.int64(1 << 40)
LONG_PIECE = 128
MOST_KNOWN = 600_000


class PairTable:
    """Open-addressing hash table from two neighbouring token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = max(4, int(2 * len(left)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, NONE)
        keys = (left << 32) | right
        slots, self._probes = self._slot(keys), 0
        while len(keys):
            free = np.flatnonzero(self._keys[slots] < 0)
            places, first = np.unique(slots[free], return_index=True)
            self._keys[places] = keys[free[first]]
            self._values[places] = merged[free[first]]
            rest = np.ones(len(keys), bool)
            rest[free[first]] = False
            keys, merged = keys[rest], merged[rest]
            slots = (slots[rest] + 1) & (len(self._keys) - 1)
            self._probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id, which is also the pair's rank, or ``NONE``; padding is negative."""
        keys = np.where((left < 0) | (right < 0), -2, (left << 32) | right)
        slots, found = self._slot(keys), np.full(keys.shape, NONE)
        open_ = keys >= 0
        for _ in range(self._probes):
            there = self._keys[slots]
            hit = open_ & (there == keys)
            found[hit] = self._values[slots[hit]]
            open_ &= ~hit & (there >= 0)
            if not open_.any():
                break
            slots = (slots + 1) & (len(self._keys) - 1)
        return found


class Codec:
    """A vocabulary of byte strings by rank, as in a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self._byte = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        splits = [(tokens[t[:i]], tokens[t[i:]], rank) for t, rank in tokens.items()
                  for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens]
        self._pairs = PairTable(*np.array(splits, np.int64).reshape(-1, 3).T)
        names = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            names[rank] = token
        self._text = np.frombuffer(b"".join(names), np.uint8)
        self._lengths = np.fromiter(map(len, names), np.int64, len(names))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._first, self._count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text."""
        parts = [
            _PARTS.findall(t) if "\0" in t or _WIDE_SPACE.search(t) else t.replace(" ", "\0 ").split("\0")
            for t in texts]
        if len(self._known) > MOST_KNOWN:
            self._forget()
        self._learn([p for p in set(chain.from_iterable(parts)) if p not in self._known])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        each = np.fromiter(map(self._known.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        counts = self._count[each]
        totals = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(sizes)))]
        return self._ids[spread(self._first[each], counts)], np.diff(totals)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and the number of bytes of each id."""
        lengths = self._lengths[ids]
        return self._text[spread(self._starts[ids], lengths)], lengths

    def _learn(self, parts: list[str]) -> None:
        if not parts:
            return
        pieces = [_PIECES.findall(p) for p in parts]
        places = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(pieces)))}
        raw = [p.encode() for p in places]
        merged: list[np.ndarray] = [self._byte[:0]] * len(raw)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        bounds = [0, 2, 4, 6, 8, 12, 16, 24, 32, 64, LONG_PIECE]
        for low, width in zip(bounds, bounds[1:]):
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            for a in range(0, len(rows), 8192):
                self._merge_rows(rows[a: a + 8192], raw, width, merged)
        for row in np.flatnonzero(lengths > LONG_PIECE):
            merged[row] = self._merge_long(self._byte[np.frombuffer(raw[row], np.uint8)])
        counts = [sum(len(merged[places[p]]) for p in each) for each in pieces]
        self._known.update(zip(parts, range(len(self._first), len(self._first) + len(parts))))
        self._first = np.concatenate((self._first, len(self._ids) + np.cumsum(counts) - counts))
        self._count = np.concatenate((self._count, counts))
        self._ids = np.concatenate((self._ids, *(merged[places[p]] for p in chain.from_iterable(pieces)))).astype(np.int32)

    def _merge_rows(self, rows: np.ndarray, raw: list[bytes], width: int, merged: list[np.ndarray]) -> None:
        if not len(rows):
            return
        text = np.frombuffer(b"".join(raw[r].ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width)
        lengths = np.array([len(raw[r]) for r in rows])
        ids = np.where(np.arange(width) < lengths[:, None], self._byte[text], -1)
        ranks = self._pairs(ids[:, :-1], ids[:, 1:])
        while True:
            done = (ranks == NONE).all(axis=1)
            for row, line in zip(rows[done], ids[done]):
                merged[row] = line[line >= 0]
            rows, ids, ranks = rows[~done], ids[~done], ranks[~done]
            if not len(rows):
                return
            line, at = np.arange(len(rows)), ranks.argmin(axis=1)
            ids[line, at] = ranks[line, at]
            columns = np.arange(ids.shape[1])
            ids = ids[columns != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), -1)
            for place in (at - 1, at):
                fits = (place >= 0) & (place < ranks.shape[1])
                r, c = line[fits], place[fits]
                ranks[r, c] = self._pairs(ids[r, c], ids[r, c + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: all places of the lowest rank merge together if no new pair comes before them."""
        while len(ids) > 1:
            ranks = self._pairs(ids[:-1], ids[1:])
            token = ranks.min()
            if token == NONE:
                break
            hits = np.flatnonzero(ranks == token)
            run = np.concatenate(([0], np.cumsum(np.diff(hits) != 1)))
            hits = hits[(hits - hits[np.searchsorted(run, run)]) % 2 == 0]
            same = np.full(len(hits), token)
            before, after = ids[np.maximum(hits - 1, 0)], ids[np.minimum(hits + 2, len(ids) - 1)]
            new = np.concatenate([self._pairs(a, b) for a, b in ((before, same), (same, after), (same, same))])
            if new.min() <= token:
                hits = hits[:1]
            ids = ids.copy()
            ids[hits] = token
            ids = np.delete(ids, hits + 1)
        return ids


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> Codec:
    """One codec for all tasks that a Python worker runs in turn."""
    return Codec(ranks)


def _codec_source(df: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole ``text``.

    ``ranks_path`` is a file of base64 tokens and ranks, readable where the job is
    started.  No special tokens are made.  Null counts as an empty text: no ids.
    """
    source = _codec_source(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(source.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, counts = codec.encode(t or "" for t in part.column("text").to_pylist())
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                    ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``decoded`` bytes; null ids give no bytes."""
    source = _codec_source(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(source.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column("ids")
                text, lengths = codec.decode(np.asarray(lists.flatten(), np.int64))
                counts = np.asarray(lists.value_lengths().fill_null(0), np.int64)
                places = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")

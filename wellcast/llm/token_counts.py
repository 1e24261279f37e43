"""Exact token counts under a SentencePiece BPE model, without building tokens.

The pair of neighbouring symbols with the best score merges first.  Candidate pairs
wait in a heap and symbols form a linked list, so a run of n characters costs
n log n steps.  The count is the number of first symbols less the merges made.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from wellcast.llm.words import chunks

SPACE = "▁"
MOST_KNOWN = 1_000_000


class PieceCounter(dict):
    """Tokens of each separately merged unit seen so far; ``count`` adds up a text's units."""

    def __init__(self, model: bytes):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.vocab_size())
        special = (self._model.is_byte, self._model.is_control, self._model.is_unknown)
        scores = {self._model.id_to_piece(i): self._model.get_score(i) for i in ids if not any(f(i) for f in special)}
        order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._rank = {piece: order[score] for piece, score in scores.items()}
        self._bytes = any(map(self._model.is_byte, ids))
        # Where no piece holds a space after another character, nothing merges across that place.
        self._simple = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._rank)
        self._units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self._simple else "(?s).+")

    def count(self, text: str) -> int:
        if len(self) > MOST_KNOWN:
            self.clear()
        text = self._model.normalize(text)
        plain = self._simple and SPACE * 2 not in text and "\0" not in text and not text.endswith(SPACE)
        units = text.replace(SPACE, f"\0{SPACE}").split("\0") if plain else self._units.findall(text)
        return sum(map(self.__getitem__, units))

    def __missing__(self, unit: str) -> int:
        self[unit] = tokens = self._merge(unit)
        return tokens

    def _merge(self, unit: str) -> int:
        rank, size, push, pop = self._rank.get, len(unit), heapq.heappush, heapq.heappop
        shift = max(20, size.bit_length() + 1)
        mask, tokens = (1 << shift) - 1, size
        if self._bytes and not unit.isascii():
            # A character without a piece of its own takes a token for each of its bytes.
            tokens += sum(len(c.encode()) - 1 for c in unit if rank(c) is None)
        # The list of symbols: where the one starting at i ends (0: merged away), and where the one before it starts.
        end, before = [*range(1, size + 1), 0], list(range(-1, size))
        heap = [(r << shift | i) << shift | i + 2 for i, r in enumerate(map(rank, map(add, unit, unit[1:])))
                if r is not None]
        heapq.heapify(heap)
        while heap:
            best = pop(heap)
            stop = best & mask
            left = best >> shift & mask
            middle = end[left]
            if not middle or end[middle] != stop:
                continue  # one of the two has merged with another neighbour since
            end[left], end[middle] = stop, 0
            tokens -= 1
            if stop < size:
                before[stop] = left
                if (r := rank(unit[left: end[stop]])) is not None:
                    push(heap, (r << shift | left) << shift | end[stop])
            if left:
                first = before[left]
                if (r := rank(unit[first: stop])) is not None:
                    push(heap, (r << shift | first) << shift | stop)
        return tokens


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    """One counter for all tasks that a Python worker runs in turn."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole ``text``.

    ``model_path`` is a SentencePiece BPE model readable where the job is started.
    Begin, end and other special tokens are not added, and their names inside a text
    are ordinary text.  Null counts as an empty text, which has no tokens.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_bytes": np.array([len(t.encode()) for t in texts], np.int64),
                    "n_tokens": np.array([counter.count(t) for t in texts], np.int64),
                })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")

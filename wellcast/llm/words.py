"""Words of whole Arrow string columns, found and hashed with numpy.

Texts stay one UTF-8 buffer; words are offsets into it.  Hashes are polynomials
modulo 2**64 over prefix sums, finished by a mixing step, so the hash of any run
of words costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 1)
CHUNK_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
_BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


class Words(NamedTuple):
    """Words ``rows[i]:rows[i + 1]`` belong to row ``i``; word ``j`` is ``data[starts[j]:ends[j]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes, one row at least."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of every row in them; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    """Runs of anything but ASCII white space."""
    data, offsets = utf8(column)
    solid = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1] if len(data) else solid
    after = np.concatenate((solid[1:], [False])) & ~edge[1:] if len(data) else solid
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.starts):
        return np.empty(0, np.uint64)
    lengths = words.ends - words.starts
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    solid = words.data[np.repeat(words.starts, lengths) + places]
    terms = (solid.astype(np.uint64) + np.uint64(1)) * _powers(BYTE_BASE, int(lengths.max()))[places]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


class Runs:
    """Hashes of runs of consecutive words, from one prefix sum."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        inverse = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
        self._prefix = np.concatenate(([np.uint64(0)], np.cumsum(hashes * _powers(WORD_BASE, n), dtype=np.uint64)))
        self._back = _powers(inverse, n + 1)

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """The hash of the ``length`` words from each start."""
        return mix((self._prefix[starts + length] - self._prefix[starts]) * self._back[starts])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of the runs ``starts[i] .. starts[i] + lengths[i] - 1``, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


#: A-Z in lower case; digits, letters and bytes beyond ASCII as they are; the rest blank.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case, of UTF-8 text; null has none."""
    return (text or b"").translate(_PLAIN).split()


def lists(rows: list, kind: pa.DataType) -> pa.ListArray:
    """One list value for each array or list in ``rows``."""
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.concatenate([np.asarray(r, kind.to_pandas_dtype()) for r in rows]) if rows else np.empty(0)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, kind))

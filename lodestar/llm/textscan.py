"""Vectorised scans of whole Arrow text columns.

A column's texts lie one after another in one byte buffer.  The functions here
find and hash every word of that buffer with a few NumPy passes, so no Python
code runs per word.  Texts are handled in runs of about ``RUN_BYTES``; a longer
text forms a run of its own, so memory follows the longest single text, not
the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of words that hold digits, letters and everything beyond ASCII.
_ALNUM = [c for c in range(256) if 48 <= c < 58 or 97 <= c < 123 or c >= 128]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _mask(members) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


#: Words are runs without white space / runs of digits, letters and non-ASCII.
SPACED_WORDS = ~_mask(WHITE_SPACE)
ALNUM_WORDS = _mask(_ALNUM)[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, RUN_BYTES + 1)
            up = np.full(size, _BASE, dtype=np.uint64)
            down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            up, down = np.cumprod(up), np.cumprod(down)
            if size > 16 * RUN_BYTES:
                return up, down
            cls.up, cls.down = up, down
        return cls.up, cls.down


class Run(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 2`` of a column."""

    first: int
    data: np.ndarray      # uint8, the texts one after another
    offsets: np.ndarray   # int64, where each text starts, and the end

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


class Words(NamedTuple):
    hashes: np.ndarray    # uint64, one per word
    rows: np.ndarray      # int64, the text of each word, from 0 within the run
    starts: np.ndarray    # int64, byte position in the run
    ends: np.ndarray      # int64, exclusive
    counts: np.ndarray    # int64, words per text


def runs(column: pa.Array | pa.ChunkedArray, limit: int = RUN_BYTES) -> Iterator[Run]:
    """The column's texts as runs of bytes; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
        j = min(max(j, i + 1), len(column))
        yield Run(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def words(run: Run, kind: np.ndarray) -> Words:
    """Every word of a run, hashed after lower-casing A to Z.

    ``kind`` says which bytes belong to words.  No word reaches over the end
    of a text.
    """
    n = len(run.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = kind[run.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[run.offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    up, down = _Powers.get(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[run.data]] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, run.offsets)
    counts = np.diff(bounds)
    return Words(hashes, np.repeat(np.arange(len(counts)), counts), starts, ends, counts)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` neighbouring hashes; length ``len(hashes) - n + 1``."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for j in range(1, n):
        out *= _BASE
        out += hashes[j:j + size]
    return mix(out)


class Shingles(NamedTuple):
    hashes: np.ndarray    # uint64, distinct within each text, ascending there
    counts: np.ndarray    # int64, distinct shingles per text

    @property
    def bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)])


def shingle_sets(run: Run, size: int) -> Shingles:
    """The distinct ``size``-word shingles of every text of a run.

    A text with fewer words has its whole word sequence as its one shingle;
    one without words has none.
    """
    found = words(run, SPACED_WORDS)
    hashes = grams(found.hashes, size)
    whole = found.rows[:len(hashes)] == found.rows[size - 1:] if len(hashes) else np.empty(0, bool)
    hashes, rows = hashes[whole], found.rows[:len(whole)][whole]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        first = np.cumsum(found.counts) - found.counts
        extra = np.array([grams(found.hashes[first[r]:first[r] + found.counts[r]],
                                int(found.counts[r]))[0] + np.uint64(found.counts[r])
                          for r in short], dtype=np.uint64)
        hashes, rows = np.concatenate([hashes, extra]), np.concatenate([rows, short])
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return Shingles(hashes[new], np.bincount(rows[new], minlength=len(run.lengths)))

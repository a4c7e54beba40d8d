"""Vectorised work on Arrow string columns: blocks of whole texts as flat arrays.

A block holds whole documents side by side in one array of bytes (or code
points). Words, lines and tokens are (start, end) slices of it. Their hashes come
from prefix sums of a random polynomial, so hashing all slices of a block takes
a few numpy passes, however the slices overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_MIX = U64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=U64)

# The separators of words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes that begin a code point.
LEAD = (np.arange(256) & 0xC0) != 0x80


def _geometric(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _geometric(_BASE, size), _geometric(pow(_BASE, -1, 2**64), size)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, at least ``size`` of each."""
    return _powers(1 << max(20, int(size).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> U64(32))) * _MIX
    h = (h ^ (h >> U64(29))) * _MIX
    return h ^ (h >> U64(32))


class SliceHasher:
    """64-bit hashes of any slices of one array of values."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=U64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(U64))


class Block:
    """Whole texts side by side: ``data`` are their UTF-8 bytes, ``bounds`` their edges."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.size = len(bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs without separators, none across two texts."""
        inside = ~SPACE[self.data]
        before = np.zeros(len(inside) + 1, dtype=bool)
        before[1:] = inside
        before[self.bounds] = False
        after = np.zeros(len(inside) + 1, dtype=bool)
        after[:-1] = inside
        after[self.bounds] = False
        return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text each position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def text(self, row: int) -> str:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes().decode()


def blocks(texts: pa.Array, limit: int = 1 << 19) -> Iterator[Block]:
    """Cut a column of texts (null: empty) into blocks of about ``limit`` bytes; a longer text is a block of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(edges, edges[row] + limit, side="right")) - 1)
        yield Block(data[edges[row] : edges[stop]], edges[row : stop + 1] - edges[row], row)
        row = stop


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, later

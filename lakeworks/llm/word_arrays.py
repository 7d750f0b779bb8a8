"""Words and word windows of many texts at once, as NumPy arrays.

Operators on word sequences receive Arrow batches inside Spark tasks. These helpers view the texts of a
batch as one byte buffer, find the words in it (maximal runs without space or control white space) and
hash words and runs of words in bulk, so no Python code runs per word. Batches are cut into blocks of a
few megabytes to keep memory bounded; only a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Two independent hash functions of bytes: random byte values and odd multipliers from fixed seeds.
_BYTE_VALUES = np.random.default_rng(20011).integers(1, 2**63, size=(2, 256), dtype=np.uint64)
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64. One table is kept for each base, unless a very long text needs more."""
    table = _POWERS.get(int(base), np.ones(1, dtype=np.uint64))
    if len(table) < n:
        table = np.full(1 << (n - 1).bit_length(), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 4 * BLOCK_BYTES:
            _POWERS[int(base)] = table
    return table[:n]


@lru_cache(maxsize=16)
def inverse(base: np.uint64) -> np.uint64:
    """The multiplicative inverse of an odd number modulo 2**64."""
    return np.uint64(pow(int(base), -1, 1 << 64))


def range_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, base: np.uint64) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end] for many ranges, from one running polynomial sum.

    Neighbouring starts and ends can be given as slices of all positions, which takes less time.
    """
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    back = powers(inverse(base), len(values) + 1)
    return (total[ends] - total[starts]) * back[starts]


@dataclass
class Words:
    """The words of a block of texts. Word i is data[start[i]:end[i]]; text r has the words first[r]:first[r + 1]."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, which: int = 0, lower: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; ``lower`` first lower-cases A to Z."""
        table = _BYTE_VALUES[which]
        if lower:
            table = table.copy()
            table[65:91] = table[97:123]
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        own = range_hashes(table[self.data], self.start, self.end, _MULTIPLIERS[which])
        return mix(own + (self.end - self.start).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word of every run of ``size`` words within one text, and the text of each."""
        n = np.maximum(self.counts() - size + 1, 0)
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        return self.first[row] + within, row

    def text(self, i: int, j: int) -> bytes:
        """The bytes from the start of word i to the end of word j - 1."""
        return self.data[self.start[i]:self.end[j - 1]].tobytes() if j > i else b""


def text_buffers(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of a string column: their rows, their UTF-8 bytes and the offsets of the rows in them. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield slice(at, to), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def words_of(rows: slice, data: np.ndarray, offsets: np.ndarray) -> Words:
    """Finds the words of one block of texts."""
    inside = ~_SPACE[data]
    before = np.empty(len(data), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    after[edges[edges > 0] - 1] = True
    end = np.flatnonzero(inside & after) + 1
    return Words(rows, data, offsets, start, end, np.searchsorted(start, offsets))


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    for rows, data, offsets in text_buffers(column, block_bytes):
        yield words_of(rows, data, offsets)


def anchored_runs(grams: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups windows by their anchor: the smallest (then leftmost) of the ``width`` grams inside each window.

    Equal windows have equal anchors at the same distance, so they can only be found among windows that
    share an anchor. ``starts`` holds the ascending start positions of the windows. Returns, for each run of
    neighbouring windows with one anchor, its index in ``starts``, its number of windows and the anchor's position.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(starts):
        return none, none, none
    place = np.uint64((1 << 28) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least[starts] & place).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(starts))), at[first]


def spans_of(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The offsets, starts and ends of an array<struct<start, end>> column. Nulls are empty."""
    spans = column.flatten()
    sizes = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    return (np.concatenate([[0], np.cumsum(sizes)]), np.asarray(spans.field(0), dtype=np.int64),
            np.asarray(spans.field(1), dtype=np.int64))


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Unites spans that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(new)
    return list(zip(start[first].tolist(), end[np.append(first[1:], len(start)) - 1].tolist())) if len(start) else []

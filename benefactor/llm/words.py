"""Word positions and hashes for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts of an Arrow batch are taken in slabs of a
few megabytes, so memory stays level; one text is never cut, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20

_RNG = np.random.default_rng(20240611)
_LETTERS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Odd, and 5 modulo 8, so its powers modulo 2**64 repeat as late as possible.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLAB_BYTES + 4096)
        for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
            table = np.full(size, np.uint64(base), dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64); a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from one running sum."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverses[starts] + lengths)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of bytes."""
    return hash_runs(_LETTERS[data], starts, ends)


@dataclass
class Slab:
    """Words of consecutive rows: row ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` folds A-Z first."""
        return byte_hashes(_LOWER[self.data] if lower else self.data, self.starts, self.ends)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slabs(column: pa.Array, size: int = SLAB_BYTES) -> Iterator[Slab]:
    """The column's words, a few megabytes of whole texts at a time."""
    if not len(column):
        return
    data, offsets = texts_of(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part = data[offsets[row] : offsets[stop]]
        own = offsets[row : stop + 1] - offsets[row]
        inside = np.concatenate(([False], _IS_WORD[part], [False]))
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[own] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield Slab(slice(row, stop), part, own, starts, ends, np.searchsorted(starts, own))
        row = stop


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, row) of every run of ``width`` words inside one row."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[rows] + first[:-1][rows], rows

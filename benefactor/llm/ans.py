"""Static range asymmetric numeral system (rANS) for arrays of token ids.

Documents are cut into blocks of at most ``BLOCK_TOKENS`` ids, and the ids of a
block are dealt in turn to ``LANES`` coders that share one frequency table.  Every
lane is a stream of its own (a 64-bit state and 32-bit words), so any block, or
any lane of it, can be decoded without the rest; here the lanes of all blocks of
a batch advance together, one array operation for all.
"""

from __future__ import annotations

import numpy as np

BLOCK_TOKENS = 4096
LANES = 4
PRECISION = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a total of 2**PRECISION, at least 1 where a count is above 0."""
    total = 1 << PRECISION
    used = np.flatnonzero(counts)
    if not 0 < len(used) <= total:
        raise ValueError(f"from 1 to {total} different ids can be coded, not {len(used)}")
    exact = counts[used] * ((total - len(used)) / counts[used].sum())
    scaled = 1 + np.floor(exact).astype(np.int64)
    scaled[np.argsort(np.floor(exact) - exact, kind="stable")[: total - scaled.sum()]] += 1
    table = np.zeros(len(counts), dtype=np.int64)
    table[used] = scaled
    return table


def _lanes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first id, ids, document) of each lane; document after document, block after block."""
    blocks = -(-sizes // BLOCK_TOKENS)
    doc = np.repeat(np.arange(len(sizes)), blocks)
    block = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = (np.cumsum(sizes) - sizes)[doc] + block * BLOCK_TOKENS
    length = np.minimum(sizes[doc] - block * BLOCK_TOKENS, BLOCK_TOKENS)
    lane = np.tile(np.arange(LANES), len(doc))
    first, length = np.repeat(first, LANES) + lane, np.repeat(length, LANES)
    return first, np.maximum(0, -(-(length - lane) // LANES)), np.repeat(doc, LANES)


class Coder:
    """Encodes and decodes with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.share = table.astype(np.uint64)
        self.start = (np.cumsum(table) - table).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(states, words per lane, words, lanes per document); document ``i`` has ``sizes[i]`` ids."""
        first, steps, doc = _lanes(sizes)
        order = np.argsort(-steps, kind="stable")
        base, left = first[order], steps[order]
        state = np.full(len(order), _LOW)
        # A lane never has more words than ids, as a word takes 32 bits and an id at most PRECISION.
        room = np.cumsum(left) - left
        words, used = np.zeros(int(left.sum()), dtype=np.uint32), np.zeros(len(order), dtype=np.int64)
        for step in range(int(left[0]) if len(left) else 0)[::-1]:
            n = int(np.searchsorted(-left, -step, "left"))
            x, i = state[:n], ids[base[:n] + step * LANES]
            share = self.share[i]
            full = np.flatnonzero(x >= share << np.uint64(63 - PRECISION))
            words[room[full] + used[full]] = x[full].astype(np.uint32)
            used[full] += 1
            x[full] >>= _WORD
            whole = x // share
            state[:n] = (whole << _BITS) + (x - whole * share) + self.start[i]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        count, at = used[back], room[back]
        ends = np.cumsum(count)
        # The last word written is the first one read.
        out = np.repeat(at + count - 1 + ends - count, count) - np.arange(int(ends[-1]) if len(ends) else 0)
        return state[back], count, words[out], np.bincount(doc, minlength=len(sizes))

    def decode(self, sizes: np.ndarray, states: np.ndarray, count: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ids of all documents; raises if a stream doesn't end as it began."""
        first, steps, _ = _lanes(sizes)
        order = np.argsort(-steps, kind="stable")
        base, left, state = first[order], steps[order], states[order]
        at = (np.cumsum(count) - count)[order]
        ids = np.zeros(int(sizes.sum()), dtype=np.uint32)
        for step in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -step, "left"))
            x = state[:n]
            slot = x & _MASK
            i = self.symbol[slot]
            ids[base[:n] + step * LANES] = i
            x = self.share[i] * (x >> _BITS) + slot - self.start[i]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at[low]]
            at[low] += 1
            state[:n] = x
        if (state != _LOW).any() or (at != np.cumsum(count)[order]).any():
            raise ValueError("a stream of token ids is damaged")
        return ids

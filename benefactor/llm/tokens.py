"""Token ids of many texts at once.

A tokenizer that drops white space and folds case gives a text the ids of its words one after another, so each
distinct word is encoded once and its ids are looked up from then on.  A
word of plain letters, digits and signs is cut further where their kinds meet,
as the tokenizer cuts it, and folded to lower case; any other word
(apostrophes, special tokens, rare characters) goes to the tokenizer whole.
Whether a tokenizer works like that is tried on sample texts; any other one gets
whole texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from benefactor.llm.words import SLAB_BYTES, byte_hashes, slabs, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
MOST_WORDS = 1_500_000

#: Texts whose ids show whether a tokenizer takes words one by one: case, spaces, digits, signs, accents.
SAMPLES = (
    "Paris paris PARIS pariS, The THE the",
    " two  spaces\n\nand\ttabs \r\n at the end ",
    "In 1999 it cost $1,234.56 (or 42%) -- really?! a_b c/d e-f x1y2",
    "It's naïve: ÉTÉ été Ünder über ß – “quoted” 日本語 <b>",
)

_LETTER, _DIGIT, _SIGN, _OTHER = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[[ord("'"), ord("<")]] = _OTHER
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[ord("A") : ord("Z") + 1] = _LETTER
_KIND[ord("a") : ord("z") + 1] = _LETTER
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's contents, to be sent to the tasks; by default from TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes text columns; remembers up to ``MOST_WORDS`` words between calls."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()
        column = pa.array(SAMPLES)
        by_words, whole = ([ids.tolist() for ids, _ in way(column, 0)] for way in (self._encode_words, self._encode_whole))
        self.by_words = by_words == whole

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.entries = np.zeros(0, dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum([len(x) for x in found]) + self.first[-1]
        entries = np.arange(len(found)) + len(self.first) - 1
        self.first = np.concatenate((self.first, ends))
        self.pool = np.concatenate((self.pool, np.array([i for x in found for i in x], dtype=np.uint32)))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.entries = np.insert(self.entries, at, entries[order])

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, whether known) of each hash."""
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.entries[at], self.hashes[at] == hashes

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets) of some megabytes of whole texts at a time, ``end_id`` after each text."""
        return (self._encode_words if self.by_words else self._encode_whole)(column, end_id)

    def _encode_whole(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, offsets = texts_of(column)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1)
            texts = [t or "" for t in column.slice(row, stop - row).to_pylist()]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.array([i for x in found for i in (*x, end_id)], dtype=np.uint32)
            yield ids, np.concatenate(([0], np.cumsum([len(x) + 1 for x in found])))
            row = stop

    def _encode_words(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for slab in slabs(column):
            data, starts, ends = _pieces(slab)
            codes, distinct = pd.factorize(byte_hashes(data, starts, ends))
            if len(self.hashes) > MOST_WORDS:
                self._forget()
            entries, known = self._look_up(distinct)
            if not known.all():
                new = np.flatnonzero(~known)
                where = np.zeros(len(distinct), dtype=np.int64)
                where[codes[::-1]] = np.arange(len(codes))[::-1]
                raw = data.tobytes()
                spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
                self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
                entries, _ = self._look_up(distinct)
            entries = entries[codes]
            sizes = self.first[entries + 1] - self.first[entries]
            ends_at = np.concatenate(([0], np.cumsum(sizes)))
            ids = self.pool[np.arange(ends_at[-1]) + np.repeat(self.first[entries] - ends_at[:-1], sizes)]
            cuts = ends_at[np.searchsorted(starts, slab.offsets)]
            yield np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))


def _pieces(slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends) of the pieces that the tokenizer treats on their own."""
    data = slab.data.copy()
    if not len(data):
        return data, slab.starts, slab.ends
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # Latin letters with accents, but for the two signs among them
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    odd = np.concatenate(([0], np.cumsum(kind == _OTHER)))
    whole = np.flatnonzero(odd[slab.ends] > odd[slab.starts])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, slab.starts[whole], 1)
    np.add.at(inside, slab.ends[whole], -1)
    whole = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    kind[whole] = _OTHER
    upper = (data >= ord("A")) & (data <= ord("Z")) & ~whole
    accented = lead[(data[lead + 1] <= 0x9E) & ~whole[lead]] + 1
    data[upper] += 32
    data[accented] += 32
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    cut[slab.offsets] = True
    filled = kind != 0
    return data, np.flatnonzero(cut[:-1] & filled), np.flatnonzero(cut[1:] & filled) + 1


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer: str) -> WordEncoder:
    """This process's encoder for a tokenizer, which later tasks find with its words.

    A task has one core, so the tokenizer's own threads would only take memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hashlib.md5(tokenizer.encode("utf-8")).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]

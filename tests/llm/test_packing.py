"""Packing: every token once, no gaps, near the fewest sequences possible."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from benefactor.llm.packing import pack_documents, pack_lengths
from benefactor.llm.tokens import read_tokenizer
from helpers import documents


def fewest(pieces, room):
    """The smallest number of sequences, by trying every way."""
    best = [len(pieces)]

    def go(i, gaps):
        if len(gaps) >= best[0]:
            return
        if i == len(pieces):
            best[0] = len(gaps)
            return
        for j in {g: j for j, g in enumerate(gaps) if g >= pieces[i]}.values():
            go(i + 1, [*gaps[:j], gaps[j] - pieces[i], *gaps[j + 1 :]])
        go(i + 1, [*gaps, room - pieces[i]])

    go(0, [])
    return best[0]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_lengths_are_packed_whole_and_tightly(pieces):
    packed = pack_lengths(Counter(pieces), 20)
    placed = Counter()
    for bins in packed:
        assert bins.number > 0 and sum(x * n for x, n in bins.contents) <= 20
        for x, n in bins.contents:
            placed[x] += n * bins.number
    assert placed == Counter(pieces)
    assert sum(b.number for b in packed) <= fewest(sorted(pieces, reverse=True), 20) + (len(pieces) > 5)


def test_many_lengths_fill_sequences():
    counts = Counter(np.random.default_rng(1).geometric(1 / 300, 200_000).clip(1, 2048).tolist())
    used = sum(b.number for b in pack_lengths(counts, 2048))
    assert used <= 1.001 * sum(x * n for x, n in counts.items()) / 2048 + 1


def test_documents_are_packed_whole(spark):
    texts = [None, "", "one two", "one two", "Some words. " * 40, "long text, " * 700, " \n "]
    df = documents(spark, texts, ids=[5, 1, 2, 2, None, 9, 10]).repartition(3)
    rows = pack_documents(df, sequence_tokens=64).collect()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    wanted = Counter()
    for i, t in zip([5, 1, 2, 2, None, 9, 10], texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 64):
            part = np.array(ids[k : k + 64], dtype="<u4")
            wanted[i, k // 64, k, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents(spark):
    assert pack_documents(documents(spark, [])).count() == 0

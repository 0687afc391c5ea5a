"""Token files give back exactly what was written, in order of id."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from benefactor.llm.ans import BLOCK_TOKENS, Coder, frequency_table
from benefactor.llm.token_files import read_token_files, write_token_files
from benefactor.llm.tokens import read_tokenizer
from helpers import documents


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300), max_size=30), max_size=8), st.integers(0, 3))
def test_coder_round_trip(docs, more):
    docs = [*docs, *([5] * (BLOCK_TOKENS + i) for i in range(more))]
    sizes = np.array([len(x) for x in docs], dtype=np.int64)
    ids = np.array([i for x in docs for i in x], dtype=np.uint32)
    coder = Coder(frequency_table(np.bincount(ids, minlength=400) + (np.arange(400) == 7)))
    states, count, words, _ = coder.encode(ids, sizes)
    assert (coder.decode(sizes, states, count, words) == ids).all()


def test_size_is_near_the_entropy():
    ids = np.random.default_rng(1).zipf(1.3, 400_000).clip(1, 40_000).astype(np.uint32)
    counts = np.bincount(ids)
    coder = Coder(frequency_table(counts))
    _, _, words, _ = coder.encode(ids, np.array([len(ids)]))
    p = counts[counts > 0] / len(ids)
    assert 32 * len(words) < 1.01 * len(ids) * -(p * np.log2(p)).sum()


def test_damage_is_noticed():
    ids = np.arange(100, dtype=np.uint32)
    coder = Coder(frequency_table(np.ones(100, dtype=np.int64)))
    states, count, words, _ = coder.encode(ids, np.array([100]))
    with pytest.raises(ValueError):
        coder.decode(np.array([100]), states, count, words ^ np.uint32(1 << 9))


def test_files_round_trip(spark, scratch):
    texts = ["two words", None, "", "Ä b c " * 3000, "same", "same", *(f"no. {i}" for i in range(50))]
    ids = [30, None, -2, 1, 8, 8, *range(100, 150)]
    docs = documents(spark, texts, ids=ids).withColumnRenamed("lang", "start").repartition(4)
    write_token_files(docs, f"{scratch}/tokens")
    rows = {}
    start = 0
    for r in sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start):
        assert r.start == start
        start += len(r.ids) // 4
        rows.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4").tolist())
    assert list(rows) == sorted(set(ids), key=lambda i: (i is not None, i))
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for i, t in zip(ids, texts):
        assert tokenizer.encode(t or "", add_special_tokens=False).ids + [2] in rows[i]


def test_no_documents(spark, scratch):
    write_token_files(documents(spark, []), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0

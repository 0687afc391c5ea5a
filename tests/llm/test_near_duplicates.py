"""Near-duplicate groups equal those of comparing every pair."""

import random
import re

import numpy as np
import pytest

from benefactor.llm import near_duplicates as module
from benefactor.llm.near_duplicates import drop_near_duplicates, near_duplicates
from helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    fold = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    words = [fold(w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(ids, texts, percent):
    """{doc_id: (set size, smallest doc_id reachable)}"""
    sets = [shingles(t) for t in texts]
    group = list(range(len(ids)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * union:
                a, b = sorted((root(i), root(j)), key=lambda x: ids[x])
                group[b] = a
    return {i: (len(sets[k]), ids[root(k)]) for k, i in enumerate(ids)}


def changed(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "a b", "A  b", "a b c d e", "A\tb c d\ne", "É b c d e", "é b c d e", "x " * 40]
    for size, copies in ((300, 60), (80, 10), (3000, 5), (200, 2)):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [" ".join(base)] * 3
        texts += [changed(base, rng.randrange(max(2, size // 60)), rng) for _ in range(copies)]
    texts += [" ".join(f"w{rng.randrange(500)}" for _ in range(100)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    ids = [3 * i - 50 for i in range(len(texts))]
    df = documents(spark, texts, ids=ids)
    for percent in (80, 85):
        rows = near_duplicates(df, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute(ids, texts, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("texts, block", ((1500, 1024), (400, 50)))
def test_pairs_among_many_texts_of_common_paragraphs(spark, monkeypatch, texts, block):
    """No text is close to all others, and each is linked with few others."""
    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    paragraphs = [" ".join(f"p{p}w{w}" for w in range(6)) for p in range(100)]
    chosen = []
    for _ in range(texts // 2):
        some = rng.sample(range(100), 97)
        chosen += [sorted(some[:96]), sorted(some[1:])]
    # 2 shingles lie within a paragraph, 4 across each border between two.
    within, across = np.zeros((texts, 100), np.float32), np.zeros((texts, 10000), np.float32)
    for i, c in enumerate(chosen):
        within[i, c] = across[i, [100 * a + b for a, b in zip(c, c[1:])]] = 1
    common = 2 * within @ within.T + 4 * across @ across.T
    size = 2 * 96 + 4 * 95
    group = np.arange(texts)
    for i, j in np.argwhere(np.triu(100 * common >= 94 * (2 * size - common), 1)):
        group[group == max(group[i], group[j])] = min(group[i], group[j])
    rows = near_duplicates(documents(spark, [" ".join(paragraphs[p] for p in c) for c in chosen]), 94).collect()
    assert texts // 3 < len(set(group)) <= texts // 2
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_one_document_of_each_group_stays(spark):
    df = documents(spark, ["a b c", "a b c", None, None, "d"], ids=[4, 2, 7, 8, 9]).withColumnRenamed("lang", "kept")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 7, 8, 9]
    assert near_duplicates(df.limit(0)).count() == 0


def test_short_signatures_keep_linked_texts_and_drop_most_others():
    rng = np.random.default_rng(8)
    kept, dropped = 0, 0
    for size in (12, 60, 400, 4000):
        for common in (0.93, 0.6):
            shared = round(common * size)
            for _ in range(150):
                values = rng.integers(0, 1 << 64, 2 * size - shared, dtype=np.uint64)
                sets = np.sort(values[:size]), np.sort(values[-size:])
                halves = [np.frombuffer(module.short_signature(module.signature(s)), np.uint8) for s in sets]
                short = np.stack([np.stack((h >> 4, h & 15), axis=1).ravel() for h in halves])
                found = len(module.could_link(short, np.array([size, size]), 0, np.array([1]), 85))
                if shared >= 0.85 * (2 * size - shared):
                    kept += 1
                    assert found
                elif size >= 400:
                    dropped += not found
    assert kept >= 450 and dropped == 300

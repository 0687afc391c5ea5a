"""Repeated passages equal those of looking up every window of every text."""

import random
import re

from benefactor.llm.repeated_passages import PASSAGE_WORDS, remove_repeated_passages
from helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(ids, texts):
    words = [WORD.findall(t or "") for t in texts]
    windows = lambda w: [tuple(w[i : i + PASSAGE_WORDS]) for i in range(len(w) - PASSAGE_WORDS + 1)]
    first = {}
    for i, w in zip(ids, words):
        for window in windows(w):
            first[window] = min(i, first.get(window, i))
    rows = []
    for i, w in zip(ids, words):
        gone = {k + j for k, window in enumerate(windows(w)) if first[window] < i for j in range(PASSAGE_WORDS)}
        rows.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return rows


def made_up_texts(rng):
    new = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passages = [new(n) for n in (49, 50, 51, 60, 75, 120, 400)] + [["la"] * 70, ["a", "b", "c"] * 40]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2) if rng.random() < 0.3 else 0
            parts += passage[cut:] if rng.random() < 0.6 else new(rng.randrange(80))
        texts.append("".join(x + rng.choice([" ", "  ", "\n", "\t "]) for x in parts))
    return [*texts, texts[0], texts[3], None, "", " \n", "é" * 10]


def test_removed_words_match_all_windows(spark):
    rng = random.Random(8)
    texts = made_up_texts(rng)
    ids = rng.sample(range(-100, 1000), len(texts))
    ids[5] = ids[6]  # rows of one id
    df = documents(spark, texts, ids=ids).withColumnRenamed("lang", "spans").repartition(4)
    rows = [tuple(r) for r in remove_repeated_passages(df).collect()]
    assert sorted(rows) == sorted(brute(ids, texts))
    assert sum(r[2] for r in rows) > 5000


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert remove_repeated_passages(documents(spark, ["x " * 60] * 2, ids=[None, None])).first().n_removed == 0

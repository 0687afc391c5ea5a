"""Source divergence: equal to counting and comparing everything in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from benefactor.llm import source_divergence as module
from benefactor.llm.source_divergence import source_divergence
from helpers import documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    result = set()
    for lang, source in counts:
        kept = [t for t, n in seen[lang].items() if n >= 30]
        everything = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = shares(counts[lang, source]), shares(everything)
        pairs = []
        for other_lang, other in counts:
            if other_lang == lang and other != source:
                q = shares(counts[lang, other])
                pairs.append((-sum(abs(own[t] - q[t]) for t in kept), other.encode()))
        terms = [(whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return result


def made_up(count, sources, seed=1):
    rng = random.Random(seed)
    words = ["Über", "don't", "x1y", "Zoë", "İ", "ab_cd", "naïve—yes"] + [f"{a}{b}" for a in "bcdfghklm" for b in "aeiou"]
    rows = []
    for i in range(count):
        source = rng.randrange(sources)
        text = " ".join(rng.choices(words, [1 + (source * k) % 7 for k in range(len(words))], k=rng.randrange(60)))
        rows.append((text, rng.choice(["en", "de", None]), f"s{source}"))
    rows += [(None, "en", None), ("", "xx", "a"), ("One two", "xx", "b"), ("1 2 3", "en", "digits only"), (" ".join(["long"] * 90_000), "en", "s1")]
    return rows


def found(spark, rows):
    texts, langs, sources = zip(*rows)
    table = documents(spark, texts, langs=langs, sources=sources).selectExpr("*", "source as item", "lang as term", "n_chars as value")
    result = source_divergence(table).collect()
    assert len(result) == len(set(result))
    return set(map(tuple, result))


def test_equals_plain_counting(spark):
    rows = made_up(1500, 12)
    assert found(spark, rows) == by_hand(rows)


def test_many_small_cells_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SOURCES", 3)
    monkeypatch.setattr(module, "BLOCK_TERMS", 5)
    rows = made_up(1500, 12, seed=2)
    assert found(spark, rows) == by_hand(rows)


def test_tables_without_rows_or_terms(spark):
    assert source_divergence(documents(spark, [])).count() == 0
    assert found(spark, [("a b", "en", "x"), (None, "en", "y"), ("c", "de", "x")]) == {
        ("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)
    }


def test_a_pair_is_named_alike_whatever_the_order_of_rows():
    columns = {"i": 0, "j": 0, "block": 0, "absent": 1, "kept": 0}
    rows = [{"source": s, "term": t, "above": n, **columns} for s, t, n in [("b", None, 0), ("a", None, 0), ("b", "x", 4), ("a", "x", 1)]]
    for order in (rows, rows[::-1]):
        assert module._compare(pa.Table.from_pylist(order)).to_pylist() == [{"source": "a", "item": "b", "value": 3}]

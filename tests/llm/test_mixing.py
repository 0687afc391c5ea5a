"""Mixing: raked weights meet their targets, and so do the drawn documents."""

import random
from collections import Counter

import pytest

from benefactor.llm.mixing import MARGINS, draw_mixture, mix_sources, rake
from benefactor.sources.storage import Stages
from helpers import documents


def shares(spark, margin, **wanted):
    kind = "int" if margin == "topic" else "string"
    return spark.createDataFrame([(int(k[1:]) if margin == "topic" else k, v) for k, v in wanted.items()], f"{margin} {kind}, share double")


def test_weights_meet_all_margins(spark):
    rng = random.Random(1)
    rows = [(s, l, t, rng.randrange(1, 900)) for s in "abcd" for l in ("en", "de") for t in (0, 1, 2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    targets = {
        "source": shares(spark, "source", a=4.0, b=3.0, c=3.0, missing=9.0),
        "lang": shares(spark, "lang", en=0.5, de=0.5),
        "topic": shares(spark, "topic", t0=1.0, t1=1.0, t2=2.0),
    }
    raked = rake(cells, targets, Stages(spark, "test")).collect()
    total = sum(r[3] for r in rows)
    for margin, wanted in (("source", {"a": 0.4, "b": 0.3, "c": 0.3, "d": 0}), ("lang", {"en": 0.5, "de": 0.5}), ("topic", {0: 0.25, 1: 0.25, 2: 0.5})):
        found = Counter()
        for r in raked:
            found[r[margin]] += r.weight / total
        assert found == {k: pytest.approx(v, abs=0.005) for k, v in wanted.items()}


def test_targets_that_contradict_each_other_are_refused(spark):
    cells = spark.createDataFrame([("a", "en", 0, 5), ("b", "de", 0, 5)], "source string, lang string, topic int, tokens long")
    targets = {"source": shares(spark, "source", a=0.9, b=0.1), "lang": shares(spark, "lang", en=0.1, de=0.9)}
    with pytest.raises(ValueError, match="can't hold together"):
        rake(cells, targets, Stages(spark, "test"))


def test_drawn_documents_have_the_target_shares(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(40)) for _ in range(4000)]
    sources = ["big" if i % 10 else "small" for i in range(4000)]
    docs = documents(spark, texts, sources=sources, langs=["en" if i % 3 else None for i in range(4000)])
    targets = {"source": shares(spark, "source", big=0.75, small=0.25)}
    rows = mix_sources(docs, targets).collect()
    assert len(rows) == 4000 and max(r.probability for r in rows) == 1
    drawn = Counter()
    for r in rows:
        drawn[r.source] += r.tokens * r.sampled
    assert drawn["small"] / sum(drawn.values()) == pytest.approx(0.25, abs=0.03)
    assert drawn.total() > 0.25 * 40 * 4000


def test_a_rare_source_does_not_lower_the_chances_of_others(spark):
    texts = [f"w{i % 7} " * 50 for i in range(2000)]
    docs = documents(spark, texts, sources=[None] + ["web", "books"] * 999 + ["web"])
    rows = mix_sources(docs, topics=1).collect()
    assert sum(r.tokens * r.sampled for r in rows) > 0.9 * 50 * 2000
    assert [r.probability for r in rows if r.source == ""] == [1]
    half = mix_sources(docs, topics=1, budget=50 * 1000).collect()
    assert sum(r.tokens * r.sampled for r in half) == pytest.approx(50 * 1000, rel=0.1)


def test_default_shares_hold_together_when_a_language_has_its_own_source(spark):
    langs = ["is"] * 20 + ["en", "de"] * 490
    sources = ["sagas"] * 20 + ["web", "web", "books", "books"] * 245
    rows = mix_sources(documents(spark, ["a b c d"] * 1000, sources=sources, langs=langs), topics=1).collect()
    assert len(rows) == 1000 and all(r.sampled for r in rows if r.lang == "is")


def drawn_shares(rows, margin):
    drawn = Counter()
    for r in rows:
        drawn[r[margin]] += r.tokens * r.sampled
    return {k: v / drawn.total() for k, v in drawn.items()}


def test_others_make_up_for_a_cell_that_is_short(spark):
    # Source a has hardly any German, yet both targets must hold.
    kinds = [("a", "en")] * 3000 + [("a", "de")] * 120 + [("b", "en")] * 1500 + [("b", "de")] * 3000
    docs = documents(spark, ["one two three four"] * len(kinds), sources=[k[0] for k in kinds], langs=[k[1] for k in kinds])
    targets = {"source": shares(spark, "source", a=0.4, b=0.6), "lang": shares(spark, "lang", de=0.55, en=0.45)}
    rows = mix_sources(docs, targets, topics=1).collect()
    assert drawn_shares(rows, "source")["a"] == pytest.approx(0.4, abs=0.02)
    assert drawn_shares(rows, "lang")["de"] == pytest.approx(0.55, abs=0.02)
    assert all(r.probability > 0.99 for r in rows if (r.source, r.lang) == ("a", "de"))
    assert sum(r.sampled for r in rows) > 4000


def test_default_shares_are_raked_to_the_flattened_totals(spark):
    kinds = [(s, l) for s, n in (("a", 3000), ("b", 600), ("c", 60)) for l in ("en", "de") for _ in range(n // (1 if l == "en" else 3))]
    docs = documents(spark, ["x y z"] * len(kinds), sources=[k[0] for k in kinds], langs=[k[1] for k in kinds])
    rows = mix_sources(docs, topics=1).collect()
    counts = Counter((r.source, r.lang) for r in rows)
    total = sum(n**0.85 for n in counts.values())
    given = {k: min(n, n**0.85 * len(kinds) / total) for k, n in counts.items()}
    expected = Counter()
    for r in rows:
        expected[r.source] += r.probability
        expected[r.lang] += r.probability
    for i, names in enumerate(("abc", ("en", "de"))):
        for name in names:
            assert expected[name] == pytest.approx(sum(n for k, n in given.items() if k[i] == name), rel=0.01)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a b", "a b", "c"], ids=[1, 2, 3, 3, None], sources=[None, "x", "x", "x", "y"])
    docs = docs.selectExpr("*", "lang as tokens", "n_chars as key")
    rows = mix_sources(docs, topics=2).collect()
    assert len(rows) == 5 and not any(r.sampled for r in rows if r.tokens == 0)
    # "y" has one document without an id, which is taken whole.
    assert [(r.doc_id, r.sampled) for r in rows if r.source == "y"] == [(None, True)]
    kept = draw_mixture(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r.t for r in docs.selectExpr("text as t", "doc_id as d").collect() if r.t and (r.d is None or any(x.sampled and x.doc_id == r.d for x in rows)))
    assert mix_sources(docs.limit(0)).count() == 0

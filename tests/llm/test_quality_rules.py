"""Quality rules: exact measures, and cutoffs that keep good documents."""

import math
import re

import pytest
from pyspark.sql import functions as F

from benefactor.llm.quality_rules import _at_most, drop_poor_documents, quality_verdicts, text_measures
from helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text):
    text = text or ""
    words, runs = WORD.findall(text), {}
    for i in range(len(words) - 2):
        runs.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    texts = [
        None, "", " \n\t", "one", "a b c", "a a a a", "a b c a b c", "a b a b a b x a b", "x\n\n x\nx\n \t\nx \n",
        "é# <b>&|%\x0b\x0c z\r\nz", "1 2 3 " * 50, "w " * 3000, "a b", "no break space in\u0085word",
    ]
    rows = text_measures(documents(spark, texts), ["text"]).select("document.text", *NAMES).collect()
    assert sorted((r.text or "", *r[1:]) for r in rows) == sorted((t or "", *measures(t)) for t in texts)


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.1), (3, 40, 0.2), (7, 900, 0.01)])
def test_binomial_bound_is_exact(spark, k, n, p):
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    df = spark.createDataFrame([(k, n)], "k long, n long")
    assert math.isclose(math.exp(df.select(_at_most(F.col("k"), F.col("n"), p)).first()[0]), exact, rel_tol=1e-9)


def labelled(spark, n):
    clean = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"#w{i}$" for i in range(60))
    texts = [f"{clean} {i}" if i % 5 else f"{junk} {i}" for i in range(n)]
    docs = documents(spark, texts, langs=["en" if i < n - 50 else None for i in range(n)])
    labels = docs.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    return docs.withColumn("n_words", F.lit("own column")), labels


def test_cutoffs_reject_junk_and_keep_good_texts(spark):
    docs, labels = labelled(spark, 3000)
    rows = quality_verdicts(docs, labels.union(labels.limit(5))).collect()
    assert len(rows) == 3000
    for r in rows:
        junk = r.doc_id % 5 == 0 and r.doc_id < 2950  # the last have a language with too few labels
        assert r.kept == (not junk) and r.failed_rules == (["symbol_share"] if junk else [])
    kept = drop_poor_documents(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("n_words = 'own column'").count() == sum(r.kept for r in rows)


def test_without_labels_only_fixed_rules_hold(spark):
    docs, labels = labelled(spark, 200)
    assert quality_verdicts(docs, labels.limit(0)).where("not kept").count() == 0
    assert quality_verdicts(docs.limit(0), labels).count() == 0
    poor = documents(spark, [None, "", "too few words", "one two three " * 30])
    assert [r.base_failed for r in quality_verdicts(poor, labels).collect()] == [True] * 4


def test_copies_of_a_text_are_no_further_proof(spark):
    # 40 texts prove nothing, however often each is repeated.
    docs, labels = labelled(spark, 3000)
    docs = docs.withColumn("text", F.regexp_replace("text", r" \d+$", F.concat(F.lit(" "), (F.col("doc_id") % 40).cast("string"))))
    assert quality_verdicts(docs, labels).where(F.size("failed_rules") > 0).count() == 0

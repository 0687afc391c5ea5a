"""Small made-up tables for the tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **more):
    """A documents table with one row per text, numbered from 0 unless ``ids`` are given."""
    ids = more.get("ids", range(len(texts)))
    langs = more.get("langs", ["en"] * len(texts))
    sources = more.get("sources", ["web"] * len(texts))
    rows = [(i, t, a, b, None if t is None else len(t)) for i, t, a, b in zip(ids, texts, langs, sources)]
    return spark.createDataFrame(rows, DOCUMENTS)

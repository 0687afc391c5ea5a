"""The pipeline from documents to sequences."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from helpers import documents


def test_each_stage_keeps_the_columns_and_leaves_no_more_rows(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    before = docs.count()
    for name, stage in STAGES[:-1]:
        after = stage(spark, docs, data).cache()
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert 0.3 * before < after.count() <= before, name
        docs, before = after, after.count()
    assert docs.where(F.col("text").rlike(r"@mail[0-9]\.example\.com")).count() == 0


def files(folder):
    return [f"{at}/{name}" for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_run_places_every_document_once_and_leaves_only_its_result(spark):
    data, before = f"{os.environ['TEST_DATA_DIR']}/sf0.001", set(files(spark.conf.get("spark.checkpoint.dir")))
    result = run(spark, data)
    rows = result.collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows) > 100
    left = set(files(spark.conf.get("spark.checkpoint.dir"))) - before
    assert left and left == {f.removeprefix("file://") for f in result.inputFiles()}


def saved(spark, folder, docs, labels=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_an_empty_table_gives_no_sequences(spark, scratch):
    assert run(spark, saved(spark, scratch, documents(spark, []))).count() == 0


def test_nulls_and_clashing_columns(spark, scratch):
    text = " ".join(f"{a}{b}ing" for a in "the of and to in is it that".split() for b in "bcdfghklm")
    texts = [text, text, text + " more words follow here", None, "", text[::-1]]
    docs = documents(spark, texts, ids=[1, 2, None, 4, 5, None], langs=[None, "en", "en", None, "en", "de"], sources=[None] * 6)
    docs = docs.selectExpr("*", "lang as kept", "doc_id as component_id", "text as tokens", "lang as key", "source as topic")
    folder = saved(spark, scratch, docs, [(1, 1, 0), (1, 1, 0), (None, 0, 0)])
    rows = run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= {1, None} and 1 in {r.doc_id for r in rows}

"""The factorisation machine: its identity, its accuracy on held-out labels, odd rows."""

import os

import numpy as np
import pyarrow as pa

from benefactor.llm.quality_classifier import BUCKETS, FactorisationMachine, features, quality_scores, score_quality, train
from helpers import documents


def test_linear_time_score_equals_sum_over_pairs():
    model = FactorisationMachine()
    model.weights[:, 0] = np.random.default_rng(1).normal(size=len(model.weights))
    x = next(features(pa.array(["some words, some MORE words!", None])))
    got = model.scores(x)
    for row in range(2):
        mine = [(c, v) for r, c, v in zip(x.row, x.column, x.value) if r == row]
        total = sum(model.weights[c, 0] * v for c, v in mine)
        for i, (c, v) in enumerate(mine):
            total += sum(model.weights[c, 1:] @ model.weights[d, 1:] * v * w for d, w in mine[:i])
        assert np.isclose(got[row], 1 / (1 + np.exp(-total)), atol=1e-5)
    assert len({c for c in x.column if c < BUCKETS}) == 4


def test_interactions_are_learned(spark):
    # Good texts hold both words or neither, which no linear model can tell.
    texts = [f"{'left' if i & 1 else 'x'} {'right' if i & 2 else 'y'}" for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int((i & 1) == (i & 2) // 2)) for i in range(400)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train(docs, labels)).collect()}
    assert np.mean([(scores[i] > 0.5) == ((i & 1) == (i & 2) // 2) for i in range(400)]) > 0.95


def test_held_out_labels_are_predicted(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = quality_scores(spark, data).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.98
    assert np.mean([r.predicted for r in rows if r.quality == 0]) < 0.2


def test_odd_rows(spark):
    docs = documents(spark, [None, "", " ", "x" * 100_000, "a", "a"], ids=[None, 1, 2, 3, 4, 4])
    labels = spark.createDataFrame([(4, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    rows = score_quality(docs.withColumnRenamed("lang", "label"), train(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), train(docs, labels.limit(0))).count() == 0

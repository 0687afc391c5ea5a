"""Text quality scored by a factorisation machine.

Features are the words of the whole text, hashed into buckets, with shape and
length statistics beside them.  The model adds to a linear score the interactions
of all pairs of features, each the product of two short vectors.  The sum over pairs
is half of (the sum of vectors) squared less the sum of squared vectors, so a
text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.llm.words import slabs

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
FACTORS = 8
EPOCHS = 6
BATCH_ROWS = 128
LEARNING_RATE = 0.05
PENALTY = 1e-5
#: The model learns from so many labelled documents at most, picked by a hash of their id.
TRAINING_ROWS = 12_000
HOLD_OUT_ONE_IN = 5
GOOD_FROM = 0.3

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "symbol": b"#*$%&|<>=_^~{}[]\\/@+",
    "mark": b"!?",
    "line": b"\n",
}
SHAPES = len(_KINDS) + 5


@dataclass
class Features:
    """Sparse rows: ``row[i]`` has ``value[i]`` in ``column[i]``; rows in order, none without an entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int


def _shapes(slab, distinct: np.ndarray) -> np.ndarray:
    """Shares and scaled logarithms between 0 and about 1, one row per text."""
    size = np.maximum(np.diff(slab.offsets), 1)
    words = np.diff(slab.first)
    columns = []
    for letters in _KINDS.values():
        mine = np.zeros(256, dtype=bool)
        mine[list(letters)] = True
        columns.append(np.diff(np.concatenate(([0], np.cumsum(mine[slab.data])))[slab.offsets]) / size * 4)
    lengths = np.concatenate(([0], np.cumsum(slab.ends - slab.starts)))
    columns += [
        np.ones(len(size)),
        np.log1p(words) / 10,
        np.log1p(np.diff(slab.offsets)) / 12,
        np.diff(lengths[slab.first]) / np.maximum(words, 1) / 10,
        1 - distinct / np.maximum(words, 1),
    ]
    return np.minimum(np.stack(columns, axis=1), 2).astype(np.float32)


def features(column: pa.Array) -> Iterator[Features]:
    """Features of some megabytes of whole texts at a time; a null text is empty."""
    for slab in slabs(column):
        rows = len(slab.offsets) - 1
        owner = np.repeat(np.arange(rows, dtype=np.int64), np.diff(slab.first))
        buckets = (slab.hashes(lower=True) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        keys, counts = np.unique(owner << BUCKET_BITS | buckets, return_counts=True)
        row = keys >> BUCKET_BITS
        value = np.sqrt(counts / np.maximum(np.diff(slab.first), 1)[row])
        shapes = _shapes(slab, np.bincount(row, minlength=rows))
        row = np.concatenate((row, np.repeat(np.arange(rows), SHAPES)))
        order = np.argsort(row, kind="stable")
        yield Features(
            row[order],
            np.concatenate((keys & (BUCKETS - 1), np.tile(BUCKETS + np.arange(SHAPES), rows)))[order],
            np.concatenate((value, shapes.ravel()))[order].astype(np.float32),
            rows,
        )


class FactorisationMachine:
    """Logistic model with a weight and a vector of ``FACTORS`` numbers per feature."""

    def __init__(self, seed: int = 11):
        columns = BUCKETS + SHAPES
        self.weights = np.zeros((columns, 1 + FACTORS), dtype=np.float32)
        self.weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (columns, FACTORS))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(score before the logistic function, weighted terms, their sums by row)."""
        terms = self.weights[x.column] * x.value[:, None]
        first = np.searchsorted(x.row, np.arange(x.rows))
        sums = np.add.reduceat(terms, first, axis=0)
        squares = np.add.reduceat(terms[:, 1:] ** 2, first, axis=0)
        return sums[:, 0] + ((sums[:, 1:] ** 2 - squares) / 2).sum(axis=1), terms, sums

    def scores(self, x: Features) -> np.ndarray:
        if not x.rows:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -30, 30).astype(np.float64)))

    def fit(self, x: Features, labels: np.ndarray, seed: int = 11) -> FactorisationMachine:
        """Learn by gradient steps whose length adapts to each weight."""
        first = np.searchsorted(x.row, np.arange(x.rows + 1))
        past = np.full(self.weights.shape, 1e-3, dtype=np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            order = rng.permutation(x.rows)
            for i in range(0, x.rows, BATCH_ROWS):
                rows = order[i : i + BATCH_ROWS]
                sizes = first[rows + 1] - first[rows]
                at = np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                part = Features(np.repeat(np.arange(len(rows)), sizes), x.column[at], x.value[at], len(rows))
                score, terms, sums = self._sums(part)
                wrong = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
                slope = (wrong[part.row] * part.value)[:, None]
                pull = np.concatenate((slope, slope * (sums[part.row, 1:] - terms[:, 1:])), axis=1)
                used, place = np.unique(part.column, return_inverse=True)
                step = np.stack([np.bincount(place, p, len(used)) for p in pull.T], axis=1) + PENALTY * self.weights[used]
                past[used] += step**2
                self.weights[used] -= LEARNING_RATE * step / np.sqrt(past[used])
        return self


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for x in features(batch.column("text")):
            cuts = np.searchsorted(x.row, np.arange(x.rows + 1))
            spans = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label").slice(row, x.rows),
                    pa.array([x.column[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                    pa.array([x.value[a:b].astype("<f4").tobytes() for a, b in spans], pa.binary()),
                ],
                ["label", "columns", "values"],
            )
            row += x.rows


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model to at most ``rows`` documents of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Without labelled documents every text scores about a half.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")
    found = texts.mapInArrow(_pack_features, "label int, columns binary, values binary").toArrow()
    model = FactorisationMachine()
    if not found.num_rows:
        return model
    columns, values = found.column("columns").to_pylist(), found.column("values").to_pylist()
    sizes = np.array([len(x) // 4 for x in columns])
    x = Features(
        np.repeat(np.arange(len(sizes)), sizes),
        np.frombuffer(b"".join(columns), "<u4").astype(np.int64),
        np.frombuffer(b"".join(values), "<f4"),
        len(sizes),
    )
    return model.fit(x, found.column("label").to_numpy())


def _score(model: FactorisationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(x) for x in features(batch.column("text"))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row of ``docs``.

    Only the text is looked at; null, empty and blank texts get a score from
    their shape.  An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_score(model), "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for all ``documents``; one labelled document in five is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_ONE_IN == 0
    scored = score_quality(docs, train(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )

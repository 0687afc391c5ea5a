"""Whitening of embeddings by the leading eigenvectors of their covariance.

The covariance is never formed.  Each pass over the vectors multiplies it with a block
of directions: tasks centre their rows, project them, and add up one small matrix, which
Spark sums.  Eigenvectors come from a block Jacobi-Davidson iteration: Rayleigh-Ritz in
a growing subspace, then one correction per open vector from MINRES on the equation
projected against all current vectors.  Vectors whose residual is down to rounding are
locked: they get no more corrections.  What the Python driver holds is a few matrices of
the vectors' length by some dozens of directions, whatever the number of rows.

Vectors count on a grid of whole numbers, so equal ones are recognised and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.sources.storage import Stages

COMPONENTS = 16
GRID = 64
#: Added to grid values; whitening does not depend on it.
SHIFT = 1_000_000
#: Entries of this size and more don't fit the grid, and count as not finite.
LARGEST = float(1 << 46)
INNER_STEPS = 3
MOST_ROUNDS = 200
SEED = 17
OUTPUT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(rows)`` over all batches of rows, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_rows(batch.column("x"))).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "v"])

    sums = fit.select("x").mapInArrow(run, f"i int, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    return sums.sort_values("i")["v"].to_numpy()


@dataclass(frozen=True)
class Mean:
    """The exact mean of ``n`` grid vectors, as their sums."""

    n: int
    sums: np.ndarray

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``n * (x - mean)`` in whole numbers."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.n


class Covariance:
    """The covariance of distinct grid vectors ``x``, known only by what it does to others."""

    def __init__(self, fit: DataFrame):
        self.fit = fit
        sums = _total(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
        self.mean = Mean(int(sums[-1]), sums[:-1])

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``block``, in one pass over the rows."""
        centred = self.mean.centred

        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ block)

        return _total(self.fit, part, "double").reshape(block.shape) / self.mean.n

    def trace(self) -> float:
        centred = self.mean.centred
        squares = _total(self.fit, lambda x: np.array([np.square(centred(x)).sum()]), "double")
        return float(squares[0]) / self.mean.n

    def identity_error(self, whitener: np.ndarray) -> float:
        """How far the covariance of the whitened rows is from the identity, at most."""
        centred = self.mean.centred

        def part(x: np.ndarray) -> np.ndarray:
            white = centred(x) @ whitener
            return np.vstack((white.T @ white, white.sum(axis=0)))

        sums = _total(self.fit, part, "double").reshape(-1, whitener.shape[1]) / self.mean.n
        return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(sums) - 1)).max())


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions of ``block`` that ``against`` lacks, at length 1 and at right angles."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        u, size, _ = np.linalg.svd(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300), full_matrices=False)
        block = u[:, size > 1e-8]
    return block


def corrections(times: Callable, near: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Per column, MINRES steps on ``P (A - value) P t = -residual``, with P taking off ``near``.

    All columns share each multiplication with A.  The Lanczos vectors are few, so they
    are kept, and the smallest residual is found by least squares.
    """

    def apart(block: np.ndarray) -> np.ndarray:
        return block - near @ (near.T @ block)

    start = apart(-residuals)
    size = np.linalg.norm(start, axis=0)
    vectors, before = [start / np.maximum(size, 1e-300)], np.zeros_like(start)
    diagonal, beside = [], [np.zeros(len(size))]
    for _ in range(INNER_STEPS):
        new = apart(times(vectors[-1]) - values * vectors[-1]) - beside[-1] * before
        diagonal.append((new * vectors[-1]).sum(axis=0))
        new = new - diagonal[-1] * vectors[-1]
        beside.append(np.linalg.norm(new, axis=0))
        before = vectors[-1]
        vectors.append(new / np.maximum(beside[-1], 1e-300))
    found = np.zeros_like(start)
    for k in range(len(size)):
        small = np.zeros((INNER_STEPS + 1, INNER_STEPS))
        for i in range(INNER_STEPS):
            small[i, i], small[i + 1, i] = diagonal[i][k], beside[i + 1][k]
            if i:
                small[i - 1, i] = beside[i][k]
        weights = np.linalg.lstsq(small, np.eye(INNER_STEPS + 1)[0] * size[k], rcond=None)[0]
        found[:, k] = sum(w * v[:, k] for w, v in zip(weights, vectors))
    return found


def leading_eigenvectors(times: Callable, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors, by Jacobi-Davidson.

    ``times(block)`` multiplies a symmetric matrix with the columns of ``block``.  Stops
    when every residual is down to rounding; raises if that never happens.
    """
    wanted = min(wanted, size)
    limit = 16 * np.finfo(float).eps * np.sqrt(size)
    start = np.random.default_rng(SEED).standard_normal((size, min(size, 2 * wanted)))
    basis = _orthonormal(start, np.zeros((size, 1)))
    image = times(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, image @ turn
        residuals = images[:, :wanted] - values[:wanted] * vectors[:, :wanted]
        locked = np.linalg.norm(residuals, axis=0) <= limit * np.abs(values).max()
        if locked.all() or basis.shape[1] == size:
            return values[:wanted], vectors[:, :wanted]
        if basis.shape[1] + wanted > max(8 * wanted, 64):
            basis, image = vectors[:, : 3 * wanted], images[:, : 3 * wanted]
        steps = corrections(times, vectors[:, :wanted], values[:wanted][~locked], residuals[:, ~locked])
        new = _orthonormal(steps, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, wanted)), basis)
        basis, image = np.hstack((basis, new)), np.hstack((image, times(new)))
    raise ArithmeticError(f"residuals did not reach double precision in {MOST_ROUNDS} rounds")


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the whole numbers ``x`` of all vectors that have only finite entries."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + SHIFT)
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    return usable.select(F.col("vec_id").cast("long"), grid.alias("x"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``embedding`` on its leading components, each scaled to variance 1.

    Takes ``vec_id`` and ``embedding``.  Each distinct vector counts once in the mean and
    the covariance.  Returns a row per vector and component (numbered from 1 by falling
    variance): ``n`` distinct vectors, ``deviation`` (n**2 times the squared distance from
    the mean, in grid steps), ``whitened``, ``explained`` (the component's part of all
    variance) and ``identity_error`` (how far the covariance of the whitened vectors is
    from the identity).

    Vectors that are null or empty, or hold null, infinite or NaN entries are left out; so are
    those whose length is not the most frequent one (the shortest of equally frequent ones).
    Directions without variance are no components, so equal vectors alone, like an
    empty table, give no rows.  Repeated rows each have their own result.
    """
    spark = vectors.sparkSession
    stages = Stages(spark, "whitening")
    rows = stages.keep(on_grid(vectors), "grid")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], OUTPUT)
    rows = rows.where(F.size("x") == lengths["size"])
    covariance = Covariance(stages.keep(rows.select("x").distinct(), "distinct"))
    values, directions = leading_eigenvectors(covariance.times, lengths["size"], components)
    real = values > 1e-12 * max(values.max(), 0)
    if not real.any():
        return spark.createDataFrame([], OUTPUT)
    values, directions = values[real], directions[:, real]
    whitener = directions / np.sqrt(values)
    explained, error = values / covariance.trace(), covariance.identity_error(whitener)
    mean, count = covariance.mean, len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            apart = mean.offsets(_rows(batch.column("x")))
            if np.square(apart.astype(float)).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("n squared times the distance from the mean exceeds a long")
            columns = (
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(batch)), count))),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch)),
                np.full(len(batch) * count, mean.n),
                np.repeat(np.square(apart).sum(axis=1), count),
                (apart / mean.n @ whitener).ravel(),
                np.tile(explained, len(batch)),
                np.full(len(batch) * count, error),
            )
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return rows.mapInArrow(project, OUTPUT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` on their 16 leading components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

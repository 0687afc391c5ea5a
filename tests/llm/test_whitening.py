"""Whitening: equal to a dense eigendecomposition, with exact counts and distances."""

import numpy as np
import pytest

from benefactor.llm.whitening import leading_eigenvectors, whiten

VECTORS = "vec_id long, embedding array<float>, label int"


def by_hand(vectors, wanted):
    x = np.unique(np.floor(64 * np.float32(vectors).astype(float)), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1][:wanted], directions[:, ::-1][:, :wanted]


def test_equals_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((600, 24)) * np.linspace(0.2, 2, 24) + 5
    made[100:140] = made[0]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], VECTORS)
    rows = whiten(table, 6).toPandas().sort_values(["vec_id", "component"])
    x, values, directions = by_hand(made, 6)
    own = np.floor(64 * np.float32(made).astype(float)) - x.mean(axis=0)
    expected = own @ directions / np.sqrt(values)
    found = rows["whitened"].to_numpy().reshape(600, 6)
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    assert set(rows["n"]) == {len(x)} == {560}
    exact = np.square(560 * np.floor(64 * np.float32(made).astype(float)) - x.sum(axis=0)).sum(axis=1)
    assert rows["deviation"].to_numpy()[::6].tolist() == exact.astype(int).tolist()
    assert rows["explained"].to_numpy()[:6] == pytest.approx(values / np.cov(x.T, bias=True).trace(), rel=1e-10)
    assert rows["identity_error"].max() < 1e-9


def test_converges_in_a_subspace_of_a_large_matrix():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((900, 900)))[0]
    values = np.concatenate(([50.0, 50.0], np.linspace(40, 20, 10), rng.uniform(0, 15, 888)))
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenvectors(lambda block: matrix @ block, 900, 8)
    assert found == pytest.approx(np.sort(values)[::-1][:8], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 2.0, 0.5], 0), (1, [1.0, 2.0, 0.5], 0), (2, [0.0, 1.0, 3.0], None), (3, [4.0, 1.0, 1.0], 1),
        (4, None, 1), (5, [], 1), (6, [1.0, None, 2.0], 1), (7, [1.0, float("nan"), 2.0], 1),
        (8, [float("inf"), 1.0, 2.0], 1), (9, [1.0], 1), (None, [4.0, 1.0, 1.0], 1), (10, [3e38, 0.0, 0.0], 1),
    ]
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "vec_id as n", "label as component")
    found = whiten(table).collect()
    # Three distinct points lie in a plane.
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, c) for i in (0, 1, 1, 2, 3) for c in (1, 2))
    assert {r.n for r in found} == {3} and sum({r.component: r.explained for r in found}.values()) == pytest.approx(1)
    assert whiten(table.where("vec_id = 1")).count() == 0
    assert whiten(table.limit(0)).count() == 0

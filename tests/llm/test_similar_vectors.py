"""Linked vectors equal those of comparing every pair in double precision."""

import numpy as np

from benefactor.llm import similar_vectors as module
from benefactor.llm.similar_vectors import _Rounded, linked, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def brute(rows, threshold):
    unit, labels = [], []
    for _, v, label in rows:
        x = np.array([np.nan if y is None else y for y in v or []], dtype=np.float32).astype(np.float64)
        usable = label is not None and len(x) and np.isfinite(x).all() and x.any()
        unit.append(x / np.sqrt(x @ x) if usable else None)
        labels.append(label)
    n = len(rows)
    near = np.zeros((n, n), dtype=bool)
    for i in range(n):
        for j in range(n):
            if i != j and unit[i] is not None and unit[j] is not None and labels[i] == labels[j] and len(unit[i]) == len(unit[j]):
                near[i, j] = unit[i] @ unit[j] >= threshold
    group = np.array([r[0] for r in rows])
    for _ in range(n):
        group = np.array([min([group[i], *group[near[i]]]) for i in range(n)])
    return {r[0]: (int(near[i].sum()), int(group[i])) for i, r in enumerate(rows)}


def made_up_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(1000 - i, (centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.3])).tolist(), i % 2) for i in range(300)]
    rows += [(5, None, 0), (6, [], 0), (7, [0.0] * 16, 0), (8, [None] + [1.0] * 15, 0), (9, [float("nan")] * 16, 0)]
    rows += [(10, rows[0][1], None), (11, rows[0][1], rows[0][2]), (12, rows[0][1], rows[0][2]), (13, [1.0, 2.0], 0), (14, [2.0, 4.0], 0)]
    return rows


def test_links_match_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    expected = brute(rows, 0.93)
    assert sum(n for n, _ in expected.values()) > 500
    for size in (4096, 40):
        monkeypatch.setattr(module, "BLOCK_VECTORS", size)
        found = similar_vectors(df).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_bounds_decide_like_double_precision():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    exact = x @ x.T
    for threshold in (*exact[5, 10:20], 0.5):
        assert (linked(_Rounded(x), slice(20, 400), _Rounded(x), threshold) == (exact[20:] >= threshold)).mean() > 0.99999


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_an_id_used_for_two_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (1, [0.0, 1.0], 0), (3, [-1.0, 0.0], 0)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]

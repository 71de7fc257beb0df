"""Near-duplicate vectors against all cosines, on clusters, copies and noise."""

from __future__ import annotations

import numpy as np
import pytest

from gatehouse.llm import near_vectors

SCHEMA = "vec_id long, vector array<float>, label int, root long"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """Links and components from every pair of rows."""
    ids = np.array([r[0] for r in rows])
    good = [r[2] is not None and r[1] is not None and len(r[1]) > 0 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
            for r in rows]
    width = max(len(r[1] or []) for r in rows)
    whole = np.array([np.pad(np.float32(r[1]).astype(float), (0, width - len(r[1]))) if g else np.zeros(width) for r, g in zip(rows, good)])
    whole /= np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1e-300)
    labels = np.array([r[2] if g else -1 for r, g in zip(rows, good)])
    sizes = np.array([len(r[1] or []) for r in rows])
    linked = (whole @ whole.T >= near_vectors.LEAST_COSINE) & (labels[:, None] == labels) & (sizes[:, None] == sizes)
    linked &= np.array(good)[:, None]
    np.fill_diagonal(linked, False)
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(1))
        if (lower == least).all():
            return {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(1), least)}
        least = lower


def clusters(many: int, size: int, near: float, rng: np.random.Generator) -> np.ndarray:
    middles = np.repeat(rng.standard_normal((many, size)), 6, axis=0)
    return middles + near * rng.standard_normal(middles.shape)


@pytest.mark.parametrize("size", [64, 5])
def test_equals_all_cosines(spark, monkeypatch, size):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 100)  # many lists
    monkeypatch.setattr(near_vectors, "HELD_ROWS", 150)  # and crowded ones in shares
    rng = np.random.default_rng(1)
    spread = np.array([0.05, 0.3])[rng.integers(0, 2, 400)][:, None]
    crowd = rng.standard_normal(size) + spread * rng.standard_normal((400, size))
    vectors = np.vstack([clusters(150, size, 0.27, rng), crowd, rng.standard_normal((300, size)), np.tile(rng.standard_normal(size), (200, 1))])
    order = rng.permutation(len(vectors))
    rows = [(int(n), vectors[k].tolist(), int(k % 7 == 0), 0) for n, k in enumerate(order)]
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    truth = expected(rows)
    assert found.keys() == truth.keys()
    links = sum(n for n, *_ in truth.values())
    assert sum(n for n, *_ in found.values()) >= 0.999 * links > 50_000
    assert sum(found[n] != truth[n] for n in truth) <= 0.002 * len(truth)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [
        (1, [1.0, 0.0], 1, 0), (2, [2.0, 0.0], 1, 0), (3, [1.0, 0.0], 2, 0), (4, [1.0, 0.0], None, 0), (5, None, 1, 0), (6, [0.0, 0.0], 1, 0),
        (7, [nan, 1.0], 1, 0), (8, [None, 1.0], 1, 0), (9, [1.0, 0.0, 0.0], 1, 0), (10, [], 1, 0), (11, [1.0, 0.1], 1, 0), (12, [1.0, 0.0], 1, 0)]
    repeated = spark.createDataFrame(rows + [rows[0], (None, [1.0, 0.0], 1, 0)], SCHEMA)
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_duplicates(repeated).collect()}
    assert found == expected(rows)
    assert found[2] == (3, 1, False) and found[9] == (0, 9, True)
    assert near_vectors.near_duplicates(repeated.where("false")).count() == 0

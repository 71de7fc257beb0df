"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gatehouse.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, vector array<double>, rank int"


def expected(rows: list[tuple]) -> set[tuple]:
    found = set()
    for anchor, label, vector, _ in rows:
        if anchor % 3:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v, _ in rows if i != anchor and len(v) == len(vector))
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:hard.POSITIVES]:
            fitting = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            found |= {(anchor, positive_id, n, i, -positive, -score) for n, (score, i, _) in enumerate(fitting[:hard.NEGATIVES], 1)}
    return found


def test_equals_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(2)
    middles = rng.integers(-9, 9, (12, 6))
    vectors = np.vstack([middles[rng.integers(0, 12, 300)] + rng.integers(-1, 2, (300, 6)), rng.integers(-9, 9, (100, 6)), np.zeros((3, 6))])
    rows = [(int(i), int(label), v.astype(float).tolist(), 0) for i, label, v in zip(rng.permutation(len(vectors)), rng.integers(0, 4, 403), vectors)]
    rows += [(1000 + n, n % 2, [float(n), 1.0], 0) for n in range(9)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    truth = expected(rows)
    assert len(truth) > 500
    for anchors_at_once in (2_048, 40):
        monkeypatch.setattr(hard, "ANCHORS_AT_ONCE", anchors_at_once)
        assert {tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") % 3 == 0).collect()} == truth


def test_bounds_spare_scores():
    """Anchors that lie close together need few scores after the first."""
    rng = np.random.default_rng(3)
    close = 1000 * rng.standard_normal(8) + rng.standard_normal((50, 8))
    tree = hard.spanning_tree(hard.pd.DataFrame({"vec_id": range(50), "label": 0, "vector": [*close.round()]}))
    others = (1000 * rng.standard_normal((5000, 8))).round()
    best = np.sort(others @ tree.vectors.T, axis=0)[-5]
    scored = [len(found) for _, found, _ in hard.walk(tree, others, lambda n: (np.ones(5000, bool), best[n], np.inf))]
    assert len(scored) == 50 and min(scored) >= 5 and sum(scored[1:]) < 0.05 * 49 * 5000


def test_odd_rows(spark):
    rows = [(0, 1, [4.0, 0.0], 0), (1, 1, [4.0, 0.0], 0), (2, 2, [3.0, 0.0], 0), (4, None, [3.0, 0.0], 0), (5, 2, None, 0),
            (7, 2, [None, 3.0], 0), (8, 2, [float("inf"), 0.0], 0), (None, 2, [3.0, 0.0], 0), (10, 2, [], 0), (12, 2, [], 0)]
    table = spark.createDataFrame(rows + rows[:3], SCHEMA)
    assert [tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") % 3 == 0).collect()] == [(0, 1, 1, 2, 16, 12)]
    assert hard.hard_negatives(table.where("false"), F.col("vec_id") % 3 == 0).count() == 0

"""Curves by their defining property; neighbours against all products."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import neighbours


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2), (1, 5)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = neighbours.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def recall(got, vectors, ids, queries, nearest=20):
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for n in queries:
        scores = vectors @ vectors[n]
        true = [m for m in np.lexsort([ids, -scores]) if ids[m] != ids[n]][:nearest]
        rows = sorted(found[ids[n]], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(true) + 1))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        place = {i: m for m, i in enumerate(ids.tolist())}
        assert all(abs(r.score - vectors[place[r.vec_id]] @ vectors[n]) < 1e-12 for r in rows)
        hits += len({r.vec_id for r in rows} & {int(ids[m]) for m in true}) / len(true)
    assert len(found) == len(queries)
    return hits / len(queries)


def test_recall_on_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    vectors, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    got = neighbours.embedding_neighbours(spark, folder).collect()
    assert recall(got, vectors, ids, np.flatnonzero(ids % 20 == 0)) >= 0.9


def test_recall_with_narrow_windows(spark, monkeypatch):
    """Grouped vectors of unequal length, one of them a third of all rows."""
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", 500)
    rng = np.random.default_rng(4)
    middles = rng.standard_normal((150, 12)) * rng.uniform(0.5, 2, (150, 1))
    vectors = np.repeat(middles, 24, axis=0) + 0.02 * rng.standard_normal((3600, 12))
    vectors[:1200] = vectors[0]
    ids = rng.permutation(3600)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    assert recall(got, vectors, ids, np.flatnonzero(ids % 20 == 0)) >= 0.9


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 1.0]), (8, [1.0]), (20, [-1.0, 0.5])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<double>, score int")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(tuple(r) for r in got) == [
        (0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 20, -1.0), (20, 1, 0, -1.0), (20, 2, 1, -2.0), (20, 3, 2, -2.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0

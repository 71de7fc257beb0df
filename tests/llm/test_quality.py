"""Quality scores on held-out documents, and on odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np

from gatehouse.llm import quality

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_accuracy(spark):
    scored = quality.scored_documents(spark, FOLDER)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    scored = scored.toPandas()
    assert len(scored) == spark.read.parquet(f"{FOLDER}/documents.parquet").count()
    assert scored["score"].between(0, 1).all()
    assert (scored["held_out"] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in scored["doc_id"]]).all()
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet").toPandas()
    rest = scored[scored["held_out"]].merge(labels, on="doc_id")
    for label in (0, 1):
        of = rest[rest["quality"] == label]
        assert len(of) > 100 and (of["predicted"] == label).mean() > 0.97


def test_votes_equal_plain_loop():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 3)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    voters = quality.Voters(np.ones(quality.PAIRS + 1, np.float32), rng.standard_normal((quality.PAIRS + 1, 3)).astype(np.float32),
                            vectors, (rng.random(40) < 0.5).astype(float))
    texts = ["some words", "other words here", "x y z", ""]
    for text, got in zip(texts, voters.vote(texts)):
        near = sorted(((float(v @ voters.place([text])[0]), label) for v, label in zip(vectors, voters.labels)), reverse=True)
        votes = [(max(cosine, 0) ** quality.SHARPNESS, label) for cosine, label in near[:quality.NEIGHBOURS]]
        total = sum(v for v, _ in votes)
        want = sum(v * label for v, label in votes) / total if total > 1e-9 else voters.labels.mean()
        assert abs(got - want) < 1e-4


def test_odd_rows(spark):
    rows = [(1, "good text here"), (1, "good text here"), (2, None), (3, ""), (None, "no id"), (5, "bad !! bad !!")]
    documents = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (5, 0), (5, 0), (None, 1), (3, None)], "doc_id long, label int")
    voters = quality.fit(documents, labels)
    got = documents.select(quality.score("text", voters).alias("s")).collect()
    assert len(got) == len(rows) and all(0 <= r.s <= 1 for r in got)
    assert quality.fit(documents, labels.limit(0)) is None and quality.fit(documents.limit(0), labels) is None
    assert [r.s for r in documents.select(quality.score("text", None).alias("s")).collect()] == [1.0] * len(rows)
    assert documents.limit(0).select(quality.score("text", voters)).count() == 0

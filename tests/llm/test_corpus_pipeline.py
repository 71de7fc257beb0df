"""Each stage on its own input, and all of them in a row."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatehouse.llm import secrets

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def documents(spark):
    """All documents, with odd rows and a column whose name the stages use too."""
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    first = docs.orderBy("doc_id").limit(3)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "src0", 0), (None, "without id", "en", "x", 10),
                                 (None, "without id", "en", "x", 10)], docs.schema)
    return docs.union(first).union(odd).withColumn("size", F.lit("extra")).cache()


def test_quality(spark, documents):
    kept = STAGES["quality classifier"](spark, documents, FOLDER)
    assert kept.schema == documents.schema
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    for label, least, most in ((1, 0.97, 1), (0, 0, 0.1)):
        ids = labels.where(F.col("quality") == label).select("doc_id")
        share = kept.join(ids, "doc_id").count() / documents.join(ids, "doc_id").count()
        assert least <= share <= most


def test_near_copies(spark, documents):
    kept = [r.doc_id for r in STAGES["SimHash near-dedup"](spark, documents, FOLDER).collect()]
    found = corpus_pipeline.simhash.near_duplicates(documents).where("doc_id IS NOT NULL").collect()
    assert sorted(i for i in kept if i is not None) == sorted({r.component_id for r in found})
    assert kept.count(None) == 1  # the null text is a copy of the empty one


def test_different_texts_under_one_id(spark):
    one, other = (" ".join(f"{word}{n}" for n in range(60)) for word in ("sea", "hill"))
    docs = spark.createDataFrame([(1, one), (1, other), (1, one), (2, other)], "doc_id long, text string")
    kept = STAGES["SimHash near-dedup"](spark, docs, FOLDER).collect()
    assert sorted(map(tuple, kept)) == [(1, other), (1, one)]


def test_secrets(spark, documents):
    masked = STAGES["secret scans"](spark, documents, FOLDER)
    assert masked.columns == documents.columns and masked.count() == documents.count()
    left = masked.where(F.col("text").rlike("AKIA[0-9A-Z]{16}|password=[0-9a-f]{8}"))
    assert left.count() == 0 and masked.where(F.contains("text", F.lit(secrets.MASK))).count() > 0
    assert masked.where("n_chars != length(text)").count() == 0


def test_mix(spark, documents):
    taken = STAGES["mixing sources to target weights"](spark, documents, FOLDER)
    assert taken.columns == documents.columns
    often = Counter(r.doc_id for r in taken.select("doc_id").collect())
    words = {s: n for s, n in taken.groupBy("source").agg(F.sum(F.size(F.split("text", r"\s+")))).collect()}
    assert max(n for i, n in often.items() if i and i > 2) <= 3 and words["src0"] > 1.5 * words["src1"] > 2 * words["src10"]


def test_run(spark):
    spans = corpus_pipeline.run(spark, FOLDER)
    assert spans.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert spans.select("doc_id").distinct().count() > 300
    assert spans.where("ids IS NULL OR length(ids) != 4 * length").count() == 0


def test_no_documents(spark, documents):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, FOLDER).count() == 0

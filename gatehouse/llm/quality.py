"""Score documents by the labels of their nearest labelled neighbours.

Texts become counts of byte pairs and of words that repeat the one before. A truncated singular value
decomposition of a labelled sample gives the latent-semantic space. The sample's vectors there are
small (``SAMPLE`` rows of ``LATENT`` numbers) and go to every task, where each document's cosines to
all of them are computed in blocks; the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import send_fewer_texts, table

PAIRS = 4096
LATENT = 32
SAMPLE = 4_000
NEIGHBOURS = 15
SHARPNESS = 64  # power of the cosine in a vote
GOOD = 0.7
REPEAT_WEIGHT = 6
BLOCK = 512


def terms(text: str | None) -> np.ndarray:
    """Roots of the relative counts of a whole text's byte pairs, and of its repeated words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    codes, counts = np.frombuffer(data, np.uint8).astype(np.int64), np.zeros(PAIRS + 1, np.float32)
    if len(codes) > 1:
        a, b = codes[:-1], codes[1:]
        pairs = ((a & 63) << 6 | b & 63) ^ (a >> 6) * 97 ^ (b >> 6) * 1031
        counts[:PAIRS] = np.bincount(pairs % PAIRS, minlength=PAIRS)
    words = data.split()
    counts[PAIRS] = REPEAT_WEIGHT * sum(map(eq, words, words[1:]))
    return np.sqrt(counts / max(len(data), 1))


class Voters(NamedTuple):
    """A fitted classifier: term weights, latent directions, and the labelled vectors that vote."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, texts: list[str | None]) -> np.ndarray:
        """Unit vectors of texts in the latent space (zero for a text without terms)."""
        found = np.stack([terms(text) for text in texts]) * self.weights @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def vote(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among each text's neighbours, weighted by similarity.

        A text near no labelled one, such as an empty text, gets the share of label 1 in the sample.
        """
        near = self.place(texts) @ self.vectors.T
        many = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-near, many - 1, axis=1)[:, :many]
        votes = np.maximum(np.take_along_axis(near, nearest, 1), 0).astype(np.float64) ** SHARPNESS
        total, usual = votes.sum(1), float(self.labels.mean())
        return np.where(total > 1e-9, (votes * self.labels[nearest]).sum(1) / np.maximum(total, 1e-9), usual)


def fit(documents: DataFrame, labels: DataFrame) -> Voters | None:
    """Learn from at most ``SAMPLE`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and label (0 or 1); rows with a null are left out. None if none is left.
    """
    send_fewer_texts(documents)
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).na.drop().dropDuplicates(["doc_id"])
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    found = (
        documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .select("doc_id", "label", F.pandas_udf(lambda texts: texts.map(lambda t: terms(t).tobytes()), "binary")("text").alias("terms"))
        .toPandas().sort_values("doc_id", kind="stable")
    )
    if found.empty:
        return None
    counts = np.frombuffer(b"".join(found["terms"]), np.float32).reshape(len(found), -1)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    counts = counts * weights
    # Truncated decomposition by subspace iteration, a few directions wider than needed.
    basis = counts @ np.random.default_rng(3).standard_normal((counts.shape[1], LATENT + 8), np.float32)
    for _ in range(4):
        basis = np.linalg.qr(counts @ (counts.T @ basis))[0]
    directions = np.linalg.svd(basis.T @ counts, full_matrices=False)[2][:LATENT].T
    vectors = counts @ directions
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Voters(weights, directions, vectors, found["label"].to_numpy())


def score(text: Column | str, voters: Voters | None) -> Column:
    """0 to 1 for every whole text, higher if label 1 is likelier; 1 if nothing was labelled."""
    if voters is None:
        return F.lit(1.0)
    model = [np.ascontiguousarray(part) for part in voters]

    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = Voters(*model)
        for texts in batches:
            blocks = [fitted.vote(texts[at:at + BLOCK].tolist()) for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate([np.empty(0), *blocks]))

    return F.pandas_udf(vote, "double")(text)


def held_out(doc_id: Column | str) -> Column:
    """A quarter of all ids, set aside to measure scores on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def quality_voters(spark: SparkSession, documents: DataFrame, tables_dir: str) -> Voters | None:
    """A quality classifier from the folder's labels, without the held-out quarter."""
    labels = table(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out("doc_id"))
    return fit(documents, labels.withColumnRenamed("quality", "label"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; the held-out ones were not learnt from."""
    documents = table(spark, tables_dir, "documents", "doc_id", "text")
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"),
                              score("text", quality_voters(spark, documents, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

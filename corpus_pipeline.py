"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table with the columns of ``documents``, and
returns the rows that go on. ``run`` writes every stage's rows to the shared checkpoint folder and reads
them again, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import mixing, packing, quality, secrets, simhash
from gatehouse.session import shared_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality.score("text", quality.quality_voters(spark, docs, sf_dir)) >= quality.GOOD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of repeated rows one stays; different texts under one id both do. A document without an id goes by a number made from its text, above all ids.
    """
    nameless = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    docs = docs.withColumns({"document_key": F.coalesce(F.col("doc_id").cast("long"), nameless), "text_key": F.xxhash64("text")})
    found = simhash.near_duplicates(docs.select(F.col("text_key").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    least = docs.groupBy("text_key").agg(F.min("document_key").alias("document_key")).join(groups, "text_key")
    first = least.groupBy("component_id").agg(F.min(F.struct("document_key", "text_key")).alias("first")).select("first.*")
    keys = ["document_key", "text_key"]
    return docs.join(first, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    return mixing.take(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in training sequences: one row for each span of a document, with its token ids."""
    return packing.pack_pieces(packing.cut_documents(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Mix sources to target weights with a low-discrepancy schedule.

1. Targets: the corpus's words are shared out by weight. A source is repeated at most
   ``most_passes`` times; what it cannot take is shared among the others.
2. Schedule: slot *i* of the mix belongs to the source whose share of [0, 1) holds the
   fractional part of *i* times the golden ratio, so every stretch of the mix is near the weights.
   Slots are numbered within their source. A source gives as many blocks of words as it has slots, so the schedule
   decides what the mix takes; it stays within a few slots of the target, and slots are short enough for that to be little.
3. Each source's documents are laid end to end in a repeatable random order and cut into blocks
   of as many words as a slot takes. The source's slot number *k* takes its block *k*; when
   the documents are used up, they begin again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import ROWS_PER_BUCKET, WORD, running_sum, settled, table

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
# Slots are so short that the smallest source has this many, unless that makes more slots than the second number.
SLOTS_EACH, MANY_SLOTS = 400, 1_000_000
MOST_BLOCK_WORDS = 4096
GOLDEN = 0.6180339887498949
SEED = 17


def drawn(doc_id: Column, text: Column, seed: int) -> Column:
    """The number that decides a document's place in its source's random order."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def share_out(sizes: list[int], weights: list[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Words each source should give: the total by weight, none above ``most_passes`` times its size."""
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > most_passes * sizes[i]}
        for i in over or free:
            targets[i] = float(most_passes * sizes[i]) if over else unit * weights[i]
        left -= sum(targets[i] for i in over)
        free = free - over if over else set()
    return targets


def slot_words(targets: list[float]) -> int:
    """Words that a slot takes."""
    smallest = min((t for t in targets if t > 0), default=0)
    return int(min(MOST_BLOCK_WORDS, max(1, smallest // SLOTS_EACH, sum(targets) // MANY_SLOTS)))


def mix(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_passes: int = MOST_PASSES,
    block_words: int | None = None, seed: int = SEED, step: float = GOLDEN,
) -> tuple[DataFrame, DataFrame]:
    """The schedule of a mix: ``(documents measured, parts taken)``.

    Reads doc_id, text and source. Sources in code point order, null last, get ``weights`` in
    turn. The first table has one row per input row: doc_id, row_id, size (words, 0 for a null
    text), source_size, target. The second has a row for every stretch of words that a slot takes: slot,
    row_id, pass (from 0), word (where it starts in the document) and words. A source without
    words gives nothing. Reruns give the same mix. ``block_words`` are the words of a slot (default: see ``slot_words``);
    ``step`` is how far the schedule moves on from slot to slot. Two totals per source are brought to the driver.
    """
    spark = documents.sparkSession
    measured = settled(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        drawn(F.col("doc_id"), F.col("text"), seed).alias("drawn"),
    ))
    totals = measured.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    own = [w for w, _ in zip(itertools.cycle(weights), totals)]
    targets = share_out([r["size"] for r in totals], own, most_passes)
    block_words = block_words or slot_words(targets)
    slots = schedule(spark, targets, block_words, step)
    turns = {r["source_no"]: r["turns"] for r in slots.groupBy("source_no").agg(F.count("*").alias("turns")).collect()}
    sources = spark.createDataFrame(
        [(r["source"], g, r["size"], t, min(turns.get(g, 0) * block_words, most_passes * r["size"]), 1 + r["rows"] // ROWS_PER_BUCKET)
         for g, (r, t) in enumerate(zip(totals, targets))],
        "name string, source_no int, source_size long, target double, quota long, buckets long",
    )
    dealt = (
        measured.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("bucket", F.pmod("drawn", F.col("buckets")))
    )
    laid = running_sum(dealt, "source_no", "bucket", [F.col("drawn"), F.col("doc_id"), F.col("size")], "size", "start")
    # Equal rows without words share a start; they take no part, so their number may be equal too.
    laid = settled(laid.select(
        "doc_id", "drawn", "size", "source_size", "target", "quota", "source_no", "start",
        F.struct("source_no", "start", (F.col("size") > 0).alias("has_words")).alias("row_id"),
    ))
    passes = F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))
    begins = F.col("start") + F.col("pass") * F.col("source_size")
    parts = (
        laid.where("size > 0").withColumn("pass", passes)
        .withColumns({"begins": begins, "ends": F.least(begins + F.col("size"), F.col("quota"))})
        .where("begins < ends")
        .withColumn("turn", F.explode(F.sequence(
            F.floor(F.col("begins") / block_words), F.floor((F.col("ends") - 1) / block_words))))
    )
    block = F.col("turn") * block_words
    from_word = F.greatest("begins", block)
    return laid, parts.join(slots, ["source_no", "turn"]).select(
        "slot", "row_id", "pass", (from_word - F.col("begins")).alias("word"),
        (F.least("ends", block + block_words) - from_word).alias("words"),
    )


def schedule(spark: SparkSession, targets: list[float], block_words: int, step: float = GOLDEN) -> DataFrame:
    """Slots of the mix: slot, source_no and turn (the slot's number within its source)."""
    shares = np.cumsum(targets)
    many = -(-int(shares[-1]) // block_words) if targets else 0

    def belongs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = (batch["slot"].to_numpy() * step) % 1.0 * shares[-1]
            yield batch.assign(source_no=np.searchsorted(shares, points, side="right").astype("int32"))

    drawn = settled(spark.range(many).toDF("slot").mapInPandas(belongs, "slot long, source_no int"))
    return running_sum(
        drawn.withColumns({"bucket": F.floor(F.col("slot") / ROWS_PER_BUCKET), "one": F.lit(1)}),
        "source_no", "bucket", [F.col("slot")], "one", "turn",
    ).select("slot", "source_no", "turn")


def take(documents: DataFrame, **how) -> DataFrame:
    """The documents of a mix, with all their columns and in the mix's order: each row once for every pass that takes most of its words.

    ``how`` are parameters of ``mix``. A row stands where its pass has its first slot. Documents without words are in no mix.
    Repeated rows are taken alike, by every pass that takes one of them.
    """
    laid, parts = mix(documents, **how)
    passes = parts.groupBy("row_id", "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    copies = (
        laid.join(passes, "row_id").where("2 * words >= size")
        .groupBy(F.col("drawn").alias("mix_key"), F.col("pass").alias("mix_pass")).agg(F.min("slot").alias("mix_slot"))
    )
    return (
        documents.join(copies, drawn(documents["doc_id"], documents["text"], how.get("seed", SEED)) == F.col("mix_key"))
        .orderBy("mix_slot", "mix_key").select(*documents.columns)
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted, and the first slot that takes any."""
    laid, parts = mix(table(spark, tables_dir, "documents", "doc_id", "text", "source"))
    taken = parts.groupBy("row_id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return laid.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot",
    )

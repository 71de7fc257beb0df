"""Key classification: updates of known keys, repeated new keys, and new keys.

Precedence is Error, Reprocessed (key already in golden), Duplicate (key repeats within the
batch, invalid copies included), Processing (new). Key facts come from one aggregation over
the batch's ids, so a hot key is combined map-side before the shuffle, and a semi join of
golden's ids against those keys, so golden is not shuffled when the batch is small. Every
staged row is joined to those facts once and then checked by the rules in one projection, so
each row is parsed once. A row without a key joins under a stand-in key unique to it, so such
rows spread over all partitions instead of meeting in one; they fail the key rule, so what
the stand-in matches is never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.operators.validate import (
    DUPLICATE,
    PROCESSED,
    PROCESSING,
    REPROCESSED,
    validate,
)


def duplicate_keys(staged: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Non-null keys that occur in two or more staged rows, valid or not."""
    key = contract.key
    return (
        staged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def key_facts(staged: DataFrame, golden: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Per batch key: how many staged rows carry it and whether golden holds it.

    The batch's keys are counted first (partial counts map-side, so a hot key costs one row
    per task). Golden is then only semi-joined against those keys: when the batch's keys are
    small, adaptive execution broadcasts them by their measured size and golden's id column
    is scanned without being shuffled; otherwise both sides are shuffled on the key.
    """
    key = contract.key
    counts = staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("staged_rows"))
    known = golden.select(key).join(counts.select(key), key, "left_semi").distinct()
    return counts.join(known.withColumn("in_golden", F.lit(True)), key, "left").select(
        key, "staged_rows", F.coalesce(F.col("in_golden"), F.lit(False)).alias("in_golden")
    )


_JOIN_KEY = "__join_key"
FACT_COLUMNS = ("staged_rows", "in_golden")


def _join_key(key: str) -> Column:
    stand_in = F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string"))
    return F.coalesce(F.col(key), stand_in)


def with_key_facts(staged: DataFrame, golden: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Staged rows with their key's facts (``staged_rows``, ``in_golden``) joined on."""
    facts = key_facts(staged, golden, contract).withColumnRenamed(contract.key, _JOIN_KEY)
    keyed = staged.withColumn(_JOIN_KEY, _join_key(contract.key))
    return keyed.join(facts, _JOIN_KEY, "left").drop(_JOIN_KEY)


def relabel(batch: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Turn validated rows with key facts into classified rows; Error rows stay as they are."""
    status = (
        F.when(F.col("load_status") != PROCESSING, F.col("load_status"))
        .when(F.col("in_golden"), F.lit(REPROCESSED))
        .when(F.col("staged_rows") > 1, F.lit(DUPLICATE))
        .otherwise(F.lit(PROCESSING))
    )
    message = F.when(status == DUPLICATE, F.lit(contract.duplicate_message)).otherwise(F.col("validation_message"))
    cols = [c for c in batch.columns if c not in FACT_COLUMNS]
    return batch.withColumns({"load_status": status, "validation_message": message}).select(*cols)


def classify(
    staged: DataFrame,
    golden: DataFrame,
    as_of: dt.datetime | str,
    contract: DatasetContract = READINGS,
    keep_parsed: bool = False,
) -> DataFrame:
    """Validate then classify the staged batch against golden as it was before the run."""
    joined = with_key_facts(staged, golden, contract)
    batch = validate(joined, as_of, contract, keep_parsed=keep_parsed, carry=FACT_COLUMNS)
    return relabel(batch, contract)


def mark_reprocessed(
    staged: DataFrame, golden: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS
) -> DataFrame:
    """Valid staged rows whose key golden already holds: they become updates."""
    return classify(staged, golden, as_of, contract).where(F.col("load_status") == REPROCESSED)


def mark_duplicates(
    staged: DataFrame, golden: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS
) -> DataFrame:
    """Valid staged rows held back because their new key repeats within the batch."""
    return classify(staged, golden, as_of, contract).where(F.col("load_status") == DUPLICATE)


def finalize(classified: DataFrame) -> DataFrame:
    """History rows of the run: new and updated rows become Processed; the run is open."""
    return classified.withColumn(
        "load_status",
        F.when(F.col("load_status").isin(PROCESSING, REPROCESSED), F.lit(PROCESSED)).otherwise(
            F.col("load_status")
        ),
    ).withColumn("current_run", F.lit(True))


def batch_classification_counts(classified: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    return classified.groupBy("load_status").agg(
        F.count("*").alias("rows"), F.count_distinct(contract.key).alias("ids")
    )

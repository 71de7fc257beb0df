"""The typed golden table: typing, inserts, one winning update per key, and the type-1 upsert.

The upsert is one anti join of golden against the updated keys plus two unions; golden is
never joined whole against the batch rows. Winners are picked by a max over a struct, which
aggregates map-side, so a key sent many times costs no more than a key sent once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.functions.decimals import to_decimal_strict
from gatehouse.functions.timestamps import batch_clock, parse_timestamp_strict
from gatehouse.operators.validate import PROCESSING, REPROCESSED

GOLDEN_COLUMNS = ("id", "room_id", "noted_date", "temp", "out_or_in", "load_timestamp")
VALUE_COLUMNS = ("room_id", "noted_date", "temp", "out_or_in")
# Among several updates of one key the winner is the greatest by these, compared in order.
WINNER_ORDER = ("noted_date", "temp", "room_id", "out_or_in")


def to_typed(rows: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    """Golden's typed form of promotable rows; a text that does not parse fails the job.

    Uses the parsed helper columns when the batch carries them, so texts are parsed once.
    """
    ts_text = F.col(contract.timestamp_column)
    dec_text = F.col(contract.decimal_column)
    ts = F.col("__parsed_ts") if "__parsed_ts" in rows.columns else parse_timestamp_strict(ts_text)
    dec = (
        F.col("__parsed_dec") if "__parsed_dec" in rows.columns
        else to_decimal_strict(dec_text, contract.decimal_type)
    )
    return rows.select(
        "id",
        "room_id",
        ts.alias("noted_date"),
        dec.cast(contract.decimal_type).alias("temp"),
        "out_or_in",
        batch_clock(as_of).alias("load_timestamp"),
    )


def promotable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("load_status").isin(PROCESSING, REPROCESSED))


def insert_rows(classified: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    """Typed rows entering golden as new keys (status Processing: absent and unrepeated)."""
    return to_typed(classified.where(F.col("load_status") == PROCESSING), as_of, contract)


def update_rows(classified: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    """One typed row per known key seen again: the greatest (noted_date, temp, room_id,
    out_or_in). The latest load wins even when its reading is older than golden's."""
    typed = to_typed(classified.where(F.col("load_status") == REPROCESSED), as_of, contract)
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER + ("load_timestamp",)])).alias("w")
    return typed.groupBy(contract.key).agg(best).select(contract.key, *[f"w.{c}" for c in GOLDEN_COLUMNS[1:]])


def upsert(golden: DataFrame, inserts: DataFrame, updates: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Type-1 upsert: keep golden rows whose key is not updated, add inserts and updates."""
    kept = golden.join(updates.select(contract.key), contract.key, "left_anti")
    cols = list(GOLDEN_COLUMNS)
    return kept.select(*cols).unionByName(inserts.select(*cols)).unionByName(updates.select(*cols))


def constraint_violations(
    golden: DataFrame, inserts: DataFrame, updates: DataFrame, contract: DatasetContract = READINGS
) -> DataFrame:
    """Typed rows golden's constraints would refuse, one row per (id, violation)."""
    key = contract.key
    new_rows = inserts.select(*GOLDEN_COLUMNS).unionByName(updates.select(*GOLDEN_COLUMNS))
    checks = [
        F.when(F.char_length(F.col(col)) > limit, F.lit(f"{col} too long"))
        for col, limit in contract.max_lengths.items()
    ]
    not_null = ("id",) + VALUE_COLUMNS
    checks.append(F.when(F.exists(F.array(*[F.col(c).isNull() for c in not_null]), lambda x: x), F.lit("null value")))
    per_row = new_rows.select(key, F.explode(F.array(*checks)).alias("violation")).where(
        F.col("violation").isNotNull()
    )
    # A new key may occur once: not twice among the new rows, and not among the kept golden
    # rows. Updated keys leave the kept rows, so only an inserted key can meet a kept row, and
    # golden is semi-joined against the inserted keys instead of being grouped whole.
    repeated = (
        new_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_new"))
        .where(F.col("n_new") > 1)
        .select(key)
    )
    held = golden.select(key).join(inserts.where(F.col(key).isNotNull()).select(key), key, "left_semi")
    counted = repeated.unionByName(held).select(key, F.lit("duplicate id").alias("violation"))
    return per_row.unionByName(counted).distinct()


class ConstraintViolation(RuntimeError):
    """Promotion refused: golden's constraints reject typed rows; ``path`` holds every id and why."""

    def __init__(self, many: int, path: str):
        super().__init__(f"golden's constraints refuse {many} of the run's rows; see {path}")
        self.path = path


def too_long(contract: DatasetContract = READINGS) -> Column:
    """Whether some value has more characters than golden takes."""
    over = [F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False)) for c, limit in contract.max_lengths.items()]
    return reduce(Column.__or__, over, F.lit(False))


def change_log(golden: DataFrame, inserts: DataFrame, updates: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Which keys the run inserted or overwrote, and whether an overwrite changed a value."""
    key = contract.key
    # Only golden rows of updated keys are looked at; the semi join can broadcast the keys.
    before = golden.join(updates.select(key), key, "left_semi").select(
        key, *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS]
    )
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    upd = updates.join(before, key, "left").select(
        key, F.lit("update").alias("change"), changed.alias("values_changed")
    )
    ins = inserts.select(key, F.lit("insert").alias("change"), F.lit(True).alias("values_changed"))
    return ins.unionByName(upd)


def stale_overwrites(golden: DataFrame, updates: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Updates whose winning reading is older than the one golden held."""
    key = contract.key
    return (
        updates.select(key, F.col("noted_date").alias("new_noted_date"))
        .join(golden.select(key, F.col("noted_date").alias("old_noted_date")), key)
        .where(F.col("new_noted_date") < F.col("old_noted_date"))
        .select(key, "old_noted_date", "new_noted_date")
    )


def update_conflicts(classified: DataFrame, updates: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Known keys sent more than once in the batch: candidates, distinct versions, winner."""
    key = contract.key
    version = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    counts = (
        classified.where(F.col("load_status") == REPROCESSED)
        .groupBy(key)
        .agg(F.count("*").alias("candidates"), F.count_distinct(version).alias("versions"))
        .where(F.col("candidates") > 1)
    )
    return counts.join(updates.select(key, F.col("noted_date").alias("winner_noted_date")), key, "left")

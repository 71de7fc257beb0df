"""What the row history alone can tell: golden rebuilt, every version of a reading, unfinished rows.

A run is a calendar day of ``load_timestamp``. Per key and run one row counts: the greatest by
reading time, then temp, room and flag, then load time. Picking it is a max over a struct, which
combines map-side, so repeated rows and frequent keys cost little and change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.functions.decimals import to_decimal
from gatehouse.functions.timestamps import to_load_date, try_parse_timestamp
from gatehouse.operators.golden import GOLDEN_COLUMNS, VALUE_COLUMNS, WINNER_ORDER, too_long
from gatehouse.operators.validate import PROCESSED, PROCESSING, REPROCESSED

PENDING = (PROCESSING, REPROCESSED)


def fits_golden(contract: DatasetContract = READINGS) -> Column:
    """Whether golden could take a history row: no nulls, texts that parse, values not too long."""
    values = [F.col(c) for c in contract.columns]
    values += [try_parse_timestamp(contract.timestamp_column), to_decimal(contract.decimal_column, contract.decimal_type)]
    return reduce(Column.__and__, [value.isNotNull() for value in values]) & ~too_long(contract)


def typed(rows: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """History rows that fit golden in golden's types, with their own load time."""
    return rows.where(fits_golden(contract)).select(
        "id", "room_id", try_parse_timestamp(contract.timestamp_column).alias("noted_date"),
        to_decimal(contract.decimal_column, contract.decimal_type).alias("temp"), "out_or_in", "load_timestamp")


def winners(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Of typed rows, the one that counts for each key: that of the latest run."""
    order = F.struct(to_load_date("load_timestamp").alias("run"), *WINNER_ORDER, "load_timestamp")
    return rows.groupBy(*keys).agg(F.max(order).alias("row")).select("id", *[f"row.{c}" for c in GOLDEN_COLUMNS[1:]])


def rebuild_golden(history: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Golden as the processed rows of the history give it."""
    return winners(typed(history.where(F.col("load_status") == PROCESSED), contract), "id")


def unusable_rows(history: DataFrame, *statuses: str, contract: DatasetContract = READINGS) -> DataFrame:
    """History rows of these statuses that golden could not take."""
    return history.where(F.col("load_status").isin(*statuses) & ~fits_golden(contract))


def reading_versions(history: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Each version of a reading, from its first load to the first load of the next version (null: still valid).

    Runs in a row that load equal values are one version. Windows see one row per key and run.
    """
    processed = typed(history.where(F.col("load_status") == PROCESSED), contract)
    loads = winners(processed, "id", to_load_date("load_timestamp"))
    in_order = Window.partitionBy("id").orderBy("load_timestamp")
    values = F.struct(*VALUE_COLUMNS)
    begun = loads.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where(~F.col("same"))
    return begun.withColumn("valid_to", F.lead("load_timestamp").over(in_order)).select(
        "id", F.col("load_timestamp").alias("valid_from"), "valid_to", *VALUE_COLUMNS)


def unfinished_changes(history: DataFrame, golden: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Typed rows of runs that stopped before promotion, unless golden has a later load of their key."""
    pending = winners(typed(history.where(F.col("load_status").isin(*PENDING)), contract), "id")
    # Golden's keys are looked up among the few pending ones.
    later = (
        golden.select("id", F.col("load_timestamp").alias("loaded"))
        .join(pending.select("id", "load_timestamp"), "id").where("loaded >= load_timestamp").select("id")
    )
    return pending.join(later, "id", "left_anti")

"""Row rules: every staged row gets the message of its first failing rule and a status.

Nothing is dropped. Parsed helper values are computed once per row as columns and shared by
the rules, the message and the status, so all of it stays one projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.contract import (
    NOT_AFTER_CLOCK,
    NOT_NULL,
    ONE_OF,
    PARSES_DECIMAL,
    PARSES_TIMESTAMP,
    READINGS,
    DatasetContract,
    Rule,
)
from gatehouse.functions.decimals import to_decimal
from gatehouse.functions.timestamps import batch_clock, try_parse_timestamp

ERROR = "Error"
PROCESSING = "Processing"
REPROCESSED = "Reprocessed"
DUPLICATE = "Duplicate"
PROCESSED = "Processed"

BATCH_COLUMNS = (
    "id", "room_id", "noted_date", "temp", "out_or_in",
    "load_timestamp", "validation_message", "source_file_name", "load_status",
)

_TS = "__parsed_ts"
_DEC = "__parsed_dec"


def rule_holds(rule: Rule, as_of: Column) -> Column:
    """The rule's violation predicate on its own, false (never null) when it does not hold."""
    c = F.col(rule.column)
    if rule.kind == NOT_NULL:
        return c.isNull()
    if rule.kind == PARSES_TIMESTAMP:
        return c.isNotNull() & F.col(_TS).isNull()
    if rule.kind == PARSES_DECIMAL:
        return c.isNotNull() & F.col(_DEC).isNull()
    if rule.kind == ONE_OF:
        return c.isNotNull() & ~c.isin(*rule.values)
    if rule.kind == NOT_AFTER_CLOCK:
        return F.coalesce(F.col(_TS) > as_of, F.lit(False))
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def with_parsed(df: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Add the parsed timestamp and decimal once, for the rules to share."""
    return df.withColumns({
        _TS: try_parse_timestamp(F.col(contract.timestamp_column)),
        _DEC: to_decimal(F.col(contract.decimal_column), contract.decimal_type),
    })


def first_failure(contract: DatasetContract, as_of: Column) -> Column:
    """Message of the first rule that holds, else the contract's valid message."""
    expr = None
    for rule in contract.rules:
        holds = rule_holds(rule, as_of)
        expr = F.when(holds, F.lit(rule.message)) if expr is None else expr.when(holds, F.lit(rule.message))
    return expr.otherwise(F.lit(contract.valid_message))


def validate(
    staged: DataFrame,
    as_of: dt.datetime | str,
    contract: DatasetContract = READINGS,
    keep_parsed: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Check every staged row; restamp load_timestamp with the run clock.

    With ``keep_parsed`` the parsed timestamp and decimal stay as ``__parsed_ts`` and
    ``__parsed_dec`` so that later typing does not parse again. Columns named in ``carry``
    are passed through after the batch columns.
    """
    clock = batch_clock(as_of)
    parsed = with_parsed(staged, contract)
    message = first_failure(contract, clock)
    out = parsed.withColumn("validation_message", message).withColumns({
        "load_timestamp": clock,
        "load_status": F.when(
            F.col("validation_message") == contract.valid_message, F.lit(PROCESSING)
        ).otherwise(F.lit(ERROR)),
    })
    cols = list(BATCH_COLUMNS) + ([_TS, _DEC] if keep_parsed else []) + list(carry)
    return out.select(*cols)


def unreadable_numbers(staged: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Rows that get as far as the number check and fail it: (source_file_name, id, temp) as staged."""
    parsed = with_parsed(staged, contract)
    reached = F.col("id").isNotNull() & F.col("room_id").isNotNull() & F.col(_TS).isNotNull()
    bad = F.col(contract.decimal_column).isNotNull() & F.col(_DEC).isNull()
    return parsed.where(reached & bad).select("source_file_name", "id", contract.decimal_column)


def filter_status(batch: DataFrame, *statuses: str) -> DataFrame:
    return batch.where(F.col("load_status").isin(*statuses))


def quarantine(staged: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    """The rows that fail any rule, with their message, for producers to fix and resend."""
    return filter_status(validate(staged, as_of, contract), ERROR)


def rule_failure_profile(
    staged: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS
) -> DataFrame:
    """Per rule: rows for which it holds on its own, and rows for which it is the first to hold.

    One pass with one aggregate row per partition (no shuffle of rows), then the nine counts
    are unpivoted; every rule appears even when nothing fails it.
    """
    clock = batch_clock(as_of)
    parsed = with_parsed(staged, contract)
    aggs = []
    first_so_far = F.lit(False)
    for i, rule in enumerate(contract.rules, start=1):
        holds = rule_holds(rule, clock)
        aggs.append(F.count_if(holds).alias(f"fail_{i}"))
        aggs.append(F.count_if(holds & ~first_so_far).alias(f"first_{i}"))
        first_so_far = first_so_far | holds
    totals = parsed.agg(*aggs)
    stack = ", ".join(
        f"{i}, '{rule.message}', fail_{i}, first_{i}" for i, rule in enumerate(contract.rules, start=1)
    )
    return totals.selectExpr(
        f"stack({len(contract.rules)}, {stack}) as (rule_no, validation_message, failing_rows, first_failures)"
    ).select(
        F.col("rule_no").cast("int"),
        "validation_message",
        F.col("failing_rows").cast("bigint"),
        F.col("first_failures").cast("bigint"),
    )


# The field each format rule inspects, by message.
_FORMAT_FIELDS = {
    "Invalid noted_date format": "noted_date",
    "Invalid temp format": "temp",
    "Invalid out_or_in value": "out_or_in",
    "Future timestamp": "noted_date",
}


def invalid_value_catalog(
    staged: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS
) -> DataFrame:
    """Distinct offending texts per field and first-failure message, with how often each failed."""
    batch = validate(staged, as_of, contract).where(F.col("validation_message").isin(*_FORMAT_FIELDS))
    field = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for message, column in _FORMAT_FIELDS.items():
        is_msg = F.col("validation_message") == message
        field = F.when(is_msg, F.lit(column)).otherwise(field)
        value = F.when(is_msg, F.col(column)).otherwise(value)
    return (
        batch.select(field.alias("field"), value.alias("value"), "validation_message")
        .groupBy("field", "value", "validation_message")
        .agg(F.count("*").alias("rows"))
    )

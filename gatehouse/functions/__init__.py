"""Column expressions: lenient timestamp and decimal parsing, CSV text handling, load dates."""

from gatehouse.functions.decimals import to_decimal, to_decimal_strict
from gatehouse.functions.timestamps import (
    batch_clock,
    parse_timestamp_strict,
    to_load_date,
    try_parse_timestamp,
)

__all__ = [
    "batch_clock",
    "parse_timestamp_strict",
    "to_decimal",
    "to_decimal_strict",
    "to_load_date",
    "try_parse_timestamp",
]

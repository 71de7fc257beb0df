"""Reading texts to DECIMAL(5,2), rounding half away from zero, null when no number.

A number is an optional sign, digits with at most one decimal point (one side may be empty),
and an optional exponent. Surrounding blanks are ignored. The grammar check guards the cast,
which alone would also take forms such as non-ASCII digits; the cast rounds half away from
zero and gives null on overflow (beyond -999.99..999.99) under ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero with any exponent, or an exponent so far below zero that only a hundred thousand digits could outweigh it.
# The cast alone would take neither.
VANISHING_PATTERN = r"^\s*[+-]?(?:[0.]+[eE]|[0-9.]+[eE]-0*[1-9][0-9]{5})"
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def to_decimal(text: Column | str, decimal_type: str = "decimal(5,2)") -> Column:
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = F.when(text.rlike(VANISHING_PATTERN), F.lit("0")).otherwise(trimmed).try_cast(decimal_type)
    return F.when(text.rlike(NUMBER_PATTERN), value).cast(decimal_type)


def to_decimal_strict(text: Column | str, decimal_type: str = "decimal(5,2)") -> Column:
    """Like to_decimal, but a non-null text that does not convert fails the job."""
    text = F.col(text) if isinstance(text, str) else text
    value = to_decimal(text, decimal_type)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit("unconvertible number text: "), text)),
    ).otherwise(value)

"""Lenient day-month-year timestamps as pure column expressions (no Python UDF).

Accepted form: optional blanks; day (1-2 digits); a separator (-, /, . or a blank); month
(1-2 digits); a separator; year (1-4 digits, as written); then optionally blanks, an hour
(1-2 digits), optionally ':' or '.' and a minute (1-2 digits), optionally a non-digit and
anything after it (so seconds are dropped); optional trailing blanks. A missing hour or
minute is 0. Day and month must form a real date, the year must be at least 1 and the time
must be in range, otherwise the result is null. ``try_make_timestamp_ntz`` does the range checks, leap days included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Groups: day, month, year, hour, minute.
TIME_PATTERN = (
    r"(?s)^\s*(\d{1,2})[-/. ](\d{1,2})[-/. ](\d{1,4})"
    r"(?:\s+(\d{1,2})(?:[:.](\d{1,2})(?:\D.*)?)?)?\s*$"
)
# Any other text matches as a whole, with empty groups.
NOTED_DATE_PATTERN = TIME_PATTERN + "|^.*$"


def try_parse_timestamp(text: Column | str) -> Column:
    """The timestamp a reading-time text denotes, or null when it denotes none."""
    text = F.col(text) if isinstance(text, str) else text

    def whole(parts: Column) -> Column:
        day, month, year, hour, minute = (F.get(parts, F.lit(n)).try_cast("int") for n in range(5))
        parsed = F.try_make_timestamp_ntz(year, month, day, F.coalesce(hour, F.lit(0)), F.coalesce(minute, F.lit(0)), F.lit(0))
        return F.when(year >= 1, parsed)

    # The lambda binds the parts, so the pattern runs once a row and not once for each part.
    parts = F.split(F.regexp_replace(text, NOTED_DATE_PATTERN, "$1,$2,$3,$4,$5"), ",")
    return F.get(F.transform(F.array(parts), whole), F.lit(0))


def parse_timestamp_strict(text: Column | str) -> Column:
    """Like try_parse_timestamp, but a non-null text that does not parse fails the job."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = try_parse_timestamp(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable timestamp text: "), text)),
    ).otherwise(parsed)


def batch_clock(as_of: dt.datetime | str | Column) -> Column:
    """The run's fixed clock as a TIMESTAMP_NTZ literal; one value stamps every layer.

    A column is also accepted, for streams that judge each file at its own delivery time.
    """
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def to_load_date(ts: Column | str) -> Column:
    """The calendar day of a load or log time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


# The same parse for SQL callers; the parts are bound once to ``p``.
VALIDATE_TIMESTAMP_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION validate_timestamp(input STRING) RETURNS TIMESTAMP_NTZ
RETURN transform(array(split(regexp_replace(input, r'{NOTED_DATE_PATTERN}', '$1,$2,$3,$4,$5'), ',')), p ->
    CASE WHEN try_cast(get(p, 2) AS INT) >= 1 THEN try_make_timestamp_ntz(
        try_cast(get(p, 2) AS INT), try_cast(get(p, 1) AS INT), try_cast(get(p, 0) AS INT),
        coalesce(try_cast(get(p, 3) AS INT), 0), coalesce(try_cast(get(p, 4) AS INT), 0), 0) END)[0]"""


def create_sql_function(spark: SparkSession) -> None:
    """Let this session's SQL call ``validate_timestamp(text)``, which gives what ``try_parse_timestamp`` gives."""
    spark.sql(VALIDATE_TIMESTAMP_SQL)

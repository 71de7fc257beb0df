"""The dataset contract: columns, header renamings, null markers, ordered rules, key, types.

The file gate, the rules and the classification take a contract; golden and history still have the column
names of temperature readings. ``READINGS`` describes IoT temperature readings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rule kinds understood by gatehouse.operators.validate.
NOT_NULL = "not_null"
PARSES_TIMESTAMP = "parses_timestamp"
PARSES_DECIMAL = "parses_decimal"
ONE_OF = "one_of"
NOT_AFTER_CLOCK = "not_after_clock"


@dataclass(frozen=True)
class Rule:
    """One violation predicate and the exact message a failing row receives."""

    kind: str
    column: str
    message: str
    values: tuple[str, ...] = ()


@dataclass(frozen=True)
class DatasetContract:
    columns: tuple[str, ...]
    header_aliases: tuple[tuple[str, str], ...]
    null_tokens: tuple[str, ...]
    rules: tuple[Rule, ...]
    key: str
    timestamp_column: str
    decimal_column: str
    decimal_type: str
    max_lengths: dict[str, int] = field(default_factory=dict)
    file_suffix: str = ".csv"
    valid_message: str = "Valid record"
    duplicate_message: str = "Duplicate Record"

    @property
    def expected_header(self) -> str:
        return ",".join(self.columns)


# Texts that the CSV reader turns into nulls, in the order pandas documents its default
# na_values (the empty string is handled separately).
PANDAS_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# The nine row rules in priority order; a row gets the message of the first one that holds.
# The third message keeps its historical spelling "in NULL": audits group on it.
READING_RULES = (
    Rule(NOT_NULL, "id", "id is NULL"),
    Rule(NOT_NULL, "room_id", "room_id is NULL"),
    Rule(NOT_NULL, "noted_date", "noted_date in NULL"),
    Rule(NOT_NULL, "temp", "temp is NULL"),
    Rule(NOT_NULL, "out_or_in", "out_or_in is NULL"),
    Rule(PARSES_TIMESTAMP, "noted_date", "Invalid noted_date format"),
    Rule(PARSES_DECIMAL, "temp", "Invalid temp format"),
    Rule(ONE_OF, "out_or_in", "Invalid out_or_in value", ("In", "Out")),
    Rule(NOT_AFTER_CLOCK, "noted_date", "Future timestamp"),
)

READINGS = DatasetContract(
    columns=("id", "room_id", "noted_date", "temp", "out_or_in"),
    # Sensor gateways write these two header names; they are renamed before the header check.
    header_aliases=(("room_id/id", "room_id"), ("out/in", "out_or_in")),
    null_tokens=PANDAS_NULL_TOKENS,
    rules=READING_RULES,
    key="id",
    timestamp_column="noted_date",
    decimal_column="temp",
    decimal_type="decimal(5,2)",
    max_lengths={"room_id": 255, "out_or_in": 10},
)

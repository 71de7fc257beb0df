"""Times and numbers parsed by Spark's columns and by SQL against plain Python."""

from __future__ import annotations

import itertools
import random

from plain_parsers import plain_number, plain_time
from pyspark.sql import functions as F
from table_checks import table_dir

from gatehouse.functions import timestamps
from gatehouse.functions.decimals import to_decimal
from gatehouse.sources.tables import Tables

NUMBERS = ["0e50", "0E+40", "0e38", "-0.000e-99999", "1e-50", "1e-99999999999", "0e99999999999", "1e400", "5e-3", "4.9e-3", "-29.125", "999.994",
           "999.995", "1000", "0." + "0" * 60 + "1e60", "5" * 50 + "e-50", " 007 ", ".5", "5.", ".", "", "e5", "1e", "+-1", "1_0", "٣", "NaN", "29,5"]


def texts(alphabet: str, many: int, longest: int) -> set[str]:
    dice = random.Random(4)
    return {"".join(dice.choices(alphabet, k=dice.randint(1, longest))) for _ in range(many)}


def test_numbers(spark):
    generated = {m + e for m, e in itertools.product(texts("0195.", 300, 6), ["", "e0", "E2", "e-2", "e+1", "e-40", "e40"])}
    staged = Tables(spark, table_dir("odd")).staged_readings.select("temp").where("temp is not null").distinct()
    frame = spark.createDataFrame([(t,) for t in generated | texts("019.eE+- ", 3000, 7) | {*NUMBERS}], "temp string").union(staged)
    for text, value in frame.select("temp", to_decimal("temp")).collect():
        assert value == plain_number(text), text


def test_times_in_columns_and_in_sql(spark):
    generated = {f"{d}{s}{m}{s}{y}{rest}" for d, m, y, s, rest in itertools.product(
        ["1", "29", "31", "0"], ["2", "12", "13"], ["2024", "18", "0", "20245"], "-/. ", ["", " 7", " 23:59", "  9.5:30", " 24:00", " 1:2x", " 1:234", "T1:00", " ", " x"])}
    tables = Tables(spark, table_dir("odd"))
    stored = tables.staged_readings.select("noted_date").union(tables.reading_history.select("noted_date"))
    frame = spark.createDataFrame([(t,) for t in generated | texts("12-. :", 3000, 14)], "noted_date string").union(
        stored.where("noted_date is not null").distinct())
    timestamps.create_sql_function(spark)
    for text, column, sql in frame.select("noted_date", timestamps.try_parse_timestamp("noted_date"), F.expr("validate_timestamp(noted_date)")).collect():
        assert column == sql == plain_time(text), text
    assert spark.sql("SELECT validate_timestamp(NULL)").first()[0] is None

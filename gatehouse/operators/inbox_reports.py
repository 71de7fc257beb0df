"""Reports over deliveries: redeliveries, header forms, daily fates, reading lag per file and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.functions.timestamps import try_parse_timestamp
from gatehouse.sources import inbox as ib


def redelivered_files(inbox: DataFrame, archive: DataFrame) -> DataFrame:
    """Names delivered more than once; distinct contents are told apart by size and SHA-256,
    computed where each body lies, so bodies are never shuffled."""
    content = F.struct(F.col("byte_size"), F.sha2(F.col("body"), 256))
    names = (
        inbox.select("file_name", content.alias("content"))
        .groupBy("file_name")
        .agg(F.count("*").alias("deliveries"), F.count_distinct("content").alias("contents"))
        .where(F.col("deliveries") > 1)
    )
    archived = archive.select("file_name").distinct().withColumn("in_archive", F.lit(True))
    return names.join(archived, "file_name", "left").select(
        "file_name", "deliveries", "contents", F.coalesce("in_archive", F.lit(False)).alias("in_archive")
    )


def header_variant_counts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("header_line", "disposition").agg(F.count("*").alias("files"))


def deliveries_by_day(inbox: DataFrame, routed: DataFrame) -> DataFrame:
    days = inbox.select("file_id", F.to_date("delivered_at").alias("delivery_date"))
    return (
        routed.join(days, "file_id")
        .groupBy("delivery_date", "disposition")
        .agg(F.count("*").alias("files"), F.sum("byte_size").alias("bytes"))
    )


def reading_lag_by_file(inbox: DataFrame, verdicts: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Per accepted file: data rows and the span of its parsed reading times."""
    accepted = ib.accepted_bodies(inbox, verdicts)
    rows = ib.parse_records(accepted.select("file_id", "body"), contract)
    spans = rows.groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.min(try_parse_timestamp(contract.timestamp_column)).alias("first_reading"),
        F.max(try_parse_timestamp(contract.timestamp_column)).alias("last_reading"),
    )
    files = accepted.select("file_id", "file_name", "delivered_at")
    return files.join(spans, "file_id", "left").select(
        "file_id", "file_name", "delivered_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_reading", "last_reading",
    )


def late_delivery_days(inbox: DataFrame, verdicts: DataFrame, contract: DatasetContract = READINGS,
                       late_after_days: int = 7) -> DataFrame:
    """Per delivery day: accepted files and rows, and how many rows arrived late.

    A row is late when its parsed reading time lies more than ``late_after_days`` days before
    its file's delivery; rows whose time does not parse are never late. Rows are counted per
    file first (a partial count per task, however large one delivery is), then per day, and
    files with no data rows still count as delivered that day.
    """
    accepted = ib.accepted_bodies(inbox, verdicts)
    rows = ib.parse_records(accepted.select("file_id", "delivered_at", "body"), contract)
    reading = try_parse_timestamp(contract.timestamp_column)
    late = reading < F.col("delivered_at") - F.make_dt_interval(F.lit(late_after_days))
    per_file = rows.groupBy("file_id").agg(
        F.count("*").alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")
    )
    files = accepted.select("file_id", F.to_date("delivered_at").alias("delivery_date"))
    return (
        files.join(per_file, "file_id", "left")
        .groupBy("delivery_date")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
            F.count_if(F.col("late_rows") > 0).alias("late_files"),
        )
    )

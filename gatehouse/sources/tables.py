"""Read the pipeline's tables from a folder of Parquet files.

Times carry no zone. Parquet may mark them either way, so every timestamp column is read
back as TIMESTAMP_NTZ; the session zone is UTC (see gatehouse.session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = (
    "inbox_files",
    "overlong_deliveries",
    "staged_readings",
    "golden_readings",
    "reading_history",
    "archive_listing",
    "rejection_log",
)


def as_ntz(df: DataFrame) -> DataFrame:
    """Cast zoned timestamp columns to TIMESTAMP_NTZ, keeping column order."""
    zoned = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    if not zoned:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in zoned})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return as_ntz(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


# Tables whose rows or files are taken apart by patterns, which keeps the processor busy.
TEXT_TABLES = ("inbox_files", "overlong_deliveries", "staged_readings")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an input that one small file holds over all cores; a large one is read by enough tasks and stays as it is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).staged_readings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            table = read_table(self.spark, self.folder, name)
            return spread(table) if name in TEXT_TABLES else table
        raise AttributeError(name)


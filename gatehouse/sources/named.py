"""The layers as named tables of Spark's catalog, for people who work in SQL.

    <prefix>staging.temperature_readings_stg     the staged batch, as text
    <prefix>processed.temperature_readings       every row ever judged
    <prefix>golden.temperature_readings          the typed readings, one row per id
    <prefix>dwh_audit.rejected_files_log         rejected files

Schemas and tables are made only where absent, each with its first rows at once, so making them again keeps what they hold. Golden is
written beside the old table, which stays readable, and the name then moves to it in one step; old folders are left for the
table's owner to delete. Then the run's rows join the processed ones, all with the run's clock, which marks the run as done. A
prefix keeps several sets of tables apart.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.timestamps import batch_clock, create_sql_function
from gatehouse.operators import classify as cls, golden as gld

READING = "id STRING, room_id STRING, noted_date STRING, temp STRING, out_or_in STRING"
# What a caller leaves out of an insert is filled in by these defaults.
NOW = "TIMESTAMP_NTZ DEFAULT localtimestamp()"

STAGING = "staging.temperature_readings_stg"
PROCESSED = "processed.temperature_readings"
GOLDEN = "golden.temperature_readings"
REJECTED = "dwh_audit.rejected_files_log"

COLUMNS = {
    STAGING: f"{READING}, load_timestamp {NOW}, source_file_name STRING",
    PROCESSED: f"{READING}, load_timestamp {NOW}, validation_message STRING, source_file_name STRING, "
               "load_status STRING DEFAULT 'Processing', current_run BOOLEAN DEFAULT true",
    GOLDEN: "id STRING NOT NULL, room_id VARCHAR(255) NOT NULL, noted_date TIMESTAMP_NTZ NOT NULL, temp DECIMAL(5,2) NOT NULL, "
            f"out_or_in VARCHAR(10) NOT NULL, load_timestamp {NOW}",
    REJECTED: f"file_name STRING, reason STRING, log_timestamp {NOW}",
}

READING_DAYS_SQL = """
SELECT CAST(validate_timestamp(h.noted_date) AS DATE) AS reading_date, h.load_status, COUNT(*) AS rows, COUNT(g.id) AS in_golden
FROM {prefix}processed.temperature_readings h
LEFT JOIN {prefix}golden.temperature_readings g ON h.id = g.id
GROUP BY 1, 2"""


class NamedLayers:
    """The named tables below one prefix. ``location`` is the folder for new schemas, the warehouse if not given."""

    def __init__(self, spark: SparkSession, prefix: str = "", location: str | None = None):
        self.spark, self.prefix, self.location = spark, prefix, location
        create_sql_function(spark)

    def name(self, table: str) -> str:
        return self.prefix + table

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create(self, first_rows: dict[str, DataFrame] | None = None) -> None:
        """Make the schemas and tables that are absent; new tables start with the given rows."""
        for table, columns in COLUMNS.items():
            schema = self.name(table.split(".")[0])
            where = f" LOCATION '{self.location}/{schema}'" if self.location else ""
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")
            if self.spark.catalog.tableExists(self.name(table)):
                continue
            # The rows are there before the name is, so a table is never seen half filled.
            path, rows = self.new_folder(table), (first_rows or {}).get(table)
            if rows is not None:
                rows.write.parquet(path)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet LOCATION '{path}'")

    def new_folder(self, table: str) -> str:
        """A folder of its own for one state of a table, below its schema's folder."""
        schema, name = self.name(table).split(".")
        place = {r["info_name"]: r["info_value"] for r in self.spark.sql(f"DESCRIBE SCHEMA {schema}").collect()}["Location"]
        return f"{place}/{name}-{uuid.uuid4().hex[:12]}"

    def load_staged(self, as_of: dt.datetime | str) -> None:
        """Judge the staged rows, bring golden up to date and add the rows to the processed ones.

        A run that is done is not done again, and one that stopped part-way can be repeated: keys that it brought into golden are then
        updates instead of new ones, with the same final status. If golden's constraints refuse a row, no table changes.
        """
        golden, processed = self.table(GOLDEN), self.table(PROCESSED)
        if not processed.where(F.col("load_timestamp") == batch_clock(as_of)).isEmpty():
            return
        path = self.new_folder(GOLDEN)
        cls.classify(self.table(STAGING), golden, as_of).write.parquet(f"{path}-batch")
        classified = self.spark.read.parquet(f"{path}-batch")
        inserts, updates = gld.insert_rows(classified, as_of), gld.update_rows(classified, as_of)
        gld.constraint_violations(golden, inserts, updates).write.parquet(f"{path}-refused")
        if many := self.spark.read.parquet(f"{path}-refused").count():
            raise gld.ConstraintViolation(many, f"{path}-refused")
        gld.upsert(golden, inserts, updates).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name(GOLDEN)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(GOLDEN))
        cls.finalize(classified).select(*processed.columns).write.insertInto(self.name(PROCESSED))

    def reading_days(self) -> DataFrame:
        """All judged rows by the day of their reading and their status, and how many of them golden knows."""
        return self.spark.sql(READING_DAYS_SQL.format(prefix=self.prefix))

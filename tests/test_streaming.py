"""File-stream loading: the streamed gate and counts equal the batch ones, across a restart."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from table_checks import rows_of_spark, table_dir
from pyspark.sql import functions as F

from gatehouse.operators.validate import validate
from gatehouse.session import configure, new_store_root
from gatehouse.sources import inbox as ib
from gatehouse.sources.layers import RunStore
from gatehouse.sources.tables import Tables
from gatehouse.streaming import deliveries as dl

FOLDER = "odd"


@pytest.fixture(scope="module")
def tables(spark):
    configure(spark)
    return Tables(spark, table_dir(FOLDER))


def new_store(spark, t, label):
    return RunStore(spark, new_store_root(spark, label), t.golden_readings, t.reading_history,
                    t.rejection_log, t.archive_listing)


def delivery_days(inbox):
    return [r.day for r in inbox.select(F.to_date("delivered_at").alias("day")).distinct().orderBy("day").collect()]


def land(inbox, landing, days):
    """Write each day's deliveries as one file into the landing folder, oldest day first."""
    for day in days:
        inbox.where(F.to_date("delivered_at") == F.lit(day)).coalesce(1).write.mode("append").parquet(landing)


def stream_in_two_parts(spark, t, handler, max_files):
    """Land and drain the first half of the days, stop, then land the rest and restart."""
    scratch = tempfile.mkdtemp(prefix="gatehouse-stream-")
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    days = delivery_days(t.inbox_files)
    half = len(days) // 2
    for part in (days[:half], days[half:]):
        land(t.inbox_files, landing, part)
        dl.start(dl.read_deliveries(spark, landing, max_files), handler, checkpoint).awaitTermination()
    return landing, checkpoint


@pytest.fixture(scope="module")
def gated(spark, tables):
    store = new_store(spark, tables, "stream-gate-test")
    stream_in_two_parts(spark, tables, dl.GateBatch(store), max_files=3)
    return store


def test_streamed_manifest_equals_one_batch_route(gated, tables):
    verdicts = ib.judge_new_files(tables.inbox_files, ib.consumed_from_archive(tables.archive_listing))
    expected = ib.route(tables.inbox_files, verdicts).drop("reason")
    got = dl.manifest(gated)
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert got.select("file_id").distinct().count() == tables.inbox_files.count()


def test_streamed_rejections_are_logged_once_at_delivery_time(gated, tables):
    verdicts = ib.judge_new_files(tables.inbox_files, ib.consumed_from_archive(tables.archive_listing))
    logged = verdicts.where(F.col("disposition") == ib.REJECTED).select(
        "file_name", "reason", F.col("delivered_at").alias("log_timestamp")
    )
    expected = tables.rejection_log.unionByName(logged)
    assert rows_of_spark(gated.rejection_log()) == rows_of_spark(expected)


def test_streamed_message_counts_equal_batch_counts(gated, tables):
    verdicts = ib.judge_new_files(tables.inbox_files, ib.consumed_from_archive(tables.archive_listing))
    accepted = ib.accepted_bodies(tables.inbox_files, verdicts)
    rows = ib.parse_records(accepted.select("file_name", "delivered_at", "body")).select(
        "id", "room_id", "noted_date", "temp", "out_or_in",
        F.col("delivered_at").alias("load_timestamp"), F.col("file_name").alias("source_file_name"),
    )
    checked = validate(rows, F.col("load_timestamp"))
    expected = checked.groupBy("validation_message").agg(F.count("*").alias("rows"))
    assert rows_of_spark(dl.message_counts(gated)) == rows_of_spark(expected)


def test_a_finished_stream_restarted_reads_nothing_again(spark, tables):
    store = new_store(spark, tables, "stream-restart-test")
    landing, checkpoint = stream_in_two_parts(spark, tables, dl.GateBatch(store), max_files=5)
    runs_before = len(store.log())
    dl.start(dl.read_deliveries(spark, landing, 5), dl.GateBatch(store), checkpoint).awaitTermination()
    assert len(store.log()) == runs_before


def test_streamed_load_across_a_restart_loads_each_delivery_once(spark, tables):
    store = new_store(spark, tables, "stream-load-restart-test")
    stream_in_two_parts(spark, tables, dl.LoadBatch(store), max_files=4)
    judged = store.manifest().where(F.col("disposition").isin("processed", "rejected"))
    per_file = collections.Counter(r.file_id for r in judged.select("file_id").collect())
    assert per_file and max(per_file.values()) == 1

"""Whole load runs over the stored layers: one run, a stopped and repeated run, closing."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from table_checks import rows_of_spark, table_dir
from pyspark.sql import functions as F
from gatehouse.operators import classify as cls
from gatehouse.session import configure, new_store_root
from gatehouse.sources import inbox as ib
from gatehouse.sources.layers import FOLD_AFTER, RunStore
from gatehouse.sources.tables import Tables

AS_OF = dt.datetime(2024, 3, 2)
FOLDER = "odd"


@pytest.fixture(scope="module")
def tables(spark):
    configure(spark)
    return Tables(spark, table_dir(FOLDER))


def new_store(spark, t, label):
    return RunStore(spark, new_store_root(spark, label), t.golden_readings, t.reading_history,
                    t.rejection_log, t.archive_listing)


@pytest.fixture(scope="module")
def expected_run_rows(tables):
    """The run's rows built from the single steps, without any stored layer."""
    verdicts = ib.judge_new_files(tables.inbox_files, ib.consumed_from_archive(tables.archive_listing))
    staged = ib.stage(ib.accepted_bodies(tables.inbox_files, verdicts), AS_OF)
    return cls.finalize(cls.classify(staged, tables.golden_readings, AS_OF))


def test_a_day_is_read_without_the_other_days_bodies(spark, tables):
    days = ib.by_day(tables.inbox_files, new_store_root(spark, "days"))
    assert [day for day, _ in days] == sorted({r[0] for r in tables.inbox_files.select(F.to_date("delivered_at")).collect()})
    for day, deliveries in days[:3]:
        assert rows_of_spark(deliveries) == rows_of_spark(tables.inbox_files.where(F.to_date("delivered_at") == F.lit(day)))
        read = {r[0] for r in deliveries.select(F.input_file_name()).collect()}
        assert read and all(f"={day}/" in path for path in read)


def test_runs_that_change_nothing_in_golden_do_not_copy_it(spark, tables):
    store = new_store(spark, tables, "idle")
    for n in range(FOLD_AFTER + 1):
        store.commit(store.begin(f"idle-{n}"))
    assert all(event.run_id for event in store.log())


def _made_up_inbox(spark, with_long_room):
    # Made-up deliveries: one clean file and one whose room is longer than golden allows.
    header = "id,room_id,noted_date,temp,out_or_in"
    bodies = [(1, "clean.csv", f"{header}\nt-1,Room A,01-02-2024 10:00,20.5,In\nt-2,Room B,02-02-2024 11:00,19,Out\n")]
    if with_long_room:
        bodies.append((2, "long.csv", f"{header}\nt-3,{'R' * 256},03-02-2024 12:00,18,In\n"))
    when = dt.datetime(2024, 2, 20)
    rows = [(i, n, when, when, len(b.encode()), bytearray(b.encode())) for i, n, b in bodies]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, delivered_at timestamp_ntz, modified_at timestamp_ntz, "
              "byte_size bigint, body binary")

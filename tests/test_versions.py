"""Golden rebuilt from history, versions of readings, and recovery of stopped runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gatehouse.operators import audit, versions
from gatehouse.plans.recover import recover_stopped_runs
from gatehouse.session import configure, new_store_root
from gatehouse.sources.inbox import read_folder
from gatehouse.sources.layers import RunStore

DAYS = [dt.datetime(2024, 1, day, 6) for day in range(1, 6)]
GOLDEN = "id string, room_id string, noted_date timestamp_ntz, temp decimal(5,2), out_or_in string, load_timestamp timestamp_ntz"


def at(text):
    return dt.datetime.strptime(text, "%d-%m-%Y %H:%M")


@pytest.fixture(scope="module")
def history(spark):
    # Readings made up for these tests: (id, room, time, temp, load day, status).
    rows = [
        ("a", "R1", "01-01-2024 10:00", "20", 0, "Processed"),
        ("a", "R1", "01-01-2024 10:00", "20", 0, "Processed"),  # stored twice
        ("a", "R1", "1/1/2024 10", "20.0", 1, "Processed"),  # the same values in other words
        ("a", "R1", "01-01-2024 09:00", "21", 2, "Processed"),
        ("a", "R2", "01-01-2024 08:00", "99", 2, "Processed"),  # an older reading loses within a run
        ("a", "R1", "01-01-2024 10:00", "20", 3, "Processed"),  # values that return
        ("b", "R1", "01-01-2024 10:00", "warm", 1, "Processed"),
        ("c", "R" * 256, "01-01-2024 10:00", "5", 1, "Processed"),
        ("d", "R1", "02-01-2024 10:00", "7", 1, "Processing"),
        ("e", "R1", "02-01-2024 10:00", "8", 1, "Reprocessed"),
        ("f", "R1", None, "9", 1, "Processing"),
        ("g", "R1", "02-01-2024 10:00", "10", 1, "Error"),
    ]
    return spark.createDataFrame(
        [(i, room, time, temp, "In", DAYS[day], "Valid record", "made-up.csv", status, False) for i, room, time, temp, day, status in rows],
        "id string, room_id string, noted_date string, temp string, out_or_in string, load_timestamp timestamp_ntz, "
        "validation_message string, source_file_name string, load_status string, current_run boolean")


def test_golden_is_rebuilt_from_the_latest_run_with_a_usable_row(history):
    rows = [tuple(r) for r in versions.rebuild_golden(history).collect()]
    assert rows == [("a", "R1", at("01-01-2024 10:00"), Decimal("20.00"), "In", DAYS[3])]
    assert sorted(r.id for r in versions.unusable_rows(history, "Processed").collect()) == ["b", "c"]


def test_versions_follow_one_another_without_gaps(history):
    found = [(r.valid_from, r.valid_to, r.temp) for r in versions.reading_versions(history).orderBy("valid_from").collect()]
    assert found == [(DAYS[0], DAYS[2], 20), (DAYS[2], DAYS[3], 21), (DAYS[3], None, 20)]


def test_recovery_finishes_pending_rows_once(spark, history):
    configure(spark)
    # "e" was loaded again after the run that stopped.
    golden = spark.createDataFrame([("e", "R1", at("03-01-2024 10:00"), Decimal("1.00"), "In", DAYS[4])], GOLDEN)
    log = spark.createDataFrame([], "file_name string, reason string, log_timestamp timestamp_ntz")
    archive = spark.createDataFrame([], "file_name string, byte_size bigint, modified_at timestamp_ntz")
    store = RunStore(spark, new_store_root(spark, "recovery"), golden, history, log, archive)
    clock = dt.datetime(2024, 2, 1)
    rows = {r.id: (r.temp, r.load_timestamp) for r in recover_stopped_runs(store, clock).collect()}
    assert rows == {"d": (7, clock), "e": (1, DAYS[4])}
    status = {r.id: r.load_status for r in store.history().collect()}
    assert (status["d"], status["e"], status["f"], status["g"]) == ("Processed", "Processed", "Processing", "Error")
    assert store.history().count() == history.count()
    later = {r.id: (r.temp, r.load_timestamp) for r in recover_stopped_runs(store, clock + dt.timedelta(1)).collect()}
    assert later == rows


def test_climate_tells_indoors_from_outdoors(spark):
    when = at("01-01-2024 10:00")
    rows = [("1", "R", when, Decimal("1.00"), "In", when), ("2", "R", when, Decimal("2.00"), "In", when), ("3", "r", when, Decimal("5.00"), "Out", when)]
    found = {r.room_id: tuple(r)[2:] for r in audit.room_daily_climate(spark.createDataFrame(rows, GOLDEN)).collect()}
    assert found == {"R": (2, 1, 2, 1.5, None), "r": (1, 5, 5, None, 5.0)}


def test_a_folder_is_read_as_deliveries(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a b+c%20.csv", "notes.txt", "sub/deep.csv"):
        (tmp_path / name).write_text("id\n1\n")
    files = read_folder(spark, str(tmp_path)).collect()
    assert [(f.file_name, bytes(f.body), f.byte_size) for f in files] == [("a b+c%20.csv", b"id\n1\n", 5)]

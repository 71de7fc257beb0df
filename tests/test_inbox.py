"""The inbox gate and staging on hand-made deliveries.

Every file below is made up for the test: small CSV bodies that each exercise one rule of
eligibility, newness, readability, header checking or record parsing.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from gatehouse.contract import READINGS
from gatehouse.operators import inbox_reports
from gatehouse.sources import inbox as ib

HEADER = "id,room_id,noted_date,temp,out_or_in"
T0 = dt.datetime(2024, 2, 1, 8, 0)

BODIES = {
    "good.csv": f"{HEADER}\n1,r1,01-02-2024 10:00,20.5,In\n".encode(),
    "alias.csv": "\ufeffid,room_id/id,noted_date,temp,out/in\r\n2,r2,01-02-2024,21,Out\r\n".encode(),
    "upper.csv": "ID,room_id,noted_date,temp,out_or_in\n3,r3,01-02-2024,1,In\n".encode(),
    "blank after comma.csv": "id, room_id,noted_date,temp,out_or_in\n".encode(),
    "empty.csv": b"",
    "latin.csv": HEADER.encode() + b"\n4,r\xe9,01-02-2024,1,In\n",
    "unclosed.csv": f'{HEADER}\n5,"r5,01-02-2024,1,In\n'.encode(),
    "wide.csv": f"{HEADER}\n6,r6,01-02-2024,1,In,extra\n".encode(),
    "quoted+odd.csv": (
        f'\n{HEADER}\n'
        '7,"r,7","01-02-2024\r\n10:00","2""0",In\n'
        "\n"
        f"{HEADER}\n"
        "8,NA,,n/a\n"
        '9, r9 ,NULL,"",<NA>\r\n'
        "10,r10,31-12-2023 23:59,-1.5,Out"
    ).encode(),
    "header only.csv": f"{HEADER}\r\n".encode(),
    "notes.txt": f"{HEADER}\n".encode(),
    "late/x.csv": f"{HEADER}\n".encode(),
    "_hidden.csv": f"{HEADER}\n".encode(),
    ".dot.csv": f"{HEADER}\n".encode(),
    "UP.CSV": f"{HEADER}\n".encode(),
    "archived.csv": f"{HEADER}\n11,r11,01-02-2024,1,In\n".encode(),
}

ACCEPTED = {"good.csv", "alias.csv", "quoted+odd.csv", "header only.csv", "copy.csv"}
INCORRECT = {"upper.csv", "blank after comma.csv"}
UNREADABLE = {"empty.csv", "latin.csv", "unclosed.csv", "wide.csv"}
INELIGIBLE = {"notes.txt", "late/x.csv", "_hidden.csv", ".dot.csv", "UP.CSV"}

SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, modified_at timestamp_ntz, "
    "byte_size bigint, body binary"
)


def _deliveries():
    rows = []
    for i, (name, body) in enumerate(BODIES.items(), start=1):
        rows.append((i, name, T0 + dt.timedelta(minutes=i), T0, len(body), bytearray(body)))
    copy = f"{HEADER}\n12,r12,01-02-2024,1,In\n".encode()
    # The same file twice (name, size and time equal): only the earlier delivery is new.
    rows.append((100, "copy.csv", T0 + dt.timedelta(hours=2), T0, len(copy), bytearray(copy)))
    rows.append((101, "copy.csv", T0 + dt.timedelta(hours=3), T0, len(copy), bytearray(copy)))
    # The same name with another modification time is a new file again.
    rows.append((102, "copy.csv", T0 + dt.timedelta(hours=4), T0 + dt.timedelta(hours=1), len(copy), bytearray(copy)))
    return rows


@pytest.fixture(scope="module")
def inbox(spark):
    return spark.createDataFrame(_deliveries(), SCHEMA)


@pytest.fixture(scope="module")
def archive(spark):
    body = BODIES["archived.csv"]
    return spark.createDataFrame(
        [("archived.csv", "processed", len(body), T0)],
        "file_name string, folder string, byte_size bigint, modified_at timestamp_ntz",
    )


@pytest.fixture(scope="module")
def verdicts(inbox, archive):
    return ib.judge_new_files(inbox, ib.consumed_from_archive(archive)).cache()


def test_eligibility_by_name(inbox):
    got = {r.file_name: r.eligible for r in ib.discover(inbox).collect()}
    assert {n for n, ok in got.items() if not ok} == INELIGIBLE


def test_new_deliveries_skip_archived_and_later_copies(inbox, archive):
    got = sorted(r.file_id for r in ib.new_deliveries(inbox, ib.consumed_from_archive(archive)).collect())
    archived_id = list(BODIES).index("archived.csv") + 1
    ineligible_ids = {i for i, n in enumerate(BODIES, start=1) if n in INELIGIBLE}
    expected = sorted(
        {i for i in range(1, len(BODIES) + 1)} - ineligible_ids - {archived_id} | {100, 102}
    )
    assert got == expected


def test_gate_verdicts(verdicts):
    by_name = {}
    for r in verdicts.collect():
        by_name.setdefault(r.file_name, set()).add((r.disposition, r.reason_kind))
    for name in ACCEPTED:
        assert by_name[name] == {(ib.ACCEPTED, None)}, name
    for name in INCORRECT:
        assert by_name[name] == {(ib.REJECTED, ib.INCORRECT_FORMAT)}, name
    for name in UNREADABLE:
        assert by_name[name] == {(ib.REJECTED, ib.ERROR_PROCESSING)}, name
    reasons = {r.file_name: r.reason for r in verdicts.collect()}
    assert reasons["upper.csv"] == "Incorrect format"
    assert all(reasons[n].startswith("Error processing file: ") for n in UNREADABLE)


def test_header_line(verdicts):
    got = {r.file_name: (r.header_line, r.header_ok) for r in verdicts.collect()}
    assert got["alias.csv"] == ("id,room_id/id,noted_date,temp,out/in", True)
    assert got["quoted+odd.csv"] == (HEADER, True)
    assert got["empty.csv"] == (None, False)


def _expected_records(body: bytes) -> list[tuple]:
    """Brute force: Python's csv module on the body, with the staging rules applied."""
    text = body.decode("utf-8").removeprefix("\ufeff").replace("\r\n", "\n")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    out = []
    for fields in records[1:]:
        values = [fields[i] if i < len(fields) else None for i in range(len(READINGS.columns))]
        out.append(tuple(None if v is None or v == "" or v in READINGS.null_tokens else v for v in values))
    return out


def test_staged_records_match_csv_module(inbox, verdicts):
    staged = ib.stage(ib.accepted_bodies(inbox, verdicts), "2024-03-02 00:00:00")
    got = {}
    for r in staged.collect():
        got.setdefault(r.source_file_name, []).append(tuple(r[c] for c in READINGS.columns))
    for name in ACCEPTED - {"copy.csv"}:
        assert sorted(got.get(name, []), key=repr) == sorted(_expected_records(BODIES[name]), key=repr), name
    assert len(got["copy.csv"]) == 2
    odd = {r[0]: r for r in got["quoted+odd.csv"]}
    assert odd["7"][1:4] == ("r,7", "01-02-2024\n10:00", '2"0')
    assert odd["id"] == tuple(HEADER.split(","))
    assert odd["8"] == ("8", None, None, None, None)
    assert odd["9"] == ("9", " r9 ", None, None, None)


def test_a_large_delivery_is_parsed_by_many_tasks(spark):
    # A made-up file of 3 MB; line feeds in quotes lie all over it, so cuts must keep off them.
    rooms = ["plain", '"with, comma"', '"two\nlines"', '"a ""quote"""', '"\n\n"']
    body = "\ufeff\r\n" + HEADER + "\r\n" + "".join(f"{n},{rooms[n % 5]},01-02-2024 10:00,{n % 40},In\n" for n in range(80_000))
    inbox = spark.createDataFrame([("large.csv", bytearray(body.encode()))], "file_name string, body binary")
    rows = ib.parse_records(inbox).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in rows}) > 1
    assert sorted(tuple(r[c] for c in READINGS.columns) for r in rows) == sorted(_expected_records(body.encode()))


def test_staging_stamps_clock_and_file(inbox, verdicts):
    staged = ib.stage(ib.accepted_bodies(inbox, verdicts), "2024-03-02 00:00:00")
    stamps = {r.load_timestamp for r in staged.select("load_timestamp").distinct().collect()}
    assert stamps == {dt.datetime(2024, 3, 2)}


def test_route_gives_every_delivery_a_fate(inbox, verdicts):
    routed = {r.file_id: r.disposition for r in ib.route(inbox, verdicts).collect()}
    assert len(routed) == len(BODIES) + 3
    assert routed[101] == ib.SKIPPED
    assert routed[list(BODIES).index("archived.csv") + 1] == ib.SKIPPED
    assert routed[list(BODIES).index("notes.txt") + 1] == ib.IGNORED
    assert routed[list(BODIES).index("wide.csv") + 1] == ib.REJECTED_FOLDER
    assert routed[100] == ib.PROCESSED_FOLDER


def test_late_delivery_days_match_brute_force(spark):
    # Made-up deliveries over two days: late, on-time, exactly-a-week-old, unparseable and
    # null reading times, a header-only file and a rejected file.
    day1, day2 = dt.datetime(2024, 2, 10, 9, 0), dt.datetime(2024, 2, 11, 18, 30)
    files = [
        (1, "a.csv", day1, f"{HEADER}\n1,r,01-01-2024 10:00,1,In\n2,r,09-02-2024 10:00,1,In\n3,r,warm,1,In\n"),
        (2, "b.csv", day1, f"{HEADER}\n4,r,03-02-2024 09:00,1,In\n5,r,03-02-2024 08:59,1,Out\n6,r,,1,In\n"),
        (3, "c.csv", day2, f"{HEADER}\r\n"),
        (4, "d.csv", day2, f"{HEADER}\n7,r,11-02-2024 18:00,1,In\n"),
        (5, "bad.csv", day2, "ID,room_id,noted_date,temp,out_or_in\n8,r,01-01-2020 00:00,1,In\n"),
    ]
    rows = [(i, n, t, t, len(b.encode()), bytearray(b.encode())) for i, n, t, b in files]
    inbox = spark.createDataFrame(rows, SCHEMA)
    none = spark.createDataFrame([], "file_name string, byte_size bigint, modified_at timestamp_ntz")
    verdicts = ib.judge_new_files(inbox, none)
    got = {tuple(r) for r in inbox_reports.late_delivery_days(inbox, verdicts).collect()}

    expected = {}
    for _, name, delivered, body in files:
        if name == "bad.csv":
            continue
        data = [r for r in csv.reader(io.StringIO(body.replace("\r\n", "\n"), newline="")) if r][1:]
        late = 0
        for fields in data:
            try:
                reading = dt.datetime.strptime(fields[2], "%d-%m-%Y %H:%M")
            except ValueError:
                continue
            late += reading < delivered - dt.timedelta(days=7)
        f, n, lr, lf = expected.get(delivered.date(), (0, 0, 0, 0))
        expected[delivered.date()] = (f + 1, n + len(data), lr + late, lf + (late > 0))
    assert got == {(d, *v) for d, v in expected.items()}
    assert got == {(day1.date(), 2, 6, 2, 2), (day2.date(), 2, 1, 0, 0)}

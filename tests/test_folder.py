"""A folder read in tiny blocks against the same files taken whole."""

from __future__ import annotations

import random

import pytest
from table_checks import table_dir
from gatehouse.session import new_store_root
from gatehouse.sources.layers import RunStore
from gatehouse.sources.tables import Tables
from gatehouse.streaming import deliveries as dl

HEADER = "id,room_id,noted_date,temp,out_or_in\n"
CLOCK = "2024-03-02T00:00:00"
# Invented readings and deliberately faulty files.
FILES = {
    "a plain+file.csv": HEADER + "1,r,1-1-2024,20,In\n\n  \n2,NA,,7,Out\r\n3,r,1-1-2024,20,In\r",
    "marked.csv": "﻿\r\nid,room_id/id,noted_date,temp,out/in\r\n1,\"r\r\n\r\n2\",x,1,In\r\n",
    "empty.csv": "", "blank.csv": "\n\n", "header.csv": HEADER, "swapped.csv": "room_id,id\n1,2\n", "wide.csv": HEADER + "1,2,3,4,5,6\n",
    "open.csv": HEADER + "1,\"r,1-1-2024,20,In\n" * 3, "invalid.csv": HEADER.encode() + b"1,\xff,2,3,4\n", "other.txt": HEADER,
    "long field.csv": HEADER + "1,\"" + "room,\n" * 3000 + "\",1-1-2024,1,In\n2,r,1-1-2024,1,In\n",
}


def large_file() -> str:
    dice = random.Random(6)
    rooms = ["plain", '"with, comma"', '"two\nlines"', '"a ""quote"""', '"\n\n"', 'in"ner\n"mark']
    return HEADER + "".join(f"{n},{dice.choice(rooms)},1-1-2024 8:00,{n % 40},In\n" for n in range(4000))


@pytest.fixture
def tiny_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def test_a_watched_folder_loads_each_dropped_file_once(spark, tmp_path):
    t = Tables(spark, table_dir("odd"))
    nothing = [table.where("false") for table in (t.golden_readings, t.reading_history, t.rejection_log, t.archive_listing)]
    store, drop = RunStore(spark, new_store_root(spark, "drop"), *nothing), tmp_path / "drop"
    drop.mkdir()

    def drain(files):
        for name, text in files.items():
            (drop / name).write_text(text)
        handler = dl.LoadFolder(store, str(drop))
        dl.start(dl.watch_folder(spark, str(drop)), handler, str(tmp_path / "checkpoint")).awaitTermination()
        return sorted((r.id, r.room_id) for r in store.history().collect())

    first = drain({"a [1].csv": HEADER + "1,r,1-1-2024,20,In\n", "b.csv": HEADER + "2,r,1-1-2024,20,In\n", "empty.csv": ""})
    assert first == [("1", "r"), ("2", "r")]
    # A restart without new files loads nothing; then one new file and one changed under its old name arrive.
    assert drain({}) == first
    assert drain({"c.csv": HEADER + "3,r,1-1-2024,20,In\n", "b.csv": HEADER + "2,moved,1-1-2024,20,In\n"}) == [
        ("1", "r"), ("2", "moved"), ("2", "r"), ("3", "r")]
    assert {(r.id, r.room_id) for r in store.golden().collect()} == {("1", "r"), ("2", "moved"), ("3", "r")}
    assert [r.file_name for r in store.rejection_log().collect()] == ["empty.csv"]


def test_a_watched_folder_can_move_loaded_files_away(spark, tmp_path):
    drop, archive, seen = tmp_path / "drop", tmp_path / "archive", []
    drop.mkdir()
    for name in ("a.csv", "b.csv"):
        (drop / name).write_text(HEADER)
        stream = dl.watch_folder(spark, str(drop), cleanSource="archive", sourceArchiveDir=str(archive))
        dl.start(stream, Seen(seen), str(tmp_path / "checkpoint")).awaitTermination()
    assert [path.split("/")[-1] for path in seen] == ["a.csv", "b.csv"]
    assert not (drop / "a.csv").exists() and len(list(archive.rglob("a.csv"))) == 1


class Seen(dl.Handler):
    """Keeps the paths that a stream reports."""

    def __init__(self, paths):
        super().__init__(None)
        self.paths = paths

    def handle(self, batch, run_id):
        self.paths += [row.path for row in batch.collect()]

"""Stored layers of a pipeline, and the log of runs that decides what readers see.

    <root>/<table>/attempt=A/   what attempt A of some run wrote: manifest, rejections, history,
                                golden_changes, summary, refused, set_aside, ...
    <root>/golden/attempt=A/    golden folded into one table
    <root>/staging/             the current run's staged text rows (overwritten)
    <root>/runs/                the log: one row is added when a run commits or runs are closed

An attempt writes only to its own folders and becomes visible by its row in the log, all of it at
once. Repeating a run makes a new attempt; until that commits, readers see the old one, and
afterwards it stands in the old one's place. Runs follow one another in the order in which they first
committed, whatever their clocks say. A run adds only the golden rows it changed; ``fold_golden``
gathers them, which ``commit`` does after every ``FOLD_AFTER`` runs, so that a late run reads no more changes than an early one.
The tables a store starts from are never rewritten.

A store has one writer at a time. It reads the log, one short row for each run, when a run begins and then keeps it; to see
what another writer has committed since, open the store anew.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.audit import HISTORY_COLUMNS
from gatehouse.operators.golden import GOLDEN_COLUMNS
from gatehouse.operators.validate import PROCESSED
from gatehouse.operators.versions import PENDING, fits_golden
from gatehouse.sources.tables import as_ntz

# event: counts up. place: the run's place in the sequence of runs (from 1).
# closes: runs up to this place are closed from now on (-1: none, 0: the rows the store began with).
# Rows without run_id close runs, or name a golden table folded up to ``place``.
LOG = "event BIGINT, run_id STRING, place BIGINT, attempt STRING, closes BIGINT"
FOLD_AFTER = 8


class Event(NamedTuple):
    """One row of the log."""

    event: int
    run_id: str | None
    place: int | None
    attempt: str | None
    closes: int


def run_id_for(as_of: dt.datetime | str) -> str:
    """The id of a batch run with this clock."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return f"batch-{as_of:%Y%m%d%H%M%S}"


class Attempt(NamedTuple):
    """One try at a run: where it writes, and its place among the runs."""

    run_id: str
    name: str
    place: int


class RunStore:
    """The layers of one pipeline below ``root``, starting from the given base tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        golden: DataFrame,
        history: DataFrame,
        rejection_log: DataFrame,
        archive_listing: DataFrame,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_golden = golden.select(*GOLDEN_COLUMNS)
        self.base_history = history.select(*HISTORY_COLUMNS)
        self.base_rejections = rejection_log.select("file_name", "reason", "log_timestamp")
        self.archive_listing = archive_listing
        self._log: list[Event] | None = None

    # -- folders -------------------------------------------------------------------------
    def path(self, table: str, attempt: Attempt | str | None = None) -> str:
        name = attempt.name if isinstance(attempt, Attempt) else attempt
        return f"{self.root}/{table}" + (f"/attempt={name}" if name else "")

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        """The table at ``path``, or None if there is no such folder; any other fault is raised."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        try:
            return as_ntz(reader.parquet(path))
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def write(self, df: DataFrame, table: str, attempt: Attempt) -> DataFrame:
        """Store what an attempt made for ``table`` and return it read back."""
        df.write.parquet(self.path(table, attempt))
        return self.spark.read.schema(df.schema).parquet(self.path(table, attempt))

    def write_counted(self, df: DataFrame, table: str, attempt: Attempt) -> int:
        """Store what an attempt made for ``table``; return how many rows went by while they were written."""
        seen = Observation()
        self.write(df.observe(seen, F.count(F.lit(1)).alias("rows")), table, attempt)
        return seen.get["rows"]

    def read(self, table: str, attempt: Attempt) -> DataFrame:
        """What an attempt wrote, committed or not."""
        return as_ntz(self.spark.read.parquet(self.path(table, attempt)))

    # -- the log of runs -----------------------------------------------------------------
    def log(self) -> list[Event]:
        if self._log is None:
            found = self._read(self.path("runs"), LOG)
            self._log = [] if found is None else sorted((Event(*row) for row in found.collect()), key=lambda e: e.event)
        return self._log

    def _add(self, run_id: str | None, place: int | None, attempt: str | None, closes: int) -> None:
        event = Event(max((e.event for e in self.log()), default=0) + 1, run_id, place, attempt, closes)
        row = self.spark.range(0, 1, 1, 1).select(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in
                                                    zip(event, (column.split() for column in LOG.split(", ")))])
        row.write.mode("append").parquet(self.path("runs"))
        self._log = [*self.log(), event]

    def last_place(self) -> int:
        return max((e.place for e in self.log() if e.place), default=0)

    def begin(self, run_id: str) -> Attempt:
        """A new attempt at a run; a repeated run keeps its place."""
        self._log = None
        own = [e.place for e in self.log() if e.run_id == run_id]
        return Attempt(run_id, f"a{uuid.uuid4().hex}", own[-1] if own else self.last_place() + 1)

    def commit(self, attempt: Attempt, close_earlier: bool = True) -> None:
        """Show the attempt to readers and, at the same moment, close the runs before it."""
        self._add(attempt.run_id, attempt.place, attempt.name, attempt.place - 1 if close_earlier else -1)
        start = self._folded()
        folded = start.place if start else 0
        if self.last_place() - folded >= FOLD_AFTER and self.committed("golden_changes", after=folded) is not None:
            self.fold_golden()

    def close_runs(self) -> None:
        """Close every committed run and the rows the store began with."""
        self._add(None, None, None, self.last_place())

    def runs(self, before: int | None = None, after: int = 0) -> dict[str, tuple[str, int]]:
        """Attempt to (run_id, place) for committed runs between two places, each by its latest attempt."""
        latest = {e.run_id: e for e in self.log() if e.run_id is not None}
        return {e.attempt: (e.run_id, e.place) for e in latest.values() if after < e.place and (before is None or e.place < before)}

    def _folded(self, before: int | None = None) -> Event | None:
        """The latest folded golden (up to a place below ``before``) that no repeated run has overtaken."""
        runs = [e for e in self.log() if e.run_id is not None]
        folded = [e for e in self.log() if e.run_id is None and e.attempt is not None and (before is None or e.place < before)
                  and not any(r.event > e.event and r.place <= e.place for r in runs)]
        return max(folded, key=lambda e: (e.place, e.event), default=None)

    # -- reader views --------------------------------------------------------------------
    def committed(self, table: str, before: int | None = None, after: int = 0) -> DataFrame | None:
        """Rows that committed runs between two places wrote to ``table``, with run_id and place.

        Only the folders of the runs' latest attempts are read. None if no run ever wrote the table.
        """
        runs = self.runs(before, after)
        found = self._read(self.path(table)) if runs else None
        if found is None:
            return None
        names, facts = [*runs], [*runs.values()]
        known = self.spark.createDataFrame(pa.table({"attempt": names, "run_id": [r for r, _ in facts], "place": [p for _, p in facts]}))
        return found.where(F.col("attempt").isin(names)).join(known, "attempt").drop("attempt")

    def golden(self, before: int | None = None) -> DataFrame:
        """Golden after all committed runs (with a place below ``before``): the latest folded table and the changes since."""
        start = self._folded(before)
        base = self.base_golden if start is None else self._read(self.path("golden", start.attempt))
        changes = self.committed("golden_changes", before, start.place if start else 0)
        if changes is None:
            return base
        latest = changes.groupBy("id").agg(F.max_by(F.struct(*GOLDEN_COLUMNS[1:]), "place").alias("row")).select("id", "row.*")
        return base.join(latest.select("id"), "id", "left_anti").select(*GOLDEN_COLUMNS).unionByName(latest)

    def golden_keys(self, before: int | None = None) -> DataFrame:
        """The ids in golden. One that several runs changed comes several times, so nothing need be grouped or joined."""
        start = self._folded(before)
        ids = (self.base_golden if start is None else self._read(self.path("golden", start.attempt))).select("id")
        changes = self.committed("golden_changes", before, start.place if start else 0)
        return ids if changes is None else ids.unionByName(changes.select("id"))

    def fold_golden(self) -> DataFrame:
        """Write golden as one table, so that readers need not gather the changes of many runs."""
        place, name = self.last_place(), f"a{uuid.uuid4().hex}"
        self.golden().write.parquet(self.path("golden", name))
        self._add(None, place, name, -1)
        return self.golden()

    def history(self, before: int | None = None) -> DataFrame:
        """All committed history. A run's rows stay open until that run is closed.

        A recovery finishes the pending rows of the runs before it, so these read as processed from then on.
        """
        closed = max((e.closes for e in self.log()), default=-1)
        rows = self.base_history.withColumns({"current_run": F.col("current_run") & F.lit(closed < 0), "place": F.lit(0)})
        stored = self.committed("history", before)
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("current_run", F.col("place") > closed).select(*HISTORY_COLUMNS, "place"))
        recovered = self.committed("recoveries", before)
        if recovered is not None:
            last = recovered.agg(F.max("place")).first()[0] or 0
            finished = F.col("load_status").isin(*PENDING) & (F.col("place") < last) & fits_golden()
            rows = rows.withColumn("load_status", F.when(finished, PROCESSED).otherwise(F.col("load_status")))
        return rows.select(*HISTORY_COLUMNS)

    def rejection_log(self, before: int | None = None) -> DataFrame:
        logged = self.committed("rejections", before)
        return self.base_rejections if logged is None else self.base_rejections.unionByName(logged.select(*self.base_rejections.columns))

    def manifest(self, before: int | None = None) -> DataFrame | None:
        return self.committed("manifest", before)

    def consumed(self, before: int | None = None) -> DataFrame:
        """Files consumed so far: the archive listing and files earlier runs processed or rejected."""
        archived = self.archive_listing.select("file_name", "byte_size", "modified_at")
        manifest = self.manifest(before)
        if manifest is None:
            return archived
        moved = manifest.where(F.col("disposition").isin("processed", "rejected"))
        return archived.unionByName(moved.select("file_name", "byte_size", "modified_at"))

    def staging(self) -> DataFrame:
        return as_ntz(self.spark.read.parquet(self.path("staging")))

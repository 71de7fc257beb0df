"""Continuous loading: deliveries read as a file stream and handled one micro-batch at a time.

Deliveries land as Parquet files of inbox rows (file_id, file_name, delivered_at, modified_at,
byte_size, body) in a landing folder, oldest first. A Structured Streaming file source picks
them up; ``foreachBatch`` hands each micro-batch to a handler that writes below a run id
derived from the batch id, then commits that run with a marker. Structured Streaming replays
an unfinished batch with the same id and the same files after a restart, and the replay
overwrites that run's folders, so a stop at any point neither repeats nor loses a delivery.

Plain CSV files can also be dropped into a folder (``watch_folder`` with ``LoadFolder``).

Handlers:

* ``GateBatch`` judges and routes each batch's deliveries against everything consumed by
  earlier batches (and the archive), logs rejections with the file's delivery time, and keeps
  per-batch counts of validation messages over the accepted files' rows, each row checked at
  its own file's delivery time.
* ``LoadBatch`` runs a whole load run (gate, stage, validate, classify, upsert golden, append
  history, log, summary, close) per batch, with the batch's latest delivery time as clock.
* ``LoadDays`` does so for each delivery day of a batch.
* ``LoadFolder`` runs a load over all that is new in a folder of CSV files whenever some arrive.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.operators.validate import validate
from gatehouse.plans import load_run as plan
from gatehouse.sources import inbox as ib
from gatehouse.sources.folder import CsvFolder
from gatehouse.sources.layers import RunStore
from gatehouse.sources.tables import spread

DELIVERY_SCHEMA = (
    "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ, "
    "byte_size BIGINT, body BINARY"
)


def read_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of delivery rows; new files are picked up oldest first."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


class Handler:
    """What to do with a micro-batch. ``start`` names the stream, so that its runs have ids of their own."""

    def __init__(self, store: RunStore, contract: DatasetContract = READINGS):
        self.store = store
        self.contract = contract
        self.stream = "stream"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()  # few landed files may hold many deliveries
        try:
            self.handle(batch, f"{self.stream}-{batch_id}")
        finally:
            batch.unpersist()

    def handle(self, batch: DataFrame, run_id: str) -> None:
        raise NotImplementedError


class GateBatch(Handler):
    """Gate, route and log one batch; count its rows' messages."""

    def handle(self, batch: DataFrame, run_id: str) -> None:
        store, contract = self.store, self.contract
        attempt = store.begin(run_id)
        verdicts = ib.judge_new_files(batch, store.consumed(before=attempt.place), contract)
        manifest = store.write(ib.route(batch, verdicts), "manifest", attempt)
        times = batch.select("file_id", "delivered_at")
        rejected = manifest.where(F.col("disposition") == ib.REJECTED_FOLDER).join(times, "file_id")
        store.write(rejected.select("file_name", "reason", F.col("delivered_at").alias("log_timestamp")), "rejections", attempt)
        accepted = batch.join(
            manifest.where(F.col("disposition") == ib.PROCESSED_FOLDER).select("file_id"), "file_id", "left_semi"
        )
        rows = ib.parse_records(accepted.select("file_name", "delivered_at", "body"), contract).select(
            *contract.columns,
            F.col("delivered_at").alias("load_timestamp"),
            F.col("file_name").alias("source_file_name"),
        )
        checked = validate(rows, F.col("load_timestamp"), contract)
        store.write(checked.groupBy("validation_message").agg(F.count("*").alias("rows")), "message_counts", attempt)
        store.commit(attempt)


class LoadBatch(Handler):
    """One whole load run per batch, clocked at its latest delivery."""

    def handle(self, batch: DataFrame, run_id: str) -> None:
        as_of = batch.agg(F.max("delivered_at")).first()[0]
        if as_of is not None:
            plan.load_run(self.store, batch, as_of, run_id=run_id, contract=self.contract)


class LoadDays(Handler):
    """One load run for each delivery day of a batch, clocked at the midnight that ends the day.

    With one trigger per day, this gives what ``replay_daily_runs`` gives.
    """

    def handle(self, batch: DataFrame, run_id: str) -> None:
        day = F.to_date("delivered_at")
        for row in batch.select(day.alias("day")).distinct().orderBy("day").collect():
            plan.load_run(self.store, batch.where(day == F.lit(row.day)), plan.midnight_after(row.day),
                          run_id=f"{run_id}-{row.day}", contract=self.contract)


class LoadFolder(Handler):
    """One load run over a drop folder whenever files arrive in it, clocked at the latest file's time.

    A run takes every file that the manifest doesn't know by name, size and time. So a file changed under its old name and a file
    without bytes, which the stream itself doesn't report, are loaded or rejected with the next arrivals.
    Large files are read in blocks.
    """

    def __init__(self, store: RunStore, folder: str, contract: DatasetContract = READINGS):
        super().__init__(store, contract)
        self.folder = folder

    def handle(self, batch: DataFrame, run_id: str) -> None:
        drop = CsvFolder(self.store.spark, self.folder, self.contract)
        as_of = drop.files.agg(F.max("modified_at")).first()[0]
        if as_of is not None:
            plan.load_run(self.store, drop, as_of, run_id=run_id, contract=self.contract)


def watch_folder(spark: SparkSession, folder: str, contract: DatasetContract = READINGS, **options: str) -> DataFrame:
    """The paths of CSV files as they arrive in a folder; their content is not read.

    ``options`` go to Spark's file source. With ``cleanSource="archive"`` and ``sourceArchiveDir`` it moves loaded files
    away; senders must then give a changed file a new name. By default files stay where they are. Files are
    taken however old they are.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    source = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", f"*{contract.file_suffix}")
    return source.options(**{"maxFileAge": "36500d", **options}).load(folder).select("path")


def start(
    deliveries: DataFrame,
    handler: Handler,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the stream; by default it drains what has landed and stops (``availableNow``).

    Pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
    """
    handler.stream = f"stream-{sha256(checkpoint.encode()).hexdigest()[:16]}"
    writer = deliveries.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def manifest(store: RunStore) -> DataFrame:
    """Every delivery the stream has judged, with its fate."""
    found = store.manifest()
    if found is None:
        return store.spark.createDataFrame(
            [], "file_id BIGINT, file_name STRING, byte_size BIGINT, modified_at TIMESTAMP_NTZ, disposition STRING"
        )
    return found.select("file_id", "file_name", "byte_size", "modified_at", "disposition")


def message_counts(store: RunStore) -> DataFrame:
    """Running counts of validation messages: the committed batches' counts, summed."""
    counts = store.committed("message_counts")
    if counts is None:
        return store.spark.createDataFrame([], "validation_message STRING, rows BIGINT")
    return (
        counts.groupBy("validation_message")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )

"""The inbox: which delivered files a run reads, which it rejects whole, and their rows.

Deliveries are rows with the whole file as a binary ``body``. Per-file checks are column
expressions over that body (a regex scan), so they run where the row lies with no shuffle;
only small per-file metadata (ids, names, sizes, times) is ever grouped or joined, never the
bodies. Staging cuts large accepted bodies into blocks of whole records and deals the blocks over
all cores, so that one huge delivery keeps no core busy alone. A quote-aware regex then splits blocks
into records, and every later step is row-parallel.

Eligibility is by name: no subfolder, the contract's lower-case suffix, and not hidden (a
leading ``_`` or ``.``). A delivery is new unless an archived file or an earlier delivery has
the same name, size and modification time. Unreadable files (empty, invalid UTF-8, an
unclosed quote, a data line wider than its header) are rejected with "Error processing file";
readable files whose header differs from the contract's, after the accepted renamings, are
rejected with "Incorrect format". Everything else is accepted, even with no data rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.functions.timestamps import batch_clock

ACCEPTED = "accepted"
REJECTED = "rejected"
IGNORED = "ignored"
SKIPPED = "skipped"
PROCESSED_FOLDER = "processed"
REJECTED_FOLDER = "rejected"

ERROR_PROCESSING = "Error processing file"
INCORRECT_FORMAT = "Incorrect format"

# First line that is not empty once a trailing carriage return is removed (after the BOM).
HEADER_LINE = r"^\ufeff?+(?:\r?\n)*([^\n]*?)\r?(?:\n|\z)"
# A quoted section, with doubled quotes inside it read as two adjacent sections.
QUOTED_SECTION = r'"[^"]*"'
# One CSV record: runs of unquoted text and quoted sections (which may hold newlines).
RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'
# Neighbouring records, so many that they keep a core busy for a moment and take little memory.
BLOCK = rf"(?:{RECORD}\n*+){{1,10000}}+"
# Bodies up to this size (1 MB) are one block.
BLOCK_BYTES = 1 << 20
# What lies between two commas or line feeds outside quotes, and the first line that has any of it.
CELL = r'(?:[^",\n]++|"[^"]*+")*+'
FIRST_CELLS = rf"^\ufeff?+(?:\r?\n)*({CELL}(?:,{CELL})*+)"
# One field, matched after a leading comma: runs of quoted sections and text without commas.
FIELD = r',((?:[^",]++|"(?:[^"]++|"")*+")*+)'
# A field that is one quoted section; only these lose their quotes.
QUOTED_FIELD = r'(?s)^"(?:[^"]|"")*+"$'
# A line without content; it makes no record.
BLANK_LINE = r"^[ \t]*$"

METADATA = ("file_id", "file_name", "delivered_at", "modified_at", "byte_size")
DELIVERY_DAY = "delivery_day"


def _text(body: Column) -> Column:
    """The body as text without a leading byte-order mark (bytes are not re-encoded)."""
    return F.regexp_replace(body.cast("string"), "^\ufeff", "")


def eligible(contract: DatasetContract = READINGS) -> Column:
    name = F.col("file_name")
    return (
        (F.instr(name, "/") == 0)
        & name.endswith(contract.file_suffix)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def empty_files(spark: SparkSession, folder: str, contract: DatasetContract = READINGS) -> DataFrame:
    """Path and modification time of the files without bytes that lie directly in a folder; Spark's readers leave these out."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*{contract.file_suffix}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    empty = [(f.getPath().toString(), f.getModificationTime()) for f in found if f.getLen() == 0 and f.isFile()]
    return spark.createDataFrame(empty, "path STRING, changed BIGINT").select("path", F.timestamp_millis("changed").alias("modificationTime"))


def read_folder(spark: SparkSession, folder: str, contract: DatasetContract = READINGS) -> DataFrame:
    """The files that lie directly in a folder, as deliveries: rows like those of the inbox table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{contract.file_suffix}").load(folder)
    empty = empty_files(spark, folder, contract).withColumns({"length": F.lit(0).cast("long"), "content": F.lit(b"")})
    changed = F.col("modificationTime").cast("timestamp_ntz")
    return files.unionByName(empty).select(
        F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
        changed.alias("delivered_at"), changed.alias("modified_at"), F.col("length").alias("byte_size"),
        F.col("content").alias("body"),
    )


def by_day(inbox: DataFrame, folder: str) -> list[tuple[dt.date, DataFrame]]:
    """Each delivery day, oldest first, with its deliveries.

    The deliveries are stored in ``folder`` once, apart by day, so that whoever handles a day reads the bodies of that day only.
    """
    dated = inbox.withColumn(DELIVERY_DAY, F.to_date("delivered_at"))
    dated.write.partitionBy(DELIVERY_DAY).parquet(folder)
    stored = inbox.sparkSession.read.schema(dated.schema).parquet(folder)
    days = [r[0] for r in stored.select(DELIVERY_DAY).distinct().orderBy(DELIVERY_DAY).collect()]
    return [(day, stored.where(F.col(DELIVERY_DAY) == F.lit(day)).drop(DELIVERY_DAY)) for day in days]


def discover(inbox: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    return inbox.select("file_id", "file_name", eligible(contract).alias("eligible"))


def consumed_from_archive(archive: DataFrame) -> DataFrame:
    return archive.select("file_name", "byte_size", "modified_at")


def new_deliveries(inbox: DataFrame, consumed: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Metadata of eligible deliveries not consumed before (bodies are not touched).

    Of deliveries sharing name, size and modification time only the earliest can be new; it
    is picked by a min over (delivered_at, file_id), which combines map-side however many
    copies a group holds.
    """
    meta = inbox.select(*METADATA).where(eligible(contract))
    triple = ["file_name", "byte_size", "modified_at"]
    first = (
        meta.groupBy(*triple)
        .agg(F.min(F.struct("delivered_at", "file_id")).alias("first"))
        .select(*triple, F.col("first.delivered_at").alias("delivered_at"), F.col("first.file_id").alias("file_id"))
    )
    return first.join(consumed.select(*triple).distinct(), triple, "left_anti").select(*METADATA)


def file_checks(files: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Per file: header line, header verdict, readability and the reason for a rejection."""
    text, rest = F.col("body").cast("string"), [c for c in files.columns if c != "body"]
    first_cells = F.regexp_replace(F.regexp_extract(text, FIRST_CELLS, 1), QUOTED_SECTION, "q")
    # Each step is a projection of its own, so that Spark goes through a body once for each question, not once for each use of an answer.
    read = files.select(
        *rest, "body", F.nullif(F.regexp_extract(text, HEADER_LINE, 1), F.lit("")).alias("__header"),
        (F.length("body") == 0).alias("__empty"), (~F.is_valid_utf8(text)).alias("__invalid"),
        ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1).alias("__unclosed"),
        (F.length(first_cells) - F.length(F.replace(first_cells, F.lit(","), F.lit("")))).cast("string").alias("__commas"))
    # Lines with no more commas (outside quotes) than the header line has, then one with more.
    wider = F.concat(F.lit(rf"^(?:{CELL}(?:,{CELL}){{0,"), F.col("__commas"), F.lit(rf"}}+\n)*+{CELL}(?:,{CELL}){{"),
                     F.col("__commas"), F.lit(rf"}},"))
    read = read.withColumn("__wider", F.regexp_like(text, wider)).drop("body")
    return read.select(*rest, *verdict(*[F.col(c) for c in ("__header", "__empty", "__invalid", "__unclosed", "__wider")], contract))


def verdict(header: Column, empty: Column, invalid: Column, unclosed: Column, wider: Column, contract: DatasetContract) -> list[Column]:
    """What the gate needs to know of a file: its header line, whether that is right, and what makes it unreadable."""
    renamed = header
    for old, new in contract.header_aliases:
        renamed = F.replace(renamed, F.lit(old), F.lit(new))
    detail = (
        F.when(empty, F.lit("No columns to parse from file"))
        .when(invalid, F.lit("body is not valid UTF-8"))
        .when(unclosed, F.lit("unterminated quoted field"))
        .when(F.coalesce(wider, F.lit(False)), F.lit("a data line has more fields than the header"))
    )
    return [header.alias("header_line"), F.coalesce(renamed == F.lit(contract.expected_header), F.lit(False)).alias("header_ok"),
            detail.isNotNull().alias("unreadable"), detail.alias("unreadable_detail")]


def gate(checked: DataFrame) -> DataFrame:
    """Accept or reject each checked file whole; unreadable wins over a bad header."""
    kind = F.when(F.col("unreadable"), F.lit(ERROR_PROCESSING)).when(~F.col("header_ok"), F.lit(INCORRECT_FORMAT))
    reason = F.when(F.col("unreadable"), F.concat(F.lit(ERROR_PROCESSING + ": "), F.col("unreadable_detail"))).when(
        ~F.col("header_ok"), F.lit(INCORRECT_FORMAT)
    )
    return checked.withColumns({
        "disposition": F.when(kind.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)),
        "reason_kind": kind,
        "reason": reason,
    })


def judge_new_files(inbox: DataFrame, consumed: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Verdicts for the new deliveries: metadata, header facts, disposition and reason.

    The new ids are few (one per file), so Spark broadcasts them by its size estimate when
    they are small, and the semi join leaves each body where it was read.
    """
    new_ids = new_deliveries(inbox, consumed, contract).select("file_id")
    files = inbox.join(new_ids, "file_id", "left_semi")
    return gate(file_checks(files, contract))


def route(inbox: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The fate of every delivery (ignored, skipped, processed or rejected) and a rejection's reason."""
    meta = inbox.select("file_id", "file_name", "byte_size", "modified_at", eligible().alias("eligible"))
    judged = verdicts.select("file_id", F.col("disposition").alias("verdict"), "reason")
    disposition = (
        F.when(~F.col("eligible"), F.lit(IGNORED))
        .when(F.col("verdict").isNull(), F.lit(SKIPPED))
        .when(F.col("verdict") == ACCEPTED, F.lit(PROCESSED_FOLDER))
        .otherwise(F.lit(REJECTED_FOLDER))
    )
    return meta.join(judged, "file_id", "left").select(
        "file_id", "file_name", "byte_size", "modified_at", disposition.alias("disposition"), "reason"
    )


def log_rows(rejected: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The rejected-file log's rows for rejected files."""
    return rejected.select("file_name", "reason", batch_clock(as_of).alias("log_timestamp"))


def rejection_rows(verdicts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return log_rows(verdicts.where(F.col("disposition") == REJECTED), as_of)


def parse_records(files: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """One row per data record of each file body, fields by position, nulls normalized.

    The first record is the header; empty lines and lines of blanks and tabs make no record; a
    later header line is data.
    A carriage return before a line feed belongs to no field. Quoted fields lose their quotes
    and turn doubled quotes into one; empty fields and the contract's null markers are null.
    """
    keep = [c for c in files.columns if c != "body"]
    records = blocks(files).select(*keep, "block_no", F.posexplode(F.regexp_extract_all("block", F.lit(RECORD), 0)).alias("line_no", "record"))
    return split_records(records.where((F.col("block_no") > 0) | (F.col("line_no") > 0)).drop("block_no", "line_no"), contract)


def blocks(files: DataFrame) -> DataFrame:
    """The bodies' text in blocks of whole records (``block_no`` from 0, ``block``), dealt evenly over all cores."""
    text = F.replace(_text(F.col("body")), F.lit("\r\n"), F.lit("\n"))
    cut = F.when(F.length("body") > BLOCK_BYTES, F.regexp_extract_all(text, F.lit(BLOCK), 0)).otherwise(F.array(text))
    return files.select(*[c for c in files.columns if c != "body"], F.posexplode(cut).alias("block_no", "block")).repartition(
        files.sparkSession.sparkContext.defaultParallelism)


def split_records(records: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """The contract's columns from each ``record`` that is not blank; other columns are carried along."""
    keep = [c for c in records.columns if c != "record"]
    data = records.where(~F.col("record").rlike(BLANK_LINE)).withColumn(
        "__fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD), 1)
    )
    tokens = list(contract.null_tokens)

    def field(i: int) -> Column:
        raw = F.try_element_at(F.col("__fields"), F.lit(i + 1))
        quoted = raw.startswith('"') & raw.rlike(QUOTED_FIELD)
        value = F.when(quoted, F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
        return F.when((value == "") | value.isin(*tokens), F.lit(None).cast("string")).otherwise(value)

    return data.select(*keep, *[field(i).alias(c) for i, c in enumerate(contract.columns)])


def stage(accepted_files: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    """The staging table's rows for accepted files: text fields, run clock, file name."""
    return as_staged(parse_records(accepted_files.select("file_name", "body"), contract), as_of, contract)


def as_staged(rows: DataFrame, as_of: dt.datetime | str, contract: DatasetContract = READINGS) -> DataFrame:
    return rows.select(
        *contract.columns, batch_clock(as_of).alias("load_timestamp"), F.col("file_name").alias("source_file_name")
    )


def accepted_bodies(inbox: DataFrame, verdicts: DataFrame) -> DataFrame:
    ids = verdicts.where(F.col("disposition") == ACCEPTED).select("file_id")
    return inbox.join(ids, "file_id", "left_semi")

"""Run summaries and audits over the row history and the staged batch.

All of these are single aggregations (partial then final), so hot groups such as one very
large room, file or day are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.contract import READINGS, DatasetContract
from gatehouse.functions.timestamps import to_load_date
from gatehouse.operators.validate import DUPLICATE, ERROR, PROCESSED, PROCESSING, REPROCESSED

HISTORY_COLUMNS = (
    "id", "room_id", "noted_date", "temp", "out_or_in", "load_timestamp",
    "validation_message", "source_file_name", "load_status", "current_run",
)


def current_run_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("current_run"))


def run_total(history: DataFrame) -> DataFrame:
    """One row; a global aggregate also gives 0 over an empty run."""
    return current_run_rows(history).agg(F.count("*").alias("total_rows"))


def run_status_counts(history: DataFrame) -> DataFrame:
    return current_run_rows(history).groupBy("load_status").agg(F.count("*").alias("rows"))


def run_message_counts(history: DataFrame) -> DataFrame:
    return current_run_rows(history).groupBy("validation_message").agg(F.count("*").alias("rows"))


def summarize(rows: DataFrame) -> DataFrame:
    """Total, counts by status and counts by message of the given rows, in one pass.

    Grouping sets compute all three sections with one scan and one shuffle. Grouping sets
    over empty input give no rows at all, so the total is taken from a global count, which
    is 0 on an empty run, and the per-group sections come from the grouping sets.
    """
    grouped = (
        rows.groupingSets([["load_status"], ["validation_message"]], "load_status", "validation_message")
        .agg(F.count("*").alias("rows"), F.grouping_id().alias("gid"))
        .select(
            F.when(F.col("gid") == 1, F.lit("load_status")).otherwise(F.lit("validation_message")).alias("section"),
            F.when(F.col("gid") == 1, F.col("load_status")).otherwise(F.col("validation_message")).alias("label"),
            "rows",
        )
    )
    total = rows.agg(F.count("*").alias("rows")).select(
        F.lit("total").alias("section"), F.lit(None).cast("string").alias("label"), "rows"
    )
    return total.unionByName(grouped)


def run_summary(history: DataFrame) -> DataFrame:
    return summarize(current_run_rows(history))


def run_outcomes_by_run(history: DataFrame) -> DataFrame:
    """The summary of every stored run, so a run can still be audited after it is closed.

    Runs are told apart by their clock (``load_timestamp``, one per run). Grouping sets give
    each run's total and its counts by status and by message in one scan and one shuffle,
    combined map-side, so a run holding most of the history is no hotter than its few groups.
    """
    run = "load_timestamp"
    gid = F.col("gid")
    return (
        history.groupingSets([[run], [run, "load_status"], [run, "validation_message"]],
                             run, "load_status", "validation_message")
        .agg(F.count("*").alias("rows"), F.grouping_id().alias("gid"))
        .select(
            run,
            F.when(gid == 3, F.lit("total"))
            .when(gid == 1, F.lit("load_status"))
            .otherwise(F.lit("validation_message")).alias("section"),
            F.when(gid == 1, F.col("load_status"))
            .when(gid == 2, F.col("validation_message")).alias("label"),
            "rows",
        )
    )


def daily_status_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(to_load_date("load_timestamp").alias("load_date"), "load_status").agg(
        F.count("*").alias("rows")
    )


def daily_message_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(to_load_date("load_timestamp").alias("load_date"), "validation_message").agg(
        F.count("*").alias("rows")
    )


def rejected_files(log: DataFrame) -> DataFrame:
    return log.select("file_name", "reason", "log_timestamp")


def rejections_by_day(log: DataFrame) -> DataFrame:
    kind = (
        F.when(F.col("reason") == "Incorrect format", F.lit("Incorrect format"))
        .when(F.col("reason").startswith("Error processing file:"), F.lit("Error processing file"))
        .otherwise(F.lit("other"))
    )
    return log.groupBy(to_load_date("log_timestamp").alias("log_date"), kind.alias("reason_kind")).agg(
        F.count("*").alias("rows"), F.count_distinct("file_name").alias("files")
    )


def pending_rows_from_stopped_runs(history: DataFrame) -> DataFrame:
    """Rows a stopped run left as Processing or Reprocessed, by load day."""
    return (
        history.where(F.col("load_status").isin(PROCESSING, REPROCESSED))
        .groupBy(to_load_date("load_timestamp").alias("load_date"), "load_status")
        .agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids"))
    )


def repeated_history_rows(history: DataFrame) -> DataFrame:
    """Full rows stored more than once (grouping treats a null as equal to a null)."""
    cols = list(HISTORY_COLUMNS)
    return history.groupBy(*cols).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def daily_error_rate(history: DataFrame) -> DataFrame:
    return (
        history.groupBy(to_load_date("load_timestamp").alias("load_date"))
        .agg(F.count("*").alias("rows"), F.count_if(F.col("load_status") == ERROR).alias("error_rows"))
        .withColumn("error_share", F.col("error_rows").cast("double") / F.col("rows").cast("double"))
    )


def history_file_outcomes(history: DataFrame) -> DataFrame:
    return history.groupBy("source_file_name", "load_status").agg(
        F.count("*").alias("rows"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
    )


def approx_distinct_ids_by_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per load day; ``rsd`` is its relative error."""
    return history.groupBy(to_load_date("load_timestamp").alias("load_date")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")
    )


def golden_without_history(golden: DataFrame, history: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    key = contract.key
    processed = history.where(F.col("load_status") == PROCESSED).select(key)
    return golden.join(processed, key, "left_anti").select(key, "load_timestamp")


def resent_after_error(batch: DataFrame, history: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Keys that failed in an earlier run and arrive valid now; the latest error's message."""
    key = contract.key
    valid = batch.where(F.col("validation_message") == contract.valid_message).select(key).distinct()
    errors = (
        history.where((F.col("load_status") == ERROR) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("errors"),
            F.max(F.struct("load_timestamp", "validation_message")).alias("last"),
        )
    )
    return errors.join(valid, key, "left_semi").select(
        key, "errors", F.col("last.validation_message").alias("last_error_message")
    )


def room_error_rates(batch: DataFrame) -> DataFrame:
    return (
        batch.groupBy("room_id")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("load_status") == ERROR).alias("error_rows"))
        .withColumn("error_share", F.col("error_rows").cast("double") / F.col("rows").cast("double"))
    )


def room_daily_climate(golden: DataFrame) -> DataFrame:
    """Per room and day: readings, lowest and highest temp, and the mean indoors and outdoors."""

    def mean(place: str):
        there = F.when(F.col("out_or_in") == place, F.col("temp"))
        return F.try_divide(F.sum(there).cast("double"), F.count(there))

    return golden.groupBy("room_id", F.to_date("noted_date").alias("reading_date")).agg(
        F.count("*").alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        mean("In").alias("indoor_avg"), mean("Out").alias("outdoor_avg"))


def file_quality_scorecard(classified: DataFrame) -> DataFrame:
    status = F.col("load_status")
    return classified.groupBy("source_file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(status == PROCESSING).alias("new_rows"),
        F.count_if(status == REPROCESSED).alias("updated_rows"),
        F.count_if(status == DUPLICATE).alias("duplicate_rows"),
        F.count_if(status == ERROR).alias("error_rows"),
    )


def duplicate_key_report(batch: DataFrame, golden: DataFrame, contract: DatasetContract = READINGS) -> DataFrame:
    """Keys staged more than once: copies, distinct versions, invalid copies, known to golden."""
    key = contract.key
    version = F.struct("room_id", "noted_date", "temp", "out_or_in")
    repeated = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_if(F.col("load_status") == ERROR).alias("invalid_copies"),
        )
        .where(F.col("copies") > 1)
    )
    # Only golden keys among the repeated ones are looked up, so golden is not shuffled whole.
    known = golden.select(key).join(repeated.select(key), key, "left_semi").distinct()
    return repeated.join(known.withColumn("in_golden", F.lit(True)), key, "left").select(
        key, "copies", "versions", "invalid_copies", F.coalesce("in_golden", F.lit(False)).alias("in_golden")
    )


def approx_rows_per_room(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Rooms holding at least ``min_share`` of the batch's rows, with their row counts.

    Counting per room is already cheap: partial aggregation sends one count per room and
    partition through the shuffle, however hot a room is, so the "estimate" is exact. The
    batch total is one scalar taken first (a single count, not rows).
    """
    total = staged.count()
    return (
        staged.where(F.col("room_id").isNotNull())
        .groupBy("room_id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.lit(min_share * total))
        .select("room_id", F.col("n").cast("double").alias("approx_rows"))
    )


def room_silences(golden: DataFrame) -> DataFrame:
    """Per room, each unbroken run of days without a reading between its first and its last day.

    A room's readings are first reduced to its days, so a busy room costs no more than a quiet one.
    """
    days = golden.select("room_id", F.to_date("noted_date").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("room_id").orderBy("day"))
    return days.withColumn("before", before).where(F.date_diff("day", "before") > 1).select(
        "room_id", F.date_add("before", 1).alias("silent_from"), F.date_sub("day", 1).alias("silent_to"),
        (F.date_diff("day", "before") - 1).cast("long").alias("days"))

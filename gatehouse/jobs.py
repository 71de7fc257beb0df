"""Jobs: each reads the pipeline's tables from a folder and returns one result DataFrame.

Every job has the signature ``job(spark, tables_dir)``. Jobs that must store something (the
manifest, staging, golden, history, logs, quarantine) write into a fresh store below the
session's shared ``spark.checkpoint.dir`` and return what they stored, read back.

Clocks: the staged batch is judged at ``STAGED_BATCH_CLOCK`` and inbox runs at
``INBOX_RUN_CLOCK`` unless a caller passes another ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.contract import READINGS
from gatehouse.functions.decimals import to_decimal
from gatehouse.functions.timestamps import parse_timestamp_strict, try_parse_timestamp
from gatehouse.operators import audit, classify as cls, golden as gld, inbox_reports, validate as val, versions
from gatehouse.operators.validate import BATCH_COLUMNS, PROCESSED, PROCESSING
from gatehouse.plans import load_run as plan, recover
from gatehouse.session import configure, new_store_root
from gatehouse.sources import inbox as ib, named
from gatehouse.sources.layers import RunStore, run_id_for
from gatehouse.sources.tables import Tables

# The clock of the current staged batch (its files were staged in the hour before).
STAGED_BATCH_CLOCK = dt.datetime(2024, 2, 1)
# The clock of a run over the inbox's deliveries (which span February 2024).
INBOX_RUN_CLOCK = dt.datetime(2024, 3, 2)
# The clock of a run over deliveries that hold values too long for golden.
OVERLONG_RUN_CLOCK = dt.datetime(2024, 3, 4)

STAGED_TEXT_COLUMNS = ("id", "room_id", "noted_date", "temp", "out_or_in", "source_file_name")


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


def _store(spark: SparkSession, t: Tables, label: str) -> RunStore:
    return RunStore(spark, new_store_root(spark, label), t.golden_readings, t.reading_history,
                    t.rejection_log, t.archive_listing)


# ---- history audits --------------------------------------------------------------------
def current_run_rows(spark, tables_dir):
    return audit.current_run_rows(_tables(spark, tables_dir).reading_history)


def run_total(spark, tables_dir):
    return audit.run_total(_tables(spark, tables_dir).reading_history)


def run_status_counts(spark, tables_dir):
    return audit.run_status_counts(_tables(spark, tables_dir).reading_history)


def run_message_counts(spark, tables_dir):
    return audit.run_message_counts(_tables(spark, tables_dir).reading_history)


def run_summary(spark, tables_dir):
    return audit.run_summary(_tables(spark, tables_dir).reading_history)


def run_outcomes_by_run(spark, tables_dir):
    return audit.run_outcomes_by_run(_tables(spark, tables_dir).reading_history)


def daily_status_counts(spark, tables_dir):
    return audit.daily_status_counts(_tables(spark, tables_dir).reading_history)


def daily_message_counts(spark, tables_dir):
    return audit.daily_message_counts(_tables(spark, tables_dir).reading_history)


def rejected_files(spark, tables_dir):
    return audit.rejected_files(_tables(spark, tables_dir).rejection_log)


def rejections_by_day(spark, tables_dir):
    return audit.rejections_by_day(_tables(spark, tables_dir).rejection_log)


def pending_rows_from_stopped_runs(spark, tables_dir):
    return audit.pending_rows_from_stopped_runs(_tables(spark, tables_dir).reading_history)


def repeated_history_rows(spark, tables_dir):
    return audit.repeated_history_rows(_tables(spark, tables_dir).reading_history)


def daily_error_rate(spark, tables_dir):
    return audit.daily_error_rate(_tables(spark, tables_dir).reading_history)


def history_file_outcomes(spark, tables_dir):
    return audit.history_file_outcomes(_tables(spark, tables_dir).reading_history)


def approx_distinct_ids_by_day(spark, tables_dir):
    return audit.approx_distinct_ids_by_day(_tables(spark, tables_dir).reading_history)


def golden_without_history(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return audit.golden_without_history(t.golden_readings, t.reading_history)


# ---- the staged batch: rules ------------------------------------------------------------
def validate_staged(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return val.validate(_tables(spark, tables_dir).staged_readings, as_of)


def quarantine_invalid_rows(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    """Writes the quarantined rows as their own table and returns them."""
    t = _tables(spark, tables_dir)
    path = f"{new_store_root(spark, 'quarantine')}/quarantine"
    val.quarantine(t.staged_readings, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*BATCH_COLUMNS)


def rule_failure_profile(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return val.rule_failure_profile(_tables(spark, tables_dir).staged_readings, as_of)


def invalid_value_catalog(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return val.invalid_value_catalog(_tables(spark, tables_dir).staged_readings, as_of)


def room_error_rates(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return audit.room_error_rates(val.validate(_tables(spark, tables_dir).staged_readings, as_of))


def approx_rows_per_room(spark, tables_dir):
    return audit.approx_rows_per_room(_tables(spark, tables_dir).staged_readings)


def parse_noted_date(spark, tables_dir):
    texts = _tables(spark, tables_dir).staged_readings.select("noted_date").where(F.col("noted_date").isNotNull())
    return texts.distinct().select("noted_date", try_parse_timestamp("noted_date").alias("noted_ts"))


def parse_noted_date_strict(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    batch = val.validate(_tables(spark, tables_dir).staged_readings, as_of).where(F.col("load_status") == PROCESSING)
    return batch.select("id", "noted_date", parse_timestamp_strict("noted_date").alias("noted_ts"))


def to_decimal_temp(spark, tables_dir):
    texts = _tables(spark, tables_dir).staged_readings.select("temp").where(F.col("temp").isNotNull())
    return texts.distinct().select("temp", to_decimal("temp", READINGS.decimal_type).alias("temp_value"))


def resent_after_error(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t = _tables(spark, tables_dir)
    return audit.resent_after_error(val.validate(t.staged_readings, as_of), t.reading_history)


# ---- the staged batch: keys ----------------------------------------------------------------
def _classified(spark, tables_dir, as_of):
    t = _tables(spark, tables_dir)
    return t, cls.classify(t.staged_readings, t.golden_readings, as_of)


def duplicate_keys(spark, tables_dir):
    return cls.duplicate_keys(_tables(spark, tables_dir).staged_readings)


def mark_reprocessed(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t = _tables(spark, tables_dir)
    return cls.mark_reprocessed(t.staged_readings, t.golden_readings, as_of).select(*STAGED_TEXT_COLUMNS)


def mark_duplicates(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t = _tables(spark, tables_dir)
    return cls.mark_duplicates(t.staged_readings, t.golden_readings, as_of).select(*BATCH_COLUMNS)


def classify_staged(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return _classified(spark, tables_dir, as_of)[1]


def batch_classification_counts(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return cls.batch_classification_counts(_classified(spark, tables_dir, as_of)[1])


def finalize_batch(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return cls.finalize(_classified(spark, tables_dir, as_of)[1])


def file_quality_scorecard(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return audit.file_quality_scorecard(_classified(spark, tables_dir, as_of)[1])


def duplicate_key_report(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t = _tables(spark, tables_dir)
    return audit.duplicate_key_report(val.validate(t.staged_readings, as_of), t.golden_readings)


# ---- golden ----------------------------------------------------------------------------------
def _golden_parts(spark, tables_dir, as_of):
    t, classified = _classified(spark, tables_dir, as_of)
    return t, classified, gld.insert_rows(classified, as_of), gld.update_rows(classified, as_of)


def to_typed_golden(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return gld.to_typed(gld.promotable(_classified(spark, tables_dir, as_of)[1]), as_of)


def insert_new_golden(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return _golden_parts(spark, tables_dir, as_of)[2]


def update_existing_golden(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return _golden_parts(spark, tables_dir, as_of)[3]


def check_golden_constraints(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t, _, inserts, updates = _golden_parts(spark, tables_dir, as_of)
    return gld.constraint_violations(t.golden_readings, inserts, updates)


def upsert_golden(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    """Checks constraints, stores the batch's golden rows, folds them in and returns the new golden.

    The previous table stays readable until the new one is complete.
    """
    t = _tables(spark, tables_dir)
    return plan.upsert_staged(_store(spark, t, "upsert"), t.staged_readings, as_of)


def golden_change_log(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t, _, inserts, updates = _golden_parts(spark, tables_dir, as_of)
    return gld.change_log(t.golden_readings, inserts, updates)


def stale_overwrites(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t, _, _, updates = _golden_parts(spark, tables_dir, as_of)
    return gld.stale_overwrites(t.golden_readings, updates)


def update_conflicts(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    _, classified, _, updates = _golden_parts(spark, tables_dir, as_of)
    return gld.update_conflicts(classified, updates)


def run_reconciliation(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    """Counts that must tie out between staging, history and golden, as one row.

    All six counts are computed as aggregates of one union so the job runs as one plan.
    """
    t, classified, inserts, updates = _golden_parts(spark, tables_dir, as_of)
    after = gld.upsert(t.golden_readings, inserts, updates)
    parts = {
        "staged_rows": t.staged_readings,
        "history_rows_added": cls.finalize(classified),
        "golden_before": t.golden_readings,
        "golden_inserted": inserts,
        "golden_updated": updates,
        "golden_after": after,
    }
    tagged = None
    for name, df in parts.items():
        one = df.select(F.lit(name).alias("part"))
        tagged = one if tagged is None else tagged.unionByName(one)
    return tagged.agg(*[F.count_if(F.col("part") == name).alias(name) for name in parts])


# ---- named tables ----------------------------------------------------------------------------------
def audit_named_layers(spark, tables_dir, prefix=None, as_of=STAGED_BATCH_CLOCK):
    """Loads the staged batch through named tables and audits history by reading day in SQL.

    Each folder gets a prefix of its own unless the caller names one, so several folders can be loaded in one session.
    """
    t = _tables(spark, tables_dir)
    if prefix is None:
        prefix = f"t{sha256(tables_dir.encode()).hexdigest()[:12]}_"
    layers = named.NamedLayers(spark, prefix, new_store_root(spark, "named"))
    layers.create({named.STAGING: t.staged_readings, named.PROCESSED: t.reading_history, named.GOLDEN: t.golden_readings,
                   named.REJECTED: t.rejection_log})
    layers.load_staged(as_of)
    return layers.reading_days()


# ---- history and runs --------------------------------------------------------------------------
def append_history(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    t = _tables(spark, tables_dir)
    return plan.append_history(_store(spark, t, "append"), t.staged_readings, as_of)


def close_run(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return plan.close_run(_store(spark, t, "close"))


def load_run(spark, tables_dir, as_of=INBOX_RUN_CLOCK):
    t = _tables(spark, tables_dir)
    return plan.load_run(_store(spark, t, "load"), t.inbox_files, as_of)


def rerun_load_run(spark, tables_dir, as_of=INBOX_RUN_CLOCK, stop_after="history"):
    """A first attempt stops part-way; the second, under the same run id, completes it."""
    t = _tables(spark, tables_dir)
    store = _store(spark, t, "rerun")
    try:
        plan.load_run(store, t.inbox_files, as_of, stop_after=stop_after)
    except plan.StoppedRun:
        pass
    return plan.load_run(store, t.inbox_files, as_of)


def replay_daily_runs(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return plan.replay_daily_runs(_store(spark, t, "replay"), t.inbox_files)


def promotion_refused_retry(spark, tables_dir, as_of=OVERLONG_RUN_CLOCK):
    """A run that golden's constraints refuse is repeated with the refused rows set aside."""
    t = _tables(spark, tables_dir)
    store = _store(spark, t, "refused")
    try:
        plan.load_run(store, t.overlong_deliveries, as_of)
    except gld.ConstraintViolation:
        plan.load_run(store, t.overlong_deliveries, as_of, set_refused_aside=True)
    return store.golden()


def strict_load_run(spark, tables_dir, as_of=INBOX_RUN_CLOCK):
    """A run that fails if any reading is no number; returns the report of all such rows."""
    t = _tables(spark, tables_dir)
    store = _store(spark, t, "strict")
    try:
        plan.load_run(store, t.inbox_files, as_of, strict=True)
    except plan.BadReadings as failure:
        return spark.read.parquet(failure.path)
    return store.committed("bad_readings").select("source_file_name", "id", "temp")


# ---- golden and history from one another -----------------------------------------------------------
def rebuild_golden_from_history(spark, tables_dir):
    """Returns golden as the history gives it; processed rows it could not take are stored as a table of their own."""
    history = _tables(spark, tables_dir).reading_history
    versions.unusable_rows(history, PROCESSED).write.parquet(f"{new_store_root(spark, 'rebuild')}/unusable")
    return versions.rebuild_golden(history)


def reading_versions(spark, tables_dir):
    return versions.reading_versions(_tables(spark, tables_dir).reading_history)


def recover_stopped_runs(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    return recover.recover_stopped_runs(_store(spark, _tables(spark, tables_dir), "recover"), as_of)


def room_daily_climate(spark, tables_dir):
    return audit.room_daily_climate(_tables(spark, tables_dir).golden_readings)


def room_silences(spark, tables_dir):
    return audit.room_silences(_tables(spark, tables_dir).golden_readings)


# ---- inbox ------------------------------------------------------------------------------------
def _verdicts(t: Tables) -> DataFrame:
    return ib.judge_new_files(t.inbox_files, ib.consumed_from_archive(t.archive_listing))


def discover_inbox_files(spark, tables_dir):
    return ib.discover(_tables(spark, tables_dir).inbox_files)


def ingest_new_files(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return ib.new_deliveries(t.inbox_files, ib.consumed_from_archive(t.archive_listing)).select("file_id", "file_name")


def check_file_headers(spark, tables_dir):
    return _verdicts(_tables(spark, tables_dir)).select("file_id", "file_name", "header_line", "header_ok")


def isolate_bad_files(spark, tables_dir):
    return _verdicts(_tables(spark, tables_dir)).select("file_id", "file_name", "unreadable")


def file_gate(spark, tables_dir):
    return _verdicts(_tables(spark, tables_dir)).select("file_id", "file_name", "disposition", "reason_kind", "reason")


def route_files(spark, tables_dir):
    """Writes the manifest (so a next run skips consumed files) and returns it."""
    t = _tables(spark, tables_dir)
    store = _store(spark, t, "route")
    attempt = store.begin(run_id_for(INBOX_RUN_CLOCK))
    store.write(ib.route(t.inbox_files, _verdicts(t)), "manifest", attempt)
    store.commit(attempt)
    return store.manifest().select("file_id", "file_name", "byte_size", "modified_at", "disposition")


def log_rejected_files(spark, tables_dir, as_of=INBOX_RUN_CLOCK):
    """Appends this run's rejections to the stored log; returns the new rows."""
    t = _tables(spark, tables_dir)
    store = _store(spark, t, "rejections")
    attempt = store.begin(run_id_for(as_of))
    new = store.write(ib.rejection_rows(_verdicts(t), as_of), "rejections", attempt)
    store.commit(attempt)
    return new


def stage_inbox_files(spark, tables_dir, as_of=INBOX_RUN_CLOCK):
    """Overwrites staging with the accepted files' rows and returns staging read back."""
    t = _tables(spark, tables_dir)
    store = _store(spark, t, "staging")
    staged = ib.stage(ib.accepted_bodies(t.inbox_files, _verdicts(t)), as_of)
    staged.write.mode("overwrite").parquet(store.path("staging"))
    return store.staging()


def redelivered_files(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return inbox_reports.redelivered_files(t.inbox_files, t.archive_listing)


def header_variant_counts(spark, tables_dir):
    return inbox_reports.header_variant_counts(_verdicts(_tables(spark, tables_dir)))


def deliveries_by_day(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return inbox_reports.deliveries_by_day(t.inbox_files, ib.route(t.inbox_files, _verdicts(t)))


def reading_lag_by_file(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return inbox_reports.reading_lag_by_file(t.inbox_files, _verdicts(t))


def late_delivery_days(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return inbox_reports.late_delivery_days(t.inbox_files, _verdicts(t))


# ---- flagship --------------------------------------------------------------------------------
def batch_outcome(spark, tables_dir, as_of=STAGED_BATCH_CLOCK):
    """What happened to this batch's rows, and why: final status and message counts."""
    _, classified = _classified(spark, tables_dir, as_of)
    return cls.finalize(classified).groupBy("load_status", "validation_message").agg(F.count("*").alias("rows"))

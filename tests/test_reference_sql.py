"""Each job against its reference SQL in DuckDB, on the odd tables and on a small scale.

The odd tables hold nulls, repeated rows and repeated keys; the small scale has every kind
of file and row the generator makes.
"""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck, table_dir

from gatehouse import jobs
from gatehouse.operators import audit_sql, classify_sql, golden_sql, validate_sql
from gatehouse.plans import load_run_sql

CASES = {
    # history and log audits
    "current_run_rows": (jobs.current_run_rows, audit_sql.CURRENT_RUN_ROWS_SQL),
    "run_total": (jobs.run_total, audit_sql.RUN_TOTAL_SQL),
    "run_status_counts": (jobs.run_status_counts, audit_sql.RUN_STATUS_COUNTS_SQL),
    "run_message_counts": (jobs.run_message_counts, audit_sql.RUN_MESSAGE_COUNTS_SQL),
    "run_summary": (jobs.run_summary, audit_sql.RUN_SUMMARY_SQL),
    "run_outcomes_by_run": (jobs.run_outcomes_by_run, audit_sql.RUN_OUTCOMES_BY_RUN_SQL),
    "daily_status_counts": (jobs.daily_status_counts, audit_sql.DAILY_STATUS_COUNTS_SQL),
    "daily_message_counts": (jobs.daily_message_counts, audit_sql.DAILY_MESSAGE_COUNTS_SQL),
    "rejected_files": (jobs.rejected_files, audit_sql.REJECTED_FILES_SQL),
    "rejections_by_day": (jobs.rejections_by_day, audit_sql.REJECTIONS_BY_DAY_SQL),
    "pending_rows_from_stopped_runs": (
        jobs.pending_rows_from_stopped_runs, audit_sql.PENDING_ROWS_FROM_STOPPED_RUNS_SQL),
    "repeated_history_rows": (jobs.repeated_history_rows, audit_sql.REPEATED_HISTORY_ROWS_SQL),
    "daily_error_rate": (jobs.daily_error_rate, audit_sql.DAILY_ERROR_RATE_SQL),
    "history_file_outcomes": (jobs.history_file_outcomes, audit_sql.HISTORY_FILE_OUTCOMES_SQL),
    "golden_without_history": (jobs.golden_without_history, audit_sql.GOLDEN_WITHOUT_HISTORY_SQL),
    "room_silences": (jobs.room_silences, audit_sql.ROOM_SILENCES_SQL),
    # rule checks on the staged batch
    "validate_staged": (jobs.validate_staged, validate_sql.VALIDATE_STAGED_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, validate_sql.QUARANTINE_INVALID_ROWS_SQL),
    "parse_noted_date": (jobs.parse_noted_date, validate_sql.PARSE_NOTED_DATE_SQL),
    "parse_noted_date_strict": (jobs.parse_noted_date_strict, validate_sql.PARSE_NOTED_DATE_STRICT_SQL),
    "to_decimal_temp": (jobs.to_decimal_temp, validate_sql.TO_DECIMAL_TEMP_SQL),
    "rule_failure_profile": (jobs.rule_failure_profile, validate_sql.RULE_FAILURE_PROFILE_SQL),
    "invalid_value_catalog": (jobs.invalid_value_catalog, validate_sql.INVALID_VALUE_CATALOG_SQL),
    "room_error_rates": (jobs.room_error_rates, validate_sql.ROOM_ERROR_RATES_SQL),
    "resent_after_error": (jobs.resent_after_error, validate_sql.RESENT_AFTER_ERROR_SQL),
    # key classification
    "duplicate_keys": (jobs.duplicate_keys, classify_sql.DUPLICATE_KEYS_SQL),
    "classify_staged": (jobs.classify_staged, classify_sql.CLASSIFY_STAGED_SQL),
    "mark_reprocessed": (jobs.mark_reprocessed, classify_sql.MARK_REPROCESSED_SQL),
    "mark_duplicates": (jobs.mark_duplicates, classify_sql.MARK_DUPLICATES_SQL),
    "finalize_batch": (jobs.finalize_batch, classify_sql.FINALIZE_BATCH_SQL),
    "batch_classification_counts": (
        jobs.batch_classification_counts, classify_sql.BATCH_CLASSIFICATION_COUNTS_SQL),
    "file_quality_scorecard": (jobs.file_quality_scorecard, classify_sql.FILE_QUALITY_SCORECARD_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, classify_sql.DUPLICATE_KEY_REPORT_SQL),
    "batch_outcome": (jobs.batch_outcome, classify_sql.BATCH_OUTCOME_SQL),
    # promotion into golden
    "to_typed_golden": (jobs.to_typed_golden, golden_sql.TO_TYPED_GOLDEN_SQL),
    "insert_new_golden": (jobs.insert_new_golden, golden_sql.INSERT_NEW_GOLDEN_SQL),
    "update_existing_golden": (jobs.update_existing_golden, golden_sql.UPDATE_EXISTING_GOLDEN_SQL),
    "upsert_golden": (jobs.upsert_golden, golden_sql.UPSERT_GOLDEN_SQL),
    "check_golden_constraints": (jobs.check_golden_constraints, golden_sql.CHECK_GOLDEN_CONSTRAINTS_SQL),
    "golden_change_log": (jobs.golden_change_log, golden_sql.GOLDEN_CHANGE_LOG_SQL),
    "stale_overwrites": (jobs.stale_overwrites, golden_sql.STALE_OVERWRITES_SQL),
    "update_conflicts": (jobs.update_conflicts, golden_sql.UPDATE_CONFLICTS_SQL),
    "run_reconciliation": (jobs.run_reconciliation, golden_sql.RUN_RECONCILIATION_SQL),
    # stored history
    "append_history": (jobs.append_history, load_run_sql.APPEND_HISTORY_SQL),
    "close_run": (jobs.close_run, load_run_sql.CLOSE_RUN_SQL),
}

FOLDERS = ("odd", "sf0.01")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = table_dir(request.param)
    con = duck(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), con, sql)

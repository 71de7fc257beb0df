"""Reference SQL (DuckDB dialect) stating what the history and rejection-log audits return.

Each constant is a full query over the tables as views named ``reading_history``,
``rejection_log`` and ``golden_readings``. The test suite runs them in DuckDB and compares
their rows with the Spark operators' output.
"""

OPEN_RUN = "SELECT * FROM reading_history WHERE current_run"

CURRENT_RUN_ROWS_SQL = OPEN_RUN

RUN_TOTAL_SQL = f"SELECT COUNT(*) AS total_rows FROM ({OPEN_RUN})"

RUN_STATUS_COUNTS_SQL = f"""SELECT load_status, COUNT(*) AS rows
FROM ({OPEN_RUN}) GROUP BY load_status"""

RUN_MESSAGE_COUNTS_SQL = f"""SELECT validation_message, COUNT(*) AS rows
FROM ({OPEN_RUN}) GROUP BY validation_message"""

RUN_SUMMARY_SQL = f"""SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS label, COUNT(*) AS rows FROM ({OPEN_RUN})
UNION ALL
SELECT 'load_status', load_status, COUNT(*) FROM ({OPEN_RUN}) GROUP BY load_status
UNION ALL
SELECT 'validation_message', validation_message, COUNT(*) FROM ({OPEN_RUN}) GROUP BY validation_message"""

RUN_OUTCOMES_BY_RUN_SQL = """SELECT load_timestamp, 'total' AS section, CAST(NULL AS VARCHAR) AS label, COUNT(*) AS rows
FROM reading_history GROUP BY load_timestamp
UNION ALL
SELECT load_timestamp, 'load_status', load_status, COUNT(*) FROM reading_history GROUP BY load_timestamp, load_status
UNION ALL
SELECT load_timestamp, 'validation_message', validation_message, COUNT(*)
FROM reading_history GROUP BY load_timestamp, validation_message"""

DAILY_STATUS_COUNTS_SQL = """SELECT CAST(load_timestamp AS DATE) AS load_date, load_status, COUNT(*) AS rows
FROM reading_history GROUP BY ALL"""

DAILY_MESSAGE_COUNTS_SQL = """SELECT CAST(load_timestamp AS DATE) AS load_date, validation_message, COUNT(*) AS rows
FROM reading_history GROUP BY ALL"""

REJECTED_FILES_SQL = "SELECT file_name, reason, log_timestamp FROM rejection_log"

REJECTIONS_BY_DAY_SQL = """SELECT CAST(log_timestamp AS DATE) AS log_date,
       CASE WHEN reason = 'Incorrect format' THEN 'Incorrect format'
            WHEN starts_with(reason, 'Error processing file:') THEN 'Error processing file'
            ELSE 'other' END AS reason_kind,
       COUNT(*) AS rows,
       COUNT(DISTINCT file_name) AS files
FROM rejection_log GROUP BY ALL"""

PENDING_ROWS_FROM_STOPPED_RUNS_SQL = """SELECT CAST(load_timestamp AS DATE) AS load_date, load_status,
       COUNT(*) AS rows, COUNT(DISTINCT id) AS ids
FROM reading_history
WHERE load_status IN ('Processing', 'Reprocessed')
GROUP BY ALL"""

REPEATED_HISTORY_ROWS_SQL = """SELECT id, room_id, noted_date, temp, out_or_in, load_timestamp, validation_message,
       source_file_name, load_status, current_run, COUNT(*) AS copies
FROM reading_history
GROUP BY ALL
HAVING COUNT(*) > 1"""

DAILY_ERROR_RATE_SQL = """SELECT CAST(load_timestamp AS DATE) AS load_date,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE load_status = 'Error') AS error_rows,
       CAST(COUNT(*) FILTER (WHERE load_status = 'Error') AS DOUBLE) / COUNT(*) AS error_share
FROM reading_history GROUP BY ALL"""

HISTORY_FILE_OUTCOMES_SQL = """SELECT source_file_name, load_status, COUNT(*) AS rows,
       MIN(load_timestamp) AS first_load, MAX(load_timestamp) AS last_load
FROM reading_history GROUP BY ALL"""

GOLDEN_WITHOUT_HISTORY_SQL = """SELECT g.id, g.load_timestamp
FROM golden_readings g
WHERE NOT EXISTS (
    SELECT 1 FROM reading_history h WHERE h.id = g.id AND h.load_status = 'Processed'
)"""

# The exact per-day distinct key count that the approximate job must come within 5% of.
EXACT_DISTINCT_IDS_BY_DAY_SQL = """SELECT CAST(load_timestamp AS DATE) AS load_date, COUNT(DISTINCT id) AS ids
FROM reading_history GROUP BY ALL"""

# Every day of a room's span that has no reading; days in a row share their distance from their own number.
ROOM_SILENCES_SQL = """WITH present AS (SELECT DISTINCT room_id, CAST(noted_date AS DATE) AS day FROM golden_readings),
spans AS (SELECT room_id, UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS day FROM present GROUP BY room_id),
silent AS (
    SELECT room_id, CAST(s.day AS DATE) AS day, CAST(s.day AS DATE) - CAST(ROW_NUMBER() OVER (PARTITION BY room_id ORDER BY s.day) AS INTEGER) AS run
    FROM spans s ANTI JOIN present p USING (room_id, day)
)
SELECT room_id, MIN(day) AS silent_from, MAX(day) AS silent_to, COUNT(*) AS days FROM silent GROUP BY room_id, run"""

"""Reference SQL (DuckDB dialect) stating what key classification returns for the staged batch.

Built on the rule checks in ``validate_sql``: a valid row whose key golden holds is an update
(Reprocessed), else a valid row whose key occurs more than once in the whole batch (invalid
rows included) is a Duplicate, else it is new (Processing). Errors keep their status.
"""

from gatehouse.operators.validate_sql import BATCH_SELECT, VALIDATED

CLASSIFIED = f"""{VALIDATED},
staged_counts AS (
    SELECT id, COUNT(*) AS n FROM staged_readings WHERE id IS NOT NULL GROUP BY id
),
classified AS (
    SELECT c.id, c.room_id, c.noted_date, c.temp, c.out_or_in, c.load_timestamp,
           CASE WHEN c.load_status = 'Processing' AND g.id IS NULL AND k.n > 1 THEN 'Duplicate Record'
                ELSE c.validation_message END AS validation_message,
           c.source_file_name,
           CASE WHEN c.load_status = 'Error' THEN 'Error'
                WHEN g.id IS NOT NULL THEN 'Reprocessed'
                WHEN k.n > 1 THEN 'Duplicate'
                ELSE 'Processing' END AS load_status,
           c.noted_ts,
           c.temp_value
    FROM checked c
    LEFT JOIN (SELECT DISTINCT id FROM golden_readings) g ON g.id = c.id
    LEFT JOIN staged_counts k ON k.id = c.id
)"""

DUPLICATE_KEYS_SQL = """SELECT id, COUNT(*) AS occurrences
FROM staged_readings
WHERE id IS NOT NULL
GROUP BY id
HAVING COUNT(*) > 1"""

CLASSIFY_STAGED_SQL = f"""WITH {CLASSIFIED}
SELECT {BATCH_SELECT} FROM classified"""

MARK_REPROCESSED_SQL = f"""WITH {CLASSIFIED}
SELECT id, room_id, noted_date, temp, out_or_in, source_file_name
FROM classified WHERE load_status = 'Reprocessed'"""

MARK_DUPLICATES_SQL = f"""WITH {CLASSIFIED}
SELECT {BATCH_SELECT} FROM classified WHERE load_status = 'Duplicate'"""

FINALIZE_BATCH_SQL = f"""WITH {CLASSIFIED}
SELECT id, room_id, noted_date, temp, out_or_in, load_timestamp, validation_message, source_file_name,
       CASE WHEN load_status IN ('Processing', 'Reprocessed') THEN 'Processed' ELSE load_status END AS load_status,
       TRUE AS current_run
FROM classified"""

BATCH_CLASSIFICATION_COUNTS_SQL = f"""WITH {CLASSIFIED}
SELECT load_status, COUNT(*) AS rows, COUNT(DISTINCT id) AS ids
FROM classified
GROUP BY load_status"""

FILE_QUALITY_SCORECARD_SQL = f"""WITH {CLASSIFIED}
SELECT source_file_name,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE load_status = 'Processing') AS new_rows,
       COUNT(*) FILTER (WHERE load_status = 'Reprocessed') AS updated_rows,
       COUNT(*) FILTER (WHERE load_status = 'Duplicate') AS duplicate_rows,
       COUNT(*) FILTER (WHERE load_status = 'Error') AS error_rows
FROM classified
GROUP BY source_file_name"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {CLASSIFIED}
SELECT id,
       COUNT(*) AS copies,
       COUNT(DISTINCT (room_id, noted_date, temp, out_or_in)) AS versions,
       COUNT(*) FILTER (WHERE load_status = 'Error') AS invalid_copies,
       id IN (SELECT id FROM golden_readings) AS in_golden
FROM checked
WHERE id IS NOT NULL
GROUP BY id
HAVING COUNT(*) > 1"""

BATCH_OUTCOME_SQL = f"""WITH {CLASSIFIED}
SELECT CASE WHEN load_status IN ('Processing', 'Reprocessed') THEN 'Processed' ELSE load_status END AS load_status,
       validation_message,
       COUNT(*) AS rows
FROM classified
GROUP BY 1, 2"""

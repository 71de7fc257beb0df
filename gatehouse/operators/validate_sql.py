"""Reference SQL (DuckDB dialect) stating what the rule checks return for the staged batch.

Each constant is a full query over the tables as views named ``staged_readings``,
``golden_readings`` and so on, with the batch clock 2024-02-01 00:00:00 written in. The test
suite runs them in DuckDB and compares their rows with the Spark operators' output. They
share the ``VALIDATED`` common table expression, which states the nine ordered rules once.
"""

from gatehouse.functions.decimals import NUMBER_PATTERN, VANISHING_PATTERN
from gatehouse.functions.timestamps import TIME_PATTERN

BATCH_CLOCK_SQL = "TIMESTAMP '2024-02-01 00:00:00'"

# The staged rows with the parsed reading time and reading, the first failing rule's
# message and the initial status; load_timestamp is restamped with the batch clock.
VALIDATED = f"""
parsed AS (
    SELECT s.*,
           regexp_extract(noted_date, '{TIME_PATTERN}', ['d', 'mo', 'y', 'h', 'mi']) AS p,
           CASE WHEN regexp_matches(temp, '{NUMBER_PATTERN}')
                THEN CASE WHEN regexp_matches(temp, '{VANISHING_PATTERN}') THEN 0
                          ELSE TRY_CAST(regexp_replace(temp, '^\\s+|\\s+$', '', 'g') AS DECIMAL(5, 2)) END END AS temp_value
    FROM staged_readings s
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(noted_date, '{TIME_PATTERN}')
                 AND TRY_CAST(p.y AS BIGINT) >= 1
                 AND COALESCE(TRY_CAST(NULLIF(p.h, '') AS BIGINT), 0) < 24
                 AND COALESCE(TRY_CAST(NULLIF(p.mi, '') AS BIGINT), 0) < 60
                THEN TRY(make_timestamp(TRY_CAST(p.y AS BIGINT), TRY_CAST(p.mo AS BIGINT), TRY_CAST(p.d AS BIGINT),
                                        COALESCE(TRY_CAST(NULLIF(p.h, '') AS BIGINT), 0),
                                        COALESCE(TRY_CAST(NULLIF(p.mi, '') AS BIGINT), 0), 0)) END AS noted_ts
    FROM parsed
),
validated AS (
    SELECT id, room_id, noted_date, temp, out_or_in,
           {BATCH_CLOCK_SQL} AS load_timestamp,
           CASE WHEN id IS NULL THEN 'id is NULL'
                WHEN room_id IS NULL THEN 'room_id is NULL'
                WHEN noted_date IS NULL THEN 'noted_date in NULL'
                WHEN temp IS NULL THEN 'temp is NULL'
                WHEN out_or_in IS NULL THEN 'out_or_in is NULL'
                WHEN noted_ts IS NULL THEN 'Invalid noted_date format'
                WHEN temp_value IS NULL THEN 'Invalid temp format'
                WHEN out_or_in NOT IN ('In', 'Out') THEN 'Invalid out_or_in value'
                WHEN noted_ts > {BATCH_CLOCK_SQL} THEN 'Future timestamp'
                ELSE 'Valid record' END AS validation_message,
           source_file_name,
           noted_ts,
           temp_value
    FROM typed
),
checked AS (
    SELECT *, CASE WHEN validation_message = 'Valid record' THEN 'Processing' ELSE 'Error' END AS load_status
    FROM validated
)"""

BATCH_SELECT = """id, room_id, noted_date, temp, out_or_in, load_timestamp, validation_message,
       source_file_name, load_status"""

VALIDATE_STAGED_SQL = f"""WITH {VALIDATED}
SELECT {BATCH_SELECT} FROM checked"""

QUARANTINE_INVALID_ROWS_SQL = f"""WITH {VALIDATED}
SELECT {BATCH_SELECT} FROM checked WHERE load_status = 'Error'"""

PARSE_NOTED_DATE_SQL = f"""WITH {VALIDATED}
SELECT DISTINCT noted_date, noted_ts FROM typed WHERE noted_date IS NOT NULL"""

PARSE_NOTED_DATE_STRICT_SQL = f"""WITH {VALIDATED}
SELECT id, noted_date, noted_ts FROM checked WHERE load_status = 'Processing'"""

TO_DECIMAL_TEMP_SQL = f"""WITH {VALIDATED}
SELECT DISTINCT temp, temp_value FROM parsed WHERE temp IS NOT NULL"""

RULE_FAILURE_PROFILE_SQL = f"""WITH {VALIDATED},
flags AS (
    SELECT id IS NULL AS f1,
           room_id IS NULL AS f2,
           noted_date IS NULL AS f3,
           temp IS NULL AS f4,
           out_or_in IS NULL AS f5,
           noted_date IS NOT NULL AND noted_ts IS NULL AS f6,
           temp IS NOT NULL AND temp_value IS NULL AS f7,
           out_or_in IS NOT NULL AND out_or_in NOT IN ('In', 'Out') AS f8,
           COALESCE(noted_ts > {BATCH_CLOCK_SQL}, FALSE) AS f9,
           validation_message
    FROM validated
),
rules(rule_no, message) AS (
    VALUES (1, 'id is NULL'), (2, 'room_id is NULL'), (3, 'noted_date in NULL'), (4, 'temp is NULL'),
           (5, 'out_or_in is NULL'), (6, 'Invalid noted_date format'), (7, 'Invalid temp format'),
           (8, 'Invalid out_or_in value'), (9, 'Future timestamp')
)
SELECT r.rule_no,
       r.message AS validation_message,
       (SELECT COUNT(*) FROM flags
         WHERE CASE r.rule_no WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 WHEN 5 THEN f5
                              WHEN 6 THEN f6 WHEN 7 THEN f7 WHEN 8 THEN f8 ELSE f9 END) AS failing_rows,
       (SELECT COUNT(*) FROM flags WHERE flags.validation_message = r.message) AS first_failures
FROM rules r"""

INVALID_VALUE_CATALOG_SQL = f"""WITH {VALIDATED}
SELECT CASE validation_message WHEN 'Invalid temp format' THEN 'temp'
                               WHEN 'Invalid out_or_in value' THEN 'out_or_in'
                               ELSE 'noted_date' END AS field,
       CASE validation_message WHEN 'Invalid temp format' THEN temp
                               WHEN 'Invalid out_or_in value' THEN out_or_in
                               ELSE noted_date END AS value,
       validation_message,
       COUNT(*) AS rows
FROM validated
WHERE validation_message IN ('Invalid noted_date format', 'Invalid temp format',
                             'Invalid out_or_in value', 'Future timestamp')
GROUP BY ALL"""

ROOM_ERROR_RATES_SQL = f"""WITH {VALIDATED}
SELECT room_id,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE load_status = 'Error') AS error_rows,
       CAST(COUNT(*) FILTER (WHERE load_status = 'Error') AS DOUBLE) / COUNT(*) AS error_share
FROM checked
GROUP BY room_id"""

RESENT_AFTER_ERROR_SQL = f"""WITH {VALIDATED},
errors AS (
    SELECT id, COUNT(*) AS errors, arg_max(validation_message, (load_timestamp, validation_message)) AS last_error_message
    FROM reading_history
    WHERE load_status = 'Error' AND id IS NOT NULL
    GROUP BY id
)
SELECT e.id, e.errors, e.last_error_message
FROM errors e
WHERE e.id IN (SELECT id FROM validated WHERE validation_message = 'Valid record')"""

"""Reference SQL (DuckDB dialect) stating what promotion into golden returns for the staged batch.

Built on ``CLASSIFIED`` from ``classify_sql``: promotable rows are typed with the parsed
reading time and reading; among several updates of one key the winner is the greatest by
reading time, then reading, then room, then in/out text; the upsert keeps every golden row
whose key is not updated and adds the inserts and the updates.
"""

from gatehouse.operators.classify_sql import CLASSIFIED
from gatehouse.operators.validate_sql import BATCH_CLOCK_SQL

PROMOTED = f"""{CLASSIFIED},
promotable AS (
    SELECT id, room_id, noted_ts AS noted_date, temp_value AS temp, out_or_in,
           {BATCH_CLOCK_SQL} AS load_timestamp, load_status
    FROM classified
    WHERE load_status IN ('Processing', 'Reprocessed')
),
inserts AS (
    SELECT id, room_id, noted_date, temp, out_or_in, load_timestamp FROM promotable WHERE load_status = 'Processing'
),
updates AS (
    SELECT id, room_id, noted_date, temp, out_or_in, load_timestamp
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY noted_date DESC, temp DESC, room_id DESC, out_or_in DESC
        ) AS pick
        FROM promotable WHERE load_status = 'Reprocessed'
    )
    WHERE pick = 1
),
upserted AS (
    SELECT id, room_id, noted_date, temp, out_or_in, load_timestamp
    FROM golden_readings WHERE id NOT IN (SELECT id FROM updates)
    UNION ALL SELECT * FROM inserts
    UNION ALL SELECT * FROM updates
)"""

TO_TYPED_GOLDEN_SQL = f"""WITH {PROMOTED}
SELECT id, room_id, noted_date, temp, out_or_in, load_timestamp FROM promotable"""

INSERT_NEW_GOLDEN_SQL = f"WITH {PROMOTED}\nSELECT * FROM inserts"

UPDATE_EXISTING_GOLDEN_SQL = f"WITH {PROMOTED}\nSELECT * FROM updates"

UPSERT_GOLDEN_SQL = f"WITH {PROMOTED}\nSELECT * FROM upserted"

CHECK_GOLDEN_CONSTRAINTS_SQL = f"""WITH {PROMOTED},
new_rows AS (SELECT * FROM inserts UNION ALL SELECT * FROM updates),
kept AS (SELECT id FROM golden_readings WHERE id NOT IN (SELECT id FROM updates))
SELECT DISTINCT id, violation FROM (
    SELECT id, 'room_id too long' AS violation FROM new_rows WHERE length(room_id) > 255
    UNION ALL SELECT id, 'out_or_in too long' FROM new_rows WHERE length(out_or_in) > 10
    UNION ALL SELECT id, 'null value' FROM new_rows
        WHERE id IS NULL OR room_id IS NULL OR noted_date IS NULL OR temp IS NULL OR out_or_in IS NULL
    UNION ALL SELECT id, 'duplicate id' FROM new_rows
        WHERE id IN (SELECT id FROM kept)
           OR id IN (SELECT id FROM new_rows GROUP BY id HAVING COUNT(*) > 1)
)"""

GOLDEN_CHANGE_LOG_SQL = f"""WITH {PROMOTED}
SELECT id, 'insert' AS change, TRUE AS values_changed FROM inserts
UNION ALL
SELECT u.id, 'update',
       u.room_id IS DISTINCT FROM g.room_id OR u.noted_date IS DISTINCT FROM g.noted_date
       OR u.temp IS DISTINCT FROM g.temp OR u.out_or_in IS DISTINCT FROM g.out_or_in
FROM updates u LEFT JOIN golden_readings g ON g.id = u.id"""

STALE_OVERWRITES_SQL = f"""WITH {PROMOTED}
SELECT u.id, g.noted_date AS old_noted_date, u.noted_date AS new_noted_date
FROM updates u JOIN golden_readings g ON g.id = u.id
WHERE u.noted_date < g.noted_date"""

UPDATE_CONFLICTS_SQL = f"""WITH {PROMOTED}
SELECT c.id, COUNT(*) AS candidates,
       COUNT(DISTINCT (c.room_id, c.noted_date, c.temp, c.out_or_in)) AS versions,
       ANY_VALUE(u.noted_date) AS winner_noted_date
FROM classified c LEFT JOIN updates u ON u.id = c.id
WHERE c.load_status = 'Reprocessed'
GROUP BY c.id
HAVING COUNT(*) > 1"""

RUN_RECONCILIATION_SQL = f"""WITH {PROMOTED}
SELECT (SELECT COUNT(*) FROM staged_readings) AS staged_rows,
       (SELECT COUNT(*) FROM classified) AS history_rows_added,
       (SELECT COUNT(*) FROM golden_readings) AS golden_before,
       (SELECT COUNT(*) FROM inserts) AS golden_inserted,
       (SELECT COUNT(*) FROM updates) AS golden_updated,
       (SELECT COUNT(*) FROM upserted) AS golden_after"""

"""Reference SQL (DuckDB dialect) stating what appending and closing a run return.

Appending keeps every earlier history row as it is, flags included, and adds the staged
batch's final rows as the open run; closing reports how many rows were open.
"""

from gatehouse.operators.classify_sql import FINALIZE_BATCH_SQL

APPEND_HISTORY_SQL = f"""SELECT * FROM reading_history
UNION ALL
SELECT * FROM ({FINALIZE_BATCH_SQL})"""

CLOSE_RUN_SQL = "SELECT COUNT(*) AS rows_closed FROM reading_history WHERE current_run"

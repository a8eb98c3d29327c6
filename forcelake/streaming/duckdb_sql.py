"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from forcelake.functions.duckdb_sql import processed_rows_sql, utc_timestamp_sql
from forcelake.runs.duckdb_sql import LOG_ENTRIES
from forcelake.sources.duckdb_sql import KEPT_RECORDS

STREAMED_RECORDS_SQL = f"""
WITH {KEPT_RECORDS}
SELECT start_time, date, year, exercise_type, user_id, CAST(0 AS BIGINT) AS attr0, true AS attr1 FROM kept
"""

ROUTED_ROWS_SQL = f"""
SELECT CASE WHEN date IS NULL OR arrived IS NULL THEN 'undated' WHEN date > arrived + 1 THEN 'future'
            WHEN date < arrived - 7 THEN 'late' ELSE 'on_time' END AS route,
       date, count(*) AS n_rows
FROM (SELECT date, CAST({utc_timestamp_sql('received_at')} AS DATE) AS arrived FROM {processed_rows_sql()}) GROUP BY ALL
"""

DISTINCT_UPLOADS_SQL = """
SELECT DISTINCT measurement_id, startTime, exercise_type, user_id FROM measurements WHERE measurement_id IS NOT NULL
UNION ALL
SELECT measurement_id, startTime, exercise_type, user_id FROM measurements WHERE measurement_id IS NULL
"""

DAILY_COUNTS_SQL = f"""
SELECT date, exercise_type, count(*) AS n_rows, max(peak) AS max_peak, max(received_at) AS last_received_at
FROM {processed_rows_sql()} GROUP BY ALL
"""

USER_STATUS_SQL = """
SELECT user_id, count(*) OVER per_user AS n_rows, max(list_max(samples)) OVER per_user AS best_peak,
       received_at AS last_received_at, measurement_id AS last_measurement_id, exercise_type AS last_exercise_type
FROM (SELECT * FROM measurements UNION ALL SELECT * FROM measurement_resends) WHERE user_id IS NOT NULL
WINDOW per_user AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY received_at DESC NULLS LAST, measurement_id DESC NULLS LAST, exercise_type DESC NULLS LAST) = 1
"""

UPLOAD_SESSIONS_SQL = """
WITH marked AS (
    SELECT device.serial AS serial, received_at,
           coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_order > 1800000000, true) AS opens
    FROM measurements WHERE device.serial IS NOT NULL AND received_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY device.serial ORDER BY received_at))
SELECT serial, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS n_rows
FROM (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY serial ORDER BY received_at) AS session_no FROM marked)
GROUP BY serial, session_no
"""

HOURLY_ERRORS_SQL = f"""
WITH {LOG_ENTRIES}
SELECT application_id, to_timestamp(epoch(date_trunc('hour', logged_at))) AS hour_start,
       count(*) FILTER (level = 'ERROR') AS n_errors, count(*) FILTER (level = 'WARN') AS n_warnings,
       to_timestamp(epoch(min(logged_at) FILTER (level = 'ERROR'))) AS first_error_at
FROM entries GROUP BY ALL HAVING n_errors > 0
"""

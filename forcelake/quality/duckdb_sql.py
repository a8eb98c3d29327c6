"""DuckDB SQL equivalents of the data quality audits."""

from forcelake.functions.duckdb_sql import (
    clean_label_sql,
    dated_rows_sql,
    utc_timestamp_sql,
)
from forcelake.sources.duckdb_sql import PARSED_LINES, RECORDS

YEAR_PAIRS_SQL = f"""
SELECT input_year, derived_year, coalesce(input_year >= 2019, false) AS kept_by_input,
       coalesce(derived_year >= 2019, false) AS kept_by_derived, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (SELECT year AS input_year, CAST(year(date) AS INT) AS derived_year, user_id FROM {dated_rows_sql()}) GROUP BY ALL
"""

START_TIME_SHAPES_SQL = f"""
SELECT regexp_replace(startTime, '[0-9]', '9', 'g') AS shape, count(*) AS n_rows, count(date) AS n_parsed,
       count(*) FILTER (date IS NULL AND year >= 2019) AS n_kept_undated,
       min(startTime) FILTER (date IS NULL) AS bad_example
FROM {dated_rows_sql()} GROUP BY ALL
"""

LABEL_REWRITES_SQL = f"""
SELECT raw_type, clean_type, raw_type IS DISTINCT FROM clean_type AS changed,
       clean_type IS DISTINCT FROM {clean_label_sql('clean_type')} AS changes_again, n_rows,
       CAST(sum(n_rows) OVER (PARTITION BY clean_type) AS BIGINT) AS n_rows_clean
FROM (SELECT exercise_type AS raw_type, {clean_label_sql('exercise_type')} AS clean_type, count(*) AS n_rows
      FROM measurements GROUP BY ALL)
"""

UTC_DAY_SHIFTS_SQL = rf"""
WITH parts AS (
    SELECT date, regexp_extract(
        startTime, '^.{{10}}T(\d\d):(\d\d):(\d\d)(?:\.\d{{1,9}})?(?:Z|([+-])(\d\d):(\d\d))$',
        ['h', 'm', 's', 'sign', 'oh', 'om']) AS p
    FROM {dated_rows_sql()} WHERE date IS NOT NULL),
numbers AS (
    SELECT date, TRY_CAST(p.h AS INT) AS h, TRY_CAST(p.m AS INT) AS m, TRY_CAST(p.s AS INT) AS s,
           coalesce(TRY_CAST(p.oh AS INT), 0) AS oh, coalesce(TRY_CAST(p.om AS INT), 0) AS om,
           CASE WHEN p.sign = '-' THEN -1 ELSE 1 END AS sign
    FROM parts),
instants AS (
    SELECT date, CAST(date + to_minutes(h * 60 + m - sign * (oh * 60 + om)) AS DATE) AS utc_date
    FROM numbers WHERE h < 24 AND m < 60 AND s < 60 AND om < 60 AND oh * 60 + om <= 18 * 60)
SELECT date, count(*) AS n_rows, count(*) FILTER (utc_date < date) AS n_earlier,
       count(*) FILTER (utc_date > date) AS n_later
FROM instants GROUP BY date
"""

_PROFILED_COLUMNS = (
    "measurement_id startTime exercise_type year user_id muscle side weight_kg device.serial device.model "
    "device.firmware sample_rate_hz retest_of note received_at"
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(*) FILTER (regexp_full_match(CAST({name} AS VARCHAR), ' *')) AS n_blank,
           count(DISTINCT {name}) AS n_distinct,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM measurements GROUP BY {name})) AS top_count
    FROM measurements""" for name in _PROFILED_COLUMNS.split())

REPEATED_IDS_SQL = f"""
SELECT measurement_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants,
       count(DISTINCT coalesce(CAST(date AS VARCHAR), '')) AS n_dates
FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM {dated_rows_sql()} GROUP BY ALL)
WHERE measurement_id IS NOT NULL GROUP BY measurement_id HAVING sum(n) > 1
"""

DELIVERY_CHANGES_SQL = f"""
WITH held AS {dated_rows_sql()},
compared AS (
    SELECT measurement_id,
           (SELECT count(*) FROM held h WHERE h.measurement_id = r.measurement_id) AS n_held,
           EXISTS (SELECT 1 FROM held h WHERE h.measurement_id = r.measurement_id
                   AND h.startTime IS NOT DISTINCT FROM r.startTime
                   AND h.exercise_type IS NOT DISTINCT FROM r.exercise_type
                   AND h.year IS NOT DISTINCT FROM r.year AND h.user_id IS NOT DISTINCT FROM r.user_id) AS known,
           EXISTS (SELECT 1 FROM held h WHERE h.measurement_id = r.measurement_id
                   AND h.date IS NOT DISTINCT FROM r.date) AS known_day
    FROM {dated_rows_sql('measurement_resends')} r WHERE measurement_id IS NOT NULL)
SELECT measurement_id,
       CASE WHEN n_held = 0 THEN 'new' WHEN bool_and(known) THEN 'unchanged' ELSE 'changed' END AS status,
       n_held > 0 AND NOT bool_and(known_day) AS moves_day, count(*) AS n_resent, n_held
FROM compared GROUP BY measurement_id, n_held
"""

VOLUME_ALERTS_SQL = f"""
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT date_trunc('day', {utc_timestamp_sql('received_at')}) AS day FROM measurements)),
counted AS (
    SELECT date, coalesce(n, 0) AS n_rows
    FROM calendar LEFT JOIN (SELECT date, count(*) AS n FROM {dated_rows_sql()} GROUP BY date) USING (date)),
compared AS (
    SELECT date, n_rows, CASE WHEN count(*) OVER before = 28 THEN median(n_rows) OVER before END AS baseline
    FROM counted WINDOW before AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN baseline > 0 AND n_rows > 3 * baseline THEN 'spike' ELSE 'ok' END
              AS status
FROM compared
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT month, count(*) AS n_rows, count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 7) AS n_over_week,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_days, max(delay) AS max_days
FROM (SELECT strftime(arrived, '%Y-%m') AS month, CAST(arrived - date AS INT) AS delay
      FROM (SELECT CAST({utc_timestamp_sql('received_at')} AS DATE) AS arrived, date FROM {dated_rows_sql()}))
WHERE delay IS NOT NULL GROUP BY month
"""

FILE_ACCOUNTS_SQL = f"""
WITH {RECORDS}
SELECT file_path, is_input, n_lines, n_blank, n_malformed, coalesce(n_records, 0) AS n_records,
       coalesce(n_kept, 0) AS n_kept
FROM (SELECT file_path, is_input, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
             count(*) FILTER (NOT is_blank AND records IS NULL) AS n_malformed
      FROM lines GROUP BY ALL)
LEFT JOIN (SELECT file_path, count(*) AS n_records, count(*) FILTER (is_input AND own_year >= 2019) AS n_kept
           FROM all_records GROUP BY ALL) USING (file_path)
"""

FIELD_KINDS_SQL = f"""
WITH {RECORDS}
SELECT strftime({utc_timestamp_sql('landed_at')}, '%Y-%m') AS month, entry.key AS field,
       CASE entry.type WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'text'
            WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
            ELSE CASE WHEN regexp_full_match(CAST(entry.value AS VARCHAR), '-?[0-9]+') THEN 'integer'
                      ELSE 'fraction' END END AS kind,
       count(*) AS n_records, count(DISTINCT file_path) AS n_files
FROM records, json_each(record) AS entry GROUP BY ALL
"""

REUPLOADED_FILES_SQL = f"""
WITH {PARSED_LINES},
files AS (
    SELECT file_path, count(*) AS n_lines, max(landed_at) AS landed_at,
           list((line_no, line) ORDER BY line_no) AS content
    FROM lines WHERE is_input GROUP BY file_path)
SELECT file_path, first_value(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS original_path,
       n_lines
FROM files QUALIFY file_path <> original_path
"""

RETURNING_USERS_SQL = """
SELECT user_id, requested_at, count(*) AS n_rows, count(*) FILTER (received_at > requested_at) AS n_after_request
FROM measurement_resends
JOIN (SELECT user_id, min(requested_at) AS requested_at FROM erasure_requests GROUP BY user_id) USING (user_id)
GROUP BY ALL
"""

"""DuckDB reference queries for the dataset jobs. ``exercise_id`` is nondeterministic and therefore omitted."""

from forcelake.functions.duckdb_sql import (
    clean_label_sql,
    dated_rows_sql,
    processed_rows_sql,
    utc_timestamp_sql,
)
from forcelake.sources.duckdb_sql import KEPT_RECORDS, RECORDS

_ATTRIBUTES = "CAST(0 AS BIGINT) AS attr0, true AS attr1"

PROCESSED_ROWS_SQL = f"""
SELECT start_time, date, year, exercise_type, user_id, muscle, side, weight_kg, retest_of, note, received_at,
       device.serial AS device_serial, CAST(len(samples) AS INT) AS n_samples, {_ATTRIBUTES}
FROM {processed_rows_sql()}
"""

ROWS_BY_DERIVED_YEAR_SQL = f"""
SELECT measurement_id, startTime AS start_time, date, CAST(year(date) AS INT) AS year,
       {clean_label_sql('exercise_type')} AS exercise_type, user_id, {_ATTRIBUTES}
FROM {dated_rows_sql()} WHERE year(date) >= 2019
"""

LOADED_RECORDS_SQL = f"""
WITH {KEPT_RECORDS}
SELECT start_time, date, year, exercise_type, user_id, TRY_CAST(record ->> '$.weight_kg' AS DOUBLE) AS weight_kg,
       record ->> '$.note' AS note, record ->> '$.device.serial' AS device_serial,
       CASE WHEN json_type(record, '$.samples') = 'ARRAY'
            THEN CAST(json_array_length(record, '$.samples') AS INT) END AS n_samples,
       {_ATTRIBUTES}
FROM kept
"""

SECOND_DELIVERY_SUMMARY_SQL = f"""
SELECT year, date, exercise_type, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM {processed_rows_sql('measurement_resends')} GROUP BY ALL
"""

ITEM_OUTCOMES_SQL = f"""
WITH {RECORDS},
items AS (
    SELECT file_path, 'malformed' AS outcome FROM lines WHERE is_input AND NOT is_blank AND records IS NULL
    UNION ALL
    SELECT file_path, CASE WHEN measurement_id IS NULL THEN 'bad_id' WHEN own_year IS NULL THEN 'bad_year'
                           WHEN date IS NULL THEN 'bad_date' WHEN own_year < 2019 THEN 'before_cutoff'
                           ELSE 'loaded' END
    FROM records)
SELECT file_path, outcome, count(*) AS n_items FROM items GROUP BY ALL
"""

LOADED_FILES_SQL = f"""
WITH {KEPT_RECORDS}
SELECT file_path, CASE WHEN {utc_timestamp_sql('arrived')} < TIMESTAMP '2020-01-01' THEN 1 ELSE 2 END AS run_no,
       coalesce(n_rows, 0) AS n_rows
FROM (SELECT file_path, max(landed_at) AS arrived FROM lines WHERE is_input GROUP BY ALL)
LEFT JOIN (SELECT file_path, count(*) AS n_rows FROM kept GROUP BY ALL) USING (file_path)
"""

FIELDS_BY_QUARTER_SQL = f"""
WITH {KEPT_RECORDS}
SELECT year(landed) || '-Q' || quarter(landed) AS load_quarter, count(*) AS n_rows,
       count(record ->> '$.battery_pct') AS n_battery, count(record ->> '$.tags') AS n_tags,
       count(record ->> '$.device.calibration.gain') AS n_gain,
       sum(TRY_CAST(record ->> '$.weight_kg' AS DOUBLE))
           FILTER (json_type(record, '$.weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS sum_weight_kg
FROM (SELECT *, {utc_timestamp_sql('landed_at')} AS landed FROM kept) GROUP BY ALL
"""

_BOTH_DELIVERIES = f"""(
    SELECT *, 'measurements' AS source FROM {processed_rows_sql()}
    UNION ALL
    SELECT *, 'measurement_resends' FROM {processed_rows_sql('measurement_resends')})"""

RELOADED_DAYS_SQL = f"""
SELECT date, source, count(*) AS n_rows, count(DISTINCT measurement_id) AS n_ids
FROM {_BOTH_DELIVERIES} GROUP BY date, source
QUALIFY row_number() OVER (PARTITION BY date ORDER BY source = 'measurement_resends' DESC) = 1
"""

MERGED_VERSIONS_SQL = f"""
SELECT measurement_id, start_time, date, exercise_type, user_id, received_at, source
FROM {_BOTH_DELIVERIES} WHERE measurement_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY measurement_id
    ORDER BY received_at DESC NULLS LAST, source = 'measurement_resends' DESC, start_time DESC NULLS LAST,
             exercise_type DESC NULLS LAST, user_id DESC NULLS LAST) = 1
"""

ERASED_ROWS_PER_DAY_SQL = f"""
SELECT date, count(*) AS n_before, count(*) FILTER (erased) AS n_erased, count(*) FILTER (NOT erased) AS n_after
FROM (SELECT date, EXISTS (SELECT 1 FROM erasure_requests r WHERE r.user_id = p.user_id) AS erased
      FROM {processed_rows_sql()} p)
GROUP BY date
"""

ROWS_AROUND_RELOAD_SQL = f"""
SELECT date, count(*) FILTER (source = 'measurements') AS n_before,
       coalesce(nullif(count(*) FILTER (source = 'measurement_resends'), 0), count(*)) AS n_after
FROM {_BOTH_DELIVERIES} GROUP BY date
"""

ROWS_AROUND_REMOVAL_SQL = f"""
SELECT date, count(*) AS n_before, count(*) FILTER (NOT removed) AS n_after
FROM (SELECT date, EXISTS (SELECT 1 FROM erasure_requests r WHERE r.user_id = p.user_id) AS removed
      FROM {_BOTH_DELIVERIES} p)
GROUP BY date
"""

DATE_RANGE_SQL = f"""
SELECT year, date, start_time, exercise_type, user_id
FROM {processed_rows_sql()} WHERE date BETWEEN DATE '2019-12-15' AND DATE '2020-01-15' AND exercise_type = 'METER'
"""

REPAIRED_ROWS_PER_DAY_SQL = rf"""
WITH texts AS (
    SELECT date, translate(ltrim(start_time, ' '), '０１２３４５６７８９', '0123456789') AS text FROM {processed_rows_sql()}),
parts AS (
    SELECT *, regexp_extract(text, '^(\d{{4}}-\d\d?-\d\d?|\d{{4}}/\d\d?/\d\d?)(\D|$)', 1) AS year_first,
           regexp_extract(text, '^(\d\d?\.\d\d?\.\d{{4}})(\D|$)', 1) AS day_first
    FROM texts),
repaired AS (
    SELECT date, coalesce(
        date,
        CASE WHEN year_first NOT LIKE '0000%' THEN try_strptime(replace(year_first, '/', '-'), '%Y-%m-%d') END,
        CASE WHEN day_first NOT LIKE '%0000' THEN try_strptime(day_first, '%d.%m.%Y') END,
        CASE WHEN regexp_full_match(text, '\d{{13}}') THEN epoch_ms(TRY_CAST(text AS BIGINT)) END)::DATE AS new_date
    FROM parts)
SELECT date, count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after
FROM (SELECT date, true AS is_before FROM repaired UNION ALL SELECT new_date, false FROM repaired) GROUP BY date
"""

RELEASE_ACTIONS_SQL = f"""
WITH RECURSIVE loaded AS (
    SELECT unnest([1, 3]) AS version, date FROM {processed_rows_sql()}
    UNION ALL SELECT unnest([2, 3]), date FROM {processed_rows_sql('measurement_resends')}),
versions AS (SELECT version, count(*) AS n_rows, count(DISTINCT date) AS n_days FROM loaded GROUP BY version),
actions(action_no, outcome, n_loaded, history) AS (
    SELECT 0, '', NULL::BIGINT, []::INT[]
    UNION ALL
    SELECT action_no + 1,
           CASE WHEN action_no = 3 THEN if(len(history) > 1, 'rolled_back', 'refused')
                WHEN 2 * new.n_rows >= coalesce(live.n_rows, 0) THEN 'published' ELSE 'rejected' END AS result,
           if(action_no = 3, NULL, coalesce(new.n_rows, 0)),
           CASE result WHEN 'published' THEN list_append(history, action_no + 1)
                       WHEN 'rolled_back' THEN history[:-2] ELSE history END
    FROM actions LEFT JOIN versions new ON new.version = action_no + 1
                 LEFT JOIN versions live ON live.version = history[-1]
    WHERE action_no < 4)
SELECT action_no, outcome, n_loaded, version AS live_version,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_days, 0) AS n_days
FROM actions LEFT JOIN versions ON version = history[-1] WHERE action_no > 0
"""

EXPORTED_RECORDS_SQL = """
SELECT user_id, least(count(is_record), 1) AS n_files, count(is_record) AS n_records,
       count(DISTINCT measurement_id) AS n_ids, CAST(coalesce(sum(len(samples)), 0) AS BIGINT) AS n_samples,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT user_id FROM erasure_requests WHERE user_id IS NOT NULL)
LEFT JOIN (SELECT *, true AS is_record FROM (FROM measurements UNION ALL FROM measurement_resends)) USING (user_id)
GROUP BY user_id
"""

COMMIT_ATTEMPTS_SQL = f"""
SELECT attempt_no, attempts.source, outcome, live_version, count(loaded.source) AS n_rows,
       count(DISTINCT date) AS n_days, count(loaded.source) AS n_exercise_ids
FROM (VALUES (1, 'measurement_resends', 'committed', 1), (2, 'measurements', 'conflict', 1),
             (3, 'measurements', 'committed', 2)) attempts(attempt_no, source, outcome, live_version)
LEFT JOIN {_BOTH_DELIVERIES} loaded ON live_version = 2 OR loaded.source = 'measurement_resends'
GROUP BY ALL
"""

CURVE_ATTRIBUTES_SQL = f"""
SELECT start_time, date, user_id, if(failed, NULL, list_avg(samples)) AS attr0,
       if(failed, NULL, len(samples) / sample_rate_hz) AS attr1, failed
FROM (SELECT *, peak IS NULL OR coalesce(sample_rate_hz, 0) <= 0 AS failed FROM {processed_rows_sql()})
"""

_UPLOADED_COLUMNS = (
    "start_time exercise_type user_id muscle side weight_kg device sample_rate_hz samples retest_of note received_at"
).split()

RESTORED_IDS_SQL = f"""
WITH candidates AS (
    SELECT {', '.join(_UPLOADED_COLUMNS)}, count(DISTINCT measurement_id) AS n_ids, min(measurement_id) AS least_id
    FROM {processed_rows_sql()} GROUP BY ALL)
SELECT if(n_ids = 1, least_id, NULL) AS measurement_id, coalesce(n_ids, 0) AS n_candidates,
       held.start_time, date, held.exercise_type, held.user_id, held.received_at
FROM {_BOTH_DELIVERIES} held LEFT JOIN candidates
  ON {' AND '.join(f'held.{name} IS NOT DISTINCT FROM candidates.{name}' for name in _UPLOADED_COLUMNS)}
"""

"""DuckDB SQL reference queries that define the operators' expected output."""

from forcelake.functions.duckdb_sql import (
    clean_label_sql,
    dated_rows_sql,
    processed_rows_sql,
)

RENAMED_START_TIMES_SQL = (
    "SELECT measurement_id, startTime AS start_time FROM measurements"
)

DAY_COLUMNS_SQL = f"SELECT measurement_id, startTime, CAST(year(date) AS INT) AS year, date FROM {dated_rows_sql()}"

RECENT_YEARS_SQL = "SELECT measurement_id, year FROM measurements WHERE year >= 2019"

DAY_TEXTS_SQL = "SELECT measurement_id, startTime, substr(startTime, 1, 10) AS day_text FROM measurements"

START_DAYS_SQL = f"SELECT measurement_id, date FROM {dated_rows_sql()}"

START_YEARS_SQL = (
    f"SELECT measurement_id, CAST(year(date) AS INT) AS year FROM {dated_rows_sql()}"
)

CLEAN_LABELS_SQL = f"SELECT measurement_id, {clean_label_sql('exercise_type')} AS exercise_type FROM measurements"

CONSTANT_ATTRIBUTES_SQL = """
SELECT measurement_id, exercise_type, CAST(0 AS BIGINT) AS attr0, true AS attr1 FROM measurements
"""

TAGGED_ROWS_SQL = """
SELECT measurement_id, retest_of, weight_kg, note, concat(measurement_id, '/', device.serial) AS tag,
       CAST(len(samples) - list_count(samples) AS INT) AS n_lost
FROM measurements
"""

COLUMNS_WITH_INDEX_SQL = (
    "SELECT measurement_id, exercise_type, weight_kg FROM measurements"
)

COLUMNS_WITHOUT_INDEX_SQL = "SELECT exercise_type, weight_kg FROM measurements"

SAMPLE_INTERVALS_SQL = """
SELECT measurement_id, exercise_type, year, user_id,
       CASE WHEN sample_rate_hz > 0 THEN 1000 / sample_rate_hz END AS sample_interval_ms
FROM measurements
"""

REWRITTEN_LABELS_SQL = """
WITH RECURSIVE rules AS (
    SELECT old_text, new_text, row_number() OVER (ORDER BY rule_no) AS step
    FROM label_rules WHERE old_text <> '' AND new_text IS NOT NULL),
rewritten AS (
    SELECT DISTINCT exercise_type AS raw_type, exercise_type AS text, CAST(0 AS BIGINT) AS step, 0 AS hits
    FROM measurements
    UNION ALL
    SELECT raw_type, replace(text, old_text, new_text), rules.step,
           hits + CAST(replace(text, old_text, new_text) IS DISTINCT FROM text AS INT)
    FROM rewritten JOIN rules ON rules.step = rewritten.step + 1)
SELECT measurement_id, raw_type, text AS exercise_type, hits AS n_rules_hit
FROM measurements JOIN rewritten ON raw_type IS NOT DISTINCT FROM measurements.exercise_type
WHERE step = (SELECT count(*) FROM rules)
"""

STABLE_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, measurement_id NULLS FIRST, user_id NULLS FIRST)
           AS exercise_id,
       start_time, measurement_id, user_id
FROM {processed_rows_sql()}
"""

LATEST_VERSIONS_SQL = """
SELECT measurement_id, startTime, exercise_type, year, user_id, received_at,
       count(*) OVER (PARTITION BY measurement_id) AS n_versions
FROM measurements WHERE measurement_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY measurement_id
    ORDER BY received_at DESC NULLS LAST, startTime DESC NULLS LAST, exercise_type DESC NULLS LAST,
             year DESC NULLS LAST, user_id DESC NULLS LAST) = 1
"""

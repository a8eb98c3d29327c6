"""DuckDB SQL equivalents of the source readers."""

from forcelake.functions.duckdb_sql import clean_label_sql, parse_date_sql


def _json_integer(field: str) -> str:
    return (
        f"CASE WHEN json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(record ->> '$.{field}' AS BIGINT) END"
    )


PARSED_LINES = r"""
lines AS (
    SELECT *,
           split_part(file_path, '/', 1) LIKE '%.json' AND NOT regexp_matches(file_path, '(^|/)[_.]') AS is_input,
           regexp_full_match(line, '[ \t]*') AS is_blank,
           CASE WHEN json_valid(line) THEN
               CASE WHEN json_type(line) = 'OBJECT' THEN [CAST(line AS JSON)]
                    WHEN json_type(line) = 'ARRAY'
                         AND len(list_filter(json_type(line, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                    THEN json_extract(line, '$[*]') END
           END AS records
    FROM measurement_lines)"""

RECORDS = f"""{PARSED_LINES},
all_records AS (
    SELECT file_path, landed_at, is_input, record,
           {_json_integer('measurement_id')} AS measurement_id,
           {_json_integer('user_id')} AS user_id,
           record ->> '$.startTime' AS start_time,
           record ->> '$.exercise_type' AS raw_type,
           CASE WHEN regexp_full_match(record ->> '$.year', '[+-]?[0-9]+')
                THEN TRY_CAST(record ->> '$.year' AS BIGINT) END AS own_year
    FROM (SELECT file_path, landed_at, is_input, unnest(records) AS record FROM lines)),
records AS (SELECT *, {parse_date_sql('start_time')} AS date FROM all_records WHERE is_input)"""

KEPT_RECORDS = f"""{RECORDS},
kept AS (
    SELECT *, CAST(year(date) AS INT) AS year, {clean_label_sql('raw_type')} AS exercise_type
    FROM records WHERE own_year >= 2019)"""

LOG_LINES = r"""
log_lines AS (
    SELECT split_part(object_key, '/', 3) AS application_id,
           split_part(object_key, '/', 5) AS job_run_id,
           split_part(object_key, '/', 7)[:-4] AS log_type,
           unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (
        SELECT object_key, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS pieces
        FROM driver_logs
        WHERE body <> ''
          AND regexp_full_match(object_key, 'logs/applications/[^/]+/jobs/[^/]+/SPARK_DRIVER/[^/]+\.gz')))"""

DECLARED_RECORDS_SQL = f"""
WITH {RECORDS}
SELECT file_path, measurement_id, start_time AS startTime, raw_type AS exercise_type, own_year AS year, user_id
FROM records
"""

MALFORMED_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT file_path, line AS corrupt_record FROM lines WHERE is_input AND NOT is_blank AND records IS NULL
"""

DRIVER_LOG_LINES_SQL = (
    f"WITH {LOG_LINES} SELECT application_id, job_run_id, log_type, line FROM log_lines"
)

RUN_LOG_TEXTS_SQL = """
SELECT job_run_id, application_id, state, coalesce(body, '') AS log_text
FROM job_runs LEFT JOIN driver_logs
  ON object_key = 'logs/applications/' || application_id || '/jobs/' || job_run_id || '/SPARK_DRIVER/stdout.gz'
"""

FINISHED_RUN_ENTRIES_SQL = rf"""
WITH {LOG_LINES},
parsed AS (
    SELECT *, try_strptime('20' || p.stamp, '%Y/%m/%d %H:%M:%S') AT TIME ZONE 'UTC' AS logged_at
    FROM (SELECT log_lines.*, regexp_extract(
              line, '^((\d\d/\d\d/\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) (INFO|WARN|ERROR) ([A-Za-z]+): )',
              ['header', 'stamp', 'level', 'logger']) AS p
          FROM log_lines JOIN job_runs USING (application_id, job_run_id)
          WHERE log_type IN ('stdout', 'stderr') AND state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED'))),
numbered AS (
    SELECT *, count(*) FILTER (logged_at IS NOT NULL OR n_headers = 0)
                  OVER (PARTITION BY job_run_id, log_type ORDER BY line_no) AS entry_no
    FROM (SELECT *, count(logged_at) OVER (PARTITION BY job_run_id, log_type ORDER BY line_no) AS n_headers
          FROM parsed))
SELECT application_id, job_run_id, log_type, entry_no, max(logged_at) AS logged_at,
       max(p.level) FILTER (logged_at IS NOT NULL) AS level, max(p.logger) FILTER (logged_at IS NOT NULL) AS logger,
       string_agg(if(logged_at IS NULL, line, substr(line, length(p.header) + 1)), chr(10) ORDER BY line_no) AS message
FROM numbered GROUP BY application_id, job_run_id, log_type, entry_no
"""

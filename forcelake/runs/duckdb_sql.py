"""DuckDB SQL equivalents of the job run reports."""

from forcelake.functions.duckdb_sql import utc_timestamp_sql
from forcelake.sources.duckdb_sql import LOG_LINES

LOG_ENTRIES = rf"""{LOG_LINES},
entries AS (
    SELECT application_id, job_run_id, p.level AS level, p.logger AS logger,
           try_strptime('20' || p.stamp, '%Y/%m/%d %H:%M:%S') AS logged_at
    FROM (SELECT *, regexp_extract(
              line, '^(\d\d/\d\d/\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) (INFO|WARN|ERROR) ([A-Za-z]+): ',
              ['stamp', 'level', 'logger']) AS p
          FROM log_lines WHERE log_type = 'stderr')
    WHERE logged_at IS NOT NULL)"""

RUN_OUTCOMES_SQL = f"""
WITH {LOG_LINES},
steps AS (
    SELECT application_id, job_run_id,
           max(CASE WHEN line LIKE 'job finished%' THEN 4 WHEN line LIKE 'writing output%' THEN 3
                    WHEN line LIKE 'reading and transforming%' THEN 2
                    WHEN line LIKE 'session opened%' THEN 1 END) AS step
    FROM log_lines WHERE log_type = 'stdout' GROUP BY ALL)
SELECT job_run_id, state,
       'logs/applications/' || application_id || '/jobs/' || job_run_id || '/SPARK_DRIVER/stdout.gz'
           IN (SELECT object_key FROM driver_logs) AS has_log,
       coalesce(step, 0) AS last_step,
       CASE WHEN state = 'SUCCESS' THEN last_step < 4 ELSE last_step = 4 END AS disagrees,
       last_step = 3 AND state IN ('FAILED', 'CANCELLED', 'CANCELLING') AS output_at_risk
FROM job_runs LEFT JOIN steps USING (application_id, job_run_id)
"""

FAILURE_CAUSES_SQL = f"""
WITH {LOG_LINES},
findings AS (
    SELECT application_id, job_run_id, arg_max(substr(line, 12), line_no) AS rest
    FROM (SELECT *, max(line_no) FILTER (contains(line, ' ERROR ')) OVER (PARTITION BY application_id, job_run_id)
                        AS last_error
          FROM log_lines WHERE log_type = 'stderr')
    WHERE line_no > last_error AND line LIKE 'Caused by: %' GROUP BY ALL)
SELECT job_run_id, cause, message, count(*) OVER (PARTITION BY cause) AS n_same_cause
FROM (SELECT job_run_id, CASE WHEN rest IS NOT NULL THEN split_part(rest, ': ', 1) END AS cause,
             CASE WHEN contains(rest, ': ') THEN substr(rest, strpos(rest, ': ') + 2) END AS message
      FROM job_runs LEFT JOIN findings USING (application_id, job_run_id) WHERE state = 'FAILED')
"""

LEVEL_COUNTS_SQL = f"""
WITH {LOG_ENTRIES}
SELECT CAST(logged_at AS DATE) AS log_date, level, logger, count(*) AS n_entries,
       count(DISTINCT application_id || '/' || job_run_id) AS n_runs
FROM entries GROUP BY ALL
"""

OVERLAPPING_RUNS_SQL = """
WITH ended AS (SELECT * FROM job_runs WHERE ended_at > created_at)
SELECT a.job_run_id, a.output_path, count(*) AS n_overlaps,
       first(b.job_run_id ORDER BY b.created_at, b.job_run_id) AS first_other_run
FROM ended a JOIN ended b
  ON a.output_path = b.output_path AND a.job_run_id <> b.job_run_id
 AND a.created_at < b.ended_at AND b.created_at < a.ended_at
GROUP BY ALL
"""

OUTPUT_FOLDERS_SQL = f"""
SELECT output_path, count(*) AS n_writes, count(*) FILTER (output_at_risk) AS n_stopped,
       max(ended_at) FILTER (NOT output_at_risk) AS last_complete_at,
       last(job_run_id ORDER BY ended_at, job_run_id) AS last_run,
       last(output_at_risk ORDER BY ended_at, job_run_id) AS is_damaged
FROM ({RUN_OUTCOMES_SQL}) JOIN job_runs USING (job_run_id, state)
WHERE output_path IS NOT NULL AND ended_at IS NOT NULL AND (state = 'SUCCESS' OR last_step >= 3)
GROUP BY output_path
"""

DAILY_CONCURRENCY_SQL = f"""
WITH ended AS (SELECT * FROM job_runs WHERE ended_at > created_at)
SELECT CAST({utc_timestamp_sql('created_at')} AS DATE) AS date, count(*) AS n_started, max(n_active) AS peak_active
FROM (SELECT a.job_run_id, a.created_at, count(*) AS n_active
      FROM ended a JOIN ended b ON b.created_at <= a.created_at AND b.ended_at > a.created_at
      GROUP BY ALL)
GROUP BY ALL
"""

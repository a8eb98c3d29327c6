"""DuckDB SQL for the expected output of the sinks."""

from forcelake.functions.duckdb_sql import dated_rows_sql, processed_rows_sql
from forcelake.sinks.layout import ROW_LIMIT

TASKS_PER_DAY_SQL = f"""
SELECT CAST(year(date) AS INT) AS year, date, count(*) AS n_rows,
       CAST(ceil(count(*) / {ROW_LIMIT}) AS BIGINT) AS n_tasks
FROM {dated_rows_sql()} GROUP BY date
"""

DAY_FOLDERS_SQL = f"""
SELECT coalesce('year=' || year(date) || '/date=' || date,
                'year=__HIVE_DEFAULT_PARTITION__/date=__HIVE_DEFAULT_PARTITION__') AS folder,
       CAST(year(date) AS INT) AS year, date, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files
FROM {dated_rows_sql()} GROUP BY date
"""

SECOND_DELIVERY_ROWS_SQL = f"""
SELECT measurement_id, weight_kg, CAST(year(date) AS INT) AS year, date FROM {dated_rows_sql('measurement_resends')}
"""

PUBLISHED_SUMMARY_SQL = f"""
SELECT year, exercise_type, count(*) AS n_rows, count(DISTINCT date) AS n_days
FROM ({processed_rows_sql()} UNION ALL {processed_rows_sql('measurement_resends')}) GROUP BY ALL
"""

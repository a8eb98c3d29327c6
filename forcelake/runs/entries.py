"""Parse and count timestamped entries in driver stderr logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from forcelake.functions.dates import utc_day
from forcelake.functions.log_lines import (
    parse_log_entry,
    parse_entry_timestamp,
    has_entry_header,
)


def parse_log_entries(lines_df: DataFrame) -> DataFrame:
    """Parse stderr header lines into ``logged_at``, ``level``, ``logger`` and ``message``; other lines are dropped."""
    line = col("line")
    header_lines_df = lines_df.filter(
        (col("log_type") == "stderr") & has_entry_header(line)
    )
    return header_lines_df.withColumns(
        {"logged_at": parse_entry_timestamp(line), **parse_log_entry(line)}
    ).drop("line")


def count_entries_by_level(lines_df: DataFrame) -> DataFrame:
    """Count log entries and distinct runs by date, level and logger."""
    return (
        parse_log_entries(lines_df)
        .groupBy(utc_day(col("logged_at")).alias("log_date"), "level", "logger")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("application_id", "job_run_id").alias("n_runs"),
        )
    )

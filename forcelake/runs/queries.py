"""Reports over the job run and archived log tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelake.runs import entries, load, outcomes, overlaps, templates
from forcelake.sources.log_store import split_log_lines
from forcelake.sources.tables import read_table


def run_outcomes_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's progress from its log, since the state reported by the cluster can be wrong."""
    return outcomes.get_run_outcomes(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "driver_logs"),
    )


def failed_run_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run's root cause and how many runs share it, to help prioritize fixes."""
    return outcomes.find_failure_causes(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "driver_logs"),
    )


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log entries by day, level and logger to show when a component started logging problems."""
    return entries.count_entries_by_level(
        split_log_lines(read_table(spark, data_dir, "driver_logs"))
    )


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's log lines by learned template to detect previously unseen messages."""
    return templates.count_lines_by_template(
        split_log_lines(read_table(spark, data_dir, "driver_logs"))
    )


def overlapping_output_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs on the same output path, which may have corrupted each other's data."""
    return overlaps.find_overlapping_runs(read_table(spark, data_dir, "job_runs"))


def damaged_output_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the last write to each output path was interrupted and needs a rerun."""
    return outcomes.audit_output_folders(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "driver_logs"),
    )


def daily_run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent runs per day, for cluster sizing."""
    return load.compute_daily_concurrency(read_table(spark, data_dir, "job_runs"))

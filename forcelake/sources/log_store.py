"""Readers for the log store, where the cluster writes each run's logs as gzipped UTF-8 files.

Missing logs are expected, since a run may fail before writing one. An unreadable log is an error.
Executors list and read the store directly, so application, run and log type names are unrestricted.
"""

from __future__ import annotations

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from forcelake.functions.log_lines import (
    LOG_KEY_FORMAT,
    is_driver_log,
    parse_log_key,
    build_log_key,
    split_lines,
)
from forcelake.operators.spread import spread
from forcelake.sources.files import (
    list_folder_entries,
    read_gzipped,
    runs_of_lines,
    whole_text,
)
from forcelake.storage import create_local_df


def list_logs(
    spark: SparkSession, store: str, log_type: str | None = None
) -> DataFrame:
    """List the ``object_key`` of every driver log, optionally filtered by log type.

    Directories are listed one level at a time, distributed across executors. Executor logs are never traversed.
    """
    entries = create_local_df(spark, [("",)], "path string")
    for segment, file_type in zip(
        LOG_KEY_FORMAT.split("/%s"),
        (FileType.Directory, FileType.Directory, FileType.File),
    ):
        entries = list_folder_entries(
            store, entries, concat("path", lit(segment)), file_type
        )
    key = col("object_key")
    logs = entries.toDF("object_key").filter(is_driver_log(key))
    return (
        logs
        if log_type is None
        else logs.filter(parse_log_key(key)["log_type"] == log_type)
    )


def read_logs(
    spark: SparkSession, store: str, log_type: str | None = None
) -> DataFrame:
    """Read the ``object_key`` and full ``body`` of every driver log, optionally filtered by log type."""
    return read_gzipped(
        store, list_logs(spark, store, log_type), col("object_key"), whole_text, "body"
    )


def read_log_lines(
    spark: SparkSession, store: str, log_type: str | None = None
) -> DataFrame:
    """Return one row per driver log line, with its application, run and log type."""
    return lines_at(list_logs(spark, store, log_type), store)


def lines_at(logs: DataFrame, store: str) -> DataFrame:
    """Read the lines at each ``object_key``, with the parsed key fields. Logs are streamed, so they needn't fit in memory."""
    key = col("object_key")
    chunks = read_gzipped(
        store, logs.select(key), key, runs_of_lines, "text"
    ).withColumns(parse_log_key(key))
    return chunks.select(
        *parse_log_key(key), explode(split_lines(col("text"))).alias("line")
    )


def split_log_lines(logs: DataFrame) -> DataFrame:
    """Convert ``object_key`` and ``body`` rows to the :func:`read_log_lines` format, preserving other columns."""
    key = col("object_key")
    driver_logs = spread(logs.filter(is_driver_log(key))).withColumns(
        parse_log_key(key)
    )
    return driver_logs.withColumn("line", explode(split_lines(col("body")))).drop(
        "object_key", "body"
    )


def attach_logs(runs: DataFrame, logs: DataFrame, log_type: str) -> DataFrame:
    """Left join each run to its driver log of the given type. Log columns are null if the log is missing."""
    filtered_logs = logs.filter(col("object_key").endswith(f"/{log_type}.gz"))
    keyed_runs = runs.withColumn(
        "object_key", build_log_key(col("application_id"), col("job_run_id"), log_type)
    )
    return keyed_runs.join(filtered_logs, "object_key", "left").drop("object_key")


def fetch_logs(runs: DataFrame, store: str, log_type: str = "stdout") -> DataFrame:
    """Add a ``log_text`` column with each run's full driver log, or an empty string if it is missing.

    Each log is opened directly by key, so the cost is independent of the size of the store.
    """
    key = build_log_key(col("application_id"), col("job_run_id"), log_type)
    return read_gzipped(store, runs, key, whole_text, "log_text")

"""Archive log entries of finished runs in a table so they remain searchable after expiring from the log store."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from typing import TextIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from forcelake.functions.log_lines import (
    ENTRY_HEADER_PATTERN,
    parse_log_entry,
    parse_entry_timestamp,
    has_entry_header,
    build_log_key,
)
from forcelake.sinks.table import PartitionedTable
from forcelake.sources.files import read_gzipped

# Pickle _split_log_entries by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# States in which a run has stopped writing.
FINISHED_STATES = ("SUCCESS", "FAILED", "CANCELLING", "CANCELLED")
LOG_TYPES = ("stdout", "stderr")

_LOG_KEYS = ["application_id", "job_run_id", "log_type"]


def filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(col("state").isin(*FINISHED_STATES))


def _split_log_entries(log: TextIO) -> Iterator[str]:
    """Yield each header line with its continuation lines. Lines before the first header are yielded individually."""
    is_header = re.compile(ENTRY_HEADER_PATTERN).match
    entry_lines = []
    for line in log:
        line = line.rstrip("\r\n")
        if is_header(line):
            if entry_lines:
                yield "\n".join(entry_lines)
            entry_lines = [line]
        elif entry_lines:
            entry_lines.append(line)
        else:
            yield line
    if entry_lines:
        yield "\n".join(entry_lines)


def fetch_entries(log_keys_df: DataFrame, store: str) -> DataFrame:
    """Read and parse the logs keyed by ``application_id``, ``job_run_id`` and ``log_type``.

    An entry's ``message`` includes its stack trace, and ``entry_no`` is its position in the log. Lines before the first
    header have a null ``logged_at``, ``level`` and ``logger``. Logs are streamed, and no log text is shuffled.
    """
    raw_entries_df = read_gzipped(
        store,
        log_keys_df.select(_LOG_KEYS),
        build_log_key(*map(col, _LOG_KEYS)),
        _split_log_entries,
        "text",
        "entry_no",
    )
    text = col("text")
    has_header = col("is_headed")
    parsed_cols = {"logged_at": parse_entry_timestamp(text), **parse_log_entry(text)}
    parsed_cols = {
        name: when(has_header, column) for name, column in parsed_cols.items()
    }
    parsed_cols["message"] = parsed_cols["message"].otherwise(text)
    return (
        raw_entries_df.withColumn("is_headed", has_entry_header(text))
        .withColumns(parsed_cols)
        .drop("text", "is_headed")
    )


def open_archive(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, ["log_type"])


def archive_logs(
    archive: PartitionedTable,
    runs_df: DataFrame,
    store: str,
    log_types: Sequence[str] = LOG_TYPES,
) -> None:
    """Atomically append entries from the logs of ``runs_df`` that are not yet archived.

    Archived logs are never re-read, so pass only finished runs (see :func:`filter_finished_runs`). Missing or empty
    logs are skipped and retried on the next call.
    """
    log_type_col = explode(array(*map(lit, log_types)).cast("array<string>"))
    pending_logs_df = (
        runs_df.withColumn("log_type", log_type_col).select(_LOG_KEYS).distinct()
    )
    archive.recover()
    if archive.schema() is not None:
        pending_logs_df = pending_logs_df.join(
            archive.read().filter(col("entry_no") == 1), _LOG_KEYS, "left_anti"
        )
    archive.add(fetch_entries(pending_logs_df, store))

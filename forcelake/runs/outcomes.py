"""Run progress and failure causes. Results are extracted from each log before it is joined to the runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    replace,
    struct,
    substr,
    substring_index,
    when,
)

from forcelake.functions.log_lines import has_line_starting_with
from forcelake.operators.joins import join_group_stats
from forcelake.plans.main_job import FINISHED, PROGRESS_STEPS, WRITING
from forcelake.sources.log_store import attach_logs
from forcelake.storage import materialize

_STEP_NUMBERS = {
    prefix: number for number, prefix in enumerate(PROGRESS_STEPS, start=1)
}
_STOPPED_STATES = ("FAILED", "CANCELLED", "CANCELLING")
_ERROR_MARKER = " ERROR "
_CAUSE_MARKER = "\nCaused by: "


def get_run_outcomes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each run's last logged progress step and flag mismatches with its reported state.

    ``output_at_risk`` flags runs that stopped mid-write, when the previous dataset may already have been deleted.
    """
    last_step = col("last_step")
    state = col("state")
    return _with_last_step(runs, logs).select(
        "job_run_id",
        state,
        "has_log",
        last_step,
        ((state == "SUCCESS") != (last_step == _STEP_NUMBERS[FINISHED])).alias(
            "disagrees"
        ),
        _stopped_while_writing().alias("output_at_risk"),
    )


def audit_output_folders(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the last run to write to each ``output_path``, with ``is_damaged`` set if it stopped mid-write.

    Only runs that have ended are included. A run counts as a write if it succeeded or logged the start of a write.
    """
    has_written = (col("state") == "SUCCESS") | (
        col("last_step") >= _STEP_NUMBERS[WRITING]
    )
    writer_runs = _with_last_step(
        runs.dropna(subset=["output_path", "ended_at"]), logs
    ).filter(has_written)
    is_interrupted = _stopped_while_writing()
    latest_write = F.max(
        struct("ended_at", "job_run_id", is_interrupted.alias("stopped"))
    )
    return writer_runs.groupBy("output_path").agg(
        count("*").alias("n_writes"),
        count_if(is_interrupted).alias("n_stopped"),
        F.max(when(~is_interrupted, col("ended_at"))).alias("last_complete_at"),
        latest_write["job_run_id"].alias("last_run"),
        latest_write["stopped"].alias("is_damaged"),
    )


def _with_last_step(runs: DataFrame, logs: DataFrame) -> DataFrame:
    step_matches = [
        when(has_line_starting_with(col("body"), prefix), number)
        for prefix, number in _STEP_NUMBERS.items()
    ]
    steps_df = logs.select(
        "object_key", coalesce(*reversed(step_matches), lit(0)).alias("step")
    )
    progress_cols = {
        "has_log": col("step").isNotNull(),
        "last_step": coalesce("step", lit(0)),
    }
    return attach_logs(runs, steps_df, "stdout").withColumns(progress_cols)


def _stopped_while_writing() -> Column:
    return (col("last_step") == _STEP_NUMBERS[WRITING]) & col("state").isin(
        *_STOPPED_STATES
    )


def find_failure_causes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the root cause of each failed run's last error and the number of runs with the same cause."""
    root_causes_df = logs.select(
        "object_key", _extract_root_cause(col("body")).alias("root_cause")
    )
    root_cause = col("root_cause")
    cause = substring_index(root_cause, ": ", 1)
    failed_df = attach_logs(
        runs.filter(col("state") == "FAILED"), root_causes_df, "stderr"
    ).select(
        "job_run_id",
        cause.alias("cause"),
        when(root_cause.contains(": "), substr(root_cause, length(cause) + 3)).alias(
            "message"
        ),
    )
    failed_df = materialize(failed_df, "causes")
    return join_group_stats(
        failed_df,
        failed_df.groupBy("cause").agg(count("*").alias("n_same_cause")),
        ["cause"],
    )


def _extract_root_cause(body: Column) -> Column:
    """Extract the text of the last ``Caused by:`` line after the last error line."""
    after_error = replace(
        substring_index(body, _ERROR_MARKER, -1), lit("\r"), lit("\n")
    )
    cause_text = substring_index(
        substring_index(after_error, _CAUSE_MARKER, -1), "\n", 1
    )
    return when(
        body.contains(_ERROR_MARKER) & after_error.contains(_CAUSE_MARKER), cause_text
    )

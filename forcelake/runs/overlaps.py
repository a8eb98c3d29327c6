"""Detect concurrent runs on the same output path, which could overwrite each other's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from forcelake.operators.numbering import with_preceding_aggregates


def find_overlapping_runs(runs: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Return runs that overlap on an ``output_path``, each with its overlap count and earliest overlapping run.

    Avoids a self-join by sweeping over each path's start and end events in reverse time order.
    A run overlaps the runs that end after its start, minus those that start at or after its end.
    """
    ended_runs = runs.filter(
        col("output_path").isNotNull() & (col("ended_at") > col("created_at"))
    )
    event_structs = [
        struct(col(column).alias("at"), lit(is_start).alias("is_start"))
        for column, is_start in (("created_at", True), ("ended_at", False))
    ]
    events_df = ended_runs.select(
        "output_path", "job_run_id", "created_at", inline(array(*event_structs))
    )

    is_start = col("is_start")
    run_key = struct("created_at", "job_run_id")
    # Starts sort first on timestamp ties, so back-to-back runs don't count as overlapping.
    reverse_order = [desc("at"), desc("is_start"), desc("job_run_id")]
    running_aggs = {
        "n_starts": ("sum", is_start.cast("long")),
        "n_ends": ("sum", (~is_start).cast("long")),
        "earliest_unfinished": ("min", when(~is_start, run_key)),
        "next_to_start": ("min", when(is_start, run_key)),
    }
    cumulative_df = with_preceding_aggregates(
        events_df, ["output_path"], reverse_order, running_aggs, num_blocks
    )

    # A run counts as unfinished at its own start. If it is itself the earliest, use the next run to start.
    earliest_run_id = col("earliest_unfinished.job_run_id")
    other_run_id = when(
        earliest_run_id != col("job_run_id"), earliest_run_id
    ).otherwise(col("next_to_start.job_run_id"))
    overlap_delta = when(is_start, col("n_ends") - 1).otherwise(
        -coalesce("n_starts", lit(0))
    )
    return (
        cumulative_df.groupBy("job_run_id", "output_path")
        .agg(
            F.sum(overlap_delta).alias("n_overlaps"),
            F.max(when(is_start, other_run_id)).alias("first_other_run"),
        )
        .filter(col("n_overlaps") > 0)
    )

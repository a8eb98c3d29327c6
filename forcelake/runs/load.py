"""Measure job run concurrency on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from forcelake.functions.dates import utc_day
from forcelake.operators.numbering import with_preceding_aggregates


def compute_daily_concurrency(
    runs_df: DataFrame, num_blocks: int | None = None
) -> DataFrame:
    """For each UTC day, return the number of runs started and the peak concurrency at their start times.

    Only ended runs are counted, since a run with no recorded end time would appear active indefinitely.
    """
    ended_runs_df = runs_df.filter(col("ended_at") > col("created_at"))
    events = [
        struct(col(column).alias("at"), lit(delta).alias("change"))
        for column, delta in (("created_at", 1), ("ended_at", -1))
    ]
    deltas_df = (
        ended_runs_df.select(inline(array(*events)))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("n_started"),
        )
    )
    cumulative_df = with_preceding_aggregates(
        deltas_df, [], ["at"], {"before": ("sum", col("change"))}, num_blocks
    )
    n_active = coalesce("before", lit(0)) + col("change")
    return (
        cumulative_df.filter(col("n_started") > 0)
        .groupBy(utc_day(col("at")).alias("date"))
        .agg(
            F.sum("n_started").alias("n_started"), F.max(n_active).alias("peak_active")
        )
    )

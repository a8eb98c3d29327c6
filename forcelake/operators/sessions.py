"""Sessionize events using an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from forcelake.functions.dates import floor_div


def aggregate_event_spans(
    events_df: DataFrame, keys: Sequence[str], time_column: str, gap: int
) -> DataFrame:
    """Aggregate events to ``first``, ``last`` and ``n_rows`` per key and time bucket of width ``gap``.

    Events in one bucket always belong to the same session, so this preserves session boundaries while
    reducing even hot keys to at most one row per bucket. ``time_column`` holds integers in the unit of ``gap``.
    """
    return (
        events_df.groupBy(*keys, floor_div(col(time_column), gap).alias("_slot"))
        .agg(
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
            count("*").alias("n_rows"),
        )
        .drop("_slot")
    )


def assign_session_numbers(spans_df: DataFrame, key: str, gap: int) -> DataFrame:
    """Add a 1-based ``session_no`` per key, incremented when a span starts more than ``gap`` after all earlier spans end."""
    window = Window.partitionBy(key).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(col("first") - max_previous_end <= gap, 0).otherwise(1)
    session_no = F.sum("_opens").over(window).cast("int")
    return (
        spans_df.withColumn("_opens", is_new_session)
        .withColumn("session_no", session_no)
        .drop("_opens")
    )

"""Data volume and arrival delay reports. Both pre-aggregate rows into daily counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    median,
    sequence,
    unix_date,
    when,
)

from forcelake.functions.dates import format_year_month, start_day, utc_day
from forcelake.storage import materialize


def detect_volume_anomalies(
    measurements_df: DataFrame, baseline_days: int = 28, spike_factor: float = 3
) -> DataFrame:
    """Classify each day from the first arrival to the last as ``missing``, ``spike`` or ``ok``.

    The baseline is the rolling median of the preceding days, which is robust to a single outlier.
    """
    aggregated_df = measurements_df.groupBy(
        start_day(col("startTime")).alias("date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    daily_counts_df = materialize(aggregated_df, "days")
    date_range_df = daily_counts_df.agg(
        utc_day(F.min("first")).alias("first"), utc_day(F.max("last")).alias("last")
    )
    epoch_days = sequence(unix_date("first"), unix_date("last"))
    calendar_df = date_range_df.select(explode(epoch_days).alias("day")).select(
        date_from_unix_date("day").alias("date")
    )

    # Explode each daily count to its own date and every later date whose baseline window includes it.
    exploded_df = calendar_df.join(daily_counts_df, "date", "left").select(
        "date",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        explode(sequence(lit(0), lit(baseline_days))).alias("ago"),
    )
    is_baseline_day = col("ago") > 0
    n_rows = col("n_rows")
    baseline = col("baseline")
    daily_stats_df = exploded_df.groupBy(
        date_add("date", col("ago")).alias("date")
    ).agg(
        F.max(when(~is_baseline_day, n_rows)).alias("n_rows"),
        when(
            count_if(is_baseline_day) == baseline_days,
            median(when(is_baseline_day, n_rows)),
        ).alias("baseline"),
    )
    is_spike = (baseline > 0) & (n_rows > spike_factor * baseline)
    status = when(n_rows == 0, "missing").when(is_spike, "spike").otherwise("ok")
    return daily_stats_df.filter(n_rows.isNotNull()).withColumn("status", status)


def compute_arrival_delays(measurements_df: DataFrame) -> DataFrame:
    """Summarize the delay in days from start to arrival for each arrival month, with exact percentiles."""
    arrival_date = utc_day(col("received_at"))
    start_date = start_day(col("startTime"))
    daily_counts_df = measurements_df.groupBy(
        arrival_date.alias("arrived"), start_date.alias("date")
    ).count()
    histogram_df = (
        daily_counts_df.groupBy(
            format_year_month(col("arrived")).alias("month"),
            datediff("arrived", "date").alias("delay"),
        )
        .agg(F.sum("count").alias("count"))
        .dropna()
    )

    month_window = Window.partitionBy("month")
    delay = col("delay")
    count = col("count")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum(count).over(month_window.orderBy(delay)),
            "total": F.sum(count).over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, delay))

    return cumulative_df.groupBy("month").agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("n_early"),
        F.sum(when(delay > 7, count).otherwise(0)).alias("n_over_week"),
        percentile(50).alias("p50_days"),
        percentile(99).alias("p99_days"),
        F.max(delay).alias("max_days"),
    )

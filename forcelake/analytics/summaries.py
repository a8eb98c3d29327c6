"""Exact and approximate aggregations over measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    substring_index,
    try_divide,
    when,
)

from forcelake.functions.curves import peak_force
from forcelake.functions.dates import format_year_month
from forcelake.operators.frequent import find_frequent_values
from forcelake.storage import create_local_df

# A sketch of 2^14 registers takes 8 KiB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_exercise_rollup(measurements: DataFrame) -> DataFrame:
    """Roll up row counts, exact user counts and peak force from year, date and type (``level`` 3) to the total (0)."""
    keys = ["year", "date", "exercise_type"]
    per_user = (
        measurements.withColumn("peak", peak_force(col("samples")))
        .groupBy(*keys, "user_id")
        .agg(
            count("*").alias("n_rows"),
            count("peak").alias("n_peaks"),
            F.sum(col("peak").cast("double")).alias("sum_peak"),
            F.max("peak").alias("max_peak"),
        )
    )
    # rollup() returns no grand total for empty input, so expand the levels explicitly and union a zero-count row.
    expanded = per_user.withColumn(
        "level", explode(lit(list(range(len(keys) + 1))))
    ).withColumns(
        {
            key: when(col("level") > position, col(key))
            for position, key in enumerate(keys)
        }
    )
    zero_total = create_local_df(
        measurements.sparkSession, [(0, 0)], "level int, n_rows long"
    )
    return (
        expanded.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            try_divide(F.sum("sum_peak"), F.sum("n_peaks")).alias("mean_peak"),
            F.max("max_peak").alias("max_peak"),
        )
    )


def build_daily_user_sketches(measurements: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog sketch of ``users`` per date, to be stored and merged later."""
    dated = measurements.filter(col("date").isNotNull())
    return dated.groupBy("date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per month, per year and overall from the output of :func:`build_daily_user_sketches`."""
    month = format_year_month(col("date"))
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_peak_quantiles(
    measurements: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate peak percentiles per exercise type and muscle. Each is an observed peak within 0.1% rank error."""
    peaks = measurements.select(
        "exercise_type", "muscle", peak_force(col("samples")).alias("peak")
    )
    quantiles = peaks.groupBy("exercise_type", "muscle").agg(
        count("peak").alias("n_rows"),
        percentile_approx(
            "peak", [percentile / 100 for percentile in percentiles], 2000
        ).alias("peaks"),
    )
    return quantiles.select(
        "*", posexplode("peaks").alias("position", "approx_peak")
    ).select(
        "exercise_type",
        "muscle",
        lit(list(percentiles))[col("position")].alias("pct"),
        "n_rows",
        "approx_peak",
    )


def find_heavy_hitter_devices(
    measurements: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find devices with an estimated upload share of at least ``min_share``, in one pass using fixed-size sketches.

    Estimates are within 0.1% of the total, so the default returns every device above 1% and none below 0.5%.
    """
    serials = measurements.select(col("device.serial").alias("serial")).dropna()
    return find_frequent_values(serials, "serial", min_share)

"""Reports on user strength and activity over time.

Each report first aggregates a user's rows by day, month or half hour. Window partitions therefore
scale with the time range rather than the upload count, even for a heavily shared account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    format_string,
    greatest,
    lag,
    lit,
    month,
    try_subtract,
    when,
    year,
)

from forcelake.functions import dates
from forcelake.functions.curves import PEAK_RANGE_N, peak_force
from forcelake.functions.labels import METER
from forcelake.operators.joins import join_group_stats
from forcelake.operators.sessions import aggregate_event_spans, assign_session_numbers
from forcelake.plans.transform import MIN_YEAR
from forcelake.storage import materialize

SESSION_GAP_SECONDS = 1800


def _select_force_tests(measurements: DataFrame) -> DataFrame:
    tests = measurements.filter(col("exercise_type") == METER).withColumn(
        "peak", peak_force(col("samples"))
    )
    return tests.select("user_id", "muscle", "side", "date", "peak").dropna(
        subset=["user_id", "date", "peak"]
    )


def compute_strength_progress(measurements: DataFrame) -> DataFrame:
    """Compare the daily best peak per user, muscle and side with the previous test day and the personal record."""
    series_keys = ["user_id", "muscle", "side"]
    daily_peaks = (
        _select_force_tests(measurements)
        .groupBy(*series_keys, "date")
        .agg(F.max("peak").alias("best_peak"))
    )
    window = Window.partitionBy(*series_keys).orderBy("date")
    best_peak = col("best_peak")
    previous_record = F.max(best_peak).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_peaks.withColumns(
        {
            "change": try_subtract(best_peak, lag(best_peak).over(window)),
            "days_since": datediff("date", lag("date").over(window)),
            "record_peak": greatest(best_peak, previous_record),
            "is_record": coalesce(best_peak > previous_record, lit(True)),
        }
    )


def compute_strength_ranks(measurements: DataFrame) -> DataFrame:
    """Compute each user's best plausible peak per muscle and the exact share of weaker users for that muscle.

    Shares are computed from a small histogram by muscle and peak, which avoids sorting users.
    """
    tests = _select_force_tests(measurements).filter(
        col("peak").between(*PEAK_RANGE_N) & col("muscle").isNotNull()
    )
    best_peaks = materialize(
        tests.groupBy("user_id", "muscle").agg(F.max("peak").alias("best_peak")),
        "bests",
    )
    window = Window.partitionBy("muscle")
    n_users = F.sum("count").over(window)
    n_weaker = F.sum("count").over(window.orderBy("best_peak")) - col("count")
    histogram = best_peaks.groupBy("muscle", "best_peak").count()
    ranks = histogram.withColumns(
        {"n_users": n_users, "share_weaker": n_weaker / n_users}
    ).drop("count")
    return join_group_stats(best_peaks, ranks, ["muscle", "best_peak"])


def compute_side_asymmetries(measurements: DataFrame) -> DataFrame:
    """Compute left-right asymmetry per user, day and muscle, from -1 to 1; positive if the right side is stronger."""
    tests = _select_force_tests(measurements).filter(
        (col("peak") > 0) & col("muscle").isNotNull()
    )
    # The regex is case-insensitive for ASCII only, whereas upper() would also match a dotless i.
    peak_aggs = [
        F.max(when(col("side").rlike(rf"(?i)\A{side}\z"), col("peak"))).alias(
            f"{side}_peak"
        )
        for side in ("left", "right")
    ]
    left = col("left_peak")
    right = col("right_peak")
    side_peaks = (
        tests.groupBy("user_id", "date", "muscle")
        .agg(*peak_aggs)
        .filter(left.isNotNull() & right.isNotNull())
    )
    return side_peaks.withColumn("asymmetry", (right - left) / greatest(left, right))


def sessionize_measurements(
    measurements: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's measurements by device time. A gap longer than ``gap_seconds`` starts a new session."""
    events = measurements.select(
        "user_id", "muscle", dates.start_epoch_seconds(col("startTime")).alias("second")
    )
    spans = aggregate_event_spans(
        events.dropna(subset="user_id"), ["user_id", "muscle"], "second", gap_seconds
    )
    return (
        assign_session_numbers(spans.dropna(subset="first"), "user_id", gap_seconds)
        .groupBy("user_id", "session_no")
        .agg(
            dates.format_epoch_seconds(F.min("first")).alias("first_start"),
            dates.format_epoch_seconds(F.max("last")).alias("last_start"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("muscle").alias("n_muscles"),
        )
    )


def compute_adherence_cohorts(
    measurements: DataFrame, min_year: int = MIN_YEAR
) -> DataFrame:
    """Compute monthly retention for cohorts of users grouped by their first active month."""
    day = col("date")
    activity = (
        measurements.select("user_id", dates.start_day(col("startTime")).alias("date"))
        .filter(col("user_id").isNotNull() & (year(day) >= min_year))
        .groupBy("user_id")
        .agg(collect_set(year(day) * 12 + month(day) - 1).alias("months"))
        .select(array_min("months").alias("began"), explode("months").alias("month"))
    )
    cohort = col("began")
    counts = activity.groupBy(
        cohort, (col("month") - cohort).alias("months_since")
    ).agg(count("*").alias("n_users"))
    # Every user is active in their cohort's first month, so the maximum count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("n_users").over(Window.partitionBy(cohort))
    )
    return with_cohort_size.select(
        format_string("%04d-%02d", dates.floor_div(cohort, 12), cohort % 12 + 1).alias(
            "cohort"
        ),
        "months_since",
        "n_users",
        "cohort_size",
        (col("n_users") / col("cohort_size")).alias("share"),
    )

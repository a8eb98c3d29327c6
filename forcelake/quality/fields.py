"""Audits of the fields that the transform depends on: year, start time and label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    right,
    substring,
    translate,
    when,
)

from forcelake.functions import dates
from forcelake.functions.labels import clean_label
from forcelake.plans.transform import MIN_YEAR

_OFFSET_PATTERN = "Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_INSTANT_PATTERN = rf"\A{dates.DAY_PATTERN}T{dates.CLOCK_PATTERN}(?:\.[0-9]{{1,9}})?(?:{_OFFSET_PATTERN})\z"


def year_filter_audit(
    measurements_df: DataFrame, min_year: int = MIN_YEAR
) -> DataFrame:
    """Count rows and users by input year and derived year, flagging whether each year passes the cutoff."""
    year_counts_df = measurements_df.groupBy(
        col("year").alias("input_year"),
        dates.start_year(col("startTime")).alias("derived_year"),
    ).agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    cutoff_flags = [
        coalesce(col(f"{source}_year") >= min_year, lit(False)).alias(
            f"kept_by_{source}"
        )
        for source in ("input", "derived")
    ]
    return year_counts_df.select(
        "input_year", "derived_year", *cutoff_flags, "n_rows", "n_users"
    )


def start_time_audit(measurements_df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Summarize date parsing results by start time format (``shape``, the string with each digit replaced by 9)."""
    start_time = col("startTime")
    format_mask = translate(start_time, "012345678", "9" * 9).alias("shape")
    formats_df = measurements_df.select(
        format_mask,
        "startTime",
        "year",
        dates.start_day(start_time).isNull().alias("is_undated"),
    )
    return formats_df.groupBy("shape").agg(
        count("*").alias("n_rows"),
        count_if(~col("is_undated")).alias("n_parsed"),
        count_if(col("is_undated") & (col("year") >= min_year)).alias("n_kept_undated"),
        F.min(when(col("is_undated"), start_time)).alias("bad_example"),
    )


def audit_labels(measurements_df: DataFrame) -> DataFrame:
    """Map each raw label to its cleaned form. ``changes_again`` flags labels that a second pass would change."""
    raw_type = col("raw_type")
    clean_type = col("clean_type")
    label_counts_df = measurements_df.groupBy(
        col("exercise_type").alias("raw_type")
    ).agg(count("*").alias("n_rows"))
    return label_counts_df.withColumn("clean_type", clean_label(raw_type)).select(
        raw_type,
        clean_type,
        (~raw_type.eqNullSafe(clean_type)).alias("changed"),
        (~clean_type.eqNullSafe(clean_label(clean_type))).alias("changes_again"),
        "n_rows",
        F.sum("n_rows").over(Window.partitionBy(clean_type)).alias("n_rows_clean"),
    )


def count_utc_day_shifts(measurements_df: DataFrame) -> DataFrame:
    """For each local date, count the start times with an offset that fall on an earlier or later date in UTC."""
    start_time = col("startTime")
    offset = right(start_time, lit(len("+HH:mm")))
    abs_offset_seconds = (
        substring(offset, 2, 2).try_cast("int") * 3600
        + substring(offset, 5, 2).try_cast("int") * 60
    )
    offset_seconds = (
        when(start_time.endswith("Z"), 0)
        .when(offset.startswith("-"), -abs_offset_seconds)
        .otherwise(abs_offset_seconds)
    )
    utc_seconds = dates.seconds_since_midnight(start_time, 12) - offset_seconds
    return (
        measurements_df.filter(start_time.rlike(_INSTANT_PATTERN))
        .groupBy(dates.date_prefix(start_time).alias("day_text"))
        .agg(
            count("*").alias("n_rows"),
            count_if(utc_seconds < 0).alias("n_earlier"),
            count_if(utc_seconds >= dates.SECONDS_PER_DAY).alias("n_later"),
        )
        .select(
            dates.parse_iso_date(col("day_text")).alias("date"),
            "n_rows",
            "n_earlier",
            "n_later",
        )
        .filter(col("date").isNotNull())
    )

"""Entry points that run the analytics reports on the measurements table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelake.analytics import curves, outliers, retests, summaries, users
from forcelake.plans.transform import clean_measurements
from forcelake.sinks.table import PartitionedTable
from forcelake.sources.tables import read_measurements
from forcelake.storage import materialize, new_scratch_path


def _read_cleaned_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_measurements(read_measurements(spark, data_dir))


def exercise_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts, user counts and peak force by day and exercise type, with subtotals for dashboards."""
    return summaries.build_exercise_rollup(_read_cleaned_measurements(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per month, per year and overall from materialized daily HyperLogLog sketches."""
    return summaries.estimate_active_users(
        materialize(
            summaries.build_daily_user_sketches(
                _read_cleaned_measurements(spark, data_dir)
            ),
            "daily-users",
        )
    )


def approx_peak_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate peak force percentiles per exercise type and muscle, as reference values for user results."""
    return summaries.estimate_peak_quantiles(
        _read_cleaned_measurements(spark, data_dir)
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter devices, whose large share of uploads can skew averages."""
    return summaries.find_heavy_hitter_devices(read_measurements(spark, data_dir))


def force_curve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curve's peak, mean, impulse and rise rate, so consumers don't need to read the raw samples."""
    return curves.compute_curve_features(read_measurements(spark, data_dir))


def endurance_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of force decline, the primary metric of each endurance test."""
    return curves.compute_fatigue_metrics(read_measurements(spark, data_dir))


def split_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each repetition exercise into individual repetitions for counting and comparison."""
    return curves.detect_repetitions(read_measurements(spark, data_dir))


def flatten_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten curves into a long-format table of raw and smoothed samples, for tools that don't support arrays."""
    table = PartitionedTable(spark, new_scratch_path(spark, "samples"))
    curves.write_sample_rows(_read_cleaned_measurements(spark, data_dir), table)
    return table.read().drop("year")


def mean_force_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean normalized curve per exercise type, as a reference for good form."""
    return curves.compute_mean_profiles(read_measurements(spark, data_dir))


def clip_peak_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak force range per exercise type, excluding outliers, as bounds for validating new uploads."""
    return outliers.compute_sigma_clipped_stats(read_measurements(spark, data_dir))


def resolve_retest_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retest chain to its baseline, so results can be compared with the first measurement."""
    return retests.retest_chains(read_measurements(spark, data_dir))


def retest_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the test-retest variability of peak force, to distinguish real progress from noise."""
    return retests.compute_retest_agreement(read_measurements(spark, data_dir))


def user_strength_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each user's best peak force per muscle, for display alongside results."""
    return users.compute_strength_ranks(_read_cleaned_measurements(spark, data_dir))


def user_strength_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's best peak force across test days, including the personal records shown in the app."""
    return users.compute_strength_progress(_read_cleaned_measurements(spark, data_dir))


def side_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare same-day left and right strength, to detect a weaker side after an injury."""
    return users.compute_side_asymmetries(_read_cleaned_measurements(spark, data_dir))


def user_training_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's measurements, to show training frequency and duration."""
    return users.sessionize_measurements(read_measurements(spark, data_dir))


def user_adherence_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by monthly cohort, to show when users drop out."""
    return users.compute_adherence_cohorts(read_measurements(spark, data_dir))

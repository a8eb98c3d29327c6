"""Run the data quality audits against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelake.quality import arrivals, erasure, fields, profile, uploads, versions
from forcelake.sources.tables import read_measurements, read_resends, read_table


def audit_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare input and derived years to show how the choice of year source affects the cutoff filter."""
    return fields.year_filter_audit(read_measurements(spark, data_dir))


def audit_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report start time formats and parse failures to explain rows in the null partition."""
    return fields.start_time_audit(read_measurements(spark, data_dir))


def audit_label_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw label is cleaned, to reveal spellings that the transform misses."""
    return fields.audit_labels(read_measurements(spark, data_dir))


def utc_day_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose date differs in UTC, which affects consumers that assume UTC date partitions."""
    return fields.count_utc_day_shifts(read_measurements(spark, data_dir))


def profile_measurement_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values for every field except the curve, as an initial check of a batch."""
    return profile.profile_columns(read_measurements(spark, data_dir))


def conflicting_measurement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, distinguishing exact duplicates from conflicts that a merge would have to resolve."""
    return versions.find_duplicate_ids(read_measurements(spark, data_dir))


def diff_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which records merging the resent batch would insert, update or move to another date."""
    return versions.detect_delivery_changes(
        read_measurements(spark, data_dir), read_resends(spark, data_dir)
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no rows or far more than in the preceding weeks, a sign of missing or duplicate uploads."""
    return arrivals.detect_volume_anomalies(read_measurements(spark, data_dir))


def arrival_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays by month to help size the lookback window for reloads."""
    return arrivals.compute_arrival_delays(read_measurements(spark, data_dir))


def reconcile_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded file's lines by outcome to help diagnose row count mismatches."""
    return uploads.reconcile_files(read_table(spark, data_dir, "measurement_lines"))


def schema_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when uploaded fields appear or change type, to trace the source of schema drift."""
    return uploads.count_field_types_by_month(
        read_table(spark, data_dir, "measurement_lines")
    )


def find_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under another name. Every load would double-count their records."""
    return uploads.find_duplicate_files(
        read_table(spark, data_dir, "measurement_lines")
    )


def erased_users_in_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who requested erasure and whose data would be reintroduced by loading the resent batch."""
    return erasure.find_returning_users(
        read_resends(spark, data_dir), read_table(spark, data_dir, "erasure_requests")
    )

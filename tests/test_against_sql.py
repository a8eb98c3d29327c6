"""Compare every SQL-expressible query against DuckDB on sample data, edge cases and empty tables."""

from __future__ import annotations

import pytest

from forcelake.analytics import duckdb_sql as analytics_sql
from forcelake.analytics import queries as analytics
from forcelake.operators import duckdb_sql as operators_sql
from forcelake.operators import queries as operators
from forcelake.plans import duckdb_sql as plans_sql
from forcelake.plans import queries as plans
from forcelake.quality import duckdb_sql as quality_sql
from forcelake.quality import queries as quality
from forcelake.runs import duckdb_sql as runs_sql
from forcelake.runs import queries as runs
from forcelake.sinks import duckdb_sql as sinks_sql
from forcelake.sinks import queries as sinks
from forcelake.sources import duckdb_sql as sources_sql
from forcelake.sources import queries as sources
from forcelake.streaming import duckdb_sql as streaming_sql
from forcelake.streaming import queries as streaming
from tests.support import assert_matches_sql, values

REPORT_CASES = [
    (sources.scan_json_glob, sources_sql.DECLARED_RECORDS_SQL),
    (sources.scan_json_permissive, sources_sql.MALFORMED_LINES_SQL),
    (sources.scan_driver_logs, sources_sql.DRIVER_LOG_LINES_SQL),
    (sources.fetch_driver_logs, sources_sql.RUN_LOG_TEXTS_SQL),
    (sources.archive_finished_run_logs, sources_sql.FINISHED_RUN_ENTRIES_SQL),
    (sinks.repartition_by_keys, sinks_sql.TASKS_PER_DAY_SQL),
    (operators.rename_column, operators_sql.RENAMED_START_TIMES_SQL),
    (operators.derive_columns, operators_sql.DAY_COLUMNS_SQL),
    (operators.filter_min_year, operators_sql.RECENT_YEARS_SQL),
    (operators.string_prefix, operators_sql.DAY_TEXTS_SQL),
    (operators.parse_date, operators_sql.START_DAYS_SQL),
    (operators.extract_year, operators_sql.START_YEARS_SQL),
    (operators.normalize_label, operators_sql.CLEAN_LABELS_SQL),
    (operators.append_attributes, operators_sql.CONSTANT_ATTRIBUTES_SQL),
    (operators.pandas_row_apply, operators_sql.CONSTANT_ATTRIBUTES_SQL),
    (operators.row_function_apply, operators_sql.TAGGED_ROWS_SQL),
    (operators.pandas_index, operators_sql.COLUMNS_WITH_INDEX_SQL),
    (operators.pandas_drop_index, operators_sql.COLUMNS_WITHOUT_INDEX_SQL),
    (operators.indexed_frame_roundtrip, operators_sql.SAMPLE_INTERVALS_SQL),
    (operators.apply_label_rules, operators_sql.REWRITTEN_LABELS_SQL),
    (operators.assign_stable_exercise_ids, operators_sql.STABLE_IDS_SQL),
    (operators.dedup_measurements, operators_sql.LATEST_VERSIONS_SQL),
    (quality.audit_year_filter, quality_sql.YEAR_PAIRS_SQL),
    (quality.audit_start_times, quality_sql.START_TIME_SHAPES_SQL),
    (quality.audit_label_rewrite, quality_sql.LABEL_REWRITES_SQL),
    (quality.utc_day_shift, quality_sql.UTC_DAY_SHIFTS_SQL),
    (quality.profile_measurement_columns, quality_sql.COLUMN_PROFILE_SQL),
    (quality.conflicting_measurement_ids, quality_sql.REPEATED_IDS_SQL),
    (quality.diff_deliveries, quality_sql.DELIVERY_CHANGES_SQL),
    (quality.daily_volume_alerts, quality_sql.VOLUME_ALERTS_SQL),
    (quality.arrival_delay_by_month, quality_sql.ARRIVAL_DELAYS_SQL),
    (quality.reconcile_input_files, quality_sql.FILE_ACCOUNTS_SQL),
    (quality.schema_drift_by_month, quality_sql.FIELD_KINDS_SQL),
    (quality.find_reuploaded_files, quality_sql.REUPLOADED_FILES_SQL),
    (quality.erased_users_in_delivery, quality_sql.RETURNING_USERS_SQL),
    (analytics.exercise_summary_rollup, analytics_sql.EXERCISE_ROLLUP_SQL),
    (analytics.force_curve_features, analytics_sql.CURVE_FEATURES_SQL),
    (analytics.endurance_fatigue, analytics_sql.FATIGUE_SQL),
    (analytics.split_repetitions, analytics_sql.REPETITIONS_SQL),
    (analytics.mean_force_profile, analytics_sql.MEAN_PROFILES_SQL),
    (analytics.clip_peak_outliers, analytics_sql.CLIPPED_PEAKS_SQL),
    (analytics.resolve_retest_chains, analytics_sql.RETEST_CHAINS_SQL),
    (analytics.retest_reliability, analytics_sql.RETEST_AGREEMENT_SQL),
    (analytics.user_strength_progress, analytics_sql.STRENGTH_PROGRESS_SQL),
    (analytics.user_strength_ranks, analytics_sql.STRENGTH_RANKS_SQL),
    (analytics.side_asymmetry, analytics_sql.SIDE_ASYMMETRIES_SQL),
    (analytics.user_training_sessions, analytics_sql.TRAINING_SESSIONS_SQL),
    (analytics.user_adherence_cohorts, analytics_sql.ADHERENCE_COHORTS_SQL),
    (runs.run_outcomes_from_logs, runs_sql.RUN_OUTCOMES_SQL),
    (runs.failed_run_causes, runs_sql.FAILURE_CAUSES_SQL),
    (runs.log_level_counts, runs_sql.LEVEL_COUNTS_SQL),
    (runs.overlapping_output_writes, runs_sql.OVERLAPPING_RUNS_SQL),
    (runs.damaged_output_folders, runs_sql.OUTPUT_FOLDERS_SQL),
    (runs.daily_run_concurrency, runs_sql.DAILY_CONCURRENCY_SQL),
    (streaming.stream_dedup_measurements, streaming_sql.DISTINCT_UPLOADS_SQL),
    (streaming.stream_daily_counts, streaming_sql.DAILY_COUNTS_SQL),
    (streaming.stream_upsert_user_status, streaming_sql.USER_STATUS_SQL),
    (streaming.stream_log_errors, streaming_sql.HOURLY_ERRORS_SQL),
]

# These queries write one file per day, so they use a sample with fewer days.
WRITER_CASES = [
    (plans.etl_rerun_overwrite, plans_sql.SECOND_DELIVERY_SUMMARY_SQL),
    (plans.etl_validated_load, plans_sql.ITEM_OUTCOMES_SQL),
    (plans.load_new_files_only, plans_sql.LOADED_FILES_SQL),
    (plans.append_with_schema_growth, plans_sql.FIELDS_BY_QUARTER_SQL),
    (plans.overwrite_touched_days, plans_sql.RELOADED_DAYS_SQL),
    (plans.upsert_resent_measurements, plans_sql.MERGED_VERSIONS_SQL),
    (plans.erase_users_from_dataset, plans_sql.ERASED_ROWS_PER_DAY_SQL),
    (plans.read_date_range, plans_sql.DATE_RANGE_SQL),
    (plans.repair_undated_rows, plans_sql.REPAIRED_ROWS_PER_DAY_SQL),
    (plans.etl_publish_and_rollback, plans_sql.RELEASE_ACTIONS_SQL),
    (plans.etl_concurrent_loads, plans_sql.COMMIT_ATTEMPTS_SQL),
    (plans.reload_shared_days, plans_sql.ROWS_AROUND_RELOAD_SQL),
    (plans.remove_users_from_shared, plans_sql.ROWS_AROUND_REMOVAL_SQL),
    (plans.export_user_records, plans_sql.EXPORTED_RECORDS_SQL),
    (sinks.sink_parquet_partitioned, sinks_sql.DAY_FOLDERS_SQL),
    (sinks.sink_overwrite, sinks_sql.SECOND_DELIVERY_ROWS_SQL),
    (sinks.publish_catalog_table, sinks_sql.PUBLISHED_SUMMARY_SQL),
    (analytics.flatten_samples, analytics_sql.SAMPLE_ROWS_SQL),
    (streaming.stream_route_late_rows, streaming_sql.ROUTED_ROWS_SQL),
    (streaming.stream_upload_sessions, streaming_sql.UPLOAD_SESSIONS_SQL),
]

NONDETERMINISTIC_ID_CASES = [
    (plans.process_measurements, plans_sql.PROCESSED_ROWS_SQL),
    (plans.process_measurements_derived, plans_sql.ROWS_BY_DERIVED_YEAR_SQL),
    (plans.etl_json_to_parquet, plans_sql.LOADED_RECORDS_SQL),
    (plans.backfill_row_attributes, plans_sql.CURVE_ATTRIBUTES_SQL),
    (plans.restore_measurement_ids, plans_sql.RESTORED_IDS_SQL),
    (streaming.stream_json_to_parquet, streaming_sql.STREAMED_RECORDS_SQL),
]

# These queries raise an error if the upload directory is empty.
QUERIES_REQUIRING_UPLOADS = [
    sources.scan_json_glob,
    sources.scan_json_permissive,
    plans.etl_validated_load,
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        ("query", "sql"), cases, ids=[query.__name__ for query, _ in cases]
    )


@parametrize_queries(REPORT_CASES)
def test_reports_match_sql_on_sample_data(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), medium_dir, sql)


@parametrize_queries(WRITER_CASES)
def test_writers_match_sql_on_sample_data(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


@parametrize_queries(REPORT_CASES + WRITER_CASES)
def test_queries_match_sql_on_edge_cases(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@parametrize_queries(
    [
        (query, sql)
        for query, sql in REPORT_CASES + WRITER_CASES
        if query not in QUERIES_REQUIRING_UPLOADS
    ]
)
def test_queries_match_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)


@parametrize_queries(NONDETERMINISTIC_ID_CASES)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_queries_match_sql_and_generate_unique_ids(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop("exercise_id"), data_dir, sql)
    ids = values(result_df, "exercise_id")
    assert len(set(ids)) == len(ids) and min(ids) >= 0

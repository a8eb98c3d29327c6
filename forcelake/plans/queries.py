"""Queries that run the dataset jobs on a directory of input tables, write to scratch space and read the result back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    format_string,
    lit,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from forcelake.functions.dates import utc_day
from forcelake.functions.json_lines import is_input_file
from forcelake.functions.labels import METER
from forcelake.operators.attributes import CURVE_ATTRIBUTES, curve_attributes
from forcelake.operators.joins import join_group_stats
from forcelake.plans import backfill, export, incremental, maintenance, shared_upkeep
from forcelake.plans.dataset import SOURCE_FILE, open_dataset, read_days
from forcelake.plans.main_job import run_main_job
from forcelake.plans.releases import ReleaseResult, VersionedDataset
from forcelake.plans.restore_ids import N_CANDIDATES, restore_ids
from forcelake.plans.shared_dataset import StagedWrite, SharedDataset
from forcelake.plans.transform import transform_measurements
from forcelake.plans.validated_load import run_validated_load
from forcelake.schemas import conform_to_schema, has_source_value
from forcelake.sinks.journal import CommitConflictError
from forcelake.sinks.table import LOAD_COLUMN, PartitionedTable
from forcelake.sources.archive import unpack_uploads
from forcelake.sources.queries import restore_uploads
from forcelake.sources.tables import read_measurements, read_resends, read_table
from forcelake.storage import join_path, create_local_df, materialize, new_scratch_path

_LEADING_COLUMNS = (
    "exercise_id",
    "start_time",
    "date",
    "year",
    "exercise_type",
    "user_id",
)


def _select_flat_summary(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        *_LEADING_COLUMNS,
        *extra_columns,
        col("device.serial").alias("device_serial"),
        array_size("samples").alias("n_samples"),
        "attr0",
        "attr1",
    )


def _build_dataset(spark: SparkSession, data_dir: str, label: str) -> PartitionedTable:
    dataset = open_dataset(spark, new_scratch_path(spark, label))
    dataset.overwrite(transform_measurements(read_measurements(spark, data_dir)))
    return dataset


def process_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main transform on typed records, flattening nested fields to a device serial and a sample count."""
    df = transform_measurements(read_measurements(spark, data_dir))
    return _select_flat_summary(
        df, "muscle", "side", "weight_kg", "retest_of", "note", "received_at"
    )


def process_measurements_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform with the cutoff applied to the year derived from the start time, keeping ``measurement_id``."""
    df = transform_measurements(
        read_measurements(spark, data_dir), year_source="derived", keep_key=True
    )
    return df.select("measurement_id", *_LEADING_COLUMNS, "attr0", "attr1")


def etl_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the uploads. The report schema is fixed, regardless of which fields the uploads contain."""
    dataset = run_main_job(
        spark, restore_uploads(spark, data_dir), new_scratch_path(spark, "main-job")
    )
    report_schema = StructType.fromDDL(
        "exercise_id long, start_time string, date date, year int, exercise_type string, user_id long, "
        "weight_kg double, note string, device struct<serial: string>, samples array<long>, attr0 long, attr1 boolean"
    )
    return _select_flat_summary(
        conform_to_schema(dataset.read(), report_schema), "weight_kg", "note"
    )


def etl_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries to the same path in sequence; the second overwrites the first."""
    dataset = _build_dataset(spark, data_dir, "rerun")
    dataset.overwrite(transform_measurements(read_resends(spark, data_dir)))
    return (
        dataset.read()
        .groupBy("year", "date", "exercise_type")
        .agg(F.count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )


def etl_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated load and report the record outcomes for each uploaded file."""
    return run_validated_load(
        spark, restore_uploads(spark, data_dir), new_scratch_path(spark, "validated")
    )


def load_new_files_only(
    spark: SparkSession, data_dir: str, first_run_at: str = "2020-01-01 00:00:00Z"
) -> DataFrame:
    """Replay three incremental runs: one at ``first_run_at``, one after the last upload, and one with no new files."""
    lines = read_table(spark, data_dir, "measurement_lines")
    is_early = (F.max("landed_at") < lit(first_run_at).cast("timestamp")).alias(
        "is_early"
    )
    lines = join_group_stats(
        lines,
        materialize(lines.groupBy("file_path").agg(is_early), "arrivals"),
        ["file_path"],
    )
    upload_dir = new_scratch_path(spark, "uploads")
    dataset = open_dataset(spark, new_scratch_path(spark, "incremental"))
    for batch_filter in (col("is_early"), ~col("is_early")):
        unpack_uploads(lines.filter(batch_filter), upload_dir)
        incremental.load_new_files(dataset, upload_dir)
    incremental.load_new_files(dataset, upload_dir)

    counts = dataset.read().groupBy(col(SOURCE_FILE).alias("file_path")).count()
    files = incremental.get_loaded_files(dataset).join(counts, "file_path", "left")
    return files.select("file_path", "run_no", zeroifnull("count").alias("n_rows"))


def append_with_schema_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each quarter's uploads with their own inferred schema, and count the values in fields added later."""
    landed_date = utc_day(col("landed_at"))
    lines = read_table(spark, data_dir, "measurement_lines").filter(
        is_input_file(col("file_path"))
    )
    lines = lines.withColumn(
        "quarter", format_string("%04d-Q%d", year(landed_date), F.quarter(landed_date))
    )
    upload_dir = unpack_uploads(
        lines.withColumn("file_path", concat_ws("/", "quarter", "file_path"))
    )
    dataset = open_dataset(spark, new_scratch_path(spark, "growing"))
    incremental.initialize_schema(dataset)
    for quarter in sorted(
        row.quarter for row in lines.select("quarter").distinct().collect()
    ):
        incremental.append_uploads(dataset, join_path(upload_dir, quarter), quarter)

    return (
        dataset.read()
        .groupBy(col(LOAD_COLUMN).alias("load_quarter"))
        .agg(
            F.count("*").alias("n_rows"),
            count_if(has_source_value("battery_pct")).alias("n_battery"),
            count_if(has_source_value("tags")).alias("n_tags"),
            count_if(has_source_value("device.calibration.gain")).alias("n_gain"),
            F.sum("weight_kg").alias("sum_weight_kg"),
        )
    )


def overwrite_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the date partitions covered by the second delivery, and report the source of each date."""
    dataset = open_dataset(spark, new_scratch_path(spark, "reloaded"))
    for name in ("measurements", "measurement_resends"):
        maintenance.overwrite_date_partitions(
            dataset, read_table(spark, data_dir, name), name
        )
    return (
        dataset.read()
        .groupBy("date", "source")
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("measurement_id").alias("n_ids"),
        )
    )


def upsert_resent_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each measurement after upserting the second delivery."""
    dataset = open_dataset(spark, new_scratch_path(spark, "merged"))
    for name in ("measurements", "measurement_resends"):
        maintenance.upsert_delivery(dataset, read_table(spark, data_dir, name), name)
    return dataset.read().select(
        "measurement_id",
        "start_time",
        "date",
        "exercise_type",
        "user_id",
        "received_at",
        "source",
    )


def erase_users_from_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts before and after applying the erasure requests."""
    dataset = _build_dataset(spark, data_dir, "erased")
    before = materialize(
        dataset.read().groupBy("date").agg(F.count("*").alias("n_before")), "before"
    )
    maintenance.erase_users(dataset, read_table(spark, data_dir, "erasure_requests"))
    n_after = coalesce("count", lit(0))
    return join_group_stats(
        before, dataset.read().groupBy("date").count(), ["date"]
    ).select(
        "date",
        "n_before",
        (col("n_before") - n_after).alias("n_erased"),
        n_after.alias("n_after"),
    )


def repair_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts before and after moving undated rows to the date parsed from their start time."""
    dataset = _build_dataset(spark, data_dir, "repaired")
    before = materialize(
        dataset.read().groupBy("date").agg(F.count("*").alias("n_before")), "before"
    )
    maintenance.repair_undated(dataset)
    combined = before.unionByName(
        dataset.read().groupBy("date").agg(F.count("*").alias("n_after")), True
    )
    return combined.groupBy("date").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("n_before", "n_after")]
    )


def etl_publish_and_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery, the second, and their union, then roll back. Report the live version after each step."""
    dataset = VersionedDataset(spark, new_scratch_path(spark, "released"))
    first = read_measurements(spark, data_dir)
    second = read_resends(spark, data_dir)

    def summarize_action(action: ReleaseResult) -> tuple:
        counts = (
            dataset.read().agg(F.count("*"), count_distinct("date")).first()
            if action.history
            else (0, 0)
        )
        return (
            action.number,
            action.outcome,
            action.n_loaded,
            action.live_version,
            *counts,
        )

    loads = [
        summarize_action(dataset.load(records))
        for records in (first, second, first.unionByName(second))
    ]
    schema = "action_no int, outcome string, n_loaded long, live_version int, n_rows long, n_days long"
    return create_local_df(
        spark, [*loads, summarize_action(dataset.roll_back())], schema
    )


def etl_concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two concurrent loads into an empty dataset, and report the live version after each commit attempt."""
    dataset_dir = new_scratch_path(spark, "shared")
    sources = ("measurement_resends", "measurements")
    writers = {source: SharedDataset(spark, dataset_dir) for source in sources}
    pending: list[tuple[str, StagedWrite]] = [
        (source, writer.write(read_table(spark, data_dir, source)))
        for source, writer in writers.items()
    ]
    reader = SharedDataset(spark, dataset_dir)
    attempts = []
    while pending:
        source, staged = pending.pop(0)
        try:
            writers[source].commit(staged)
            outcome = "committed"
        except CommitConflictError:
            pending.append((source, writers[source].rebase(staged)))
            outcome = "conflict"
        live = reader.live_version()
        counts = (
            reader.read(live)
            .agg(F.count("*"), count_distinct("date"), count_distinct("exercise_id"))
            .first()
        )
        attempts.append((len(attempts) + 1, source, outcome, live.number, *counts))
    schema = "attempt_no int, source string, outcome string, live_version int, n_rows long, n_days long"
    return create_local_df(spark, attempts, f"{schema}, n_exercise_ids long")


def reload_shared_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shared dataset's daily row counts before and after the second delivery overwrites the dates it covers.

    Both writers start from the empty dataset, so the reload must replace rows committed after its base version.
    """
    dataset = SharedDataset(spark, new_scratch_path(spark, "reloaded"))
    staged_reload = dataset.write(read_resends(spark, data_dir), replace_days=True)
    versions = dataset.append(
        read_measurements(spark, data_dir)
    ), dataset.commit_on_live(staged_reload)
    return _compare_daily_counts(*map(dataset.read, versions))


def remove_users_from_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries into a shared dataset; count rows per date before and after user removal and compaction."""
    dataset = SharedDataset(spark, new_scratch_path(spark, "removed"))
    dataset.append(read_measurements(spark, data_dir))
    loaded_version = dataset.append(read_resends(spark, data_dir))
    shared_upkeep.remove_users(dataset, read_table(spark, data_dir, "erasure_requests"))
    return _compare_daily_counts(
        dataset.read(loaded_version), dataset.read(shared_upkeep.compact(dataset))
    )


def _compare_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.select("date", lit(True).alias("early")).union(
        after.select("date", lit(False))
    )
    return combined.groupBy("date").agg(
        count_if("early").alias("n_before"), count_if(~combined.early).alias("n_after")
    )


def backfill_row_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset after backfilling its two constant attributes with each curve's mean force and duration."""
    dataset = _build_dataset(spark, data_dir, "backfilled")
    errors_dir = new_scratch_path(spark, "errors")
    backfill.backfill(dataset, curve_attributes, CURVE_ATTRIBUTES, errors_dir)
    df = dataset.read().select(
        "exercise_id", "start_time", "date", "user_id", "attr0", "attr1"
    )
    with_errors = df.join(
        backfill.read_errors(spark, errors_dir), "exercise_id", "left"
    )
    return with_errors.select(*df.columns, col("error").isNotNull().alias("failed"))


def restore_measurement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries, then restore measurement ids using only the first delivery's records."""
    records = read_measurements(spark, data_dir)
    dataset = open_dataset(spark, new_scratch_path(spark, "restored"))
    dataset.overwrite(
        transform_measurements(records.unionByName(read_resends(spark, data_dir)))
    )
    restore_ids(dataset, records)
    return dataset.read().select(
        "exercise_id",
        "measurement_id",
        N_CANDIDATES,
        "start_time",
        "date",
        "exercise_type",
        "user_id",
        "received_at",
    )


def export_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records from both deliveries for users who requested erasure, and return per-user export statistics."""
    records = read_measurements(spark, data_dir).unionByName(
        read_resends(spark, data_dir)
    )
    requests = read_table(spark, data_dir, "erasure_requests")
    export_dir = new_scratch_path(spark, "export")
    export.export_records(records, requests, export_dir)
    counts = {
        "n_files": count_distinct("file"),
        "n_records": F.count("*"),
        "n_ids": count_distinct("record.measurement_id"),
        "n_samples": F.sum(array_size("record.samples")),
    }
    user_stats = (
        export.read_export(spark, export_dir, records.schema)
        .groupBy(col("user").alias("user_id"))
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max("record.received_at").alias("last_received_at"),
        )
    )
    users = export.get_requesting_users(requests).join(user_stats, "user_id", "left")
    return users.select(
        "user_id",
        *[zeroifnull(name).alias(name) for name in counts],
        "last_received_at",
    )


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2019, 12, 15),
    last: dt.date = dt.date(2020, 1, 15),
    label: str = METER,
) -> DataFrame:
    """Read one exercise type over a date range, scanning only the partitions in that range."""
    df = read_days(_build_dataset(spark, data_dir, "range"), first, last, label)
    return df.select("year", "date", "start_time", "exercise_type", "user_id")

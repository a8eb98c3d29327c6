"""Queries that run the source readers on the archived uploads and logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forcelake.functions.dates import whole_number
from forcelake.runs import log_archive
from forcelake.schemas import UPLOAD_SCHEMA
from forcelake.sources import json_folder, log_store
from forcelake.sources.archive import unpack_logs, unpack_uploads
from forcelake.sources.tables import read_table
from forcelake.storage import new_scratch_path

CORE_FIELDS = ("measurement_id", "startTime", "exercise_type", "year", "user_id")


def restore_uploads(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived upload folder into scratch space and return its path."""
    return unpack_uploads(read_table(spark, data_dir, "measurement_lines"))


def restore_logs(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived log store into scratch space and return its path."""
    return unpack_logs(read_table(spark, data_dir, "driver_logs"))


def scan_json_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core fields and source file path of every uploaded record."""
    core_schema = StructType([UPLOAD_SCHEMA[name] for name in CORE_FIELDS])
    records = json_folder.read_declared(
        spark, restore_uploads(spark, data_dir), core_schema, file_column="file_path"
    )
    return records.withColumn("year", whole_number(col("year")))


def scan_json_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types that the main job would infer from the uploads."""
    return json_folder.describe_schema(
        spark, json_folder.infer_schema(spark, restore_uploads(spark, data_dir))
    )


def scan_json_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that aren't valid JSON records."""
    return json_folder.find_malformed_lines(
        json_folder.read_lines(spark, restore_uploads(spark, data_dir))
    )


def scan_driver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every driver log line with its application, run and log type."""
    return log_store.read_log_lines(spark, restore_logs(spark, data_dir))


def fetch_driver_logs(
    spark: SparkSession, data_dir: str, log_type: str = "stdout"
) -> DataFrame:
    """Return every run with the full text of its driver log."""
    runs = read_table(spark, data_dir, "job_runs").select(
        "job_run_id", "application_id", "state"
    )
    return log_store.fetch_logs(runs, restore_logs(spark, data_dir), log_type)


def archive_finished_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both driver logs of every finished run as ordered entries with stack traces, and return the archive."""
    archive = log_archive.open_archive(spark, new_scratch_path(spark, "log-archive"))
    runs = log_archive.filter_finished_runs(read_table(spark, data_dir, "job_runs"))
    log_archive.archive_logs(archive, runs, restore_logs(spark, data_dir))
    return archive.read()

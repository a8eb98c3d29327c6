"""Queries that run each stream to completion on a data directory and read back its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from forcelake.plans.dataset import open_dataset
from forcelake.session import batched_listing
from forcelake.sources.queries import restore_logs, restore_uploads
from forcelake.storage import new_scratch_path
from forcelake.streaming import ingest, summaries
from forcelake.streaming.batches import FileStream
from forcelake.streaming.sources import stream_log_lines, stream_tables, stream_uploads


def _drain_stream(
    spark: SparkSession,
    start_query: Callable[..., StreamingQuery],
    stream: DataFrame | FileStream,
) -> str:
    """Process all available input into a new scratch folder and return its path."""
    output_path = new_scratch_path(spark, "stream-output")
    with batched_listing(spark):
        start_query(
            stream, output_path, new_scratch_path(spark, "stream-checkpoint")
        ).awaitTermination()
    return output_path


def stream_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset built by the streaming main job, for consumers that can't wait for the next batch run."""
    output_path = _drain_stream(
        spark,
        ingest.start_main_job,
        stream_uploads(spark, restore_uploads(spark, data_dir)),
    )
    df = open_dataset(spark, output_path).read()
    return df.select(
        "exercise_id",
        "start_time",
        "date",
        "year",
        "exercise_type",
        "user_id",
        "attr0",
        "attr1",
    )


def stream_route_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per route and day in the dataset, backfill and quarantine tables. Late rows don't modify closed days."""
    output_path = _drain_stream(
        spark, ingest.start_routing, stream_tables(spark, data_dir, "measurements")
    )
    routed_dfs = [
        table.read().select("route", "date")
        for table in ingest.get_route_tables(spark, output_path).values()
    ]
    return (
        reduce(DataFrame.union, routed_dfs)
        .groupBy("route", "date")
        .agg(count("*").alias("n_rows"))
    )


def stream_dedup_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads, dropping app retries and keeping corrections."""
    stream = stream_tables(spark, data_dir, "measurements")
    return ingest.read_deduplicated(
        spark, _drain_stream(spark, ingest.start_dedup, stream)
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts and peak force per day and exercise type, updated as late uploads arrive."""
    stream = stream_tables(spark, data_dir, "measurements")
    return summaries.read_summary(
        spark, _drain_stream(spark, summaries.start_daily_counts, stream)
    )


def stream_upsert_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals and latest measurement across original and resent uploads, compacted for lookups."""
    stream = stream_tables(spark, data_dir, "measurements", "measurement_resends")
    output_path = _drain_stream(spark, summaries.start_user_status, stream)
    summaries.compact_user_status(spark, output_path)
    return summaries.read_user_status(spark, output_path)


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's upload sessions, which show when it was online."""
    stream = stream_tables(spark, data_dir, "measurements")
    return summaries.read_summary(
        spark, _drain_stream(spark, summaries.start_upload_sessions, stream)
    )


def stream_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which each application's driver logs contain errors, for alerting."""
    lines = stream_log_lines(spark, restore_logs(spark, data_dir), "stderr")
    return summaries.read_hours_with_errors(
        spark, _drain_stream(spark, summaries.start_log_watch, lines)
    )

"""Streams that incrementally maintain summary tables.

For unbounded keys such as users, devices and applications, the table itself serves as the
state: each batch is aggregated, then appended to or merged into the affected partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    month,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from forcelake.functions.curves import peak_force
from forcelake.functions.dates import MICROS_PER_SECOND, floor_div, utc_day
from forcelake.operators.sessions import aggregate_event_spans, assign_session_numbers
from forcelake.plans.transform import clean_measurements
from forcelake.runs.entries import parse_log_entries
from forcelake.sinks.table import LOAD_COLUMN, PartitionedTable
from forcelake.storage import create_local_df, materialize
from forcelake.streaming.batches import FileStream, start_foreach_batch, upsert

# Integer or date column in every summary table, used only for partitioning.
PARTITION_COLUMN = "part"
UPLOAD_GAP_SECONDS = 1800

_LATEST_COLUMNS = ["last_received_at", "last_measurement_id", "last_exercise_type"]

Transform = Callable[[DataFrame], DataFrame]


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, [PARTITION_COLUMN])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return summary_table(spark, path).read().drop(PARTITION_COLUMN)


def _start_incremental_aggregation(
    stream: DataFrame | FileStream,
    summarize: Transform,
    merge: Transform,
    path: str,
    checkpoint: str,
    interval: str | None,
    **options,
) -> StreamingQuery:
    empty_df = (
        stream.no_rows
        if isinstance(stream, FileStream)
        else create_local_df(stream.sparkSession, [], stream.schema)
    )
    summary_table(empty_df.sparkSession, path).fit(summarize(empty_df))

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        upsert(
            summary_table(batch.sparkSession, path),
            summarize(batch),
            merge,
            load_id,
            **options,
        )

    return start_foreach_batch(stream, upsert_batch, checkpoint, interval)


def start_daily_counts(
    measurements: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the row count, peak force and latest arrival time per day and exercise type.

    Key cardinality is low, so Spark keeps the totals in its state store and emits the updated rows.
    """
    keys = ["date", "exercise_type"]
    metrics = {
        "n_rows": count("*"),
        "max_peak": F.max(peak_force(col("samples"))),
        "last_received_at": F.max("received_at"),
    }
    grouped = clean_measurements(measurements).groupBy(*keys)
    totals = grouped.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).withColumn(PARTITION_COLUMN, year("date"))
    spark = measurements.sparkSession
    summary_table(spark, path).fit(create_local_df(spark, [], totals.schema))

    def get_latest_totals(df: DataFrame) -> DataFrame:
        """Return the latest totals per key. The metrics never decrease, so the maximum is the latest value."""
        return df.groupBy(*keys, PARTITION_COLUMN).agg(
            *[F.max(name).alias(name) for name in metrics]
        )

    def upsert_batch(changes: DataFrame, _: str) -> None:
        upsert(
            summary_table(changes.sparkSession, path),
            changes,
            get_latest_totals,
            load_id=None,
        )

    return start_foreach_batch(totals, upsert_batch, checkpoint, interval, "update")


def _merge_user_status(df: DataFrame) -> DataFrame:
    merged = df.groupBy("user_id", PARTITION_COLUMN).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("best_peak").alias("best_peak"),
        F.max(struct(*_LATEST_COLUMNS)).alias("latest"),
    )
    return merged.select("user_id", "n_rows", "best_peak", "latest.*", PARTITION_COLUMN)


def start_user_status(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    n_buckets: int = 16,
    batches_per_fold: int = 256,
) -> StreamingQuery:
    """Maintain each user's totals and latest measurement for :func:`read_user_status`.

    A typical batch has users in every partition, so the table is merge-on-read: each batch appends one
    row per user without rewriting existing files. Every ``batches_per_fold`` batches, the table
    is compacted to one row per user. ``n_buckets`` must not change for an existing table.
    """

    def summarize(batch: DataFrame) -> DataFrame:
        status_updates = batch.filter(col("user_id").isNotNull()).select(
            "user_id",
            lit(1).cast("long").alias("n_rows"),
            peak_force(col("samples")).alias("best_peak"),
            *[col(name.removeprefix("last_")).alias(name) for name in _LATEST_COLUMNS],
            pmod(F.hash("user_id"), lit(n_buckets)).alias(PARTITION_COLUMN),
        )
        return _merge_user_status(status_updates)

    def append_batch(batch: DataFrame, load_id: str) -> None:
        table = summary_table(batch.sparkSession, path)
        table.append(materialize(summarize(batch), "changes"), load_id)
        if table.n_loads() % batches_per_fold == 0:
            compact_user_status(batch.sparkSession, path)

    spark = measurements.sparkSession
    summary_table(spark, path).fit(
        summarize(create_local_df(spark, [], measurements.schema))
    )
    return start_foreach_batch(measurements, append_batch, checkpoint, interval)


def compact_user_status(spark: SparkSession, path: str) -> None:
    """Compact the table to one row per user for plain Parquet readers. Run this while the stream is stopped."""
    table = summary_table(spark, path)
    table.recover()
    if table.n_loads() > 1:
        table.rewrite(
            _merge_user_status(table.read()).withColumn(LOAD_COLUMN, lit("folded")),
            table.folders(),
        )


def read_user_status(spark: SparkSession, path: str) -> DataFrame:
    """Return one status row per user. Filters on ``user_id`` are pushed down below the aggregation."""
    return _merge_user_status(summary_table(spark, path).read()).drop(PARTITION_COLUMN)


def start_log_watch(
    lines: DataFrame | FileStream,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain error and warning counts per application and hour.

    Warning-only hours are stored too, since a late log can add an error; :func:`read_hours_with_errors` filters them out.
    """

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("application_id", "hour_start", PARTITION_COLUMN).agg(
            F.sum("n_errors").alias("n_errors"),
            F.sum("n_warnings").alias("n_warnings"),
            F.min("first_error_at").alias("first_error_at"),
        )

    def summarize(batch: DataFrame) -> DataFrame:
        logged_at = col("logged_at")
        is_error = col("level") == "ERROR"
        day = utc_day(logged_at)
        entry_counts = (
            parse_log_entries(batch)
            .filter(col("level").isin("WARN", "ERROR"))
            .select(
                "application_id",
                timestamp_seconds(
                    floor_div(unix_seconds(logged_at), 3600) * 3600
                ).alias("hour_start"),
                is_error.cast("long").alias("n_errors"),
                (~is_error).cast("long").alias("n_warnings"),
                when(is_error, logged_at).alias("first_error_at"),
                (year(day) * 100 + month(day)).alias(PARTITION_COLUMN),
            )
        )
        return merge_counts(entry_counts)

    return _start_incremental_aggregation(
        lines, summarize, merge_counts, path, checkpoint, interval
    )


def read_hours_with_errors(spark: SparkSession, path: str) -> DataFrame:
    return read_summary(spark, path).filter(col("n_errors") > 0)


def start_upload_sessions(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    gap_seconds: int = UPLOAD_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain each device's upload sessions, including open ones. A late row can merge two sessions.

    Sessions are partitioned by end date, so on-time rows only rewrite one or two partitions.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND

    def to_sessions(spans: DataFrame) -> DataFrame:
        last = timestamp_micros("last")
        first = timestamp_micros("first").alias("first_received_at")
        return spans.select(
            "serial",
            first,
            last.alias("last_received_at"),
            "n_rows",
            utc_day(last).alias(PARTITION_COLUMN),
        )

    def to_spans(sessions: DataFrame) -> DataFrame:
        return sessions.withColumns(
            {bound: unix_micros(f"{bound}_received_at") for bound in ("first", "last")}
        )

    def summarize(batch: DataFrame) -> DataFrame:
        uploads = batch.select(
            col("device.serial").alias("serial"), unix_micros("received_at").alias("at")
        )
        return to_sessions(
            aggregate_event_spans(uploads.dropna(), ["serial"], "at", gap_micros)
        )

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        grouped = assign_session_numbers(
            to_spans(sessions), "serial", gap_micros
        ).groupBy("serial", "session_no")
        spans = grouped.agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_rows").alias("n_rows"),
        )
        return to_sessions(spans)

    def get_affected_partitions(
        table: PartitionedTable, changes: DataFrame
    ) -> list[str]:
        """Return the batch's partitions, plus those of existing sessions within the session gap of the batch."""

        def get_epoch_days(margin_micros: int):
            bounds = (col("first") - margin_micros, col("last") + margin_micros)
            return sequence(
                *[unix_date(utc_day(timestamp_micros(bound))) for bound in bounds]
            )

        partitions = table.folders_of(changes)
        if not partitions:
            return partitions
        affected_days = [
            row[0]
            for row in to_spans(changes)
            .select(explode(get_epoch_days(gap_micros)))
            .distinct()
            .collect()
        ]
        min_partition = f"{PARTITION_COLUMN}={dt.date(1970, 1, 1) + dt.timedelta(min(affected_days))}"
        candidate_sessions = table.read(
            [partition for partition in table.folders() if partition >= min_partition]
        )
        overlapping = (
            to_spans(candidate_sessions)
            .withColumn("day", explode(get_epoch_days(0)))
            .filter(col("day").isin(affected_days))
        )
        return sorted({*partitions, *table.folders_of(overlapping)})

    return _start_incremental_aggregation(
        measurements,
        summarize,
        merge_sessions,
        path,
        checkpoint,
        interval,
        touched=get_affected_partitions,
    )

"""Append-only ingestion streams.

These write through ``PartitionedTable`` instead of Spark's file sink, whose internal commit log would
prevent batch jobs from compacting the dataset or deleting a user's data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, datediff, when
from pyspark.sql.streaming import StreamingQuery

from forcelake.functions.dates import utc_day
from forcelake.plans.dataset import DATASET_NAME, open_dataset, transform_for_tables
from forcelake.plans.incremental import append_delivery
from forcelake.plans.transform import KEY, transform_measurements
from forcelake.session import sql_settings
from forcelake.sinks.table import LOAD_COLUMN, PartitionedTable
from forcelake.storage import (
    escape_glob,
    exists,
    join_path,
    create_local_df,
    materialize,
)
from forcelake.streaming.batches import start_foreach_batch

# Maps each table in the output folder to the routes it receives.
ROUTE_TABLES = {
    DATASET_NAME: ("on_time",),
    "backfill": ("late",),
    "quarantine_rows": ("undated", "future"),
}
DEDUP_FIELDS = ("startTime", "exercise_type", "user_id")

# State is unbounded without a watermark, so store it on disk instead of on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _empty_output_df(stream: DataFrame) -> DataFrame:
    return transform_measurements(
        create_local_df(stream.sparkSession, [], stream.schema)
    )


def start_main_job(
    records: DataFrame, output_folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Apply the main job's transformations to incoming records and append them to the dataset."""
    open_dataset(records.sparkSession, output_folder).fit(_empty_output_df(records))

    def append_batch(batch: DataFrame, load_id: str) -> None:
        append_delivery(open_dataset(batch.sparkSession, output_folder), batch, load_id)

    return start_foreach_batch(records, append_batch, checkpoint, interval)


def classify_arrival(max_days_late: int = 7, max_days_early: int = 1) -> Column:
    """Classify rows as ``undated``, ``future``, ``late`` or ``on_time``. Uses only row values, so replays are deterministic."""
    delay_days = datediff(utc_day(col("received_at")), "date")
    return (
        when(delay_days.isNull(), "undated")
        .when(delay_days < -max_days_early, "future")
        .when(delay_days > max_days_late, "late")
        .otherwise("on_time")
    )


def get_route_tables(
    spark: SparkSession, output_folder: str
) -> dict[str, PartitionedTable]:
    return {
        name: PartitionedTable(spark, join_path(output_folder, name))
        for name in ROUTE_TABLES
    }


def start_routing(
    measurements: DataFrame,
    output_folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Route incoming measurements to the dataset, backfill or quarantine table using :func:`classify_arrival`.

    The stream is read once. Each table tracks its own committed batches, so a failure between writes is safe.
    """
    for table in get_route_tables(measurements.sparkSession, output_folder).values():
        table.fit(
            _empty_output_df(measurements).withColumn("route", classify_arrival())
        )

    def route_batch(batch: DataFrame, load_id: str) -> None:
        tables = get_route_tables(batch.sparkSession, output_folder)
        routed_df = materialize(
            transform_for_tables(list(tables.values()), batch).withColumn(
                "route", classify_arrival()
            ),
            "routed",
        )
        for name, table in tables.items():
            table.append(
                routed_df.filter(col("route").isin(*ROUTE_TABLES[name])), load_id
            )

    return start_foreach_batch(measurements, route_batch, checkpoint, interval)


def deduplicate_stream(
    measurements: DataFrame, fields: Sequence[str] = DEDUP_FIELDS
) -> DataFrame:
    """Deduplicate by ID and ``fields``, keeping all rows with a null ID. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a heavily duplicated upload to one task. Aggregation
    combines duplicates map-side first; a version is new if it has only been seen in the current batch.
    """
    versions = measurements.select(KEY, *fields)
    batch_time = current_timestamp()
    distinct_versions = (
        versions.filter(col(KEY).isNotNull())
        .withColumn("_batch", batch_time)
        .groupBy(KEY, *fields)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    )
    return (
        distinct_versions.filter("_is_new")
        .drop("_is_new")
        .unionByName(versions.filter(col(KEY).isNull()))
    )


def start_dedup(
    measurements: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append :func:`deduplicate_stream` output to ``folder``, in one subfolder per batch that is overwritten on replay."""

    def write_batch(batch: DataFrame, load_id: str) -> None:
        batch.write.mode("overwrite").parquet(
            join_path(folder, f"{LOAD_COLUMN}={load_id}")
        )

    with sql_settings(measurements.sparkSession, _ROCKSDB_STATE_CONFIG):
        return start_foreach_batch(
            deduplicate_stream(measurements),
            write_batch,
            checkpoint,
            interval,
            "update",
        )


def read_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated rows written by :func:`start_dedup`."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"No batch has been written to {folder}.")
    return spark.read.parquet(escape_glob(folder)).drop(LOAD_COLUMN)

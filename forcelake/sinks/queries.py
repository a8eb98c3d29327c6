"""Queries that run the sinks on the measurements in a data directory and report on the written output."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    substring_index,
)

from forcelake.operators.columns import with_day_columns
from forcelake.plans.dataset import open_dataset
from forcelake.plans.incremental import append_delivery
from forcelake.plans.transform import clean_measurements, transform_measurements
from forcelake.sinks.catalog import publish_table
from forcelake.sinks.layout import DAY_KEYS, ONE_FILE, ROW_LIMIT, gather_by_keys
from forcelake.sinks.table import PartitionedTable
from forcelake.sources.tables import read_measurements, read_resends, read_table
from forcelake.storage import relative_file_path, new_scratch_path


def count_rows_per_file(table: PartitionedTable) -> DataFrame:
    """Read the table and return each ``file`` with its partition keys and row count (``n_rows``)."""
    counts_df = (
        table.read()
        .groupBy(col("_metadata.file_path").alias("uri"), *table.partition_by)
        .count()
    )
    file_path = relative_file_path(table.spark, table.path, col("uri")).alias("file")
    return counts_df.select(
        file_path, *table.partition_by, col("count").alias("n_rows")
    )


def repartition_by_keys(
    spark: SparkSession, data_dir: str, row_limit: int | None = ROW_LIMIT
) -> DataFrame:
    """Return the row count and task count for each day after the pre-write shuffle."""
    repartitioned_df = gather_by_keys(
        with_day_columns(read_measurements(spark, data_dir), "startTime"),
        DAY_KEYS,
        row_limit,
    )
    per_task_df = (
        repartitioned_df.select(*DAY_KEYS, spark_partition_id().alias("task"))
        .groupBy(*DAY_KEYS, "task")
        .count()
    )
    return per_task_df.groupBy(*DAY_KEYS).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_tasks")
    )


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all measurements with one file per day and return row and file counts per partition directory."""
    table = open_dataset(spark, new_scratch_path(spark, "layout"), ONE_FILE)
    table.overwrite(with_day_columns(read_measurements(spark, data_dir), "startTime"))
    partition_dir = substring_index("file", "/", len(DAY_KEYS)).alias("folder")
    by_partition = count_rows_per_file(table).groupBy(partition_dir, *DAY_KEYS)
    return by_partition.agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_files")
    )


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one delivery with another and read back the table, which then contains only the second."""
    table = open_dataset(spark, new_scratch_path(spark, "overwrite"))
    for delivery_df in (
        read_measurements(spark, data_dir),
        read_resends(spark, data_dir),
    ):
        table.overwrite(with_day_columns(delivery_df, "startTime"))
    return table.read().select("measurement_id", "weight_kg", *DAY_KEYS)


def sink_split_large_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset with at most 1% of its rows in any file and return file statistics per day."""
    measurements = read_measurements(spark, data_dir)
    row_limit = max(1, math.ceil(clean_measurements(measurements).count() / 100))
    table = open_dataset(spark, new_scratch_path(spark, "limited"), row_limit)
    table.overwrite(transform_measurements(measurements))
    return (
        count_rows_per_file(table)
        .groupBy("date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            lit(row_limit).cast("long").alias("row_limit"),
            count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_rows"),
        )
    )


def publish_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset to the catalog, append a delivery, and summarize it by querying the catalog table."""
    dataset = open_dataset(spark, new_scratch_path(spark, "published"))
    table_name = f"measurements_{uuid.uuid4().hex}"
    for source_table in ("measurements", "measurement_resends"):
        append_delivery(
            dataset, read_table(spark, data_dir, source_table), load_id=source_table
        )
        publish_table(dataset, table_name)
    return (
        spark.table(table_name)
        .groupBy("year", "exercise_type")
        .agg(count("*").alias("n_rows"), count_distinct("date").alias("n_days"))
    )

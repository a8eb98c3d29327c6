"""The measurement dataset: ``<output>/measurements_data/year=Y/date=D``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forcelake.operators.columns import ROW_ID_BITS
from forcelake.plans.transform import ROW_ID, transform_measurements
from forcelake.sinks.layout import ROW_LIMIT
from forcelake.sinks.table import PartitionedTable
from forcelake.storage import join_path

DATASET_NAME = "measurements_data"
SOURCE_FILE = "source_file"


def open_dataset(
    spark: SparkSession, output_dir: str, row_limit: int | None = ROW_LIMIT
) -> PartitionedTable:
    """Open the dataset in ``output_dir``. ``row_limit`` caps rows per file; ``ONE_FILE`` writes one file per date."""
    return PartitionedTable(
        spark, join_path(output_dir, DATASET_NAME), row_limit=row_limit
    )


def transform_with_ids(
    records_df: DataFrame, reserve_ids: Callable[[int], int], *, keep_key: bool = False
) -> DataFrame:
    """Transform ``records_df`` using exercise IDs from ``reserve_ids``, which takes a count and returns the first ID.

    Each input partition consumes one block of IDs; about a billion blocks are available over a dataset's lifetime.
    """
    n_partitions = max(1, records_df.rdd.getNumPartitions())
    first_id = reserve_ids(n_partitions << ROW_ID_BITS)
    if first_id + (n_partitions << ROW_ID_BITS) > 2**63:
        raise OverflowError(
            "The dataset has run out of exercise ids; rebuild it with the main job."
        )
    # Cap the partition count: newly added executors could make Spark split the input further and overrun the reserved IDs.
    return transform_measurements(
        records_df.coalesce(n_partitions), keep_key=keep_key, first_id=first_id
    )


def transform_for_tables(
    tables: Sequence[PartitionedTable], records_df: DataFrame, *, keep_key: bool = False
) -> DataFrame:
    """Transform ``records_df``, assigning exercise IDs from an unused range reserved in all ``tables``."""

    def reserve_ids(n_ids: int) -> int:
        first_id = max(table.next_id(ROW_ID) for table in tables)
        for table in tables:
            table.reserve_ids(ROW_ID, below=first_id + n_ids)
        return first_id

    return transform_with_ids(records_df, reserve_ids, keep_key=keep_key)


def read_days(
    dataset: PartitionedTable,
    start_date: dt.date,
    end_date: dt.date,
    exercise_type: str | None = None,
) -> DataFrame:
    """Read rows from ``start_date`` to ``end_date`` inclusive, optionally filtered by exercise type.

    Partitions outside the range are pruned, so their files are neither listed nor read.
    """
    partitions = [
        name
        for name in dataset.folders()
        if start_date.isoformat() <= name.rpartition("=")[2] <= end_date.isoformat()
    ]
    df = dataset.read(partitions).filter(col("date").between(start_date, end_date))
    return (
        df
        if exercise_type is None
        else df.filter(col("exercise_type") == exercise_type)
    )

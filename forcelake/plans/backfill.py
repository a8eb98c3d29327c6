"""Backfill columns across the existing dataset after a row function changes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from forcelake import storage
from forcelake.operators.columns import require_columns
from forcelake.operators.row_function import RowFunction, apply_to_rows
from forcelake.plans.transform import ROW_ID
from forcelake.schemas import field_type, quoted, make_unique_column_name
from forcelake.sinks.journal import CommitLog
from forcelake.sinks.table import PartitionedTable

BATCH_BYTES = 1 << 40

_ERROR_SCHEMA = f"{ROW_ID} long, error string"


def _batch_partitions(
    dataset: PartitionedTable, start_after: str, step_bytes: int
) -> Iterator[list[str]]:
    """Yield the partition paths that sort after ``start_after``, in batches of about ``step_bytes``."""
    partitions, n_bytes = [], 0
    for partition, size in sorted(
        dataset.files()
        .filter(col("folder") > start_after)
        .groupBy("folder")
        .sum()
        .collect()
    ):
        partitions.append(partition)
        n_bytes += size
        if n_bytes >= step_bytes:
            yield partitions
            partitions, n_bytes = [], 0
    if partitions:
        yield partitions


def backfill(
    dataset: PartitionedTable,
    function: RowFunction,
    return_schema: StructType | str,
    errors_dir: str,
    name: str | None = None,
    step_bytes: int = BATCH_BYTES,
) -> None:
    """Compute the columns in ``return_schema`` with ``function``. They may be new or have a new type.

    The function is called once per row via ``apply_to_rows``, with ``exercise_id`` as the key. The target columns are
    dropped from its input, which makes the backfill idempotent. All other columns are unchanged. Failed rows get
    nulls and are recorded in a new error table under ``errors_dir``; see :func:`read_errors`.

    Partitions are rewritten without a shuffle in batches of about ``step_bytes``, which bounds the extra storage needed.
    Until a partition is rewritten, readers see its old values cast to the new types, or null where the cast fails.
    An interrupted backfill is always safe to rerun. If it has a ``name``, the rerun skips completed batches.
    """
    declared_schema = (
        StructType.fromDDL(return_schema)
        if isinstance(return_schema, str)
        else return_schema
    )
    if immutable_columns := [
        key
        for key in (ROW_ID, *dataset.partition_by)
        if field_type(declared_schema, key) is not None
    ]:
        raise ValueError(f"A backfill can't change {', '.join(immutable_columns)}.")
    dataset.recover()
    empty_df = dataset.read([])
    require_columns(empty_df, [ROW_ID])
    empty_df = empty_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in declared_schema}
    )
    target_schema = empty_df.schema
    error_column = make_unique_column_name(empty_df, "error")

    load_id_prefix = f"backfill {name} through "
    checkpoints = (
        []
        if name is None
        else [
            load_id.removeprefix(load_id_prefix)
            for load_id in dataset.loads(load_id_prefix)
        ]
    )
    error_parts = _list_error_parts(dataset.spark, errors_dir)[: len(checkpoints)]
    for partitions in _batch_partitions(
        dataset, max(checkpoints, default=""), step_bytes
    ):
        input_df = dataset.read(partitions).drop(*declared_schema.names)
        computed_df = apply_to_rows(
            input_df,
            function,
            declared_schema,
            ROW_ID,
            error_column=error_column,
            in_place=True,
        )
        staged_df = dataset.save_aside(
            computed_df.select(*map(quoted, target_schema.names), error_column)
        )
        failed_df = staged_df.filter(col(error_column).isNotNull()).select(
            ROW_ID, col(error_column).alias("error")
        )
        error_parts.append(f"errors-{uuid.uuid4().hex}")
        failed_df.hint("rebalance").write.parquet(
            storage.join_path(errors_dir, error_parts[-1])
        )
        _open_error_log(dataset.spark, errors_dir).append({"parts": error_parts})
        dataset.commit(
            target_schema,
            partitions,
            load_id=None if name is None else load_id_prefix + partitions[-1],
            gather=False,
        )
    dataset.adopt(target_schema)
    dataset.unify_types()


def _open_error_log(spark: SparkSession, errors_dir: str) -> CommitLog:
    """Open the error table's commit log. Its latest entry lists the table's directories, one per batch."""
    return CommitLog(spark, storage.join_path(errors_dir, "_tables"))


def _list_error_parts(spark: SparkSession, errors_dir: str) -> list[str]:
    _, entry = _open_error_log(spark, errors_dir).latest()
    return entry["parts"] if entry else []


def read_errors(spark: SparkSession, errors_dir: str) -> DataFrame:
    """Return ``exercise_id`` and ``error`` for each row that failed in the latest backfill."""
    paths = [
        storage.escape_glob(storage.join_path(errors_dir, part))
        for part in _list_error_parts(spark, errors_dir)
    ]
    return (
        spark.read.schema(_ERROR_SCHEMA).parquet(*paths)
        if paths
        else storage.create_local_df(spark, [], _ERROR_SCHEMA)
    )

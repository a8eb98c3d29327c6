"""Incremental loads that append to the dataset, so cost scales with the new data only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from forcelake import storage
from forcelake.plans.dataset import SOURCE_FILE, transform_for_tables
from forcelake.plans.transform import (
    ADDED_COLUMNS,
    KEY,
    MIN_YEAR,
    transform_measurements,
)
from forcelake.schemas import RESCUED_DATA_COLUMN, UPLOAD_SCHEMA, cast_to_declared_types
from forcelake.session import sql_settings
from forcelake.sinks.table import LOAD_COLUMN, PartitionedTable
from forcelake.sources.inference import DUPLICATE_KEY_SETTINGS
from forcelake.sources.json_folder import list_input_files, read_inferred

FILES_PER_BATCH = 20_000

# Metadata columns that each load adds to the source fields.
_LOAD_COLUMNS = (SOURCE_FILE, RESCUED_DATA_COLUMN, LOAD_COLUMN)
_RESERVED_COLUMNS = (*_LOAD_COLUMNS, *ADDED_COLUMNS, "start_time")
_LEDGER_PATH = "_ledger/files"
_LEDGER_SCHEMA = "file_path string, run_no int, step_no int"


def append_delivery(
    dataset: PartitionedTable,
    records_df: DataFrame,
    load_id: str,
    *,
    keep_key: bool = False,
) -> None:
    """Transform ``records_df`` and append it with new exercise IDs. The append is idempotent per ``load_id``."""
    dataset.append(
        transform_for_tables([dataset], records_df, keep_key=keep_key), load_id
    )


def initialize_schema(dataset: PartitionedTable) -> None:
    """Initialize a new dataset's schema with the known columns so that it can be read before its first load."""
    if dataset.schema() is None:
        empty_df = storage.create_local_df(dataset.spark, [], UPLOAD_SCHEMA)
        dataset.fit(
            transform_measurements(empty_df).withColumns(
                dict.fromkeys(_LOAD_COLUMNS, lit(""))
            )
        )


def append_uploads(
    dataset: PartitionedTable,
    input_dir: str,
    load_id: str,
    files: Sequence[str] | None = None,
) -> None:
    """Append all JSON files in ``input_dir``, or only the given ``files``, with schema evolution.

    No values are lost and no existing files are rewritten. Known fields keep their declared types, and mismatched
    values, such as ``"heavy"`` or a quoted number, are rescued into ``_misfits``. Other fields are widened as needed.
    Fields that collide with a reserved column get a suffix, so ``load_id`` becomes ``load_id_2``.
    """
    spark = dataset.spark
    declared_schema = StructType(
        [field for field in UPLOAD_SCHEMA if field.name != KEY]
    )
    records_df = read_inferred(
        spark,
        input_dir,
        files=files,
        file_column=SOURCE_FILE,
        reserved=_RESERVED_COLUMNS,
        raw=declared_schema,
        min_year=MIN_YEAR,
    )
    typed_df = cast_to_declared_types(records_df.drop(KEY), declared_schema).withColumn(
        KEY, lit(None)
    )
    with sql_settings(spark, DUPLICATE_KEY_SETTINGS):
        append_delivery(dataset, typed_df, load_id)


def load_new_files(
    dataset: PartitionedTable, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> int:
    """Append the input files that have not been loaded yet and return their count.

    Files are loaded in batches of about ``files_per_batch``, because Spark's readers need the paths on the
    driver. Each batch first records its files in a ledger inside the dataset; they count as loaded once its
    append commits. After an interrupted run, the next run reuses its run number and loads the remaining files.
    """
    spark = dataset.spark
    dataset.recover()
    initialize_schema(dataset)
    loaded_files_df = get_loaded_files(dataset)
    run_no = loaded_files_df.agg(F.max("run_no")).first()[0] or 1
    while dataset.has_load(f"run-{run_no}"):
        run_no += 1
    try:
        input_files_df = list_input_files(spark, input_dir).select("file_path")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND" or not storage.exists(
            spark, input_dir
        ):
            raise
        input_files_df = storage.create_local_df(spark, [], "file_path string")

    new_files_df = storage.materialize(
        input_files_df.join(loaded_files_df, "file_path", "left_anti"), "new-files"
    )
    n_files = new_files_df.count()
    n_batches = math.ceil(n_files / files_per_batch)
    for batch_index in range(n_batches):
        batch_df = new_files_df.filter(
            pmod(xxhash64("file_path"), lit(n_batches)) == batch_index
        )
        if files := [row.file_path for row in batch_df.collect()]:
            batch_no = _get_last_committed_batch(dataset) + 1
            entry_path = storage.join_path(
                dataset.path, _LEDGER_PATH, f"step_no={batch_no}"
            )
            batch_df.withColumn("run_no", lit(run_no)).write.mode("overwrite").parquet(
                entry_path
            )
            append_uploads(dataset, input_dir, _format_load_id(batch_no), files)
    dataset.mark_loaded(f"run-{run_no}")
    return n_files


def get_loaded_files(dataset: PartitionedTable) -> DataFrame:
    """Return ``file_path`` and ``run_no`` for every file loaded by :func:`load_new_files`."""
    last_batch_no = _get_last_committed_batch(dataset)
    if not last_batch_no:
        return storage.create_local_df(dataset.spark, [], _LEDGER_SCHEMA).drop(
            "step_no"
        )
    ledger_dir = storage.join_path(storage.escape_glob(dataset.path), _LEDGER_PATH)
    return (
        dataset.spark.read.schema(_LEDGER_SCHEMA)
        .parquet(ledger_dir)
        .filter(col("step_no") <= last_batch_no)
        .drop("step_no")
    )


def _format_load_id(batch_no: int) -> str:
    return f"files-{batch_no}"


def _get_last_committed_batch(dataset: PartitionedTable) -> int:
    pattern = storage.join_path(storage.escape_glob(dataset.path), _LEDGER_PATH, "*=*")
    entries = [
        entry_path.rpartition("/")[2].split("=")
        for entry_path in storage.glob_paths(dataset.spark, pattern)
    ]
    if any(key != "step_no" for key, _ in entries):
        raise RuntimeError(
            f"The ledger in {dataset.path} is of an older format; load into a new dataset."
        )
    last_batch_no = max((int(batch_no) for _, batch_no in entries), default=0)
    return (
        last_batch_no
        if not last_batch_no or dataset.has_load(_format_load_id(last_batch_no))
        else last_batch_no - 1
    )

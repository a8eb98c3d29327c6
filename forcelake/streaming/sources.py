"""File-based streaming sources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forcelake.schemas import UPLOAD_SCHEMA
from forcelake.session import batched_listing
from forcelake.sources import json_folder, log_store
from forcelake.sources.tables import read_table
from forcelake.storage import escape_glob, join_path, create_local_df
from forcelake.streaming.batches import FileStream

MAX_BATCH_BYTES = 64 * 1024**3


def _file_source_options(batch_bytes: int) -> dict[str, str]:
    """Cap batch size for backlogs and raise the max file age, as Spark by default skips files a week older than the newest."""
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}


def stream_parquet(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern."""
    return (
        spark.readStream.schema(schema)
        .options(**_file_source_options(batch_bytes))
        .parquet(pattern)
    )


def stream_tables(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read one or more tables with the same schema as a single stream."""
    pattern = join_path(escape_glob(data_dir), "{" + ",".join(names) + "}.parquet")
    return stream_parquet(spark, pattern, read_table(spark, data_dir, names[0]).schema)


def stream_uploads(
    spark: SparkSession,
    folder: str,
    schema: StructType = UPLOAD_SCHEMA,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream records from an upload folder, parsed the same way as ``json_folder.read_declared``."""
    options = {**json_folder.LISTING_OPTIONS, **_file_source_options(batch_bytes)}
    with batched_listing(spark):
        lines = spark.readStream.options(**options).text(json_folder.input_glob(folder))
    return json_folder.parse_with_schema(
        lines.withColumnRenamed("value", "line"), schema
    )


def stream_log_lines(spark: SparkSession, store: str, log_type: str) -> FileStream:
    """Stream lines from new driver logs of the given type, in the ``log_store.read_log_lines`` format."""
    read_lines = partial(log_store.lines_at, store=store)
    empty_df = create_local_df(
        spark, [], read_lines(create_local_df(spark, [], "object_key string")).schema
    )
    return FileStream(
        partial(log_store.list_logs, store=store, log_type=log_type),
        read_lines,
        empty_df,
    )

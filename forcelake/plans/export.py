"""Export each requesting user's records as one JSON Lines file in ``<output>/user_export/user=<id>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, regexp_extract, struct, to_json
from pyspark.sql.types import StructType

from forcelake.operators.joins import join_lookup
from forcelake.schemas import get_quoted_columns
from forcelake.session import batched_listing, sql_settings
from forcelake.sinks.layout import ONE_FILE, WRITE_SETTINGS, gather_by_keys
from forcelake.storage import escape_glob, join_path, materialize

EXPORT_NAME = "user_export"

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def get_requesting_users(requests_df: DataFrame) -> DataFrame:
    return requests_df.select("user_id").dropna().distinct()


def export_records(
    records_df: DataFrame, requests_df: DataFrame, output_dir: str
) -> None:
    """Overwrite the export with all raw records, including duplicates, for the users in ``requests_df``.

    Only those users' rows are shuffled. Each user's file is streamed by a single task, regardless of size.
    """
    requested_records_df = join_lookup(
        records_df,
        materialize(get_requesting_users(requests_df), "users"),
        "user_id",
        "left_semi",
    )
    lines_df = requested_records_df.select(
        col("user_id").alias("user"),
        to_json(struct(*get_quoted_columns(records_df)), _LOSSLESS_JSON_OPTIONS),
    )
    with sql_settings(records_df.sparkSession, WRITE_SETTINGS):
        writer = (
            gather_by_keys(lines_df, ["user"], ONE_FILE)
            .write.mode("overwrite")
            .partitionBy("user")
        )
        writer = writer.options(partitionOverwriteMode="static", maxRecordsPerFile="0")
        writer.text(join_path(output_dir, EXPORT_NAME))


def read_export(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """Read each exported ``record`` with its ``file`` path and the ``user`` parsed from that path."""
    with batched_listing(spark):
        reader = spark.read.option("recursiveFileLookup", True)
        lines_df = reader.text(join_path(escape_glob(output_dir), EXPORT_NAME))
    file_path = col("_metadata.file_path")
    user_id = regexp_extract(file_path, r"/user=([^/]+)/[^/]+\z", 1).cast("long")
    record = from_json("value", schema, _LOSSLESS_JSON_OPTIONS)
    return lines_df.select(
        user_id.alias("user"), file_path.alias("file"), record.alias("record")
    )

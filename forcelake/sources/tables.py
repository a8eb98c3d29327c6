"""Readers for the Parquet tables in a data directory, each a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forcelake.storage import escape_glob, join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(escape_glob(data_dir), f"{name}.parquet"))


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def read_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurement_resends")

"""Queries that run each operator against the measurements table in a data directory."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forcelake.functions import dates
from forcelake.functions.labels import clean_label
from forcelake.operators import columns
from forcelake.operators.indexed import from_indexed_frame, to_indexed_frame
from forcelake.operators.latest import get_latest_versions
from forcelake.operators.numbering import add_row_numbers
from forcelake.operators.rewrite_rules import apply_rewrite_rules
from forcelake.operators.row_function import apply_to_rows
from forcelake.operators.sampling import stratified_sample
from forcelake.plans.transform import MIN_YEAR, clean_measurements
from forcelake.sources.tables import read_measurements, read_table


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``startTime`` to ``start_time`` to match the dataset schema."""
    renamed_df = columns.rename_column(
        read_measurements(spark, data_dir), "startTime", "start_time"
    )
    return renamed_df.select("measurement_id", "start_time")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the partition columns, adding ``date`` and overwriting the source ``year``."""
    derived_df = columns.with_day_columns(
        read_measurements(spark, data_dir), "startTime"
    )
    return derived_df.select("measurement_id", "startTime", "year", "date")


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to every row, including duplicates."""
    with_ids_df = columns.assign_row_ids(
        read_measurements(spark, data_dir), "exercise_id"
    )
    return with_ids_df.select("exercise_id", "measurement_id")


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep measurements whose source ``year`` is at least ``MIN_YEAR``."""
    filtered_df = columns.filter_min_year(
        read_measurements(spark, data_dir), "year", MIN_YEAR
    )
    return filtered_df.select("measurement_id", "year")


def string_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date prefix of each start time, without validating it."""
    date_prefix = dates.date_prefix(col("startTime")).alias("day_text")
    return read_measurements(spark, data_dir).select(
        "measurement_id", "startTime", date_prefix
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date from each start time, returning null for invalid dates."""
    date = dates.start_day(col("startTime")).alias("date")
    return read_measurements(spark, data_dir).select("measurement_id", date)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each start time."""
    year = dates.start_year(col("startTime")).alias("year")
    return read_measurements(spark, data_dir).select("measurement_id", year)


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize exercise labels, mapping endurance tests to the plain force test."""
    label = clean_label(col("exercise_type")).alias("exercise_type")
    return read_measurements(spark, data_dir).select("measurement_id", label)


def append_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dataset's two constant attribute columns."""
    return columns.append_attributes(
        read_measurements(spark, data_dir).select("measurement_id", "exercise_type")
    )


def pandas_row_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the constant attributes with a row function, for comparison with :func:`append_attributes`."""

    def add_attributes(row: pd.Series) -> dict:
        return {"exercise_type": row["exercise_type"], "attr0": 0, "attr1": True}

    labels_df = read_measurements(spark, data_dir).select(
        "measurement_id", "exercise_type"
    )
    return apply_to_rows(
        labels_df, add_attributes, "exercise_type string, attr0 long, attr1 boolean"
    )


def row_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a tag and a null sample count for each record by applying a function to the full row."""

    def summarize_row(row: pd.Series) -> dict:
        serial = (row["device"] or {}).get("serial")
        samples = row["samples"]
        return {
            "tag": f"{'' if row.name is None else row.name}/{serial or ''}",
            "n_lost": None if samples is None else samples.count(None),
        }

    summary_df = apply_to_rows(
        read_measurements(spark, data_dir), summarize_row, "tag string, n_lost int"
    )
    return summary_df.select(
        "measurement_id", "retest_of", "weight_kg", "note", "tag", "n_lost"
    )


def pandas_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two columns from the indexed DataFrame, keeping the ``measurement_id`` index."""
    indexed_df = to_indexed_frame(read_measurements(spark, data_dir))
    return from_indexed_frame(
        indexed_df[["exercise_type", "weight_kg"]], keep_index=True
    )


def pandas_drop_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the same columns as :func:`pandas_index`, dropping the index."""
    return from_indexed_frame(
        to_indexed_frame(read_measurements(spark, data_dir))[
            ["exercise_type", "weight_kg"]
        ]
    )


def indexed_frame_roundtrip(
    spark: SparkSession, data_dir: str, keep_index: bool = True
) -> DataFrame:
    """Compute the sampling interval with pandas-style operations on the indexed DataFrame."""
    indexed_df = to_indexed_frame(read_measurements(spark, data_dir))
    rate = indexed_df["sample_rate_hz"]
    indexed_df["sample_interval_ms"] = 1000 / rate.where(rate > 0, None)
    return from_indexed_frame(
        indexed_df[["exercise_type", "year", "user_id", "sample_interval_ms"]],
        keep_index,
    )


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manually maintained rewrite rules, returning both the raw and rewritten labels."""
    raw_type = col("exercise_type").alias("raw_type")
    labels_df = read_measurements(spark, data_dir).select(
        "measurement_id", raw_type, "exercise_type"
    )
    return apply_rewrite_rules(
        labels_df, "exercise_type", read_table(spark, data_dir, "label_rules")
    )


def assign_stable_exercise_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive IDs to the cleaned measurements."""
    sort_columns = ["start_time", "measurement_id", "user_id"]
    cleaned_df = clean_measurements(read_measurements(spark, data_dir)).select(
        sort_columns
    )
    return add_row_numbers(cleaned_df, sort_columns, "exercise_id").select(
        "exercise_id", *sort_columns
    )


def dedup_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate measurements, keeping the most recently received version of each."""
    fields = ["startTime", "exercise_type", "year", "user_id"]
    versions_df = read_measurements(spark, data_dir).select(
        "measurement_id", *fields, "received_at"
    )
    return get_latest_versions(
        versions_df, "measurement_id", ["received_at", *fields], count_as="n_versions"
    )


def sample_by_exercise_type(
    spark: SparkSession, data_dir: str, share: float = 0.05, seed: int = 1
) -> DataFrame:
    """Return a deterministic stratified sample covering every exercise type, for testing row functions."""
    fields = ["measurement_id", "startTime", "year", "user_id"]
    measurements_df = read_measurements(spark, data_dir).select(
        "exercise_type", *fields
    )
    return stratified_sample(measurements_df, "exercise_type", share, seed).select(
        "exercise_type", "stratum_rows", *fields
    )

"""Audits of raw upload lines, provided as ``file_path`` and ``line`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType, StructType

from forcelake.functions.dates import format_year_month, utc_day
from forcelake.functions.json_lines import is_blank, is_input_file, parse_records
from forcelake.operators.columns import year_at_least
from forcelake.operators.joins import join_group_stats
from forcelake.operators.spread import spread
from forcelake.plans.transform import MIN_YEAR
from forcelake.storage import materialize

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"


def reconcile_files(lines_df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Count each file's lines and records by outcome, and flag whether the main job reads the file."""
    parsed_df = spread(lines_df).select(
        "file_path",
        is_blank(col("line")).alias("is_blank"),
        parse_records(col("line"), StructType().add("year", StringType())).alias(
            "records"
        ),
    )
    n_recent = array_size(
        F.filter("records", lambda record: year_at_least(record["year"], min_year))
    )
    is_input = is_input_file(col("file_path"))
    return (
        parsed_df.groupBy("file_path")
        .agg(
            count("*").alias("n_lines"),
            count_if("is_blank").alias("n_blank"),
            count_if(col("records").isNull()).alias("n_malformed"),
            coalesce(F.sum(array_size("records")), lit(0)).alias("n_records"),
            coalesce(F.sum(n_recent), lit(0)).alias("n_recent"),
        )
        .select(
            "file_path",
            is_input.alias("is_input"),
            "n_lines",
            "n_blank",
            "n_malformed",
            "n_records",
            when(is_input, col("n_recent")).otherwise(0).alias("n_kept"),
        )
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Find input files whose lines exactly match those of an earlier file, reported as ``original_path``.

    Files are compared by a 128-bit fingerprint of their numbered lines. It is aggregated from
    per-line hashes, which avoids collecting a large file in one task or comparing files pairwise.
    """
    fingerprint_cols = ["n_lines", "low", "high"]
    hash_aggs = [
        bit_xor(xxhash64(lit(name), "line_no", "line")).alias(name)
        for name in ("low", "high")
    ]
    fingerprints_df = (
        lines_df.filter(is_input_file(col("file_path")))
        .groupBy("file_path")
        .agg(
            count("*").alias("n_lines"),
            *hash_aggs,
            F.max("landed_at").alias("landed_at"),
        )
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    earliest_path = F.min(struct("landed_at", "file_path"))["file_path"]
    originals_df = fingerprints_df.groupBy(*fingerprint_cols).agg(
        earliest_path.alias("original_path"), count("*").alias("n_files")
    )
    duplicates_df = join_group_stats(
        fingerprints_df,
        originals_df.filter(col("n_files") > 1),
        fingerprint_cols,
        "inner",
    )
    return duplicates_df.filter(col("file_path") != col("original_path")).select(
        "file_path", "original_path", "n_lines"
    )


def count_field_types_by_month(lines_df: DataFrame) -> DataFrame:
    """Count records and files by ``landed_at`` month, top-level field and JSON type.

    One mismatched value changes a field's inferred type for the whole dataset; this shows when it arrived.
    """
    # 12 and "12" are identical when read as strings. Prefix every JSON string to distinguish them in one parse.
    prefixed_line = regexp_replace(
        "line", f"(?s){_JSON_STRING}", f'"{_STRING_PREFIX}$1"'
    )
    records_df = spread(lines_df.filter(is_input_file(col("file_path")))).select(
        format_year_month(utc_day(col("landed_at"))).alias("month"),
        "file_path",
        explode(
            parse_records(prefixed_line, MapType(StringType(), StringType()))
        ).alias("record"),
    )
    fields_df = records_df.select(
        "month", "file_path", explode("record").alias("marked_name", "value")
    )
    return (
        fields_df.groupBy(
            "month",
            "marked_name",
            _infer_json_type(col("value")).alias("kind"),
            "file_path",
        )
        .count()
        .groupBy("month", substr("marked_name", lit(2)).alias("field"), "kind")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_files"))
    )


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "text")
        .when(value.startswith("["), "list")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.contains(".") | value.contains("e") | value.contains("E"), "fraction"
        )
        .otherwise("integer")
    )

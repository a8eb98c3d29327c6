"""Readers for the folder where the apps upload JSON Lines files.

The input is every top-level ``*.json`` file, plus every file in a subfolder named ``*.json``.
Names that start with ``_`` or a dot are skipped. A folder with no matches raises an error.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forcelake.functions.json_lines import (
    is_malformed,
    may_contain_at_least,
    parse_records,
    to_permissive_schema,
    try_cast_field,
)
from forcelake.schemas import (
    UPLOAD_SCHEMA,
    iter_field_paths,
    with_mixed_types_as_variant,
)
from forcelake.session import batched_listing
from forcelake.sources.inference import (
    infer_record_type,
    to_parquet_compatible,
    disambiguate_field_names,
)
from forcelake.storage import (
    escape_glob,
    join_path,
    create_local_df,
    relative_file_path,
)

LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[^_.]*"}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def input_glob(folder: str) -> str:
    return join_path(escape_glob(folder), "[^_.]*.json")


def _input_paths(folder: str, files: Sequence[str] | None) -> list[str]:
    return (
        [input_glob(folder)]
        if files is None
        else [escape_glob(join_path(folder, name)) for name in files]
    )


def list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_path`` and ``n_bytes`` of each non-empty input file without opening it."""
    with batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .options(**LISTING_OPTIONS)
            .load(input_glob(folder))
        )
    return files_df.select(
        relative_file_path(spark, folder).alias("file_path"),
        col("length").alias("n_bytes"),
    )


def read_lines(
    spark: SparkSession, folder: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read unparsed ``(file_path, line)`` rows from all input files, or only from ``files`` under ``folder``."""
    with batched_listing(spark):
        lines_df = spark.read.options(**LISTING_OPTIONS).text(
            _input_paths(folder, files)
        )
    return lines_df.select(
        relative_file_path(spark, folder).alias("file_path"), col("value").alias("line")
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return non-blank lines that are not a JSON object or an array of objects. Loads skip them silently."""
    return lines_df.filter(is_malformed(col("line"))).select(
        "file_path", col("line").alias("corrupt_record")
    )


def _prefilter_by_min_year(
    lines_df: DataFrame, record_type: StructType, min_year: int | None
) -> DataFrame:
    year_fields = [name for name in record_type.names if name.lower() == "year"]
    if min_year is None or not year_fields:
        return lines_df
    return lines_df.filter(
        reduce(
            or_,
            [may_contain_at_least(col("line"), name, min_year) for name in year_fields],
        )
    )


def read_declared(
    spark: SparkSession,
    folder: str,
    schema: StructType = UPLOAD_SCHEMA,
    *,
    file_column: str | None = None,
    min_year: int | None = None,
) -> DataFrame:
    """Read one row per record using ``schema``, in a single pass over the files.

    A value of the wrong type becomes null without affecting the rest of its record. ``file_column``
    adds each record's relative file path. Every declared field is parsed, so declare only those needed.
    For callers that filter on ``year``, ``min_year`` drops lines that can't match before they are parsed.
    """
    return parse_with_schema(
        _prefilter_by_min_year(read_lines(spark, folder), schema, min_year),
        schema,
        file_column,
    )


def _parse_lines(
    lines_df: DataFrame, record_type: StructType, file_column: str | None
) -> DataFrame:
    extra_columns = [col("file_path").alias(file_column)] if file_column else []
    return lines_df.select(
        explode(parse_records(col("line"), record_type)).alias("_record"),
        *extra_columns,
    )


def parse_with_schema(
    lines_df: DataFrame, schema: StructType, file_column: str | None = None
) -> DataFrame:
    """Parse the ``line`` column into records using ``schema``. Also supports streaming DataFrames."""
    records_df = _parse_lines(lines_df, to_permissive_schema(schema), file_column)
    fields = [
        try_cast_field(col("_record")[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return records_df.select(*records_df.columns[1:], *fields)


def read_inferred(
    spark: SparkSession,
    folder: str,
    *,
    files: Sequence[str] | None = None,
    file_column: str | None = None,
    min_year: int | None = None,
    reserved: Collection[str] = (),
    raw: StructType | None = None,
) -> DataFrame:
    """Read one row per record using a schema inferred from all input, preserving unknown fields.

    Inference costs an extra pass over the files. ``files`` restricts the input to these paths relative to
    ``folder``; see :func:`read_declared` for ``file_column`` and ``min_year``. A field whose name differs
    from another only in case gets a suffix, as in ``note`` and ``Note_2``, and so does one that collides with
    ``file_column`` or a ``reserved`` column. Fields that ``raw`` declares with a non-string type are
    returned as variants if their values have mixed types, for ``schemas.cast_to_declared_types`` to resolve.
    """
    lines_df = read_lines(spark, folder, files)
    # Read the year as a string, since a double can't distinguish the integer 2019 from 2019.0.
    double_year = StructField("year", DoubleType())
    string_year = StructField("year", StringType())
    inferred = StructType(
        [
            string_year if field == double_year else field
            for field in to_parquet_compatible(infer_record_type(lines_df)[0])
        ]
    )
    record_type = with_mixed_types_as_variant(inferred, raw)
    records_df = _parse_lines(
        _prefilter_by_min_year(lines_df, record_type, min_year),
        record_type,
        file_column,
    )
    renamed_type = disambiguate_field_names(
        record_type, UPLOAD_SCHEMA, [*reserved, *records_df.columns[1:]]
    )
    return records_df.withColumn("_record", col("_record").cast(renamed_type)).select(
        "_record.*", *records_df.columns[1:]
    )


def infer_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer the schema of all input, preserving field names. Adds ``_corrupt_record`` if any line is malformed."""
    record_type, any_malformed = infer_record_type(read_lines(spark, folder))
    if not any_malformed:
        return record_type
    return StructType(
        [field for field in record_type if field.name != _CORRUPT_RECORD_COLUMN]
    ).add(_CORRUPT_RECORD_COLUMN, StringType())


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the ``path`` and ``data_type`` of every field, including nested fields."""
    rows = [
        (path, dtype.simpleString().split("<")[0].split("(")[0])
        for path, dtype in iter_field_paths(schema)
    ]
    return create_local_df(spark, rows, "path string, data_type string")

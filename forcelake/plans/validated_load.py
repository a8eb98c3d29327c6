"""Load with validation, quarantining and reporting the invalid lines that the main job silently drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when
from pyspark.sql.types import StructType

from forcelake.functions.dates import start_day, whole_number
from forcelake.functions.json_lines import (
    parse_records,
    to_permissive_schema,
    try_cast_field,
)
from forcelake.plans.dataset import SOURCE_FILE, open_dataset
from forcelake.plans.transform import KEY, MIN_YEAR, transform_measurements
from forcelake.schemas import UPLOAD_SCHEMA
from forcelake.session import sql_settings
from forcelake.sinks.layout import WRITE_SETTINGS
from forcelake.sources.json_folder import read_lines
from forcelake.storage import escape_glob, join_path, materialize

QUARANTINE_NAME = "quarantine"
REPORT_NAME = "load_report"

LOADED = "loaded"
BEFORE_CUTOFF = "before_cutoff"


def classify_items(
    lines_df: DataFrame, schema: StructType = UPLOAD_SCHEMA, min_year: int = MIN_YEAR
) -> DataFrame:
    """Return one row per record or malformed line, with its ``outcome`` and typed fields.

    The outcome is the first match among ``malformed``, ``bad_id``, ``bad_year``, ``bad_date``,
    ``before_cutoff`` and ``loaded``. Only the first four keep their raw ``line``.
    """
    records = parse_records(col("line"), to_permissive_schema(schema))
    items_df = lines_df.select(
        "file_path",
        "line",
        explode(coalesce(records, array(lit(None)))).alias("_record"),
    )
    typed_cols = [
        try_cast_field(col("_record")[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    year = whole_number(col("year").cast("string"), "double")
    outcome = (
        when(col("_is_malformed"), "malformed")
        .when(col(KEY).isNull(), "bad_id")
        .when(year.isNull(), "bad_year")
        .when(start_day(col("startTime")).isNull(), "bad_date")
        .when(year < min_year, BEFORE_CUTOFF)
        .otherwise(LOADED)
    )
    return (
        items_df.select(
            "file_path",
            "line",
            col("_record").isNull().alias("_is_malformed"),
            *typed_cols,
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "line", when(~col("outcome").isin(LOADED, BEFORE_CUTOFF), col("line"))
        )
        .drop("_is_malformed")
    )


def run_validated_load(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    schema: StructType = UPLOAD_SCHEMA,
    min_year: int = MIN_YEAR,
) -> DataFrame:
    """Overwrite the dataset, the quarantine and the load report in ``output_folder``, and return the report.

    The report counts items by file and outcome. The JSON is parsed once and materialized in shared
    scratch space, from which each of the three outputs reads only the columns it needs.
    """
    with sql_settings(spark, WRITE_SETTINGS):
        items_df = materialize(
            classify_items(read_lines(spark, input_folder), schema, min_year), "items"
        )
    valid_df = items_df.filter(col("outcome") == LOADED).select(
        *schema.names, col("file_path").alias(SOURCE_FILE)
    )
    open_dataset(spark, output_folder).overwrite(
        transform_measurements(valid_df, min_year=min_year)
    )

    rejected_df = items_df.filter(col("line").isNotNull()).select(
        "file_path", "line", "outcome"
    )
    rejected_df.hint("rebalance").write.mode("overwrite").parquet(
        join_path(output_folder, QUARANTINE_NAME)
    )

    report_df = items_df.groupBy("file_path", "outcome").agg(
        count("*").alias("n_items")
    )
    report_df.write.mode("overwrite").parquet(join_path(output_folder, REPORT_NAME))
    return spark.read.schema(report_df.schema).parquet(
        join_path(escape_glob(output_folder), REPORT_NAME)
    )

"""Main job: convert a directory of uploaded JSON into a Parquet dataset with one file per date partition.

spark-submit --py-files forcelake.zip forcelake/__main__.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forcelake.plans.dataset import open_dataset
from forcelake.plans.transform import MIN_YEAR, transform_measurements
from forcelake.session import build_session
from forcelake.sinks.layout import ONE_FILE
from forcelake.sinks.table import PartitionedTable
from forcelake.sources.json_folder import read_declared, read_inferred

# Prefixes of the job's progress messages, in order. ``runs.outcomes`` searches the logs for them.
SESSION_OPENED = "session opened"
READING = "reading and transforming"
WRITING = "writing output"
FINISHED = "job finished"
PROGRESS_STEPS = (SESSION_OPENED, READING, WRITING, FINISHED)


def run_main_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    schema: StructType | None = None,
    row_limit: int | None = ONE_FILE,
    transform: Callable[[DataFrame], DataFrame] = transform_measurements,
    progress: Callable[[str], None] = lambda message: None,
) -> PartitionedTable:
    """Read all uploads, transform them and overwrite the dataset in ``output_dir``.

    The schema is inferred by default, so new fields reach the dataset without a code change. Passing a
    ``schema``, such as ``UPLOAD_SCHEMA``, skips the inference pass and drops undeclared fields.
    The job has one shuffle. It overwrites the entire dataset, so it is safe to rerun after a failure.
    Pass a custom ``transform`` to use other cutoffs or a row function; with the default transform,
    the minimum year filter is pushed down to the scan.

    Each date partition is written to one file by a single task. If partitions are too large for that, pass a
    ``row_limit`` to split them across tasks, at the cost of materializing the parsed rows to count them.
    """
    progress(f"{READING} input from {input_dir}")
    min_year = MIN_YEAR if transform is transform_measurements else None
    if schema is None:
        records_df = read_inferred(spark, input_dir, min_year=min_year)
    else:
        records_df = read_declared(spark, input_dir, schema, min_year=min_year)
    transformed_df = transform(records_df)
    dataset = open_dataset(spark, output_dir, row_limit)
    progress(f"{WRITING} files")
    dataset.overwrite(transformed_df)
    progress(f"{FINISHED}, output at {output_dir}")
    return dataset


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="forcelake",
        description="Turn a folder of JSON measurements into Parquet, partitioned by year and date.",
    )
    parser.add_argument(
        "input_folder", help="folder or URI with *.json files of JSON Lines"
    )
    parser.add_argument(
        "output_folder", help="folder or URI in which measurements_data is replaced"
    )
    args = parser.parse_args(argv)

    def log_progress(message: str) -> None:
        print(message, flush=True)

    with build_session("forcelake") as spark:
        log_progress(f"{SESSION_OPENED}, Spark {spark.version}")
        run_main_job(
            spark, args.input_folder, args.output_folder, progress=log_progress
        )

"""CLI for everything except the main job: additional loads, dataset maintenance and reports.

python -m forcelake.jobs --help
spark-submit --py-files forcelake.zip forcelake/jobs.py JOB ARGUMENTS
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forcelake.analytics import queries as analytics
from forcelake.models import queries as models
from forcelake.plans import (
    backfill,
    export,
    incremental,
    maintenance,
    restore_ids,
    shared_upkeep,
)
from forcelake.plans.dataset import open_dataset
from forcelake.plans.main_job import run_main_job
from forcelake.plans.releases import VersionedDataset
from forcelake.plans.shared_dataset import SharedDataset
from forcelake.plans.validated_load import run_validated_load
from forcelake.quality import queries as quality
from forcelake.runs import log_archive
from forcelake.runs import queries as runs
from forcelake.session import build_session
from forcelake.sinks import catalog
from forcelake.sinks.layout import ONE_FILE, ROW_LIMIT
from forcelake.streaming.ingest import start_main_job
from forcelake.streaming.sources import stream_uploads

Report = Callable[[SparkSession, str], DataFrame]


def load_split(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    row_limit: int | str = ROW_LIMIT,
) -> None:
    """Run the main job, splitting date partitions that exceed the row limit across multiple tasks and files."""
    run_main_job(
        spark, input_folder, output_folder, row_limit=int(row_limit), progress=print
    )


def load_validated(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Overwrite the dataset as the main job does, but quarantine invalid records with a rejection reason."""
    report = run_validated_load(spark, input_folder, output_folder)
    report.groupBy("outcome").agg(F.sum("n_items").alias("n_items")).orderBy(
        "outcome"
    ).show()


def load_new(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Incrementally append the JSON files that previous runs of this job have not loaded."""
    print(
        f"loaded {incremental.load_new_files(open_dataset(spark, output_folder), input_folder)} new file(s)"
    )


def watch(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream new JSON files into the dataset: indefinitely with an interval like '1 minute', else until caught up."""
    start_main_job(
        stream_uploads(spark, input_folder), output_folder, checkpoint, interval
    ).awaitTermination()


def reload_days(spark: SparkSession, delivery: str, output_folder: str) -> None:
    """Overwrite only the date partitions present in a Parquet delivery."""
    maintenance.overwrite_date_partitions(
        open_dataset(spark, output_folder),
        spark.read.parquet(delivery),
        source=delivery,
    )


def merge(spark: SparkSession, delivery: str, output_folder: str) -> None:
    """Upsert a Parquet delivery into the dataset, keeping the latest version of each measurement."""
    maintenance.upsert_delivery(
        open_dataset(spark, output_folder),
        spark.read.parquet(delivery),
        source=delivery,
    )


def erase(spark: SparkSession, requests: str, output_folder: str) -> None:
    """Delete all dataset rows for the users listed in a Parquet table with a user_id column."""
    maintenance.erase_users(
        open_dataset(spark, output_folder), spark.read.parquet(requests)
    )


def export_users(
    spark: SparkSession, records: str, requests: str, output_folder: str
) -> None:
    """Export Parquet records to one JSON Lines file per user listed in a Parquet table of requests."""
    export.export_records(
        spark.read.parquet(records), spark.read.parquet(requests), output_folder
    )


def repair(spark: SparkSession, output_folder: str) -> None:
    """Move undated rows to the correct date partition if their start time parses in an alternative format."""
    maintenance.repair_undated(open_dataset(spark, output_folder))


def compact(
    spark: SparkSession, output_folder: str, row_limit: str | None = None
) -> None:
    """Compact each date partition into a single file, or into multiple files capped at the row limit."""
    folders = maintenance.compact(
        open_dataset(spark, output_folder), int(row_limit) if row_limit else ONE_FILE
    )
    print(f"compacted {len(folders)} folder(s)")


def unify_types(spark: SparkSession, output_folder: str) -> None:
    """Rewrite date partitions with files that predate a column type change, so any Parquet reader can read them."""
    print(f"rewrote {len(open_dataset(spark, output_folder).unify_types())} folder(s)")


def backfill_columns(
    spark: SparkSession,
    output_folder: str,
    function: str,
    columns: str,
    errors_folder: str,
    name: str | None = None,
) -> None:
    """Backfill columns (given as 'a double, b long') by applying a function (given as module:name) to every row."""
    dataset = open_dataset(spark, output_folder)
    backfill.backfill(
        dataset, pkgutil.resolve_name(function), columns, errors_folder, name
    )
    print(f"failed on {backfill.read_errors(spark, errors_folder).count()} row(s)")


def restore_keys(spark: SparkSession, records: str, output_folder: str) -> None:
    """Restore measurement_id for dataset rows with an unambiguous match in a Parquet table of raw records."""
    restore_ids.restore_ids(
        open_dataset(spark, output_folder), spark.read.parquet(records)
    )


def append_shared(spark: SparkSession, delivery: str, output_folder: str) -> None:
    """Idempotently append a Parquet delivery to a dataset that may have concurrent writers."""
    version = SharedDataset(spark, output_folder).append(
        spark.read.parquet(delivery), name=delivery
    )
    print(f"the delivery is in version {version.number}")


def reload_shared(spark: SparkSession, delivery: str, output_folder: str) -> None:
    """Atomically overwrite the date partitions of a shared dataset that are present in a Parquet delivery."""
    version = SharedDataset(spark, output_folder).append(
        spark.read.parquet(delivery), replace_days=True
    )
    print(f"the delivery is in version {version.number}")


def tidy_shared(spark: SparkSession, output_folder: str) -> None:
    """Repair undated rows and compact small files in a shared dataset without blocking concurrent loads."""
    dataset = SharedDataset(spark, output_folder)
    shared_upkeep.repair_undated(dataset)
    print(f"version {shared_upkeep.compact(dataset).number} is tidy")


def remove_shared_users(spark: SparkSession, requests: str, output_folder: str) -> None:
    """Delete the users in a Parquet table from a shared dataset, and list folders that may still contain their data."""
    dataset = SharedDataset(spark, output_folder)
    version = shared_upkeep.remove_users(dataset, spark.read.parquet(requests))
    print(f"version {version.number} has none of the users")
    if unused_folders := dataset.unused_folders():
        print(
            "to complete the erasure, delete these folders while no writer is running:",
            *unused_folders,
            sep="\n",
        )


def archive_logs(spark: SparkSession, job_runs: str, store: str, archive: str) -> None:
    """Archive driver log entries for the finished runs in a Parquet table, skipping logs already archived."""
    finished_runs_df = log_archive.filter_finished_runs(spark.read.parquet(job_runs))
    log_archive.archive_logs(
        log_archive.open_archive(spark, archive), finished_runs_df, store
    )


def release(spark: SparkSession, delivery: str, output_folder: str) -> None:
    """Write a Parquet delivery as a new version of a versioned dataset, and make it live if it passes validation."""
    action = VersionedDataset(spark, output_folder).load(spark.read.parquet(delivery))
    print(
        f"{action.outcome} {action.n_loaded} row(s); version {action.live_version} is live"
    )


def roll_back(spark: SparkSession, output_folder: str) -> None:
    """Roll back a versioned dataset to its previous live version."""
    action = VersionedDataset(spark, output_folder).roll_back()
    print(f"{action.outcome}; version {action.live_version} is live")


def publish(spark: SparkSession, output_folder: str, table_name: str) -> None:
    """Create or refresh a catalog table over the dataset."""
    catalog.publish_table(open_dataset(spark, output_folder), table_name)


DATASET_JOBS = (
    load_split,
    load_validated,
    load_new,
    watch,
    reload_days,
    merge,
    export_users,
    erase,
    repair,
    compact,
    unify_types,
    backfill_columns,
    restore_keys,
    append_shared,
    reload_shared,
    tidy_shared,
    remove_shared_users,
    archive_logs,
    release,
    roll_back,
    publish,
)

REPORTS: tuple[Report, ...] = tuple(
    function
    for module in (quality, analytics, models, runs)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
)


def write_report(
    report: Report, spark: SparkSession, data_dir: str, result_folder: str
) -> None:
    """Run a report on a folder of tables and write it as Parquet. The result folder must not already exist."""
    report(spark, data_dir).write.parquet(result_folder)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and report, using each function's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="forcelake.jobs",
        description="Load, maintain and analyse the measurements.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for func, job in [
        *zip(DATASET_JOBS, DATASET_JOBS),
        *[(report, partial(write_report, report)) for report in REPORTS],
    ]:
        help_text = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", default=parameter.default
                )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    options.job(
        spark, **{name: value for name, value in vars(options).items() if name != "job"}
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    with build_session("forcelake") as spark:
        run(spark, options)


if __name__ == "__main__":
    main()

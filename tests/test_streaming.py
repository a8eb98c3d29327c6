"""Run each stream on edge cases in randomly ordered batches, with a mid-batch failure and a batch replay.

The result must match the equivalent batch SQL query over the full input.
"""

from __future__ import annotations

import random
import shutil
from functools import partial, reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from forcelake.plans import maintenance
from forcelake.plans.dataset import open_dataset
from forcelake.sources.archive import unpack_logs, unpack_uploads
from forcelake.sources.tables import read_measurements, read_table
from forcelake.streaming import duckdb_sql, ingest, summaries
from forcelake.streaming.sources import stream_log_lines, stream_parquet, stream_uploads
from tests.faults import stop_after
from tests.support import (
    assert_matches_sql,
    data_file_mtimes,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    parse_utc,
    values,
)

N_DELIVERIES = 3


class StreamRunner:
    """Runs a streaming query repeatedly with the same input, output and checkpoint directories."""

    def __init__(self, base_dir: Path, start, open_stream):
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.checkpoint = base_dir / "checkpoint"
        self.inbox.mkdir()
        self._start = start
        self._open_stream = open_stream

    def run(self) -> None:
        self._start(
            self._open_stream(str(self.inbox)), self.output, str(self.checkpoint)
        ).awaitTermination()

    def run_until_stopped(self, n_steps: int) -> None:
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_after(
            n_steps
        ):
            self.run()

    def run_and_forget_the_commit(self, base_dir: Path) -> None:
        """Run, then switch to a checkpoint copy without the last commit to simulate a crash just before it."""
        self.run()
        last_batch_id = max(
            int(path.name) for path in (self.checkpoint / "commits").glob("[0-9]*")
        )

        def ignore_last_commit(directory, names):
            return [
                name
                for name in names
                if Path(directory).name == "commits"
                and name.strip(".crc") == str(last_batch_id)
            ]

        self.checkpoint = shutil.copytree(
            self.checkpoint, base_dir / "earlier-checkpoint", ignore=ignore_last_commit
        )


def replay_with_faults(
    runner: StreamRunner, write_batch, base_dir: Path, stop_at: int | None
) -> None:
    write_batch(0)
    runner.run()
    write_batch(1)
    if stop_at:
        runner.run_until_stopped(stop_at)
    runner.run_and_forget_the_commit(base_dir)
    write_batch(2)
    runner.run()
    runner.run()


def replay_measurements(
    spark, data_dir, base_dir, start, stop_at, tables=("measurements",)
) -> str:
    schema = read_measurements(spark, data_dir).schema
    runner = StreamRunner(
        base_dir, start, lambda input_dir: stream_parquet(spark, input_dir, schema)
    )

    def write_batch(batch_index: int) -> None:
        for name in tables:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            row_order = random.Random(0).sample(range(table.num_rows), table.num_rows)
            pq.write_table(
                table.take(row_order[batch_index::N_DELIVERIES]),
                runner.inbox / f"{name}-{batch_index}.parquet",
            )

    replay_with_faults(runner, write_batch, base_dir, stop_at)
    return runner.output


def is_in_delivery(column: str, batch_index: int):
    return pmod(F.hash(column), lit(N_DELIVERIES)) == batch_index


def test_main_job_stream(spark, small_dir, tmp_path):
    lines_df = read_table(spark, small_dir, "measurement_lines")
    runner = StreamRunner(
        tmp_path,
        ingest.start_main_job,
        lambda input_dir: stream_uploads(spark, input_dir),
    )
    replay_with_faults(
        runner,
        lambda n: unpack_uploads(
            lines_df.filter(is_in_delivery("file_path", n)), str(runner.inbox)
        ),
        tmp_path,
        3,
    )
    dataset = open_dataset(spark, runner.output)
    maintenance.compact(dataset)
    output_df = dataset.read()
    columns = [
        "start_time",
        "date",
        "year",
        "exercise_type",
        "user_id",
        "attr0",
        "attr1",
    ]
    assert_matches_sql(
        output_df.select(columns), small_dir, duckdb_sql.STREAMED_RECORDS_SQL
    )
    assert len(set(values(output_df, "exercise_id"))) == output_df.count()


def test_routing_stream(spark, awkward_dir, tmp_path):
    output_path = replay_measurements(
        spark, awkward_dir, tmp_path, ingest.start_routing, stop_at=9
    )
    tables = {
        name: table.read()
        for name, table in ingest.get_route_tables(spark, output_path).items()
    }
    for name, output_df in tables.items():
        assert set(values(output_df, "route")) == set(ingest.ROUTE_TABLES[name])
    output_df = reduce(DataFrame.unionByName, tables.values())
    counts_df = output_df.groupBy("route", "date").agg(count("*").alias("n_rows"))
    assert_matches_sql(counts_df, awkward_dir, duckdb_sql.ROUTED_ROWS_SQL)
    assert len(set(values(output_df, "exercise_id"))) == output_df.count()


def test_dedup_stream(spark, awkward_dir, tmp_path):
    output_path = replay_measurements(
        spark, awkward_dir, tmp_path, ingest.start_dedup, stop_at=None
    )
    assert_matches_sql(
        ingest.read_deduplicated(spark, output_path),
        awkward_dir,
        duckdb_sql.DISTINCT_UPLOADS_SQL,
    )


@pytest.mark.parametrize(
    ("start", "read", "sql", "tables"),
    [
        (
            summaries.start_daily_counts,
            summaries.read_summary,
            duckdb_sql.DAILY_COUNTS_SQL,
            ["measurements"],
        ),
        (
            partial(summaries.start_user_status, batches_per_fold=2),
            summaries.read_user_status,
            duckdb_sql.USER_STATUS_SQL,
            ["measurements", "measurement_resends"],
        ),
        (
            summaries.start_upload_sessions,
            summaries.read_summary,
            duckdb_sql.UPLOAD_SESSIONS_SQL,
            ["measurements"],
        ),
    ],
    ids=["daily_counts", "user_status", "upload_sessions"],
)
def test_summary_streams(spark, awkward_dir, tmp_path, start, read, sql, tables):
    output_path = replay_measurements(
        spark, awkward_dir, tmp_path, start, stop_at=2, tables=tables
    )
    assert_matches_sql(read(spark, output_path), awkward_dir, sql)


def test_log_watch_stream(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "driver_logs")
    runner = StreamRunner(
        tmp_path,
        summaries.start_log_watch,
        lambda input_dir: stream_log_lines(spark, input_dir, "stderr"),
    )
    replay_with_faults(
        runner,
        lambda n: unpack_logs(
            logs_df.filter(is_in_delivery("object_key", n)), str(runner.inbox)
        ),
        tmp_path,
        2,
    )
    assert_matches_sql(
        summaries.read_hours_with_errors(spark, runner.output),
        awkward_dir,
        duckdb_sql.HOURLY_ERRORS_SQL,
    )


def test_late_upload_merges_sessions_across_days_without_rewriting_other_partitions(
    spark, tmp_path
):
    schema = make_measurements_df(spark, []).schema
    runner = StreamRunner(
        tmp_path,
        summaries.start_upload_sessions,
        lambda input_dir: stream_parquet(spark, input_dir, schema),
    )

    def ingest_batch(*timestamps: str) -> None:
        uploads = [
            make_measurement(device={"serial": "D1"}, received_at=parse_utc(ts))
            for ts in timestamps
        ]
        make_measurements_df(spark, uploads).write.mode("append").parquet(
            str(runner.inbox)
        )
        runner.run()

    may_2_timestamps = [
        f"2019-05-02 {hour:02}:{minute}:00" for hour in range(24) for minute in (20, 50)
    ]
    ingest_batch(
        "2019-04-01 12:00:00",
        "2019-05-01 23:20:00",
        *may_2_timestamps,
        "2019-05-03 00:20:00",
        "2019-06-01 12:00:00",
    )
    assert values(summaries.read_summary(spark, runner.output), "n_rows") == [
        1,
        1,
        1,
        49,
    ]
    unaffected_mtimes = {
        name: mtime
        for name, mtime in data_file_mtimes(runner.output).items()
        if "2019-05" not in name
    }

    ingest_batch("2019-05-01 23:50:00")
    merged_df = summaries.read_summary(spark, runner.output).filter("n_rows > 1")
    assert collect_sorted_rows(merged_df) == [
        ("D1", parse_utc("2019-05-01 23:20:00"), parse_utc("2019-05-03 00:20:00"), 51)
    ]
    assert summaries.read_summary(spark, runner.output).count() == 3
    assert data_file_mtimes(runner.output).items() > unaffected_mtimes.items()


def test_user_status_batch_preserves_existing_files_until_compaction(spark, tmp_path):
    schema = make_measurements_df(spark, []).schema
    start = partial(summaries.start_user_status, batches_per_fold=3)
    runner = StreamRunner(
        tmp_path, start, lambda input_dir: stream_parquet(spark, input_dir, schema)
    )

    def ingest_batch(n_users: int) -> dict:
        uploads = [make_measurement(user_id=user_id) for user_id in range(n_users)]
        make_measurements_df(spark, uploads).write.mode("append").parquet(
            str(runner.inbox)
        )
        runner.run()
        return data_file_mtimes(runner.output)

    initial_mtimes = ingest_batch(200)
    assert ingest_batch(100).items() > initial_mtimes.items()
    assert (
        values(summaries.read_user_status(spark, runner.output), "n_rows")
        == [1] * 100 + [2] * 100
    )
    ingest_batch(100)
    assert (
        values(summaries.summary_table(spark, runner.output).read(), "n_rows")
        == [1] * 100 + [3] * 100
    )
    ingest_batch(200)
    summaries.compact_user_status(spark, runner.output)
    assert values(spark.read.parquet(runner.output), "n_rows") == [2] * 100 + [4] * 100

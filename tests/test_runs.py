"""Tests for job run reports. The log lines are synthetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import col, format_string, lit, timestamp_seconds

from forcelake.runs import queries
from forcelake.runs.duckdb_sql import DAILY_CONCURRENCY_SQL, OVERLAPPING_RUNS_SQL
from forcelake.runs.load import compute_daily_concurrency
from forcelake.runs.overlaps import find_overlapping_runs
from forcelake.runs.templates import count_lines_by_template
from forcelake.sources.log_store import split_log_lines
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.support import assert_matches_sql, collect_sorted_rows, parse_utc, values


@pytest.mark.parametrize("blocks", [2, 13])
def test_sweep_line_results_match_sql_across_blocks(spark, awkward_dir, blocks):
    runs_df = read_table(spark, awkward_dir, "job_runs")
    assert_matches_sql(
        find_overlapping_runs(runs_df, blocks), awkward_dir, OVERLAPPING_RUNS_SQL
    )
    assert_matches_sql(
        compute_daily_concurrency(runs_df, blocks), awkward_dir, DAILY_CONCURRENCY_SQL
    )


def test_overlap_detection_scales_without_pairwise_join(spark):
    runs_df = spark.range(200_000).select(
        format_string("run %06d", "id").alias("job_run_id"),
        lit("same").alias("output_path"),
        timestamp_seconds(lit(0)).alias("created_at"),
        timestamp_seconds(col("id") + 1).alias("ended_at"),
    )
    result_df = (
        find_overlapping_runs(runs_df).groupBy("n_overlaps", "first_other_run").count()
    )
    assert collect_sorted_rows(result_df) == [
        (199_999, "run 000000", 199_999),
        (199_999, "run 000001", 1),
    ]


def test_templates_mask_variable_tokens_and_flag_new_messages(spark):
    timestamp = "20/01/01 10:00:00"
    bodies = [
        f"{timestamp} INFO Board: task {n} done  in {n}ms on host-{n}\n"
        f"{timestamp} WARN Pool: lease of {owner} expired\n"
        f"{timestamp} INFO Plan: columns {' '.join(f'c{i}' for i in range(1 + 3000 * n))}\n"
        f"{timestamp} INFO Board: task {n + 9} done in 1ms on host-1\n\n"
        for n, owner in enumerate(["ada", "bo", "cy"])
    ]
    bodies[2] += f"{timestamp} WARN Pool: lease was stolen\n\tat a.B.c(B.java:7)"
    start = parse_utc("2020-01-01 00:00:00")
    logs = [
        (
            f"logs/applications/a/jobs/r{n}/SPARK_DRIVER/stderr.gz",
            start + dt.timedelta(n),
            body,
        )
        for n, body in enumerate(bodies)
    ]
    result_df = count_lines_by_template(
        split_log_lines(
            create_local_df(
                spark, logs, "object_key string, modified_at timestamp, body string"
            )
        )
    )

    assert collect_sorted_rows(
        result_df.filter("job_run_id = 'r2'"),
        "logger",
        "template",
        "n_lines",
        "n_runs",
        "is_new",
    ) == [
        (None, "at <*>", 1, 1, True),
        ("Board", "task <*> done in <*> on <*>", 2, 3, False),
        ("Plan", "columns <*>", 1, 3, False),
        ("Pool", "lease of <*> expired", 1, 3, False),
        ("Pool", "lease was stolen", 1, 1, True),
    ]
    assert (
        collect_sorted_rows(
            result_df.filter("job_run_id = 'r0'"), "first_seen_at", "is_new"
        )
        == [(start, True)] * 3
    )


def test_templates_preserve_exception_names_and_merge_literals_into_wildcards(spark):
    causes = [
        f"Caused by: a.{name}"
        for name in ("OneException", "TwoException", "S3Exception:", "HeapError")
    ]
    body = "\n".join(
        [*causes, "output at /tmp/a", "output at (unset)", "output at /tmp/b"]
    )
    logs = [
        (
            "logs/applications/a/jobs/r/SPARK_DRIVER/stderr.gz",
            parse_utc("2020-01-01"),
            body,
        )
    ]
    logs_df = create_local_df(
        spark, logs, "object_key string, modified_at timestamp, body string"
    )
    line_counts = dict(
        collect_sorted_rows(
            count_lines_by_template(split_log_lines(logs_df)), "template", "n_lines"
        )
    )
    assert line_counts == {**dict.fromkeys(causes, 1), "output at <*>": 3}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_small_template_set_covers_all_non_blank_lines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = queries.log_message_templates(spark, data_dir)
    lines_df = split_log_lines(read_table(spark, data_dir, "driver_logs")).filter(
        col("line").rlike(r"\S")
    )
    assert sum(values(result_df, "n_lines")) == lines_df.count()
    n_templates = (
        result_df.select("log_type", "level", "logger", "template").distinct().count()
    )
    assert n_templates == result_df.filter("is_new").count() < 50

"""Tests for fetching logs by key, listing them on the executors, and archiving them. All logs are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re

import pytest

from forcelake.functions.log_lines import ENTRY_HEADER_PATTERN
from forcelake.runs import log_archive
from forcelake.sources import files, log_store
from forcelake.storage import create_local_df
from forcelake.streaming import summaries
from forcelake.streaming.sources import stream_log_lines
from tests.faults import interrupt_at_each_step
from tests.support import (
    data_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
    parse_utc,
    values,
    write_log,
)

ERROR = "20/02/29 10:00:00 ERROR Writer: disk full\n"
HIDDEN_NAMES = [
    ("app", "r1"),
    ("app", "_r"),
    ("_app", ".r"),
    (".app", "_r=1"),
    ("a p*[p]", "100%+é"),
]


def make_runs_df(spark, *run_keys):
    return create_local_df(spark, run_keys, "application_id string, job_run_id string")


def write_text(
    store, run_id: str, log_type: str, text: str, app_id: str = "app"
) -> None:
    write_log(store, run_id, log_type, gzip.compress(text.encode()), app_id)


def test_fetch_logs_opens_only_the_requested_file(spark, tmp_path):
    write_text(tmp_path, "r1", "stdout", "wanted")
    for run_id, log_type in (("r2", "stdout"), ("r1", "stderr")):
        write_log(tmp_path, run_id, log_type, b"reading this would fail")
    logs_df = log_store.fetch_logs(make_runs_df(spark, ("app", "r1")), str(tmp_path))
    assert (
        values(logs_df, "log_text") == ["wanted"]
        and not logs_df.inputFiles()
        and "Join" not in get_executed_plan(logs_df)
    )


def test_invalid_key_does_not_resolve_to_another_log(spark, tmp_path):
    write_text(tmp_path, "r1", "stdout", "of r1")
    (tmp_path / "logs/applications/app/jobs/folder/SPARK_DRIVER/stdout.gz").mkdir(
        parents=True
    )
    run_ids = [
        "folder",
        "folder/../r1",
        "./r1",
        "r1/",
        "",
        None,
        "R1",
        "r1/SPARK_DRIVER/stdout.gz",
        "x" * 300,
        "r1\0",
    ]
    logs_df = log_store.fetch_logs(
        make_runs_df(spark, *[("app", run_id) for run_id in run_ids]), str(tmp_path)
    )
    assert values(logs_df, "log_text") == [""] * len(run_ids)


def test_truncated_log_raises_error(spark, tmp_path):
    write_log(tmp_path, "r1", "stdout", gzip.compress(b"a whole log")[:-6])
    with pytest.raises(Exception, match="Failed to read .*r1/SPARK_DRIVER/stdout.gz"):
        log_store.read_log_lines(spark, str(tmp_path)).collect()


def test_batch_reads_hidden_and_special_character_paths(spark, tmp_path):
    log_keys = sorted(
        (*run_key, log_type)
        for run_key in HIDDEN_NAMES
        for log_type in ("_gc", ".out", "stdout")
    )
    for app_id, run_id, log_type in log_keys:
        write_text(tmp_path, run_id, log_type, f"{run_id} {log_type}", app_id)
    for non_log_path in (
        "README",
        "other/jobs",
        "app/jobs/r9/SPARK_DRIVER",
        "app/jobs/r1/SPARK_DRIVER/.gz",
    ):
        (tmp_path / "logs/applications" / non_log_path).parent.mkdir(
            parents=True, exist_ok=True
        )
        (tmp_path / "logs/applications" / non_log_path).write_text("no log")
    assert collect_sorted_rows(log_store.read_log_lines(spark, str(tmp_path))) == [
        (*key, " ".join(key[1:])) for key in log_keys
    ]
    logs_df = log_store.fetch_logs(
        make_runs_df(spark, *HIDDEN_NAMES), str(tmp_path), "_gc"
    )
    assert collect_sorted_rows(logs_df) == sorted(
        (app_id, run_id, f"{run_id} _gc") for app_id, run_id in HIDDEN_NAMES
    )


def test_stream_reads_hidden_and_special_character_paths_exactly_once(spark, tmp_path):
    store = tmp_path / "store"
    output_path = str(tmp_path / "output")
    for run_keys in ([], HIDDEN_NAMES[:2], HIDDEN_NAMES[2:]):
        for app_id, run_id in run_keys:
            write_text(store, run_id, "stderr", ERROR, app_id)
        source = stream_log_lines(spark, str(store), "stderr")
        summaries.start_log_watch(
            source, output_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    error_counts = dict(
        collect_sorted_rows(
            summaries.read_hours_with_errors(spark, output_path),
            "application_id",
            "n_errors",
        )
    )
    assert error_counts == {"app": 2, "_app": 1, ".app": 1, "a p*[p]": 1}


def test_replayed_batch_excludes_newly_arrived_logs(spark, tmp_path):
    source = stream_log_lines(spark, str(tmp_path), "stderr")
    checkpoint = str(tmp_path / "checkpoint")
    for run_id in ("r1", "r2"):
        write_text(tmp_path, run_id, "stderr", ERROR)
        assert values(source.batch(spark, checkpoint, 0), "job_run_id") == ["r1"]
    assert (
        values(source.batch(spark, checkpoint, 1), "job_run_id") == ["r2"]
        and source.batch(spark, checkpoint, 2) is None
    )


def test_large_log_is_chunked_at_line_boundaries():
    text = "x" * ((4 << 20) - 1) + "\r\n" + "line\r" * (1 << 20) + "end"
    chunks = list(
        files.runs_of_lines(io.TextIOWrapper(io.BytesIO(text.encode()), newline=""))
    )
    assert "".join(chunks) == text and [chunk[-2:] for chunk in chunks] == [
        "\r\n",
        "e\r",
        "nd",
    ]


def test_header_pattern_matches_only_valid_dates():
    valid_dates = {
        (dt.date(2000, 1, 1) + dt.timedelta(days)).strftime("%y/%m/%d")
        for days in range(36_525)
    }
    candidates = (
        f"{year:02}/{month:02}/{day:02}"
        for year in range(100)
        for month in range(14)
        for day in range(33)
    )
    assert {
        day
        for day in candidates
        if re.match(ENTRY_HEADER_PATTERN, f"{day} 00:00:00 INFO A: ")
    } == valid_dates


def test_stack_traces_are_grouped_with_their_log_entry(spark, tmp_path):
    trace = "\tat Writer.flush\r\n\r\n21/02/29 10:00:00 INFO Clock: no such day\r"
    write_text(
        tmp_path,
        "_r",
        "stderr",
        f"banner\n\n{ERROR}{trace}{ERROR}20/03/01 00:00:01 WARN A: \n\n",
    )
    keys_df = create_local_df(
        spark,
        [("app", "_r", "stderr")],
        "application_id string, job_run_id string, log_type string",
    )
    error_header = parse_utc("2020-02-29 10:00:00"), "ERROR", "Writer"
    assert [
        row[3:]
        for row in collect_sorted_rows(
            log_archive.fetch_entries(keys_df, str(tmp_path))
        )
    ] == [
        (1, None, None, None, "banner"),
        (2, None, None, None, ""),
        (
            3,
            *error_header,
            "disk full\n\tat Writer.flush\n\n21/02/29 10:00:00 INFO Clock: no such day",
        ),
        (4, *error_header, "disk full"),
        (5, parse_utc("2020-03-01 00:00:01"), "WARN", "A", "\n"),
    ]


def test_archiving_is_idempotent_and_does_not_reread_logs(spark, tmp_path):
    archive = log_archive.open_archive(spark, str(tmp_path / "archive"))
    runs_df = make_runs_df(spark, ("app", "r1"), ("app", "r1"), ("app", "r2"))
    write_text(tmp_path, "r1", "stdout", "one\ntwo\n")
    write_log(tmp_path, "r3", "stdout", b"reading this would fail")
    log_archive.archive_logs(archive, runs_df, str(tmp_path))
    write_log(tmp_path, "r1", "stdout", b"reading this would fail")
    write_text(tmp_path, "r2", "_gc=1", "late")
    log_archive.archive_logs(archive, runs_df, str(tmp_path), ["stdout", "_gc=1"])
    mtimes_before = data_file_mtimes(archive.path)
    log_archive.archive_logs(archive, runs_df, str(tmp_path), ["stdout", "_gc=1"])
    assert data_file_mtimes(archive.path) == mtimes_before
    assert collect_sorted_rows(archive.read(), "job_run_id", "log_type", "message") == [
        ("r1", "stdout", "one"),
        ("r1", "stdout", "two"),
        ("r2", "_gc=1", "late"),
    ]


def test_archiving_recovers_from_interruption_at_any_step(spark, tmp_path):
    for log_type in log_archive.LOG_TYPES:
        write_text(tmp_path, "r1", log_type, ERROR)

    def run_job(archive) -> None:
        log_archive.archive_logs(
            archive, make_runs_df(spark, ("app", "r1")), str(tmp_path)
        )

    for archive in interrupt_at_each_step(
        lambda case: log_archive.open_archive(spark, str(tmp_path / str(case))), run_job
    ):
        run_job(archive)
        assert values(archive.read(), "log_type") == ["stderr", "stdout"]

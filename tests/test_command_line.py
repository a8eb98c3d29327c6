"""End-to-end tests that run jobs through the command-line interface."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from forcelake import jobs
from forcelake.plans.dataset import open_dataset
from forcelake.plans.shared_dataset import SharedDataset
from tests.support import (
    data_file_mtimes,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    parse_utc,
    values,
    write_lines,
    write_log,
)


@pytest.fixture
def run(spark):
    def run_job(*args: str | Path) -> None:
        jobs.run(spark, jobs.build_parser().parse_args(map(str, args)))

    return run_job


def test_help_describes_every_job():
    help_text = " ".join(jobs.build_parser().format_help().split())
    for job in (*jobs.DATASET_JOBS, *jobs.REPORTS):
        assert f"{job.__name__.replace('_', '-')} {job.__doc__.split()[0]}" in help_text


def test_load_compact_erase_and_publish(spark, run, tmp_path, capsys):
    for user_id in (1, 2, 3):
        write_lines(
            tmp_path / f"in/{user_id}.json",
            [make_measurement(user_id, user_id=user_id)],
        )
        run("load-new", tmp_path / "in", tmp_path / "out")
    run("compact", tmp_path / "out")
    assert len(data_file_mtimes(tmp_path / "out/measurements_data")) == 1
    assert capsys.readouterr().out.splitlines() == ["loaded 1 new file(s)"] * 3 + [
        "compacted 1 folder(s)"
    ]

    spark.range(2, 3).toDF("user_id").write.parquet(str(tmp_path / "requests"))
    run("erase", tmp_path / "requests", tmp_path / "out")
    run("publish", tmp_path / "out", "loaded_by_hand")
    assert values(spark.table("loaded_by_hand"), "user_id") == [1, 3]


@pytest.mark.parametrize(
    ("job", "kept"), [("merge", [(1, 20), (2, 10)]), ("reload-days", [(1, 20)])]
)
def test_second_delivery_upserts_rows_or_overwrites_partitions(
    spark, run, tmp_path, job, kept
):
    for user_id, measurement_ids in ((10, [1, 2]), (20, [1])):
        records = [
            make_measurement(
                n, user_id=user_id, received_at=parse_utc(f"2019-03-{user_id}")
            )
            for n in measurement_ids
        ]
        make_measurements_df(spark, records).write.parquet(str(tmp_path / str(user_id)))
        run(job, tmp_path / str(user_id), tmp_path / "out")
    assert (
        collect_sorted_rows(
            open_dataset(spark, str(tmp_path / "out")).read(),
            "measurement_id",
            "user_id",
        )
        == kept
    )


def test_validated_and_streaming_loads_keep_only_valid_records(
    spark, run, tmp_path, capsys
):
    # The malformed line is synthetic test data.
    write_lines(tmp_path / "in/a.json", [make_measurement(user_id=5), "{broken"])
    run("load-validated", tmp_path / "in", tmp_path / "checked")
    run("watch", tmp_path / "in", tmp_path / "streamed", tmp_path / "checkpoint")
    assert "malformed" in capsys.readouterr().out
    for output_dir in ("checked", "streamed"):
        assert values(
            open_dataset(spark, str(tmp_path / output_dir)).read(), "user_id"
        ) == [5]


def test_report_is_saved_and_never_overwrites_existing_output(
    spark, run, small_dir, tmp_path
):
    run("audit-label-rewrite", small_dir, tmp_path / "labels")
    assert ("METER_ENDURANCE", "METER") in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "labels")), "raw_type", "clean_type"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("audit-start-times", small_dir, tmp_path / "labels")


def test_split_load_repair_and_compact_with_row_limit(spark, run, tmp_path):
    write_lines(
        tmp_path / "in/a.json",
        [make_measurement(n, "2019-05-01" if n else "1.5.2019") for n in range(9)],
    )
    run("load-split", tmp_path / "in", tmp_path / "out", "--row-limit", "4")
    assert len(data_file_mtimes(tmp_path / "out/measurements_data")) >= 3
    run("repair", tmp_path / "out")
    run("compact", tmp_path / "out", "--row-limit", "9")
    dataset = open_dataset(spark, str(tmp_path / "out"))
    assert len(dataset.read(["year=2019/date=2019-05-01"]).inputFiles()) == 1
    assert dataset.read().filter("date IS NOT NULL").count() == 9


def test_release_roll_back_and_export(spark, run, tmp_path, capsys):
    make_measurements_df(spark, [make_measurement(user_id=5)]).write.parquet(
        str(tmp_path / "delivery")
    )
    for _ in range(2):
        run("release", tmp_path / "delivery", tmp_path / "out")
    run("roll-back", tmp_path / "out")
    assert capsys.readouterr().out.splitlines()[-1] == "rolled_back; version 1 is live"
    run(
        "export-users",
        tmp_path / "delivery",
        tmp_path / "delivery",
        tmp_path / "export",
    )
    assert len(list(tmp_path.glob("export/user_export/user=5/part-*"))) == 1


def test_backfill_restore_keys_and_unify_types(spark, run, tmp_path, capsys):
    records = [
        make_measurement(7, samples=[1, 2], sample_rate_hz=4),
        make_measurement(8, samples=[], sample_rate_hz=4),
    ]
    write_lines(tmp_path / "in/a.json", records)
    make_measurements_df(spark, records).write.parquet(str(tmp_path / "raw"))
    run("load-new", tmp_path / "in", tmp_path / "out")
    function_path = "forcelake.operators.attributes:curve_attributes"
    run(
        "backfill-columns",
        tmp_path / "out",
        function_path,
        "attr0 double, attr1 double",
        tmp_path / "out",
    )
    run("restore-keys", tmp_path / "raw", tmp_path / "out")
    run("unify-types", tmp_path / "out")
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "failed on 1 row(s)",
        "rewrote 0 folder(s)",
    ]
    output_df = spark.read.parquet(str(tmp_path / "out/measurements_data"))
    assert collect_sorted_rows(output_df, "measurement_id", "attr0", "attr1") == [
        (7, 1.5, 0.5),
        (8, None, None),
    ]


def test_append_shared_and_archive_logs_are_idempotent(spark, run, tmp_path):
    make_measurements_df(spark, [make_measurement(user_id=5)]).write.parquet(
        str(tmp_path / "delivery")
    )
    runs_sql = "VALUES ('app', 'r1', 'FAILED'), ('app', 'r2', 'RUNNING') AS runs(application_id, job_run_id, state)"
    spark.sql(runs_sql).write.parquet(str(tmp_path / "runs"))
    for run_id in ("r1", "r2"):
        write_log(tmp_path / "store", run_id, "stdout", gzip.compress(run_id.encode()))
    for _ in range(2):
        run("append-shared", tmp_path / "delivery", tmp_path / "out")
        run("archive-logs", tmp_path / "runs", tmp_path / "store", tmp_path / "archive")
    assert values(SharedDataset(spark, str(tmp_path / "out")).read(), "user_id") == [5]
    assert values(spark.read.parquet(str(tmp_path / "archive")), "message") == ["r1"]

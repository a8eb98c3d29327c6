"""A writer's tasks keep their size as the table grows, and a busy day shares its task with no other."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql.functions import col, count_distinct, lit, reflect, spark_partition_id

from forcelake.analytics import curves
from forcelake.plans import queries as plans
from forcelake.plans.transform import clean_measurements
from forcelake.session import sql_settings
from forcelake.sinks import queries as sinks
from forcelake.sinks.table import PartitionedTable
from forcelake.storage import create_local_df
from forcelake.streaming import queries as streaming
from tests.support import (
    data_file_mtimes,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    parse_utc,
    values,
)

HOT_KEY_ROWS = 60


@pytest.fixture
def task_sizes(monkeypatch) -> list[int]:
    """The rows of each task of each write to a table."""
    sizes, save = [], PartitionedTable._save

    def watched_save(table, given, mode, **options):
        sizes.extend(values(given.groupBy(spark_partition_id()).count(), "count"))
        save(table, given, mode, **options)

    monkeypatch.setattr(PartitionedTable, "_save", watched_save)
    return sizes


@pytest.fixture(scope="module")
def busy_day_dir(spark, tmp_path_factory) -> str:
    """Two deliveries, each with one busy day among many quiet ones, and a request to erase one user."""
    folder = tmp_path_factory.mktemp("busy-day")
    for number, (name, year) in enumerate(
        [("measurements", 2019), ("measurement_resends", 2020)]
    ):
        times = [
            parse_utc(f"{year}-03-01T10:00") + dt.timedelta(days)
            for days in [*[0] * HOT_KEY_ROWS, *range(1, 41)]
        ]
        records = [
            make_measurement(
                i,
                at.isoformat(),
                user_id=i % 7,
                received_at=at,
                samples=[i, 2],
                sample_rate_hz=10,
            )
            for i, at in enumerate(times, 1000 * number)
        ]
        make_measurements_df(spark, records).write.parquet(
            str(folder / f"{name}.parquet")
        )
    create_local_df(spark, [(3,)], "user_id long").write.parquet(
        str(folder / "erasure_requests.parquet")
    )
    return str(folder)


def test_more_rows_take_more_tasks_and_no_more_files(spark, tmp_path, task_sizes):
    n_keys = 40 * spark.sparkContext.defaultParallelism
    given = spark.range(10 * n_keys).select("id", (col("id") % n_keys).alias("part"))
    table = PartitionedTable(spark, str(tmp_path), ["part"])
    with sql_settings(spark, {"spark.forcelake.taskRows": "100"}):
        table.overwrite(given)
    assert max(task_sizes) <= 300
    assert len(data_file_mtimes(table.path)) == n_keys and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(given)


@pytest.mark.parametrize(
    "job",
    [
        plans.restore_measurement_ids,
        plans.overwrite_touched_days,
        sinks.sink_overwrite,
        streaming.stream_route_late_rows,
        sinks.publish_catalog_table,
        plans.upsert_resent_measurements,
        plans.backfill_row_attributes,
        plans.erase_users_from_dataset,
        plans.etl_concurrent_loads,
        plans.etl_rerun_overwrite,
        plans.read_date_range,
        plans.reload_shared_days,
        plans.repair_undated_rows,
        plans.remove_users_from_shared,
    ],
    ids=lambda job: job.__name__,
)
def test_busy_day_has_a_task_to_itself(spark, busy_day_dir, monkeypatch, job):
    sizes, gathered = [], PartitionedTable.gathered

    def watched_gathered(table, given):
        dealt = gathered(table, given)
        sizes.extend(values(dealt.groupBy(spark_partition_id()).count(), "count"))
        return dealt

    monkeypatch.setattr(PartitionedTable, "gathered", watched_gathered)
    with sql_settings(spark, {"spark.forcelake.taskRows": "20"}):
        job(spark, busy_day_dir)
    assert max(sizes) == HOT_KEY_ROWS


def test_few_long_curves_are_shared_among_tasks_by_their_samples(
    spark, tmp_path, task_sizes
):
    given = [*[list(range(i, i + 50)) for i in range(200)], [], None]
    cleaned = clean_measurements(
        make_measurements_df(
            spark, [make_measurement(i, samples=s) for i, s in enumerate(given)]
        )
    )
    table = PartitionedTable(spark, str(tmp_path), row_limit=2000)
    curves.write_sample_rows(cleaned, table)
    assert sum(task_sizes) == 10_000 and max(task_sizes) < 2 * table.row_limit
    assert len(data_file_mtimes(table.path)) < 10
    expected = curves.explode_samples(cleaned)
    assert collect_sorted_rows(table.read(), *expected.columns) == collect_sorted_rows(
        expected
    )


def test_task_with_one_day_writes_its_first_rows_before_it_has_read_its_last(
    spark, tmp_path
):
    read_at = reflect(lit("java.lang.System"), lit("currentTimeMillis")).cast("long")
    given = spark.range(0, 20_000, 1, 1).select(
        "id", (col("id") % 1).alias("part"), read_at.alias("read_at")
    )
    table = PartitionedTable(spark, str(tmp_path), ["part"], row_limit=500)
    table.overwrite(given, gather=False)
    written_at = [
        file.stat().st_mtime * 1000 for file in tmp_path.glob("part=0/*.parquet")
    ]
    assert len(written_at) == 40 and values(table.read(), "id") == list(range(20_000))
    assert sorted(written_at)[20] < max(values(table.read(), "read_at"))


@pytest.mark.parametrize(
    "job",
    [
        sinks.sink_overwrite,
        plans.overwrite_touched_days,
        streaming.stream_route_late_rows,
        sinks.publish_catalog_table,
        plans.etl_concurrent_loads,
        plans.etl_rerun_overwrite,
        plans.read_date_range,
        plans.reload_shared_days,
        plans.repair_undated_rows,
        plans.upsert_resent_measurements,
    ],
    ids=lambda job: job.__name__,
)
def test_busy_day_is_not_sorted_on_its_way_to_its_file(
    spark, busy_day_dir, monkeypatch, job
):
    write_plans, save = [], PartitionedTable._save

    def watched_save(table, given, mode, **options):
        session = given.sparkSession
        name = f"planned_{uuid.uuid4().hex}"
        given.limit(0).write.partitionBy(*table.partition_by).saveAsTable(name)
        explained = session.sql(
            f"EXPLAIN INSERT INTO {name} BY NAME SELECT * FROM {{given}}", given=given
        )
        write_plans.append(explained.first().plan)
        session.sql(f"DROP TABLE {name}")
        save(table, given, mode, **options)

    monkeypatch.setattr(PartitionedTable, "_save", watched_save)
    job(spark, busy_day_dir)
    assert write_plans and all(
        "WriteFiles" in plan and "Sort [" not in plan for plan in write_plans
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.backfill_row_attributes,
        plans.erase_users_from_dataset,
        plans.remove_users_from_shared,
    ],
    ids=lambda job: job.__name__,
)
def test_rewriting_task_takes_few_files_however_large_a_cores_share_is(
    spark, tmp_path, monkeypatch, job
):
    for name in ("measurements", "measurement_resends"):
        records = [
            make_measurement(
                i,
                f"2019-03-0{i // 2 + 1}T10:00:00Z",
                user_id=i % 2,
                samples=[i, 2],
                sample_rate_hz=10,
            )
            for i in range(8)
        ]
        make_measurements_df(spark, records).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    create_local_df(spark, [(1,)], "user_id long").write.parquet(
        str(tmp_path / "erasure_requests.parquet")
    )
    n_days = []
    write = PartitionedTable._write
    save = PartitionedTable._save

    def watched_save(table, given, mode, **options):
        n_days.extend(
            values(
                given.groupBy(spark_partition_id()).agg(
                    count_distinct("date").alias("n")
                ),
                "n",
            )
        )
        save(table, given, mode, **options)

    def watched_write(table, given, mode, gather=True, **options):
        monkeypatch.setattr(PartitionedTable, "_save", save if gather else watched_save)
        write(table, given, mode, gather, **options)

    monkeypatch.setattr(PartitionedTable, "_write", watched_write)
    # Spark counts 128 kB for opening a file, so this leaves room for one file in a task.
    with sql_settings(
        spark,
        {"spark.sql.files.minPartitionNum": "1", "spark.forcelake.taskBytes": "128k"},
    ):
        job(spark, str(tmp_path))
    assert max(n_days) == 1

"""Tests for commits that mix partition appends and overwrites, and for concurrent writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest import mock

import pyarrow.parquet as pq
import pytest

from forcelake import storage
from forcelake.plans import maintenance
from forcelake.plans.dataset import open_dataset
from forcelake.plans.releases import VersionedDataset
from forcelake.plans.shared_dataset import SharedDataset
from forcelake.plans.transform import transform_measurements
from forcelake.sinks.journal import CommitConflictError, CommitLog
from forcelake.sinks.table import PartitionedTable
from forcelake.storage import create_local_df
from tests.faults import Stopped, interrupt_at_each_step, stop_after
from tests.support import (
    data_file_mtimes,
    make_measurement,
    make_measurements_df,
    get_executed_plan,
    collect_sorted_rows,
    parse_utc,
    values,
)

ROWS_BEFORE = [(1, 1), (1, 2), (2, 3), (3, 4)]
ROWS_AFTER = [(1, 2), (1, 10), (2, 3), (2, 20), (4, 40)]


def make_df(spark, records):
    return create_local_df(spark, records, "part int, value long")


def create_populated_table(spark, path) -> PartitionedTable:
    table = PartitionedTable(spark, str(path / "a table [1] 100%"), ["part"])
    table.overwrite(make_df(spark, ROWS_BEFORE))
    return table


def change(table: PartitionedTable) -> None:
    """Overwrite and append to partition 1, append to partition 2, clear partition 3 and create partition 4."""
    table.recover()
    if not table.has_load("change"):
        retained_df = table.save_aside(table.read(["part=1"]).filter("value = 2"))
        new_df = make_df(table.spark, [(1, 10), (2, 20), (4, 40)])
        table.commit(
            retained_df.schema, ["part=1", "part=3"], added=new_df, load_id="change"
        )


def test_mixed_commit_is_atomic_when_interrupted_at_any_step(spark, tmp_path):
    for table in interrupt_at_each_step(
        lambda case: create_populated_table(spark, tmp_path / str(case)), change
    ):
        oldest_file = min(
            (mtime, name)
            for name, mtime in data_file_mtimes(table.path).items()
            if name.startswith("part=2")
        )
        table.recover()
        assert collect_sorted_rows(table.read()) in (ROWS_BEFORE, ROWS_AFTER)
        change(table)
        assert (
            collect_sorted_rows(table.read()) == ROWS_AFTER
            and data_file_mtimes(table.path)[oldest_file[1]] == oldest_file[0]
        )


def test_mixed_commit_recovers_from_interruption_between_file_moves(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    original_move_files = storage.move_files

    def move_first_file_then_fail(session, source, target, files):
        original_move_files(session, source, target, [min(files)])
        raise Stopped

    with pytest.raises(Stopped), mock.patch.object(
        storage, "move_files", move_first_file_then_fail
    ):
        change(table)
    table.recover()
    assert collect_sorted_rows(table.read()) == ROWS_AFTER


def test_uncommitted_staged_rows_can_be_cleared(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    with pytest.raises(Stopped), stop_after(1):
        change(table)
    table.clear_saved_rows()
    assert sum(
        pq.ParquetFile(file).metadata.num_rows for file in tmp_path.rglob("*.parquet")
    ) == len(ROWS_BEFORE)


def count_rows_written(dataset: PartitionedTable, mtimes_before: dict) -> int:
    root = Path(dataset.path.removeprefix("file:"))
    return sum(
        pq.ParquetFile(root / name).metadata.num_rows
        for name in data_file_mtimes(root).keys() - mtimes_before.keys()
    )


def test_repair_rewrites_only_undated_rows(spark, tmp_path):
    start_times = ["2019-05-01"] * 50 + ["2019-5-1", "2.5.2019", "never"]
    dataset = open_dataset(spark, str(tmp_path))
    dataset.overwrite(
        transform_measurements(
            make_measurements_df(
                spark, [make_measurement(1, start_time) for start_time in start_times]
            )
        )
    )
    mtimes_before = data_file_mtimes(dataset.path)
    maintenance.repair_undated(dataset)
    assert (
        count_rows_written(dataset, mtimes_before) == 3
        and dataset.read().filter("date IS NOT NULL").count() == 52
    )
    assert (
        data_file_mtimes(dataset.path).items()
        > {
            name: mtime for name, mtime in mtimes_before.items() if "=2019" in name
        }.items()
    )


def test_insert_only_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    dataset = open_dataset(spark, str(tmp_path))
    received_at = parse_utc("2019-06-01")
    maintenance.upsert_delivery(
        dataset,
        make_measurements_df(
            spark, [make_measurement(n, received_at=received_at) for n in range(9)]
        ),
        "a",
    )
    mtimes_before = data_file_mtimes(dataset.path)
    maintenance.upsert_delivery(
        dataset,
        make_measurements_df(spark, [make_measurement(9, received_at=received_at)]),
        "b",
    )
    assert count_rows_written(dataset, mtimes_before) == 1 and values(
        dataset.read(), "measurement_id"
    ) == list(range(10))


def test_split_layout_evaluates_expensive_input_once_and_does_not_materialize_scans(
    spark, tmp_path
):
    n_rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_processed.add(len(batch))
            yield batch

    input_df = make_df(spark, [(min(value, 3), value) for value in range(40)])
    table = PartitionedTable(spark, str(tmp_path), ["part"], row_limit=10)
    table.overwrite(input_df.mapInArrow(count_rows, input_df.schema))
    assert n_rows_processed.value == 40 and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(input_df)
    assert sorted(
        table.gathered(table.read().filter("value > 0")).inputFiles()
    ) == sorted(table.read().inputFiles())


def test_exactly_one_concurrent_commit_succeeds_per_version(spark, tmp_path):
    n_writers = 8
    barrier = Barrier(n_writers)

    def try_commit(version: int, writer_id: int) -> bool:
        barrier.wait()
        try:
            CommitLog(spark, str(tmp_path)).commit(version, {"writer": writer_id})
        except CommitConflictError:
            return False
        return True

    with ThreadPoolExecutor(n_writers) as pool:
        for version in range(1, 11):
            succeeded = list(
                pool.map(try_commit, [version] * n_writers, range(n_writers))
            )
            assert sum(succeeded) == 1 and CommitLog(spark, str(tmp_path)).latest() == (
                version,
                {"writer": succeeded.index(True)},
            )
    assert len(list(tmp_path.iterdir())) == 10


def test_rename_based_commit_rejects_duplicate_version(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.journal.link./mount", tmp_path.as_uri())
    commit_log = CommitLog(session, "viewfs://journal/mount/entries")
    commit_log.commit(1, {"writer": 1})
    with pytest.raises(CommitConflictError):
        commit_log.commit(1, {"writer": 2})
    assert commit_log.latest() == (1, {"writer": 1})


def make_batch_df(spark, *user_ids: int):
    return make_measurements_df(
        spark, [make_measurement(user_id=user_id) for user_id in user_ids]
    )


def test_conflicting_load_has_no_effect_and_retries_without_rewriting_files(
    spark, tmp_path
):
    first_writer = SharedDataset(spark, str(tmp_path))
    second_writer = SharedDataset(spark.newSession(), str(tmp_path))
    pending_commits = first_writer.write(
        make_batch_df(spark, 1, 2)
    ), second_writer.write(make_batch_df(second_writer.spark, 3))
    with pytest.raises(FileNotFoundError):
        first_writer.read()
    assert first_writer.commit(pending_commits[0]).number == 1
    snapshot_df = first_writer.read()
    mtimes_before = data_file_mtimes(tmp_path)
    with pytest.raises(CommitConflictError):
        second_writer.commit(pending_commits[1])
    assert values(second_writer.read(), "user_id") == [1, 2]
    for _ in range(2):
        assert (
            second_writer.commit(second_writer.rebase(pending_commits[1])).number == 2
        )
    assert values(first_writer.read(), "user_id") == [1, 2, 3] and values(
        snapshot_df, "user_id"
    ) == [1, 2]
    assert (
        len(set(values(first_writer.read(), "exercise_id"))) == 3
        and data_file_mtimes(tmp_path) == mtimes_before
    )
    plan = get_executed_plan(first_writer.read().filter("date = '2019-03-04'"))
    assert (
        plan.count("FileScan") == plan.count("PartitionFilters: [isnotnull(date") == 1
    )


def test_concurrent_appends_do_not_lose_or_duplicate_rows(spark, tmp_path):
    barrier = Barrier(4)

    def append_batch(user_id: int) -> int:
        session = spark.newSession()
        batch_df = make_batch_df(session, user_id, user_id)
        barrier.wait()
        return (
            SharedDataset(session, str(tmp_path))
            .append(batch_df, name=f"user {user_id}")
            .number
        )

    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(append_batch, [1, 2, 3, 3])) == {1, 2, 3}
    result_df = SharedDataset(spark, str(tmp_path)).read()
    assert (
        values(result_df, "user_id") == [1, 1, 2, 2, 3, 3]
        and len(set(values(result_df, "exercise_id"))) == 6
    )


def test_interrupted_writer_does_not_expose_uncommitted_rows_or_block_others(
    spark, tmp_path
):
    def append_batch(dataset: SharedDataset) -> None:
        dataset.append(make_batch_df(spark, 1), name="stopped")

    for dataset in interrupt_at_each_step(
        lambda case: SharedDataset(spark, str(tmp_path / str(case))), append_batch
    ):
        was_committed = dataset.live_version().number == 1
        dataset.append(make_batch_df(spark, 2))
        assert values(dataset.read(), "user_id") == ([1, 2] if was_committed else [2])
        append_batch(dataset)
        assert values(dataset.read(), "user_id") == [1, 2]


def test_shared_dataset_supports_empty_loads_and_schema_evolution(spark, tmp_path):
    dataset = SharedDataset(spark, str(tmp_path))
    assert dataset.append(make_batch_df(spark)).number == 1 and dataset.read().isEmpty()
    dataset.append(make_batch_df(spark, 1).selectExpr("*", "20L AS temp_c"))
    dataset.append(
        make_batch_df(spark, 2).selectExpr(
            "*", "20.5D AS temp_c", "'mine' AS load_token"
        )
    )
    assert collect_sorted_rows(dataset.read(), "user_id", "temp_c", "load_token") == [
        (1, 20.0, None),
        (2, 20.5, "mine"),
    ]


def test_conflicting_release_fails_and_leaves_live_version_intact(spark, tmp_path):
    slow_writer = VersionedDataset(spark, str(tmp_path))
    fast_writer = VersionedDataset(spark, str(tmp_path))
    stale_action = slow_writer.last_action()
    assert fast_writer.load(make_batch_df(spark, 1, 2)).live_version == 1
    with pytest.raises(CommitConflictError), mock.patch.object(
        slow_writer, "last_action", return_value=stale_action
    ):
        slow_writer.load(make_batch_df(spark, 3))
    assert values(fast_writer.read(), "user_id") == [1, 2]
    assert slow_writer.load(make_batch_df(spark, 3)).live_version == 2

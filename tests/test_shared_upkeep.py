"""Tests for reloads, compaction, repair and user removal in a shared dataset with concurrent writers."""

from __future__ import annotations

from collections.abc import Callable
from unittest import mock

import pytest

from forcelake import jobs
from forcelake.plans import shared_upkeep
from forcelake.plans.shared_dataset import SharedDataset, StaleWriteError
from forcelake.storage import create_local_df
from tests.faults import Stopped, stop_after
from tests.support import (
    data_file_mtimes,
    parse_date,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    values,
)

MONDAY, TUESDAY = "2019-03-04", "2019-03-05"


def make_batch_df(spark, start_by_user: dict[int, str]):
    return make_measurements_df(
        spark,
        [
            make_measurement(start=start, user_id=user_id)
            for user_id, start in start_by_user.items()
        ],
    )


def make_users_df(spark, *user_ids: int | None):
    return create_local_df(spark, [(user_id,) for user_id in user_ids], "user_id long")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "shared data 100%")


@pytest.fixture
def dataset(spark, folder) -> SharedDataset:
    dataset = SharedDataset(spark, folder)
    dataset.append(
        make_batch_df(spark, {1: MONDAY, 2: TUESDAY}).selectExpr("*", "20L AS part")
    )
    dataset.append(make_batch_df(spark, {3: MONDAY}).selectExpr("*", "20.5D AS part"))
    return dataset


def patch_concurrent_commit(
    dataset: SharedDataset, concurrent_write: Callable[[], object]
):
    original_commit = dataset.commit
    pending_writes = [concurrent_write]

    def commit_after_concurrent_write(staged_write):
        if pending_writes:
            pending_writes.pop()()
        return original_commit(staged_write)

    return mock.patch.object(dataset, "commit", commit_after_concurrent_write)


def test_compaction_merges_only_small_files_and_recovers_from_interruption(
    dataset, folder
):
    rows_before = collect_sorted_rows(dataset.read())
    assert shared_upkeep.compact(dataset, small_bytes=1).number == 2
    with pytest.raises(Stopped), stop_after(1):
        shared_upkeep.compact(dataset)
    n_files = len(data_file_mtimes(folder))
    assert [shared_upkeep.compact(dataset).number for _ in range(2)] == [3, 3]
    assert (
        collect_sorted_rows(dataset.read())
        == collect_sorted_rows(dataset.read(dataset.version(2)))
        == rows_before
    )
    assert (
        len(dataset.read().inputFiles()) == 2
        and len(data_file_mtimes(folder)) == n_files + 1
    )
    assert (
        sum(
            len(data_file_mtimes(unused_folder))
            for unused_folder in dataset.unused_folders()
        )
        == n_files - 1
    )


def test_compaction_does_not_restore_concurrently_removed_user(spark, dataset):
    staged_write = shared_upkeep.stage_compaction(dataset, dataset.live_version())
    with patch_concurrent_commit(
        dataset,
        lambda: shared_upkeep.remove_users(dataset, make_users_df(spark, 1, 1, None)),
    ):
        shared_upkeep.compact(dataset)
    with pytest.raises(StaleWriteError):
        dataset.commit_on_live(staged_write)
    assert values(dataset.read(), "user_id") == [2, 3]


def test_user_removal_applies_to_concurrent_append_and_preserves_other_rows(
    spark, dataset
):
    with patch_concurrent_commit(
        dataset, lambda: dataset.append(make_batch_df(spark, {1: MONDAY, 4: MONDAY}))
    ):
        version = shared_upkeep.remove_users(dataset, make_users_df(spark, 1))
    assert collect_sorted_rows(dataset.read(version), "user_id", "part") == [
        (2, 20.0),
        (3, 20.5),
        (4, None),
    ]


def test_latest_reload_overwrites_day_and_superseded_write_is_not_recommitted(
    spark, dataset
):
    staged_writes = [
        dataset.write(make_batch_df(spark, {user_id: MONDAY}), replace_days=True)
        for user_id in (4, 5)
    ]
    assert [
        dataset.commit_on_live(staged_write).number
        for staged_write in [*staged_writes, staged_writes[0]]
    ] == [3, 4, 3]
    assert values(dataset.read(), "user_id") == [2, 5]


def test_maintenance_backfills_dates_and_preserves_row_ids(spark, folder):
    dataset = SharedDataset(spark, folder)
    jobs.tidy_shared(spark, folder)
    assert shared_upkeep.remove_users(dataset, make_users_df(spark, 1)).number == 0
    dataset.append(make_batch_df(spark, {1: MONDAY, 2: "2019/3/4", 3: "never"}))
    ids_before = collect_sorted_rows(dataset.read(), "user_id", "exercise_id")
    jobs.tidy_shared(spark, folder)
    repaired_rows = collect_sorted_rows(dataset.read(), "user_id", "year", "date")
    assert repaired_rows == [
        (1, 2019, parse_date(MONDAY)),
        (2, 2019, parse_date(MONDAY)),
        (3, None, None),
    ]
    assert (
        collect_sorted_rows(dataset.read(), "user_id", "exercise_id") == ids_before
        and len(dataset.read().inputFiles()) == 2
    )
    with pytest.raises(FileNotFoundError):
        dataset.version(4)


def test_cli_reloads_data_and_lists_folders_containing_removed_users(
    spark, dataset, folder, tmp_path, capsys
):
    input_path = str(tmp_path / "resent")
    make_batch_df(spark, {4: TUESDAY}).write.parquet(input_path)
    for job, expected_user_ids in [
        ("reload-shared", [1, 3, 4]),
        ("remove-shared-users", [1, 3]),
    ]:
        jobs.run(spark, jobs.build_parser().parse_args([job, input_path, folder]))
        assert values(dataset.read(), "user_id") == expected_user_ids
    assert capsys.readouterr().out.splitlines()[-2:] == dataset.unused_folders()

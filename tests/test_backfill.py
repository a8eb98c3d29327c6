"""Tests for jobs that add columns to an existing dataset: backfill and measurement ID restoration."""

from __future__ import annotations

import pytest

from forcelake.operators.attributes import CURVE_ATTRIBUTES, curve_attributes
from forcelake.operators.joins import BROADCAST_LIMIT_SETTING
from forcelake.plans.backfill import backfill, read_errors
from forcelake.plans.dataset import open_dataset
from forcelake.plans.restore_ids import restore_ids
from forcelake.plans.transform import transform_measurements
from forcelake.session import sql_settings
from forcelake.sinks.table import PartitionedTable
from tests.faults import Stopped, interrupt_at_each_step, stop_after
from tests.support import (
    data_file_mtimes,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    parse_utc,
    values,
)

CURVES = [
    make_measurement(
        1, "2019-05-01", user_id=1, samples=[10, None, 15], sample_rate_hz=2
    ),
    make_measurement(2, "2019-05-01", user_id=2, samples=[None], sample_rate_hz=5),
    make_measurement(3, None, user_id=3, samples=[4], sample_rate_hz=0),
    make_measurement(
        4,
        None,
        user_id=4,
        samples=[2**62, 2**62, 2**62],
        sample_rate_hz=1,
        note="é",
        device={"model": "A"},
    ),
]
EXPECTED_ATTRIBUTES = [
    (1, 12.5, 1.5),
    (2, None, None),
    (3, None, None),
    (4, 2.0**62, 3.0),
]
EXPECTED_ERRORS = [
    (2, "ValueError: the curve has no sample"),
    (3, "ValueError: the sample rate is 0"),
]


def create_dataset(spark, output_dir, records) -> PartitionedTable:
    dataset = open_dataset(spark, str(output_dir))
    dataset.overwrite(transform_measurements(make_measurements_df(spark, records)))
    return dataset


def errors_folder(dataset: PartitionedTable) -> str:
    return f"{dataset.path}_errors"


def assert_backfilled(dataset: PartitionedTable) -> None:
    assert (
        collect_sorted_rows(dataset.read(), "user_id", "attr0", "attr1")
        == EXPECTED_ATTRIBUTES
    )
    errors_df = read_errors(dataset.spark, errors_folder(dataset)).join(
        dataset.read(), "exercise_id", "left"
    )
    assert collect_sorted_rows(errors_df, "user_id", "error") == EXPECTED_ERRORS


def test_backfill_is_idempotent_and_preserves_other_columns(spark, tmp_path):
    dataset = create_dataset(spark, tmp_path, CURVES)
    columns_before = dataset.read().columns
    rows_before = collect_sorted_rows(dataset.read().drop("attr0", "attr1"))
    for _ in range(2):
        backfill(dataset, curve_attributes, CURVE_ATTRIBUTES, errors_folder(dataset))
        assert_backfilled(dataset)
        assert (
            dataset.read().columns == columns_before
            and collect_sorted_rows(dataset.read().drop("attr0", "attr1"))
            == rows_before
        )
    assert len(data_file_mtimes(dataset.path)) == 2
    assert (
        collect_sorted_rows(
            spark.read.parquet(dataset.path), "user_id", "attr0", "attr1"
        )
        == EXPECTED_ATTRIBUTES
    )


def test_backfill_recovers_from_interruption_at_any_step(spark, tmp_path):
    def run_backfill(dataset: PartitionedTable) -> None:
        backfill(dataset, curve_attributes, CURVE_ATTRIBUTES, errors_folder(dataset))

    for dataset in interrupt_at_each_step(
        lambda case: create_dataset(spark, tmp_path / str(case), CURVES), run_backfill
    ):
        run_backfill(dataset)
        assert_backfilled(dataset)


def test_named_backfill_resumes_from_interrupted_step(spark, tmp_path):
    dataset = create_dataset(spark, tmp_path, CURVES)
    n_calls = spark.sparkContext.accumulator(0)

    def compute_and_count_calls(row):
        n_calls.add(1)
        return curve_attributes(row)

    def run_backfill() -> None:
        backfill(
            dataset,
            compute_and_count_calls,
            CURVE_ATTRIBUTES,
            errors_folder(dataset),
            name="means/2",
            step_bytes=1,
        )

    with pytest.raises(Stopped), stop_after(4):
        run_backfill()
    assert collect_sorted_rows(dataset.read(), "user_id", "attr0", "attr1") == [
        *EXPECTED_ATTRIBUTES[:2],
        (3, 0.0, None),
        (4, 0.0, None),
    ]
    for _ in range(2):
        run_backfill()
        assert_backfilled(dataset)
    assert n_calls.value == len(CURVES)


def test_backfill_records_invalid_results_and_excludes_target_columns_from_input(
    spark, tmp_path
):
    def compute_faulty_attributes(row):
        valid_result = {"attr0": int("attr0" in row), "new": [1]}
        return {1: {**valid_result, "attr0": "text"}, 2: {}, 3: None}.get(
            row["user_id"], valid_result
        )

    dataset = create_dataset(spark, tmp_path, CURVES)
    backfill(
        dataset,
        compute_faulty_attributes,
        "attr0 long, new array<int>",
        errors_folder(dataset),
    )
    assert collect_sorted_rows(dataset.read(), "attr0", "new") == [(None, None)] * 3 + [
        (0, [1])
    ]
    errors = values(read_errors(spark, errors_folder(dataset)), "error")
    assert [error.partition(":")[0] for error in errors] == [
        "ArrowInvalid",
        "KeyError",
        "TypeError",
    ]
    with pytest.raises(ValueError, match="exercise_id, date"):
        backfill(
            dataset,
            compute_faulty_attributes,
            "date date, Exercise_Id long",
            errors_folder(dataset),
        )


def test_new_columns_are_added_to_empty_dataset(spark, tmp_path):
    dataset = create_dataset(spark, tmp_path, [])
    backfill(dataset, curve_attributes, CURVE_ATTRIBUTES, errors_folder(dataset))
    restore_ids(dataset, make_measurements_df(spark, []))
    assert {
        ("attr1", "double"),
        ("measurement_id", "bigint"),
        ("n_candidates", "bigint"),
    } < set(dataset.read().dtypes)
    assert (
        dataset.read().isEmpty()
        and read_errors(spark, errors_folder(dataset)).isEmpty()
    )


# Each entry differs from the first in exactly one field.
NEAR_DUPLICATE_FIELDS = [
    {},
    {"samples": []},
    {"samples": [None]},
    {"samples": [1, 2]},
    {"samples": [2, 1]},
    {"device": {"serial": None}},
    {"device": {"serial": ""}},
    {"note": "a"},
    {"note": "a "},
    {"note": "A"},
    {"weight_kg": float("nan")},
    {"received_at": parse_utc("2019-06-01 00:00:00.000001")},
    {"received_at": parse_utc("2019-06-01 00:00:00.000002")},
]
RAW_RECORDS = [
    *[
        make_measurement(100 + index, user_id=1, **fields)
        for index, fields in enumerate(NEAR_DUPLICATE_FIELDS)
    ],
    *[make_measurement(2**53 + 1, user_id=2)] * 2,
    make_measurement(None, user_id=2),
    make_measurement(21, user_id=2, year=2018),
    make_measurement(30, user_id=3, weight_kg=0.0),
    make_measurement(
        31, user_id=3, weight_kg=-0.0, exercise_type="METER_ENDURANCE", year=2020
    ),
    make_measurement(None, None, user_id=4),
]
UNMATCHED_RECORDS = [make_measurement(50, user_id=5), make_measurement(51, user_id=2)]
EXPECTED_RESTORED_ROWS = [
    *[(1, 100 + index, 1) for index in range(len(NEAR_DUPLICATE_FIELDS))],
    *[(2, 2**53 + 1, 1)] * 4,
    *[(3, None, 2)] * 2,
    (4, None, 0),
    (5, None, 0),
]


@pytest.mark.parametrize("broadcast_keys", ["0", "100"])
def test_ids_are_restored_for_unambiguous_matches(spark, tmp_path, broadcast_keys):
    dataset = create_dataset(spark, tmp_path, RAW_RECORDS + UNMATCHED_RECORDS)
    rows_before = collect_sorted_rows(dataset.read().drop("weight_kg"))
    with sql_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: broadcast_keys,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        restore_ids(dataset, make_measurements_df(spark, RAW_RECORDS))
    assert (
        collect_sorted_rows(dataset.read(), "user_id", "measurement_id", "n_candidates")
        == EXPECTED_RESTORED_ROWS
    )
    assert (
        collect_sorted_rows(
            dataset.read().drop("weight_kg", "measurement_id", "n_candidates")
        )
        == rows_before
    )
    assert len(data_file_mtimes(dataset.path)) == 2


def test_restore_ids_recovers_from_interruption_and_preserves_restored_ids(
    spark, tmp_path
):
    def run_restore(dataset: PartitionedTable) -> None:
        restore_ids(dataset, make_measurements_df(spark, RAW_RECORDS))

    for dataset in interrupt_at_each_step(
        lambda case: create_dataset(
            spark, tmp_path / str(case), RAW_RECORDS + UNMATCHED_RECORDS
        ),
        run_restore,
    ):
        run_restore(dataset)
        assert (
            collect_sorted_rows(
                dataset.read(), "user_id", "measurement_id", "n_candidates"
            )
            == EXPECTED_RESTORED_ROWS
        )
    restore_ids(dataset, make_measurements_df(spark, UNMATCHED_RECORDS))
    assert collect_sorted_rows(dataset.read(), "user_id", "measurement_id") == [
        *[row[:2] for row in EXPECTED_RESTORED_ROWS[:-1]],
        (5, 50),
    ]

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from forcelake.plans.transform import transform_measurements
from forcelake.sources.tables import read_measurements
from forcelake.storage import create_local_df
from tests.support import (
    make_measurement,
    make_measurements_df,
    get_executed_plan,
    collect_sorted_rows,
    values,
)

YEAR_CASES = [
    make_measurement(1, "2019-05-01", year=2019),
    make_measurement(2, "2018-05-01", year=2018),
    make_measurement(3, "2017-05-01", year=2020),
    make_measurement(4, "2020-05-01", year=2017),
    make_measurement(5, "2020-05-01", year=None),
    make_measurement(6, "unknown", year=2020),
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(1, 2019), (3, 2017), (6, None)]),
        ({"year_source": "derived"}, [(1, 2019), (4, 2020), (5, 2020)]),
        ({"min_year": 2020}, [(3, 2017), (6, None)]),
        ({"year_source": "derived", "min_year": 2020}, [(4, 2020), (5, 2020)]),
    ],
)
def test_year_filter_uses_configured_year_source(spark, options, expected):
    result_df = transform_measurements(
        make_measurements_df(spark, YEAR_CASES), keep_key=True, **options
    )
    assert collect_sorted_rows(result_df, "measurement_id", "year") == expected


def test_string_year_must_be_an_integer(spark):
    years = ["2019", "2018", "n/a", "2019.0", "", None, "9" * 25]
    input_df = create_local_df(
        spark,
        [(i, "2019-01-01", "METER", year) for i, year in enumerate(years)],
        "measurement_id long, startTime string, exercise_type string, year string",
    )
    assert values(
        transform_measurements(input_df, keep_key=True), "measurement_id"
    ) == [0, 6]


def test_missing_year_column_requires_derived_year_source(spark):
    input_df = make_measurements_df(spark, YEAR_CASES).drop("year")
    with pytest.raises(ValueError, match="no year column.*derived"):
        transform_measurements(input_df)
    assert transform_measurements(input_df, year_source="derived").count() == 3


@pytest.mark.parametrize("column", ["measurement_id", "startTime", "exercise_type"])
def test_missing_column_error_includes_column_name(spark, column):
    with pytest.raises(
        ValueError,
        match=f"lacks the column.* {column.replace('startTime', 'start_time')};",
    ):
        transform_measurements(make_measurements_df(spark, YEAR_CASES).drop(column))


def test_accepts_either_start_time_column_name_but_not_both(spark):
    input_df = make_measurements_df(spark, YEAR_CASES)
    renamed_df = transform_measurements(
        input_df.withColumnRenamed("startTime", "start_time")
    )
    assert collect_sorted_rows(renamed_df) == collect_sorted_rows(
        transform_measurements(input_df)
    )
    with pytest.raises(ValueError, match="both"):
        transform_measurements(input_df.withColumn("START_TIME", lit("x")))


def test_other_columns_pass_through_and_the_key_is_dropped(spark):
    device = {"serial": "D1", "model": None, "firmware": "2.10"}
    input_df = make_measurements_df(
        spark, [make_measurement(device=device, samples=[1, None])]
    )
    input_df = input_df.withColumn("odd.name", lit(2**53 + 1))
    result_df = transform_measurements(input_df)
    assert "measurement_id" not in result_df.columns
    assert collect_sorted_rows(result_df, "device", "samples", "`odd.name`") == [
        (device, [1, None], 2**53 + 1)
    ]


def test_derived_columns_overwrite_existing_columns(spark):
    input_df = make_measurements_df(spark, [make_measurement()]).withColumns(
        dict.fromkeys(["attr0", "date", "exercise_id"], lit("old"))
    )
    result_df = transform_measurements(input_df)
    assert sorted(result_df.dtypes) == sorted(
        transform_measurements(make_measurements_df(spark, [])).dtypes
    )
    assert collect_sorted_rows(result_df, "attr0", "attr1") == [(0, True)]


def test_ids_are_unique_across_partitions_and_duplicate_rows(spark):
    duplicates_df = make_measurements_df(spark, [make_measurement()] * 100).repartition(
        7
    )
    ids = values(transform_measurements(duplicates_df, first_id=50), "exercise_id")
    assert len(set(ids)) == 100 and min(ids) >= 50


def test_plan_is_single_stage_with_year_filter_pushdown(spark, small_dir):
    plan = get_executed_plan(
        transform_measurements(read_measurements(spark, small_dir)).select("date")
    )
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert "GreaterThanOrEqual(year,2019)" in plan
    assert "ReadSchema: struct<startTime:string,year:bigint>" in plan

"""Tests for column type changes: existing files are not rewritten and are cast to the new type on read."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forcelake.plans import incremental, maintenance, queries
from forcelake.plans.dataset import open_dataset
from forcelake.plans.duckdb_sql import FIELDS_BY_QUARTER_SQL
from forcelake.sinks.catalog import publish_table
from forcelake.sinks.table import PartitionedTable
from forcelake.storage import create_local_df
from tests.faults import interrupt_at_each_step
from tests.support import (
    assert_matches_sql,
    data_file_mtimes,
    make_measurement,
    get_executed_plan,
    collect_sorted_rows,
    parse_utc,
    values,
    write_lines,
)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "table"), ["part"])


def append(table: PartitionedTable, data_type: str, *records: tuple) -> None:
    table.append(
        create_local_df(table.spark, records, f"part int, value {data_type}"),
        f"{data_type} {records}",
    )


def test_values_are_cast_from_their_original_type(table):
    previous_mtimes = {}
    for data_type, value in (
        ("long", 2**53 + 1),
        ("long", 20),
        ("double", 20.5),
        ("string", "warm"),
        ("long", 7),
    ):
        append(table, data_type, (1, value))
        assert data_file_mtimes(table.path).items() > previous_mtimes.items()
        previous_mtimes = data_file_mtimes(table.path)
    assert values(table.read(), "value") == ["20", "20.5", "7", str(2**53 + 1), "warm"]


def test_partition_and_column_pruning_apply_to_every_scan(table):
    append(table, "long", (1, 20), (2, 21))
    append(table, "double", (1, 20.5), (3, 0.5))
    filtered_df = table.read().filter("part = 1").select("value")
    assert values(filtered_df, "value") == [20.0, 20.5] and values(
        table.read(["part=2"]), "value"
    ) == [21.0]
    plan = get_executed_plan(filtered_df)
    assert (
        plan.count("PartitionFilters: [isnotnull(part") == plan.count("FileScan") == 2
        and "load_id" not in plan
    )


def test_unify_types_rewrites_only_partitions_with_outdated_types(spark, table):
    append(table, "long", (1, 20), (2, 21))
    append(table, "double", (1, 20.5), (3, 0.5))
    assert maintenance.compact(table) == ["part=1"]
    up_to_date_mtimes = {
        name: mtime
        for name, mtime in data_file_mtimes(table.path).items()
        if not name.startswith("part=2")
    }
    assert table.unify_types() == ["part=2"] and table.unify_types() == []
    assert (
        data_file_mtimes(table.path).items() > up_to_date_mtimes.items()
        and get_executed_plan(table.read()).count("FileScan") == 1
    )
    assert values(spark.read.parquet(table.path), "value") == [0.5, 20.0, 20.5, 21.0]


def test_type_change_recovers_from_interruption_at_any_step(spark, tmp_path):
    def create_table(case: int) -> PartitionedTable:
        table = PartitionedTable(spark, str(tmp_path / str(case)), ["part"])
        append(table, "long", (1, 20))
        return table

    def change_column_type(table: PartitionedTable) -> None:
        append(table, "double", (1, 20.5))
        table.unify_types()

    for table in interrupt_at_each_step(create_table, change_column_type):
        assert values(table.read(), "value") in ([20.0], [20.0, 20.5])
        change_column_type(table)
        assert values(spark.read.parquet(table.path), "value") == [20.0, 20.5]


def test_catalog_table_reflects_type_change(spark, table):
    table_name = f"table_{uuid.uuid4().hex}"
    for data_type, value in (("long", 20), ("double", 20.5)):
        append(table, data_type, (1, value))
        publish_table(table, table_name)
    assert values(spark.table(table_name), "value") == [20.0, 20.5]


def test_type_change_supports_externally_written_files_and_single_schema_file(
    spark, table, tmp_path
):
    (tmp_path / "table/part=1").mkdir(parents=True)
    pq.write_table(
        pa.table({"value": [20]}), tmp_path / "table/part=1/data 100%.parquet"
    )
    write_lines(
        tmp_path / "table/_schema.json",
        [create_local_df(spark, [], "part int, value long").schema.json()],
    )
    append(table, "double", (1, 20.5))
    assert collect_sorted_rows(table.read(), "part", "value") == [(1, 20.0), (1, 20.5)]


def test_incremental_load_widens_types_without_rewriting_existing_files(
    spark, tmp_path
):
    dataset = open_dataset(spark, str(tmp_path / "out"))
    write_lines(
        tmp_path / "in/a.json", [make_measurement(temp_c=20, probe={"depth": [1]})]
    )
    incremental.load_new_files(dataset, str(tmp_path / "in"))
    previous_mtimes = data_file_mtimes(dataset.path)
    write_lines(
        tmp_path / "in/b.json",
        [make_measurement(temp_c=20.5, probe={"depth": ["deep"]})],
    )
    incremental.load_new_files(dataset, str(tmp_path / "in"))
    assert data_file_mtimes(dataset.path).items() > previous_mtimes.items()
    assert collect_sorted_rows(dataset.read(), "probe.depth", "temp_c") == [
        (["1"], 20.0),
        (["deep"], 20.5),
    ]


def test_fields_colliding_with_internal_column_names_are_preserved(spark, tmp_path):
    reserved_columns = [
        "source_file",
        "load_id",
        "_misfits",
        "exercise_id",
        "date",
        "attr0",
        "start_time",
    ]
    helper_columns = [
        "_n_tasks",
        "_first_task",
        "_task",
        "tasks",
        "_attached_0",
        "_record",
        "_metadata",
        "count",
        "key",
    ]
    write_lines(
        tmp_path / "in/a.json",
        [make_measurement(**{name: name for name in reserved_columns + helper_columns})]
        * 3,
    )
    dataset = open_dataset(spark, str(tmp_path / "out"), row_limit=2)
    incremental.append_uploads(dataset, str(tmp_path / "in"), "first")
    assert (
        collect_sorted_rows(
            dataset.read(), *[f"{name}_2" for name in reserved_columns], *helper_columns
        )
        == [(*reserved_columns, *helper_columns)] * 3
    )
    write_lines(tmp_path / "more/a.json", [make_measurement(level=1)])
    incremental.append_uploads(dataset, str(tmp_path / "more"), "second")
    dataset.fit(create_local_df(spark, [(0.5,)], "level double"))
    assert set(
        collect_sorted_rows(dataset.read(), "source_file", "load_id", "level")
    ) == {
        ("a.json", "first", None),
        ("a.json", "second", 1.0),
    }


def test_type_mismatches_are_counted_and_quoted_numbers_are_not_summed(spark, tmp_path):
    # The second record's values deliberately have mismatched types.
    records = [
        make_measurement(
            battery_pct=55,
            tags=["a"],
            device={"calibration": {"gain": 1.5}},
            weight_kg=70.5,
        ),
        make_measurement(
            battery_pct=55.5,
            tags="x",
            device={"calibration": {"gain": "high"}},
            weight_kg="80",
        ),
        make_measurement(
            battery_pct=None,
            tags=None,
            device={"calibration": {"gain": None, "zero": "?"}},
            weight_kg=None,
        ),
    ]
    lines = [
        ("a.json", line_no, parse_utc("2019-05-01"), json.dumps(record))
        for line_no, record in enumerate(records)
    ]
    schema = "file_path string, line_no long, landed_at timestamp, line string"
    create_local_df(spark, lines, schema).write.parquet(
        str(tmp_path / "measurement_lines.parquet")
    )
    report_df = queries.append_with_schema_growth(spark, str(tmp_path))
    assert collect_sorted_rows(report_df) == [("2019-Q2", 3, 2, 2, 2, 70.5)]
    assert_matches_sql(report_df, str(tmp_path), FIELDS_BY_QUARTER_SQL)

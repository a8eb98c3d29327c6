from __future__ import annotations

import math
import shutil
import uuid
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    when,
)

from forcelake.operators.columns import with_day_columns
from forcelake.session import sql_settings
from forcelake.sinks import queries
from forcelake.sinks.catalog import publish_table
from forcelake.sinks.layout import ONE_FILE
from forcelake.sinks.table import PartitionedTable
from forcelake.sources.tables import read_measurements
from forcelake.storage import create_local_df
from tests.faults import Stopped, interrupt_at_each_step, stop_after
from tests.support import (
    data_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
    values,
)


def make_df(spark, *records, columns="part int, value long"):
    return create_local_df(spark, records, columns)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "a table [1] 100%"), ["part"])


def count_files_per_partition(table) -> Counter:
    return Counter(name.rpartition("/")[0] for name in data_file_mtimes(table.path))


def test_one_file_per_partition_with_keys_in_the_path_only(spark, table):
    input_df = make_df(
        spark, *[(part, n) for part in (1, 2, None) for n in range(40)]
    ).repartition(8)
    table.overwrite(input_df)
    assert count_files_per_partition(table) == {
        "part=1": 1,
        "part=2": 1,
        "part=__HIVE_DEFAULT_PARTITION__": 1,
    }
    first_file = min(data_file_mtimes(table.path))
    assert pq.read_schema(f"{table.path.removeprefix('file:')}/{first_file}").names == [
        "value"
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)
    assert values(table.files(), "file") == sorted(data_file_mtimes(table.path))


@pytest.mark.parametrize(("row_limit", "n_large"), [(ONE_FILE, {1}), (5500, {4})])
def test_file_layout_is_independent_of_session_config(spark, table, row_limit, n_large):
    """With two shuffle partitions, half of the small keys hash to the same partition as the hot key."""
    part = when(col("id") % 3 == 0, 0).otherwise(col("id") % 40 + 1).alias("part")
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        part, sha2(col("id").cast("string"), 256).alias("value")
    )
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxRecordsPerFile": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with sql_settings(spark, settings):
        PartitionedTable(spark, table.path, ["part"], row_limit).overwrite(skewed_df)
    file_counts = count_files_per_partition(table)
    assert file_counts.pop("part=0") in n_large and set(file_counts.values()) == {1}
    assert table.read().distinct().count() == 60_000


def test_reported_tasks_match_actual_write_and_are_not_coalesced(
    spark, small_dir, tmp_path
):
    measurements_df = read_measurements(spark, small_dir).filter(
        "startTime BETWEEN '2019-10-05' AND '2019-10-16'"
    )
    measurements_df.write.parquet(str(tmp_path / "measurements.parquet"))
    table = PartitionedTable(spark, str(tmp_path / "written"), row_limit=25)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        table.overwrite(
            with_day_columns(read_measurements(spark, str(tmp_path)), "startTime")
        )
        reported_counts = dict(
            collect_sorted_rows(
                queries.repartition_by_keys(spark, str(tmp_path), 25), "date", "n_tasks"
            )
        )
    files = collect_sorted_rows(queries.count_rows_per_file(table), "date", "file")
    write_tasks = {
        (date, file.rpartition("/")[2].split("-")[1]) for date, file in files
    }
    assert (
        reported_counts == Counter(date for date, _ in write_tasks)
        and max(reported_counts.values()) >= 3
    )
    assert len({task for _, task in write_tasks}) > max(reported_counts.values())


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, table):
    table.overwrite(make_df(spark, (1, 1), (2, 2)))
    with sql_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(make_df(spark, (None, 3)))
        assert collect_sorted_rows(table.read()) == [(None, 3)]
        table.overwrite(make_df(spark))
    assert not data_file_mtimes(table.path)
    assert (
        table.read().dtypes == [("part", "int"), ("value", "bigint")]
        and table.read().isEmpty()
    )


@pytest.mark.parametrize("row_limit", [1, 7, 50])
def test_row_limit_bounds_rows_per_file_and_file_count(spark, table, row_limit):
    partition_sizes = {1: 1, 2: 7, 3: 8, None: 150}
    duplicates_df = make_df(
        spark,
        *[(part, 0) for part, size in partition_sizes.items() for _ in range(size)],
    )
    limited_table = PartitionedTable(spark, table.path, ["part"], row_limit)
    limited_table.overwrite(
        duplicates_df.withColumns(
            {"id": monotonically_increasing_id(), "tags": expr("map('a', 1)")}
        )
    )
    files = collect_sorted_rows(queries.count_rows_per_file(table), "part", "n_rows")
    assert (
        len(files) == len(data_file_mtimes(table.path))
        and max(n for _, n in files) <= row_limit
    )
    for part, size in partition_sizes.items():
        row_counts = [n for key, n in files if key == part]
        assert sum(row_counts) == size and len(row_counts) <= (
            1 if size <= row_limit else 2 * math.ceil(size / row_limit)
        )


def test_large_date_partitions_in_sample_data_are_split(spark, small_dir):
    daily_stats = collect_sorted_rows(
        queries.sink_split_large_days(spark, small_dir),
        "n_rows",
        "row_limit",
        "n_files",
        "max_file_rows",
    )
    assert {limit for _, limit, _, _ in daily_stats} == {
        math.ceil(sum(n_rows for n_rows, *_ in daily_stats) / 100)
    }
    assert any(n_files > 1 for _, _, n_files, _ in daily_stats)
    for n_rows, limit, n_files, max_file_rows in daily_stats:
        assert max_file_rows <= limit and n_files <= (
            1 if n_rows <= limit else 2 * math.ceil(n_rows / limit)
        )


def test_read_lists_only_requested_partitions(spark, table):
    table.overwrite(make_df(spark, (1, 1), (2, 2), (None, 3)))
    pruned_df = table.read(["part=2", "part=9", "part=__HIVE_DEFAULT_PARTITION__"])
    assert (
        collect_sorted_rows(pruned_df) == [(None, 3), (2, 2)]
        and len(pruned_df.inputFiles()) == 2
    )


def test_reads_externally_written_table(spark, table):
    make_df(spark, (1, 5)).write.partitionBy("part").parquet(table.path)
    assert (
        collect_sorted_rows(table.read(), "part", "value") == [(1, 5)]
        and table.next_id("value") == 6
    )


def test_append_is_idempotent_after_failure_at_any_step(spark, tmp_path):
    def create_table(case_id: int) -> PartitionedTable:
        table = PartitionedTable(spark, str(tmp_path / str(case_id)), ["part"])
        table.append(make_df(spark, (1, 1)), "first")
        return table

    def append_batch(table: PartitionedTable) -> None:
        table.append(make_df(spark, (1, 2), (2, 3)), "second")

    for table in interrupt_at_each_step(create_table, append_batch):
        append_batch(table)
        append_batch(table)
        assert collect_sorted_rows(table.read()) == [
            (1, 1, "first"),
            (1, 2, "second"),
            (2, 3, "second"),
        ]


def test_append_does_not_commit_files_left_by_failed_append(spark, table, tmp_path):
    table.append(make_df(spark, (1, 1)), "first")
    with pytest.raises(Stopped), stop_after(2):
        table.append(make_df(spark, (2, 2)), "second")
    root = tmp_path / "a table [1] 100%"
    shutil.copytree(
        root / "part=2",
        root
        / "_temporary/0/task_202001010000000000000000000000001_0001_m_000000/part=3",
    )
    table.append(make_df(spark, (4, 4)), "third")
    assert collect_sorted_rows(table.read(), "part", "value") == [(1, 1), (4, 4)]


def test_rewrite_is_atomic_on_failure_at_any_step(spark, tmp_path):
    def create_table(case_id: int) -> PartitionedTable:
        table = PartitionedTable(spark, str(tmp_path / str(case_id)), ["part"])
        table.overwrite(make_df(spark, (1, 1), (2, 2), (3, 3)))
        return table

    def move_rows(table: PartitionedTable) -> None:
        table.recover()
        if not table.has_load("move"):
            moved_df = table.read(["part=1", "part=2"]).withColumns(
                {"part": lit(2), "value": col("value") * 10}
            )
            table.rewrite(moved_df, ["part=1", "part=2"], "move")

    for table in interrupt_at_each_step(create_table, move_rows):
        move_rows(table)
        assert collect_sorted_rows(table.read()) == [(2, 10), (2, 20), (3, 3)]


def test_recover_restores_partition_lost_during_rewrite_swap(spark, table, tmp_path):
    table.overwrite(make_df(spark, (1, 1), (2, 2)))
    with pytest.raises(Stopped), stop_after(1):
        table.rewrite(
            table.read().withColumn("value", col("value") + 1), table.folders()
        )
    for file in (tmp_path / "a table [1] 100%/part=1").glob("*.parquet"):
        file.write_bytes(b"")
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 3)]


def test_adding_fields_does_not_rewrite_existing_files(spark, table):
    table.append(
        make_df(spark, (1, {"a": 1}), columns="part int, device struct<a: long>"),
        "first",
    )
    initial_mtimes = data_file_mtimes(table.path)
    table.append(
        make_df(
            spark,
            (1, {"b": [2]}, "x"),
            columns="part int, device struct<b: array<long>>, `odd.name` string",
        ),
        "second",
    )
    assert data_file_mtimes(table.path).items() > initial_mtimes.items()
    assert collect_sorted_rows(table.read(), "`odd.name`", "device") == [
        (None, {"a": 1, "b": None}),
        ("x", {"a": None, "b": [2]}),
    ]


@pytest.mark.parametrize(
    ("first", "second", "expected_type", "expected"),
    [
        (("long", 70), ("double", 70.5), "double", [70.0, 70.5]),
        (("double", 70.5), ("long", 70), "double", [70.5, 70.0]),
        (
            ("long", 1),
            ("decimal(24, 0)", Decimal(10**23)),
            "decimal(38,0)",
            [1, 10**23],
        ),
        (("double", 1.8), ("string", "2.10"), "string", ["1.8", "2.10"]),
        (("array<long>", [1]), ("string", "x"), "string", ["[1]", "x"]),
        (("array<long>", [1]), ("string", None), "array<bigint>", [[1], None]),
        (("string", None), ("array<long>", [1]), "array<bigint>", [None, [1]]),
        (
            ("array<string>", []),
            ("array<struct<at: long>>", [{"at": 1}]),
            "array<struct<at:bigint>>",
            [[], [{"at": 1}]],
        ),
    ],
)
def test_type_change_preserves_values(
    spark, table, first, second, expected_type, expected
):
    for part, (data_type, value) in enumerate([first, second]):
        table.append(
            make_df(
                spark,
                (part, {"x": value}),
                columns=f"part int, outer struct<x: {data_type}>",
            ),
            f"load {part}",
        )

    def assert_type_and_values(df) -> None:
        assert df.select("outer.x").dtypes == [("x", expected_type)]
        assert [
            value for _, value in collect_sorted_rows(df, "part", "outer.x")
        ] == expected

    assert_type_and_values(table.read())
    table.unify_types()
    assert_type_and_values(
        spark.read.option("mergeSchema", True).parquet(table.path.replace("[1]", "?1?"))
    )


def test_publish_table_syncs_partitions_and_columns_to_catalog(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "it's here"), ["part"])
    table_name = f"table_{uuid.uuid4().hex}"
    table.append(make_df(spark, (1, 1)), "first")
    publish_table(table, table_name)
    table.append(
        make_df(
            spark,
            (None, 2, "new"),
            (2, 3, None),
            columns="part int, value long, extra string",
        ),
        "second",
    )
    publish_table(table, table_name)
    publish_table(table, table_name)
    assert collect_sorted_rows(spark.table(table_name), "part", "value", "extra") == [
        (None, 2, "new"),
        (1, 1, None),
        (2, 3, None),
    ]
    assert "PartitionFilters: [isnotnull(part" in get_executed_plan(
        spark.table(table_name).filter("part = 2")
    )

    other_table = PartitionedTable(spark, str(tmp_path / "other"), ["part"])
    other_table.overwrite(make_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="exists"):
        publish_table(other_table, table_name)

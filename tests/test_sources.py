"""Tests for the source readers. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

import contextlib
import gzip
import json
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from forcelake.functions.json_lines import is_input_file
from forcelake.sources import json_folder, log_store, queries
from forcelake.sources.archive import unpack_uploads
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    values,
    write_lines,
    write_log,
)


def test_reads_only_json_files_and_json_directories(spark, tmp_path):
    input_dir = tmp_path / "in [1] 100%"
    expected_files = [
        "a.json",
        "b (2)+%20.json",
        "dir.json/chunk-0",
        "dir.json/k=v/chunk-1",
    ]
    ignored_files = [
        "b.jsonl",
        "_c.json",
        "_c=1.json",
        ".d.json",
        "sub/e.json",
        "G.JSON",
        "h.json.gz",
        "_i.json/j",
        "dir.json/_k",
    ]
    for name in expected_files + ignored_files:
        write_lines(input_dir / name, [{"measurement_id": 1}])
    read_declared = partial(json_folder.read_declared, file_column="file_path")
    for reader in (read_declared, json_folder.read_lines, json_folder.list_input_files):
        assert values(reader(spark, str(input_dir)), "file_path") == expected_files
    assert collect_sorted_rows(
        json_folder.read_inferred(spark, str(input_dir), file_column="file")
    ) == [(1, name) for name in expected_files]
    assert (
        json_folder.read_inferred(
            spark, str(input_dir), files=expected_files[1:3]
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "reader",
    [json_folder.read_declared, json_folder.read_inferred, json_folder.read_lines],
)
def test_directory_without_input_files_raises(spark, tmp_path, reader):
    write_lines(tmp_path / "a.jsonl", [{}])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reader(spark, str(tmp_path))


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    invalid_ids = ["12", 1.5, 2.0, True, [1], {"a": 1}, 2**63, ""]
    records = [
        {
            "measurement_id": value,
            "samples": "x",
            "device": 3,
            "user_id": -(2**63),
            "note": 5,
        }
        for value in invalid_ids
    ]
    write_lines(tmp_path / "a.json", [*records, records[:2], {}, "{broken"])
    df = json_folder.read_declared(spark, str(tmp_path))
    row_counts = Counter(
        collect_sorted_rows(
            df, "measurement_id", "samples", "device", "user_id", "note"
        )
    )
    assert row_counts == {(None, None, None, -(2**63), "5"): 10, (None,) * 5: 1}
    assert df.count() == 11
    assert "Python" not in get_executed_plan(
        df
    ) and "Exchange" not in get_executed_plan(df)


def test_read_inferred_keeps_valid_records_and_drops_malformed_lines(spark, tmp_path):
    write_lines(
        tmp_path / "a.json",
        [
            {"id": 1, "n": 5},
            {"id": 2, "n": ""},
            '{"id": 3, "n": [1, 2',
            [{"id": 4}, {}],
            "null",
            "",
        ],
    )
    df = json_folder.read_inferred(spark, str(tmp_path))
    assert collect_sorted_rows(df) == [(None, None), (1, "5"), (2, ""), (4, None)]
    assert df.count() == 4


def test_read_inferred_distinguishes_float_and_integer_years(spark, tmp_path):
    write_lines(tmp_path / "a.json", [{"year": 2019}, {"year": 2019.0}])
    assert values(json_folder.read_inferred(spark, str(tmp_path)), "year") == [
        "2019",
        "2019.0",
    ]


def test_schema_inference_covers_all_files(spark, tmp_path):
    write_lines(
        tmp_path / "a.json",
        [
            {
                "n": 1,
                "mixed": 1,
                "big": 1,
                "none": None,
                "o": {"a": True},
                "l": [],
                "x": {"y": 1},
            }
        ],
    )
    write_lines(
        tmp_path / "b.json",
        [
            {
                "n": 1.5,
                "mixed": "x",
                "big": 10**23,
                "o": {"b": "2019-01-01"},
                "l": [{"at": 1}],
                "x": 2,
            },
            "?",
        ],
    )
    assert dict(
        collect_sorted_rows(
            json_folder.describe_schema(
                spark, json_folder.infer_schema(spark, str(tmp_path))
            )
        )
    ) == {
        "_corrupt_record": "string",
        "big": "decimal",
        "l": "array",
        "l[]": "struct",
        "l[].at": "bigint",
        "mixed": "string",
        "n": "double",
        "none": "string",
        "o": "struct",
        "o.a": "boolean",
        "o.b": "string",
        "x": "string",
    }


def test_schema_inference_is_case_sensitive(spark, tmp_path):
    write_lines(tmp_path / "a.json", [{"year": 2019}, {"Year": "x"}])
    schema_df = json_folder.describe_schema(
        spark, json_folder.infer_schema(spark, str(tmp_path))
    )
    assert collect_sorted_rows(schema_df) == [("Year", "string"), ("year", "bigint")]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (['{"a": ""}', '{"a": 1}'], {"a": "string"}),
        (
            ['{"a": {}, "b": [[], [{}]]}'],
            {"a": "struct", "b": "array", "b[]": "array", "b[][]": "struct"},
        ),
        (
            [{"a": -(10**39), "b": 2**63, "c": -(2**63)}, {"a": 1}],
            {"a": "decimal", "b": "decimal", "c": "bigint"},
        ),
        (['{"a": 2.0, "b": -1E3}'], {"a": "double", "b": "double"}),
        (
            ['{"a": 1.5, "b": 0.10 }', {"a": 10**37, "b": 1}],
            {"a": "double", "b": "double"},
        ),
        (
            ['{"a": [1, 100.00 ]}', '{"b": -0.0}'],
            {"a": "array", "a[]": "double", "b": "double"},
        ),
        (
            ['{"a": 0.' + "1" * 30 + "}", {"a": 10**20, "b 2.0]": 1}],
            {"a": "double", "b 2.0]": "bigint"},
        ),
        (['{"c, 1.5": 1, "d": "1.5"}'], {"c, 1.5": "bigint", "d": "string"}),
        (['{"OBJECT<`": 1, "a": 1, "a": 2}'], {"OBJECT<`": "bigint", "a": "bigint"}),
        (['{"a": 1}', "null"], {"a": "bigint", "_corrupt_record": "string"}),
        (
            ['{"a": 1}', '{"b": 1} x', '{"c": 1}{"d": 1}'],
            {"a": "bigint", "_corrupt_record": "string"},
        ),
        (["{}", "[]", " "], {}),
    ],
)
def test_inferred_types(spark, tmp_path, lines, expected):
    write_lines(tmp_path / "a.json", lines)
    assert (
        dict(
            collect_sorted_rows(
                json_folder.describe_schema(
                    spark, json_folder.infer_schema(spark, str(tmp_path))
                )
            )
        )
        == expected
    )


def reference_json_types(json_values: list, path: str) -> dict:
    """Infer the expected types of ``path`` and all its nested fields from parsed JSON values."""
    json_values = [value for value in json_values if value is not None]
    value_types = {type(value) for value in json_values}
    if value_types == {dict}:
        field_names = {name for value in json_values for name in value}
        nested_types = [
            reference_json_types(
                [value.get(name) for value in json_values], f"{path}.{name}"
            )
            for name in field_names
        ]
        return {path: "struct"} | {
            key: dtype
            for field_types in nested_types
            for key, dtype in field_types.items()
        }
    if value_types == {list}:
        return {path: "array"} | reference_json_types(
            [element for value in json_values for element in value], f"{path}[]"
        )
    if value_types == {int}:
        return {
            path: (
                "bigint"
                if all(-(2**63) <= value < 2**63 for value in json_values)
                else "decimal"
            )
        }
    return {
        path: (
            "double"
            if value_types in ({float}, {int, float})
            else "boolean" if value_types == {bool} else "string"
        )
    }


def test_inferred_schema_of_sample_uploads_matches_reference(spark, medium_dir):
    lines_df, records = read_table(spark, medium_dir, "measurement_lines"), []
    for line in values(lines_df.filter(is_input_file(lines_df.file_path)), "line"):
        with contextlib.suppress(json.JSONDecodeError):
            parsed = json.loads(line)
            parsed = parsed if isinstance(parsed, list) else [parsed]
            records += (
                parsed if all(isinstance(record, dict) for record in parsed) else []
            )
    expected = {
        path[1:]: dtype
        for path, dtype in reference_json_types(records, "").items()
        if path
    }
    assert dict(collect_sorted_rows(queries.scan_json_infer(spark, medium_dir))) == {
        **expected,
        "_corrupt_record": "string",
    }


def test_read_inferred_handles_name_collisions_and_parquet_incompatible_values(
    spark, tmp_path
):
    first_record = {
        "note": "a",
        "NOTE": "b",
        "NOTE_2": "c",
        "o": {"X": 1},
        "empty": {},
        "huge": 10**39,
    }
    write_lines(
        tmp_path / "a.json",
        [first_record, {"starttime": "d", "startTime": "e", "o": {"x": 2}}],
    )
    df = json_folder.read_inferred(spark, str(tmp_path))
    assert collect_sorted_rows(
        df, "note", "NOTE_3", "NOTE_2", "o.X_2", "empty", "huge"
    )[1] == ("a", "b", "c", 1, "{}", str(10**39))
    assert collect_sorted_rows(df, "startTime", "starttime_2", "o.x")[1] == (
        "e",
        "d",
        2,
    )


def test_nested_type_mismatch_or_duplicate_key_does_not_affect_other_fields(
    spark, tmp_path
):
    lines = [
        '{"device": {"serial": "a", "serial": "b"}, "measurement_id": 1}',
        '{"samples": [1, "x", {"year": 1}], "user_id": {"a": 1, "a": 2}, "measurement_id": 2}',
    ]
    write_lines(tmp_path / "a.json", lines)
    df = json_folder.read_declared(spark, str(tmp_path))
    assert collect_sorted_rows(
        df, "measurement_id", "device.serial", "samples", "user_id", "year"
    ) == [
        (1, "b", None, None, None),
        (2, None, None, None, None),
    ]


def test_unpack_uploads_preserves_file_names_and_contents(spark, tmp_path):
    names = [
        "a.json",
        "b.json/chunk",
        "c.json.gz",
        ".d.json",
        "e.json/f.gz",
        "g~piece2~.json",
    ]
    archive_rows = [
        (name, 30_000 * i, f"{name} {i}") for name in names for i in range(1, 4)
    ]
    unpack_uploads(
        create_local_df(
            spark, archive_rows[::-1], "file_path string, line_no long, line string"
        ),
        str(tmp_path),
    )
    assert (tmp_path / "a.json").read_text() == "a.json 1\na.json 2\na.json 3\n"
    lines_df = json_folder.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == [
        (name, line)
        for name, _, line in archive_rows
        if name not in ("c.json.gz", ".d.json")
    ]


def test_unpack_uploads_rejects_path_traversal(spark, tmp_path):
    archive_df = create_local_df(
        spark, [("../a.json", 1, "{}")], "file_path string, line_no long, line string"
    )
    with pytest.raises(Exception, match="leaves its folder"):
        unpack_uploads(archive_df, str(tmp_path / "in"))


@pytest.fixture
def runs(spark):
    return create_local_df(
        spark,
        [("app", "r1"), ("app", "r2")],
        "application_id string, job_run_id string",
    )


def test_fetch_logs_selects_log_type_and_treats_missing_log_as_empty(
    spark, tmp_path, runs
):
    write_log(tmp_path, "r1", "stdout", gzip.compress("é\r\nout".encode()))
    write_log(tmp_path, "r2", "stderr", gzip.compress(b"err\n"))
    assert values(log_store.fetch_logs(runs, str(tmp_path)), "log_text") == [
        "",
        "é\r\nout",
    ]
    stderr_df = log_store.fetch_logs(runs, str(tmp_path), "stderr")
    assert "Broadcast" not in get_executed_plan(stderr_df)
    assert collect_sorted_rows(stderr_df, "job_run_id", "log_text") == [
        ("r1", ""),
        ("r2", "err\n"),
    ]
    lines_df = log_store.read_log_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        log_store.split_log_lines(log_store.read_logs(spark, str(tmp_path)))
    )


def test_empty_log_store_returns_no_rows_but_corrupt_log_raises(spark, tmp_path, runs):
    empty_df = log_store.read_log_lines(spark, str(tmp_path))
    assert (
        empty_df.columns == ["application_id", "job_run_id", "log_type", "line"]
        and empty_df.isEmpty()
    )
    write_log(tmp_path, "r1", "stdout", b"not gzip")
    with pytest.raises(Exception, match="Failed to read .*r1/SPARK_DRIVER/stdout.gz"):
        log_store.fetch_logs(runs, str(tmp_path)).collect()


def test_applications_with_hidden_names_are_read_once(spark, tmp_path):
    for application_id in (".c", "_b", "a"):
        write_log(tmp_path, "r1", "stdout", gzip.compress(b"line"), application_id)
    assert values(log_store.read_log_lines(spark, str(tmp_path)), "application_id") == [
        ".c",
        "_b",
        "a",
    ]

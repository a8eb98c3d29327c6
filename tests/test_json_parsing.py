"""Tests for JSON Lines parsing passes and long-line handling. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from unittest import mock

import pytest
from pyspark.sql.functions import col

from forcelake.functions.json_lines import is_malformed, may_contain_at_least
from forcelake.plans.main_job import run_main_job
from forcelake.plans.transform import transform_measurements
from forcelake.schemas import UPLOAD_SCHEMA
from forcelake.sources import inference, json_folder
from forcelake.sources.inference import infer_record_type
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.support import (
    make_measurement,
    get_executed_plan,
    collect_sorted_rows,
    values,
    write_lines,
)

MIXED_TYPE_LINES = [
    '{"a": 1, "b": {"c": [1, 2.0], "d": null, "e": {}}, "big": 9223372036854775808, "A": "x", "a": 2}',
    '[{"a": 3, "l": [[], [{"x": true}], null], "m": 1}, {"m": [1], "é\\"`": -1e3, "huge": '
    + "9" * 45
    + "}]",
    ' {"b": {"d": false, "e": {"f": "2019-01-01"}}, "big": -5, "none": [null], "edge": -9223372036854775808}',
    "[]",
    "{}",
    "   ",
]
INJECTION_LINES = [
    '{"x": 1}]],"complete":true}',
    '{"x": 1}]],"other":[[{"y": 2}',
    '[{"x": 1}],"other":[]',
    '[{"x": 1}],"line":[]',
    '[{"x": 1}]},"other":{"line":[]',
    '[{"x": 1}]}}',
    '[{"x": 1}],"mark"]',
    '{"x": 1},{"y": 2}',
    '[{"x": 1}, null]',
    '[{"x": 1}, [{}]]',
    '[{"x": 1}, "{}"]',
    '{"x": 1.0.0, "y": 2.0}',
    '{"x": 01.5, "y": 2.0}',
    '{"x": 1e, "y": 2.0}',
]


def make_lines_df(spark, lines):
    return create_local_df(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize("longest", [1, 100])
def test_inferred_schema_is_independent_of_line_length_threshold(spark, longest):
    lines_df = make_lines_df(spark, MIXED_TYPE_LINES)
    assert infer_record_type(lines_df, longest) == infer_record_type(lines_df)
    assert infer_record_type(
        make_lines_df(spark, MIXED_TYPE_LINES + INJECTION_LINES), longest
    ) == (infer_record_type(lines_df)[0], True)


def test_long_and_short_line_inference_match_on_sample_data(spark, small_dir):
    lines_df = read_table(spark, small_dir, "measurement_lines")
    assert infer_record_type(lines_df, 300) == infer_record_type(lines_df)


def test_json_injection_lines_are_flagged_as_malformed(spark):
    lines_df = make_lines_df(spark, INJECTION_LINES)
    assert values(lines_df.filter(is_malformed(col("line"))), "line") == sorted(
        INJECTION_LINES
    )
    schema, any_malformed = infer_record_type(lines_df)
    assert schema.names == [] and any_malformed


def test_loads_field_found_only_in_line_exceeding_variant_size_limit(spark, tmp_path):
    padded_record = json.dumps(make_measurement(year=2018, note="x" * (26 << 20)))
    oversized_line = f"[{','.join([padded_record] * 5)},{json.dumps(make_measurement(user_id=2, rare={'deep': [1.5]}))}]"
    write_lines(tmp_path / "in/a.json", [make_measurement(user_id=1), oversized_line])
    dataset = run_main_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(dataset.read(), "user_id", "rare.deep") == [
        (1, None),
        (2, [1.5]),
    ]


def test_inference_parses_short_lines_once_without_python_fallback(spark):
    with (
        mock.patch.object(inference, "is_malformed", side_effect=AssertionError),
        mock.patch.object(inference, "shortened", side_effect=AssertionError),
    ):
        assert infer_record_type(
            make_lines_df(spark, MIXED_TYPE_LINES + INJECTION_LINES).repartition(2)
        )[1]


YEAR_FILTER_CASES = {
    '{"year": 2018}': False,
    '{"year": "2018", "note": "caf\\u00e9"}': False,
    '{"year": 19, "years": 2020}': False,
    '{"year": null}': False,
    '{"year": "n/a"}': False,
    '{"year": -2019}': False,
    '{"year"\t: 2019}': True,
    '{"year":"+02020"}': True,
    '{"year": ' + "9" * 400 + "}": True,
    '[{"year": 2018}, {"year": 2019}]': True,
    '{"year": 2018, "year": 2019}': True,
    '{"y\\u0065ar": 2019}': True,
    '{"year": "2\\u003019"}': True,
}


def test_prefilter_drops_lines_before_min_year_without_parsing(spark):
    filtered_df = make_lines_df(spark, YEAR_FILTER_CASES).filter(
        may_contain_at_least(col("line"), "year", 2019)
    )
    assert values(filtered_df, "line") == sorted(
        line for line, may_pass in YEAR_FILTER_CASES.items() if may_pass
    )


@pytest.mark.parametrize(
    "reader", [json_folder.read_inferred, json_folder.read_declared]
)
def test_year_filter_pushdown_preserves_results(spark, tmp_path, reader):
    write_lines(tmp_path / "a.json", [make_measurement(), *YEAR_FILTER_CASES])
    pushdown_df, baseline_df = (
        transform_measurements(reader(spark, str(tmp_path), min_year=year))
        for year in (2019, None)
    )
    assert (
        collect_sorted_rows(pushdown_df.drop("exercise_id"))
        == collect_sorted_rows(baseline_df.drop("exercise_id"))
        and pushdown_df.count() == 8
    )
    *_, parse_node, filter_node, scan_node = (
        node
        for node in get_executed_plan(pushdown_df).splitlines()
        if "Project" not in node
    )
    assert (
        "from_json" in parse_node
        and "Filter" in filter_node
        and "from_json" not in filter_node
        and "FileScan" in scan_node
    )


def test_custom_transform_receives_records_from_all_years(spark, tmp_path):
    write_lines(tmp_path / "in/a.json", [make_measurement(year=2018)])
    dataset = run_main_job(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        schema=UPLOAD_SCHEMA,
        transform=lambda df: transform_measurements(df, min_year=2018),
    )
    assert dataset.read().count() == 1

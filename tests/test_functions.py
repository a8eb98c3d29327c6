from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size
from pyspark.sql.types import StructType

from forcelake.functions import curves, dates, json_lines, log_lines
from forcelake.functions.labels import clean_label
from forcelake.session import sql_settings
from forcelake.storage import create_local_df
from tests.support import parse_date, parse_utc


def evaluate(spark, column_fn, inputs, data_type="string") -> list:
    df = create_local_df(spark, enumerate(inputs), f"position int, value {data_type}")
    return (
        df.orderBy("position")
        .select(column_fn(F.col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_maps(spark, column_fn, expected: dict):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


@pytest.mark.parametrize("parser_policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_start_day_parses_strictly_and_ignores_utc_offset(spark, parser_policy):
    expected = {
        "2019-01-01T00:30:00+02:00": parse_date("2019-01-01"),
        "2018-12-31T23:30:00-05:00": parse_date("2018-12-31"),
        "2020-02-29": parse_date("2020-02-29"),
        "2020-02-29 and more": parse_date("2020-02-29"),
        "1582-10-10": parse_date("1582-10-10"),
    }
    invalid_inputs = [
        "2019-02-29",
        "2019-1-5",
        "2019-01-5 ",
        "2019/01/05",
        " 2019-01-05",
        "0000-01-01",
        "２０１９-０１-０５",
        "x",
        "",
        None,
    ]
    with sql_settings(spark, {"spark.sql.legacy.timeParserPolicy": parser_policy}):
        assert_maps(
            spark, dates.start_day, {**expected, **dict.fromkeys(invalid_inputs)}
        )


def test_whole_number_accepts_only_integer_strings(spark):
    invalid_inputs = [
        "2019.0",
        " 2019",
        "2019\n",
        "2e3",
        "n/a",
        "",
        "٢٠١٩",
        "9" * 30,
        None,
    ]
    assert_maps(
        spark,
        dates.whole_number,
        {"2019": 2019, "-7": -7, "02019": 2019, **dict.fromkeys(invalid_inputs)},
    )


def test_utc_day_rounds_down_before_1970(spark):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("1970-01-01 00:00:00"),
        parse_utc("2019-12-31 23:59:59"),
    ]
    assert evaluate(spark, dates.utc_day, timestamps, "timestamp") == [
        parse_date("1969-12-31"),
        parse_date("1970-01-01"),
        parse_date("2019-12-31"),
    ]


def test_wall_clock_time_is_preserved_in_dst_gap(spark):
    with sql_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        expected = {
            "2019-03-31T02:30:00Z": "2019-03-31 02:30:00",
            "2019-03-31T24:00:00": None,
            "2019-03-31": None,
        }
        assert_maps(
            spark,
            lambda col: dates.format_epoch_seconds(dates.start_epoch_seconds(col)),
            expected,
        )


def test_label_is_cleaned_in_one_case_sensitive_pass(spark):
    expected = {
        "METER_ENDURANCE": "METER",
        "X_METER_ENDURANCE/METER_ENDURANCE": "X_METER/METER",
        "METER_ENDURANCE_ENDURANCE": "METER_ENDURANCE",
        "meter_endurance": "meter_endurance",
        None: None,
    }
    assert_maps(spark, clean_label, expected)


def test_parsed_record_count_per_line(spark):
    # The malformed lines are synthetic test data.
    expected = {
        '{"a": 1}': 1,
        ' \t{"a": [1, {"b": 2}]} ': 1,
        "{}": 1,
        '[{"a": 1}, {}]': 2,
        "[]": 0,
        "": 0,
        " \t": 0,
    }
    malformed_lines = [
        *[
            "null",
            "1",
            '"a"',
            "[1]",
            "[null]",
            "[[]]",
            '[{"a": 1}, 2]',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1',
            '{"a": 1,}',
        ],
        *[
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1}, {"a": 2}',
            '{"a": 1}]',
            '[{"a": 1}], []',
            '[{"a": 1}] x',
            "]",
            ",",
        ],
    ]
    schema = StructType().add("a", "string")
    count_records = lambda line: array_size(json_lines.parse_records(line, schema))
    assert_maps(spark, count_records, {**expected, **dict.fromkeys(malformed_lines)})


def test_split_lines_handles_lf_crlf_and_cr(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r\r\n": ["a", "", ""],
        "a b": ["a b"],
    }
    assert_maps(spark, log_lines.split_lines, expected)


def generate_curves(n_curves: int) -> list[list[int | None]]:
    rng = random.Random(7)
    forces = [None, -2, *range(12)]
    return [
        rng.choices(forces, k=rng.randrange(1, 30)) + [rng.randrange(1, 12)]
        for _ in range(n_curves)
    ]


def test_shape_matches_numpy_interpolation(spark):
    inputs = generate_curves(200)
    inputs = [[force for force in samples if force is not None] for samples in inputs]
    shapes = evaluate(
        spark,
        lambda col: curves.shape(col, curves.peak_force(col)),
        inputs,
        "array<long>",
    )
    for samples, shape in zip(map(np.array, inputs), shapes):
        assert shape == pytest.approx(
            np.interp(
                np.linspace(0, len(samples) - 1, 21),
                range(len(samples)),
                samples / samples.max(),
            )
        )


def test_repetitions_use_hysteresis_thresholds(spark):
    def find_expected_repetitions(samples):
        peak = max(force for force in samples if force is not None)
        repetitions = []
        for position, force in enumerate(samples):
            in_repetition = bool(repetitions) and repetitions[-1]["end_pos"] is None
            if force is None:
                continue
            if not in_repetition and 2 * force >= peak:
                repetitions.append(
                    {"start_pos": position, "end_pos": None, "rep_peak": force}
                )
            elif in_repetition and 4 * force <= peak:
                repetitions[-1]["end_pos"] = position
            elif in_repetition:
                repetitions[-1]["rep_peak"] = max(force, repetitions[-1]["rep_peak"])
        return repetitions

    inputs = [*generate_curves(300), [2**63 - 1, 0, 2**62], [0, 9] * 20_000]
    assert evaluate(spark, curves.repetitions, inputs, "array<long>") == [
        find_expected_repetitions(samples) for samples in inputs
    ]


def test_slope_matches_least_squares_fit(spark):
    inputs = [
        *generate_curves(200),
        [],
        [None],
        [5],
        [None, 5],
        [-(2**63), None, -(2**63)],
    ]
    for samples, slope in zip(
        inputs, evaluate(spark, curves.slope, inputs, "array<long>")
    ):
        points = [
            (position, force - (samples[-1] or 0))
            for position, force in enumerate(samples)
            if force is not None
        ]
        assert slope == (
            pytest.approx(np.polyfit(*zip(*points), 1)[0], abs=1e-9)
            if len(points) > 1
            else None
        )

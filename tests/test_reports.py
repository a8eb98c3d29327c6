"""Tests for report edge cases that are rare in the shared test tables."""

from __future__ import annotations

import math

from pyspark.sql.functions import array, col, lit

from forcelake.analytics.retests import compute_retest_agreement
from forcelake.operators.joins import BROADCAST_LIMIT_SETTING
from forcelake.quality.erasure import find_returning_users
from forcelake.quality.uploads import find_duplicate_files
from forcelake.session import sql_settings
from forcelake.storage import create_local_df
from tests.support import (
    assert_same_rows,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    parse_utc,
)


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = {
        "z.json": (1, ["a", "b", "b"]),
        "z (2).json": (2, ["a", "b", "b"]),
        "renamed.json": (2, ["a", "b", "b"]),
        "skipped.jsonl": (1, ["a", "b", "b"]),
        "reordered.json": (2, ["b", "a", "b"]),
        "other twins.json": (2, ["a", "c", "c"]),
        "shorter.json": (2, ["a"]),
    }
    lines = [
        (path, line_no, parse_utc(f"2020-01-0{day}"), line)
        for path, (day, file_lines) in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    lines_df = create_local_df(
        spark, lines, "file_path string, line_no long, landed_at timestamp, line string"
    )
    assert collect_sorted_rows(find_duplicate_files(lines_df.repartition(5))) == [
        ("renamed.json", "z.json", 3),
        ("z (2).json", "z.json", 3),
    ]


def test_returning_users_report_uses_earliest_erasure_request(spark):
    erasure_requests = [
        (1, parse_utc("2020-01-05")),
        (1, parse_utc("2020-01-02")),
        (2, None),
        (3, parse_utc("2020-01-01")),
        (None, None),
    ]
    arrivals = [
        (1, "2020-01-02"),
        (1, "2020-01-03"),
        (2, "2020-01-03"),
        (4, "2020-01-03"),
        (None, "2020-01-03"),
    ]
    batch_df = make_measurements_df(
        spark,
        [
            make_measurement(user_id=user_id, received_at=parse_utc(received_at))
            for user_id, received_at in arrivals
        ],
    )
    result_df = find_returning_users(
        batch_df,
        create_local_df(
            spark, erasure_requests, "user_id long, requested_at timestamp"
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (1, parse_utc("2020-01-02"), 2, 1),
        (2, None, 1, 0),
    ]


def test_retests_are_paired_only_with_a_matching_baseline(spark):
    def make_force_test(
        measurement_id: int, peak: int, retest_of: int | None = None, **overrides
    ) -> dict:
        fields = {"user_id": 1, "muscle": "GRIP", "side": "LEFT", **overrides}
        return make_measurement(
            measurement_id, samples=[0, peak], retest_of=retest_of, **fields
        )

    baseline_versions = [
        make_force_test(1, 900),
        make_force_test(1, 100, received_at=parse_utc("2020-01-01")),
    ]
    paired = [
        make_force_test(2, 110, 1),
        make_force_test(2, 110, 1),
        make_force_test(3, 96, 1),
    ]
    unpaired = [
        make_force_test(4, 50, 1, side="RIGHT"),
        make_force_test(5, 32767, 1),
        make_force_test(6, 50, 6),
        make_force_test(7, 50, 99),
    ]
    measurements_df = make_measurements_df(spark, baseline_versions + paired + unpaired)
    for broadcast_limit in ("0", "1000"):
        with sql_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
            assert_same_rows(
                collect_sorted_rows(compute_retest_agreement(measurements_df)),
                [("METER", "GRIP", 2, 100.0, 3.0, math.sqrt(98 / 2))],
            )


def test_retest_agreement_handles_skewed_baseline_key(spark):
    measurements_df = spark.range(100_000).select(
        col("id").alias("measurement_id"),
        lit(0).cast("long").alias("retest_of"),
        array(col("id") % 2 + 100).alias("samples"),
        lit(None).cast("timestamp").alias("received_at"),
        *[
            lit("same").alias(name)
            for name in ("user_id", "exercise_type", "muscle", "side")
        ],
    )
    with sql_settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        assert_same_rows(
            collect_sorted_rows(
                compute_retest_agreement(measurements_df), "n_pairs", "mean_change"
            ),
            [(99_999, 50_000 / 99_999)],
        )

"""Compare sketch estimates with exact results, and test reports whose edge cases need dedicated data."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit, struct, when

from forcelake.analytics import queries, summaries
from forcelake.analytics.outliers import compute_sigma_clipped_stats
from forcelake.functions.duckdb_sql import processed_rows_sql
from tests.support import (
    assert_same_rows,
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    run_sql,
)

PARAMETRIZE_TABLES = pytest.mark.parametrize(
    "tables", ["medium_dir", "awkward_dir", "empty_dir"]
)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


@PARAMETRIZE_TABLES
def test_approx_distinct_users_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users_by_period = defaultdict(list)
    for date, user_id in query_exact_rows(
        data_dir,
        f"SELECT date, user_id FROM {processed_rows_sql()} WHERE date IS NOT NULL",
    ):
        for period in (date.isoformat()[:7], date.isoformat()[:4], "all"):
            users_by_period[period].append(user_id)
    estimates = collect_sorted_rows(queries.approx_distinct_users(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (period, len(user_ids)) for period, user_ids in users_by_period.items()
    )
    for period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(users_by_period[period]) - {None}), rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_count_returning_users_once(spark):
    visits_df = spark.range(400_000).select(
        date_add(lit("2019-01-30"), (col("id") % 4).cast("int")).alias("date"),
        (col("id") % 100_001).alias("user_id"),
    )
    anonymous_df = spark.range(3).select(lit("2020-01-01").cast("date"), lit(None))
    sketches_df = summaries.build_daily_user_sketches(visits_df.union(anonymous_df))
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 20_000
    estimates = dict(
        collect_sorted_rows(
            summaries.estimate_active_users(sketches_df), "period", "approx_users"
        )
    )
    assert (
        estimates["all"] == pytest.approx(100_001, rel=0.05) and estimates["2020"] == 0
    )


@PARAMETRIZE_TABLES
def test_approx_quantiles_are_observed_peaks_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT exercise_type, muscle, list(peak) FROM {processed_rows_sql()} WHERE peak IS NOT NULL GROUP BY ALL"
    peaks_by_group = {
        (label, muscle): peaks
        for label, muscle, peaks in query_exact_rows(data_dir, sql)
    }
    quantiles = collect_sorted_rows(queries.approx_peak_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in quantiles) == Counter(
        (*group, pct) for group in peaks_by_group for pct in (5, 25, 50, 75, 95)
    )
    for label, muscle, pct, n_rows, peak in quantiles:
        peaks = peaks_by_group[label, muscle]
        assert n_rows == len(peaks) and peak in peaks
        assert 100 * sum(other < peak for other in peaks) <= (pct + 1) * n_rows
        assert 100 * sum(other <= peak for other in peaks) >= (pct - 1) * n_rows


def assert_heavy_hitters(heavy_hitters: list[tuple], exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        serial for serial, count in exact_counts.items() if count >= 0.01 * total
    } <= {row[0] for row in heavy_hitters}
    for serial, estimate, n_total in heavy_hitters:
        assert (
            n_total == total
            and exact_counts[serial] >= 0.005 * total
            and abs(estimate - exact_counts[serial]) <= 0.005 * total
        )


@PARAMETRIZE_TABLES
def test_finds_heavy_hitter_devices(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = dict(
        query_exact_rows(
            data_dir,
            "SELECT device.serial AS s, count(*) FROM measurements WHERE s IS NOT NULL GROUP BY s",
        )
    )
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_heavy_devices(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    repeated_serial = (
        when(row_id % 3 == 0, "a third")
        .when(row_id % 66 == 1, "just heavy")
        .when(row_id % 300 == 2, "light")
    )
    serial = repeated_serial.otherwise(row_id.cast("string"))
    uploads_df = spark.range(0, 300_000, 1, 300).select(
        struct(serial.alias("serial")).alias("device")
    )
    heavy_hitters = collect_sorted_rows(summaries.find_heavy_hitter_devices(uploads_df))
    assert [row[0] for row in heavy_hitters] == ["a third", "just heavy"]
    assert_heavy_hitters(
        heavy_hitters,
        dict(collect_sorted_rows(uploads_df.groupBy("device.serial").count())),
    )


def test_sigma_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(5)
    peaks_by_group = {
        "exactly three deviations": [100] * 9 + [113],
        "just over": [100] * 10 + [113],
        "many passes": [0] * 30 + [5**power for power in range(1, 7)],
        "both tails": [round(rng.gauss(300, 20)) for _ in range(200)]
        + [-4000, 900, 32767],
        "huge": [*range(40), 2**63 - 1],
        None: [7],
    }

    def compute_expected_stats(peaks):
        n_rows, n_passes = len(peaks), 0
        while True:
            mean = Fraction(sum(peaks), len(peaks))
            variance = sum((peak - mean) ** 2 for peak in peaks) / len(peaks)
            inliers = [peak for peak in peaks if (peak - mean) ** 2 <= 9 * variance]
            if inliers == peaks:
                return (
                    n_rows,
                    len(inliers),
                    n_passes,
                    float(mean),
                    statistics.pstdev(inliers),
                    min(inliers),
                    max(inliers),
                )
            peaks, n_passes = inliers, n_passes + 1

    records = [
        make_measurement(exercise_type=label, samples=[peak])
        for label, peaks in peaks_by_group.items()
        for peak in peaks
    ]
    expected = [
        (label, *compute_expected_stats(peaks))
        for label, peaks in peaks_by_group.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_sigma_clipped_stats(make_measurements_df(spark, records), 3)
        ),
        expected,
    )

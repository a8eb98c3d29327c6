"""Tests that evaluate the models on held-out rows. The synthetic curves are generated for these tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col, spark_partition_id, year

from forcelake.analytics.curves import add_valid_sample_columns
from forcelake.functions.curves import shape
from forcelake.functions.labels import KNOWN_LABELS
from forcelake.models import expected_peak, faults, queries, shapes
from forcelake.sources.tables import read_measurements
from forcelake.storage import create_local_df
from tests.support import (
    make_measurement,
    make_measurements_df,
    collect_sorted_rows,
    values,
)

PARAMETRIZE_SAMPLE_TABLES = pytest.mark.parametrize(
    "tables", ["small_dir", "medium_dir"]
)


def generate_plateau_curve(rng: random.Random) -> list[int]:
    peak = rng.randrange(200, 400)
    return [
        0,
        peak // 2,
        *[round(peak * rng.uniform(0.95, 1)) for _ in range(rng.randrange(12, 18))],
        peak // 2,
        0,
    ]


@PARAMETRIZE_SAMPLE_TABLES
def test_clustering_converges_with_low_within_cluster_variance(spark, request, tables):
    usable_df = read_measurements(spark, request.getfixturevalue(tables)).filter(
        shapes.has_usable_curve()
    )
    curves_df = make_measurements_df(
        spark,
        [
            {"measurement_id": i, "samples": s}
            for i, s in enumerate(values(usable_df, "samples"))
        ],
    )
    features_df = add_valid_sample_columns(curves_df).select(
        "measurement_id", shape(col("valid"), col("peak"))
    )
    points = np.array([row[1] for row in collect_sorted_rows(features_df)])
    clusters = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                shapes.cluster_curves(curves_df), "measurement_id", "cluster"
            )
        ]
    )

    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), clusters]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_clustering_groups_equal_shapes_and_excludes_unusable_curves(spark, empty_dir):
    ramp = list(range(1, 13))
    curves = [
        ramp,
        [3 * force for force in ramp],
        [None, *ramp],
        ramp[::-1],
        ramp[:9],
        [0] * 12,
        [],
        None,
    ]
    rows = collect_sorted_rows(
        shapes.cluster_curves(
            make_measurements_df(
                spark, [make_measurement(i, samples=s) for i, s in enumerate(curves)]
            )
        )
    )
    assert [row[:3] for row in rows] == [
        (0, 12, 12),
        (1, 12, 36),
        (2, 12, 12),
        (3, 12, 12),
    ]
    assert rows[0][3] == rows[1][3] == rows[2][3] != rows[3][3]
    assert queries.cluster_force_curves(spark, empty_dir).isEmpty()


def test_clustering_trains_on_all_curves_with_bounded_partition_size(
    spark, monkeypatch
):
    partition_sizes = []
    original_fit = shapes.KMeans.fit

    def spy_fit(estimator, train_df):
        partition_sizes.extend(
            values(train_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(shapes.KMeans, "fit", spy_fit)
    monkeypatch.setitem(vars(shapes), "SHAPES_PER_TASK", 10)
    n_curves = 30 * spark.sparkContext.defaultParallelism
    curves_df = make_measurements_df(
        spark,
        [make_measurement(i, samples=[*range(1, 12), i]) for i in range(n_curves)],
    )
    assert values(shapes.cluster_curves(curves_df), "measurement_id") == list(
        range(n_curves)
    )
    assert sum(partition_sizes) == n_curves and max(partition_sizes) <= 10


@PARAMETRIZE_SAMPLE_TABLES
def test_type_classifier_is_accurate_on_held_out_curves(spark, request, tables):
    rows = collect_sorted_rows(
        queries.classify_exercise_type(spark, request.getfixturevalue(tables)),
        "given_type",
        "predicted_type",
    )
    assert {predicted for _, predicted in rows} <= set(KNOWN_LABELS)
    assert (
        np.mean(
            [label == predicted for label, predicted in rows if label in KNOWN_LABELS]
        )
        >= 0.9
    )
    assert any(label not in KNOWN_LABELS for label, _ in rows)


def test_prediction_ignores_input_label(spark):
    rng = random.Random(1)
    train_records = [
        make_measurement(exercise_type="METER", samples=generate_plateau_curve(rng))
        for _ in range(30)
    ]
    train_records += [
        make_measurement(
            exercise_type="REP_COUNT", samples=[0, 50, 100, 50] * rng.randrange(4, 9)
        )
        for _ in range(30)
    ]
    model = shapes.train_type_classifier(make_measurements_df(spark, train_records))
    test_records = [
        make_measurement(
            exercise_type=label, samples=[None, *generate_plateau_curve(rng)]
        )
        for label in (None, "REP_COUNT", "?")
    ]
    predictions_df = shapes.predict_types(
        model, make_measurements_df(spark, [*test_records, make_measurement()])
    )
    assert values(predictions_df, "predicted_type") == ["METER"] * 3
    with pytest.raises(ValueError, match="no usable curve"):
        shapes.train_type_classifier(make_measurements_df(spark, [make_measurement()]))


@PARAMETRIZE_SAMPLE_TABLES
def test_peak_model_outperforms_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_df = expected_peak.filter_valid_force_tests(
        read_measurements(spark, data_dir)
    ).filter(year("date") < 2020)
    peaks, predictions = np.array(
        collect_sorted_rows(
            queries.predict_expected_peak(spark, data_dir), "peak", "expected_peak"
        )
    ).T
    assert (
        np.abs(peaks - predictions).mean()
        <= 0.75 * np.abs(peaks - np.median(values(train_df, "peak"))).mean()
    )


def test_peak_model_handles_null_and_unseen_values(spark):
    def make_force_tests_df(*cases):
        records = [
            make_measurement(i, muscle=m, side=s, weight_kg=w, samples=[p])
            for i, (m, s, w, p) in enumerate(cases)
        ]
        return expected_peak.filter_valid_force_tests(
            make_measurements_df(spark, records)
        )

    force_per_kg = {"GRIP": 4, "KNEE": 6}
    model = expected_peak.train_peak_model(
        make_force_tests_df(
            *[
                (m, "LEFT", float(w), f * w)
                for m, f in force_per_kg.items()
                for w in range(50, 100)
            ]
        )
    )
    test_df = make_force_tests_df(
        ("GRIP", "LEFT", 120.0, 1),
        ("KNEE", None, 60.0, 5000),
        ("NECK", "BOTH", 75.0, 1),
    )
    grip, knee, neck = (
        row[1]
        for row in collect_sorted_rows(
            expected_peak.predict_peaks(model, test_df),
            "measurement_id",
            "expected_peak",
        )
    )
    assert (
        grip == pytest.approx(480, rel=0.02)
        and knee == pytest.approx(360, rel=0.02)
        and 300 < neck < 450
    )


def test_injected_faults_are_flagged_with_correct_reason(spark):
    rng = random.Random(2)
    normal_curves = [generate_plateau_curve(rng) for _ in range(200)]
    faulty_curves = {
        "spike": normal_curves[0][:5] + [32767] + normal_curves[0][5:],
        "lost_samples": [
            force for sample in normal_curves[1] for force in (sample, None)
        ],
        "odd_end": normal_curves[2][:-2],
        "odd_movement": [0, 300] * 9 + [0],
        "no_signal": [4] * 20,
        "no_samples": [None],
    }
    records = [
        make_measurement(i, samples=samples)
        for i, samples in enumerate([*faulty_curves.values(), None, [], *normal_curves])
    ]
    rows = collect_sorted_rows(
        faults.compute_fault_scores(make_measurements_df(spark, records)),
        "measurement_id",
        "reason",
        "is_faulty",
        "score",
    )
    assert [row[1] for row in rows] == [
        *faulty_curves,
        "no_samples",
        "no_samples",
        *[None] * 200,
    ]
    assert all(
        is_faulty == (reason is not None) and 0 <= score <= 100
        for _, reason, is_faulty, score in rows
    )


def test_fault_rate_is_low_and_all_glitches_are_flagged(spark, medium_dir):
    measurements_df = read_measurements(spark, medium_dir)
    rows = collect_sorted_rows(
        queries.flag_faulty_curves(spark, medium_dir), "measurement_id", "is_faulty"
    )
    assert (
        len(rows) == measurements_df.count()
        and 0.01 < np.mean([is_faulty for _, is_faulty in rows]) < 0.06
    )
    glitches = Counter(
        values(
            measurements_df.filter(array_contains("samples", 32767)), "measurement_id"
        )
    )
    assert glitches and not glitches - Counter(
        key for key, is_faulty in rows if is_faulty
    )


def test_all_edge_case_curves_are_scored(spark, awkward_dir):
    scores = values(queries.flag_faulty_curves(spark, awkward_dir), "score")
    assert len(scores) == read_measurements(spark, awkward_dir).count() and all(
        0 <= score <= 100 for score in scores
    )


def test_only_devices_with_significantly_high_fault_rate_are_flagged(spark):
    rng = random.Random(3)
    devices = {f"sound {n}": (rng.randrange(1, 400), 0.03) for n in range(200)}
    devices.update({"broken": (60, 0.5), "unlucky": (1, 1.0), None: (50, 1.0)})
    fault_flags = [
        (serial, rng.random() < rate)
        for serial, (count, rate) in devices.items()
        for _ in range(count)
    ]
    result_df = faults.detect_failing_devices(
        create_local_df(spark, fault_flags, "device_serial string, is_faulty boolean")
    )
    assert result_df.count() == 202 and values(
        result_df.filter("is_failing"), "device_serial"
    ) == ["broken"]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_device_curve_counts_match_source(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = queries.find_failing_devices(spark, data_dir)
    expected_counts = Counter(
        values(
            read_measurements(spark, data_dir).select("device.serial").dropna(),
            "serial",
        )
    )
    assert (
        dict(collect_sorted_rows(result_df, "device_serial", "n_curves"))
        == expected_counts
    )
    assert all(surprise >= 0 for surprise in values(result_df, "surprise"))

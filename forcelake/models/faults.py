"""Detect failing sensors and invalid tests by finding outlier curves within each exercise type."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from forcelake.analytics.curves import add_valid_sample_columns
from forcelake.functions import curves
from forcelake.functions.labels import KNOWN_LABELS
from forcelake.operators.joins import join_group_stats
from forcelake.operators.spread import spread
from forcelake.storage import materialize

MAX_SCORE = 100.0
FAULT_THRESHOLD = 6.0

# Minimum standard deviation per feature. Each feature is named after the fault it detects.
# Without a floor, an exercise type with near-zero variance in a feature would flag every small difference.
_FEATURE_SCALE_FLOORS = {
    "spike": 0.08,
    "odd_strength": 0.25,
    "odd_length": 0.25,
    "odd_movement": 0.12,
    "odd_level": 0.04,
    "odd_start": 0.05,
    "odd_end": 0.05,
    "lost_samples": 0.04,
}
_IQR_PER_SIGMA = 1.349


def compute_fault_scores(
    measurements: DataFrame, threshold: float = FAULT_THRESHOLD
) -> DataFrame:
    """Return an anomaly ``score`` from 0 to 100, an ``is_faulty`` flag and a ``reason`` for each curve.

    The score is the largest absolute robust z-score across features, within the curve's exercise
    type. Using medians and quartiles keeps faults from distorting the baseline. Curves with an
    unknown label form one peer group, and curves with no force signal score 100.
    """
    label = col("exercise_type")
    curves_df = measurements.select(
        "measurement_id", col("device.serial").alias("device_serial"), label, "samples"
    )
    features_df = add_valid_sample_columns(spread(curves_df)).select(
        "measurement_id",
        "device_serial",
        label,
        when(label.isin(*KNOWN_LABELS), label).alias("peers"),
        _detect_hard_fault().alias("hard_fault"),
        _extract_features().alias("traits"),
    )
    features_df = materialize(features_df, "traits")
    quartiles = [
        percentile_approx(f"traits.{name}", [0.25, 0.5, 0.75], 500).alias(name)
        for name in _FEATURE_SCALE_FLOORS
    ]
    peer_stats = materialize(
        features_df.filter(col("hard_fault").isNull()).groupBy("peers").agg(*quartiles),
        "norms",
    )

    def robust_z_score(name: str, min_sigma: float) -> Column:
        q1, median, q3 = (col(name)[i] for i in range(3))
        sigma = greatest((q3 - q1) / _IQR_PER_SIGMA, lit(min_sigma))
        return struct(
            (F.abs(col("traits")[name] - median) / sigma).alias("score"),
            lit(name).alias("trait"),
        )

    max_z_score = greatest(
        *[
            robust_z_score(name, min_sigma)
            for name, min_sigma in _FEATURE_SCALE_FLOORS.items()
        ]
    )
    score = when(
        col("hard_fault").isNull(), least("worst.score", lit(MAX_SCORE))
    ).otherwise(MAX_SCORE)
    return (
        join_group_stats(features_df, peer_stats, ["peers"])
        .withColumn("worst", max_z_score)
        .select(
            "measurement_id",
            "device_serial",
            label,
            score.alias("score"),
            (score >= threshold).alias("is_faulty"),
            when(score >= threshold, coalesce("hard_fault", "worst.trait")).alias(
                "reason"
            ),
        )
    )


def detect_failing_devices(
    scores: DataFrame, false_alarm_rate: float = 0.01
) -> DataFrame:
    """Count faulty curves from :func:`compute_fault_scores` per device and flag significantly high fault rates.

    ``surprise`` is the log-likelihood ratio of the device's fault rate against the fleet's, or 0
    if its rate is no higher. By the Chernoff bound, the probability that any device in a healthy
    fleet is marked ``is_failing`` is below ``false_alarm_rate``, regardless of fleet size.
    """
    counts = [count("*").alias("n_curves"), count_if("is_faulty").alias("n_faulty")]
    device_stats = materialize(
        scores.dropna(subset="device_serial").groupBy("device_serial").agg(*counts),
        "devices",
    )
    n_devices, fleet_rate = device_stats.agg(
        count("*"), try_divide(F.sum("n_faulty"), F.sum("n_curves"))
    ).first()

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    n_curves = col("n_curves")
    n_faulty = col("n_faulty")
    n_expected = col("n_expected")
    llr = log_likelihood_term(n_faulty, n_expected) + log_likelihood_term(
        n_curves - n_faulty, n_curves - n_expected
    )
    return (
        device_stats.withColumn("n_expected", n_curves * lit(fleet_rate or 0.0))
        .withColumn("surprise", when(n_faulty > n_expected, llr).otherwise(0.0))
        .withColumn(
            "is_failing",
            col("surprise") > math.log(max(n_devices, 1) / false_alarm_rate),
        )
    )


def _detect_hard_fault() -> Column:
    peak = col("peak")
    return when(peak.isNull(), "no_samples").when(
        (peak <= 0) | (peak == array_min("valid")), "no_signal"
    )


def _extract_features() -> Column:
    """Build the feature struct, assuming no hard fault. Force features other than strength are relative to the peak."""
    valid_samples = col("valid")
    peak = col("peak").cast("double")
    n_valid = col("n_valid")
    second_largest = get(sort_array(valid_samples), n_valid - 2)
    features = {
        "spike": log(peak / greatest(second_largest, lit(1))),
        "odd_strength": log(peak),
        "odd_length": log(n_valid),
        "odd_movement": log1p(curves.total_variation(valid_samples) / peak),
        "odd_level": curves.total(valid_samples) / n_valid / peak,
        "odd_start": get(valid_samples, 0) / peak,
        "odd_end": get(valid_samples, n_valid - 1) / peak,
        "lost_samples": 1 - n_valid / array_size("samples"),
    }
    return when(
        peak > 0,
        struct(*[features[name].alias(name) for name in _FEATURE_SCALE_FLOORS]),
    )

"""Queries that train and apply the models on the measurements table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from forcelake.functions.dates import start_year
from forcelake.functions.labels import KNOWN_LABELS
from forcelake.models import expected_peak, faults, shapes
from forcelake.sources.tables import read_measurements

FIRST_UNSEEN_YEAR = 2020


def cluster_force_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster curves by shape alone to reveal mismatches between labels and the exercises performed."""
    return shapes.cluster_curves(read_measurements(spark, data_dir))


def classify_exercise_type(
    spark: SparkSession, data_dir: str, first_unseen_year: int = FIRST_UNSEEN_YEAR
) -> DataFrame:
    """Predict the exercise type of curves that are new or lack a known label, training on earlier labelled ones."""
    measurements = read_measurements(spark, data_dir)
    is_train = col("exercise_type").isin(*KNOWN_LABELS) & (
        start_year(col("startTime")) < first_unseen_year
    )
    model = shapes.train_type_classifier(measurements.filter(is_train))
    predictions = shapes.predict_types(
        model, measurements.filter(~is_train.eqNullSafe(True))
    )
    return predictions.select(
        "measurement_id", col("exercise_type").alias("given_type"), "predicted_type"
    )


def predict_expected_peak(
    spark: SparkSession, data_dir: str, first_unseen_year: int = FIRST_UNSEEN_YEAR
) -> DataFrame:
    """Predict each recent force test's peak as a baseline for its result, training on earlier tests."""
    force_tests = expected_peak.filter_valid_force_tests(
        read_measurements(spark, data_dir)
    )
    is_train = year("date") < first_unseen_year
    model = expected_peak.train_peak_model(force_tests.filter(is_train))
    predictions = expected_peak.predict_peaks(model, force_tests.filter(~is_train))
    return predictions.select(
        "measurement_id", "muscle", "side", "weight_kg", "peak", "expected_peak"
    )


def flag_faulty_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier curves per exercise type, with a reason, so reports can exclude glitches and invalid tests."""
    return faults.compute_fault_scores(read_measurements(spark, data_dir))


def find_failing_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors for repair when their fault rate is significantly higher than the fleet's."""
    return faults.detect_failing_devices(
        faults.compute_fault_scores(read_measurements(spark, data_dir))
    )

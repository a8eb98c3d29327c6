"""Regression model that predicts peak force from muscle, side and body weight."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log

from forcelake.functions.curves import PEAK_RANGE_N, peak_force
from forcelake.functions.dates import start_day
from forcelake.functions.labels import METER
from forcelake.storage import materialize

# A weight outside this range is a data entry error.
WEIGHT_RANGE_KG = (20, 250)


def filter_valid_force_tests(measurements: DataFrame) -> DataFrame:
    """Return the plain force tests that have a date, a muscle, and a plausible weight and ``peak``."""
    force_tests = measurements.filter(
        (col("exercise_type") == METER) & col("weight_kg").between(*WEIGHT_RANGE_KG)
    )
    peaks_df = force_tests.withColumns(
        {"date": start_day(col("startTime")), "peak": peak_force(col("samples"))}
    )
    return peaks_df.filter(col("peak").between(*PEAK_RANGE_N)).dropna(
        subset=["date", "muscle"]
    )


def train_peak_model(force_tests: DataFrame) -> PipelineModel:
    """Fit ``peak = factor(muscle) * factor(side) * weight ** power``.

    In log space the model is linear and errors are relative, so strong muscles don't dominate the
    loss. Feature hashing bounds the model's size. An unseen category has no effect unless it
    collides with a known feature in one of the 256 buckets.
    """
    train_df = _with_log_weight(force_tests).select(
        "muscle", "side", "log_weight", log("peak").alias("log_peak")
    )
    train_df = materialize(train_df, "examples")
    if train_df.isEmpty():
        raise ValueError("There is no plausible force test to learn from.")
    hasher = FeatureHasher(
        inputCols=["muscle", "side", "log_weight"],
        outputCol="features",
        numFeatures=256,
    )
    regression = LinearRegression(
        labelCol="log_peak",
        predictionCol="log_expected",
        solver="normal",
        regParam=1e-3,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def predict_peaks(model: PipelineModel, force_tests: DataFrame) -> DataFrame:
    """Add ``expected_peak``, clamped to the plausible range."""
    log_min, log_max = (lit(math.log(bound)) for bound in PEAK_RANGE_N)
    expected_peak = exp(least(greatest("log_expected", log_min), log_max))
    predictions = model.transform(_with_log_weight(force_tests)).withColumn(
        "expected_peak", expected_peak
    )
    return predictions.drop("log_weight", "features", "log_expected")


def _with_log_weight(force_tests: DataFrame) -> DataFrame:
    """Add ``log_weight`` relative to a typical weight of 75 kg, which is also imputed for missing weights."""
    return force_tests.withColumn(
        "log_weight", coalesce(log(col("weight_kg") / 75), lit(0.0))
    )

"""Force curve analytics. Each curve is processed within its own row, independently of other curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    try_element_at,
    try_multiply,
    when,
)

from forcelake.functions import curves
from forcelake.functions.labels import METER_ENDURANCE, REP_COUNT
from forcelake.sinks.layout import DAY_KEYS
from forcelake.sinks.table import PartitionedTable


def add_valid_sample_columns(measurements: DataFrame) -> DataFrame:
    """Add each curve's ``peak``, its non-null samples as ``valid``, and their count as ``n_valid``."""
    samples = col("samples")
    compacted = measurements.withColumns(
        {"valid": curves.valid_samples(samples), "peak": curves.peak_force(samples)}
    )
    return compacted.withColumn("n_valid", coalesce(array_size("valid"), lit(0)))


def compute_curve_features(measurements: DataFrame) -> DataFrame:
    """Compute each curve's peak, mean force, time to peak, impulse and maximum rise per second."""
    samples = col("samples")
    rate = curves.valid_sample_rate(col("sample_rate_hz"))
    total = col("total")
    valid_sum = when(col("n_valid") > 0, curves.total(col("valid")))
    with_totals = add_valid_sample_columns(measurements).withColumn("total", valid_sum)
    return with_totals.select(
        "measurement_id",
        "n_valid",
        "peak",
        try_divide(total, "n_valid").alias("mean_force"),
        (curves.peak_position(samples) / rate).alias("time_to_peak_s"),
        (total / rate).alias("impulse_ns"),
        try_multiply(curves.steepest_rise(samples), rate).alias("max_rise"),
    )


def compute_fatigue_metrics(measurements: DataFrame) -> DataFrame:
    """Compute the post-peak slope and the fraction of peak force lost in each endurance test.

    Requires raw labels, because the transform relabels endurance tests as plain force tests.
    """
    endurance_tests = measurements.filter(col("exercise_type") == METER_ENDURANCE)
    tails = add_valid_sample_columns(
        endurance_tests.withColumn("samples", curves.samples_from_peak(col("samples")))
    )
    peak = col("peak")
    last_force = try_element_at("valid", lit(-1))
    return tails.select(
        "measurement_id",
        "user_id",
        peak,
        col("n_valid").alias("n_tail"),
        (
            curves.slope(col("samples"))
            * curves.valid_sample_rate(col("sample_rate_hz"))
        ).alias("slope_n_per_s"),
        when(peak > 0, (peak.cast("double") - last_force) / peak).alias("fade"),
    )


def detect_repetitions(measurements: DataFrame) -> DataFrame:
    """Return one row per repetition detected in each ``REP_COUNT`` exercise."""
    samples = col("samples")
    exercises = measurements.filter(
        (col("exercise_type") == REP_COUNT) & (curves.peak_force(samples) > 0)
    )
    reps = exercises.select(
        "measurement_id",
        posexplode(curves.repetitions(samples)).alias("position", "rep"),
    )
    return reps.select("measurement_id", (col("position") + 1).alias("rep_no"), "rep.*")


def explode_samples(measurements: DataFrame) -> DataFrame:
    """Explode cleaned measurements into one row per sample, with its time offset and a five-sample moving average."""
    exploded = measurements.select(
        "*", posexplode("samples").alias("sample_no", "force_n")
    )
    return exploded.select(
        "measurement_id",
        *DAY_KEYS,
        "sample_no",
        (col("sample_no") / curves.valid_sample_rate(col("sample_rate_hz"))).alias(
            "offset_s"
        ),
        "force_n",
        curves.moving_average(col("samples"), col("sample_no")).alias("smooth_n"),
    )


def write_sample_rows(measurements: DataFrame, table: PartitionedTable) -> None:
    """Overwrite ``table`` with the output of :func:`explode_samples`, shuffling before the explode to move fewer rows.

    Tasks are sized by sample count, because that is the number of rows they have to sort and write.
    """
    projected = measurements.select(
        "measurement_id", *DAY_KEYS, "sample_rate_hz", "samples"
    )
    table.overwrite(
        explode_samples(table.gathered(projected, expands_to=array_size("samples"))),
        gather=False,
    )


def compute_mean_profiles(measurements: DataFrame) -> DataFrame:
    """Compute the pointwise mean and standard deviation of the normalized curves for each raw label."""
    valid_curves = add_valid_sample_columns(measurements).filter(
        (col("n_valid") >= 2) & (col("peak") > 0)
    )
    points = valid_curves.withColumn(
        "point", explode(lit(list(range(curves.SHAPE_POINTS))))
    ).withColumn(
        "level", curves.normalized_force_at(col("valid"), col("peak"), col("point"))
    )
    return points.groupBy("exercise_type", "point").agg(
        count("*").alias("n_curves"),
        avg("level").alias("mean_level"),
        stddev_pop("level").alias("sd_level"),
    )

"""Estimate the plausible range of peak force using iterative sigma clipping."""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forcelake.functions.curves import peak_force
from forcelake.operators.joins import join_group_stats
from forcelake.storage import materialize

_PEAK_STATS_SCHEMA = (
    "exercise_type string, n_rows long, n_kept long, mean_peak double, sd_peak double, min_peak long, max_peak long, "
    "lowest long, highest long"
)
_OUTPUT_COLUMNS = [
    "exercise_type",
    "n_rows",
    "n_kept",
    "n_rounds",
    "mean_peak",
    "sd_peak",
    "min_peak",
    "max_peak",
]


def compute_sigma_clipped_stats(measurements: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute peak statistics per raw label, iteratively dropping peaks beyond ``sigmas`` standard deviations.

    The input is scanned once to build a histogram by label and peak. Each iteration aggregates the histogram
    and carries forward one row per unconverged label. Clipping uses exact integer arithmetic, because a single
    outlier among ten otherwise equal peaks lies exactly three standard deviations from the mean.
    """
    counts = measurements.groupBy(
        "exercise_type", peak_force(col("samples")).alias("peak")
    ).count()
    histogram = materialize(counts.where(col("peak").isNotNull()), "peaks")
    remaining = histogram.withColumn("n_rows", lit(None).cast("long"))
    has_converged = (col("lowest") == col("min_peak")) & (
        col("highest") == col("max_peak")
    )
    results = []
    for n_rounds in count():
        stats = materialize(_compute_peak_stats(remaining, sigmas), "figures")
        results.append(stats.where(has_converged).withColumn("n_rounds", lit(n_rounds)))
        unconverged = stats.where(~has_converged)
        if unconverged.isEmpty():
            return reduce(DataFrame.union, results).select(_OUTPUT_COLUMNS)
        with_bounds = join_group_stats(
            histogram, unconverged, ["exercise_type"], "inner"
        )
        remaining = with_bounds.where(
            col("peak").between(col("lowest"), col("highest"))
        )


def _compute_peak_stats(histogram: DataFrame, sigmas: int) -> DataFrame:
    """Compute each label's moments and its inclusive clipping bounds, ``lowest`` and ``highest``.

    Squaring a 64-bit peak can overflow Spark's decimals, so the products of its 32-bit halves are summed
    separately and recombined in Python, on one row per label.
    """
    weight = col("count").cast("decimal(38, 0)")
    high = shiftright("peak", 32)
    low = col("peak").bitwiseAND(lit(2**32 - 1))
    sums = histogram.groupBy("exercise_type").agg(
        coalesce(F.max("n_rows"), F.sum("count")),
        F.sum("count"),
        F.min("peak"),
        F.max("peak"),
        F.sum(weight * col("peak")),
        *[
            F.sum(weight * left * right)
            for left, right in ((high, high), (high, low), (low, low))
        ],
    )
    schema = to_arrow_schema(StructType.fromDDL(_PEAK_STATS_SCHEMA))

    def finalize_stats(label: str | None, *aggregates) -> tuple:
        (
            n_rows,
            n,
            min_peak,
            max_peak,
            total,
            high_squares,
            cross_products,
            low_squares,
        ) = map(int, aggregates)
        scaled_var = (
            n * ((high_squares << 64) + (cross_products << 33) + low_squares) - total**2
        )
        scaled_margin = math.isqrt(sigmas**2 * scaled_var)
        lower = max(-((scaled_margin - total) // n), min_peak)
        upper = min((total + scaled_margin) // n, max_peak)
        return (
            label,
            n_rows,
            n,
            total / n,
            math.sqrt(scaled_var) / n,
            min_peak,
            max_peak,
            lower,
            upper,
        )

    def finalize_batches(batches):
        for batch in batches:
            stats_rows = map(
                finalize_stats, *[column.to_pylist() for column in batch.columns]
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row)) for row in stats_rows], schema
            )

    return sums.toDF(*[f"_{i}" for i in range(len(sums.columns))]).mapInArrow(
        finalize_batches, _PEAK_STATS_SCHEMA
    )

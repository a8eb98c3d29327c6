"""Column expressions over a force curve: an array of samples in newtons, with null for a missing sample.

Each runs in linear time in the curve length and requires no shuffle. Positions are zero-based.
Spark interprets higher-order function lambdas element by element, which is much slower than
generated code, so this module keeps them few and simple.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    array_size,
    bitwise_not,
    coalesce,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    try_subtract,
    when,
    zip_with,
)

from forcelake.functions.binding import bind_once

SHAPE_POINTS = 21

# A peak outside this range indicates a sensor glitch or that no test was performed.
PEAK_RANGE_N = (1, 5000)


def peak_force(samples: Column) -> Column:
    return array_max(samples)


def is_complete(samples: Column) -> Column:
    """Check that no sample is null. For an absent value, ``array_contains`` is null if any element is, else false."""
    return array_contains(samples, lit(-(2**63))).eqNullSafe(False)


def valid_samples(samples: Column) -> Column:
    """Return the curve with null samples removed."""
    return when(is_complete(samples), samples).otherwise(array_compact(samples))


def valid_count(samples: Column) -> Column:
    return coalesce(array_size(valid_samples(samples)), lit(0))


def total(values: Column) -> Column:
    """Sum a null-free array, using doubles to avoid overflow."""
    return aggregate(values.cast("array<double>"), lit(0.0), lambda acc, x: acc + x)


def peak_position(samples: Column) -> Column:
    """Return the position of the first occurrence of the peak."""
    return (array_position(samples, peak_force(samples)) - 1).cast("int")


def _adjacent_slices(samples: Column) -> tuple[Column, Column]:
    """Return the equivalents of ``samples[1:]`` and ``samples[:-1]``."""
    length = greatest(array_size(samples) - 1, lit(0))
    return F.slice(samples, 2, length), F.slice(samples, 1, length)


def steepest_rise(samples: Column) -> Column:
    """Return the largest increase between adjacent samples, ignoring pairs that contain a null."""
    return array_max(zip_with(*_adjacent_slices(samples), try_subtract))


def total_variation(samples: Column) -> Column:
    """Sum the absolute differences between adjacent samples of a null-free curve."""
    return total(
        zip_with(
            *_adjacent_slices(samples.cast("array<double>")),
            lambda curr, prev: F.abs(curr - prev),
        )
    )


def valid_sample_rate(rate: Column) -> Column:
    """Return the sample rate if it is positive, else null, so it is safe to use as a divisor."""
    return when(rate > 0, rate)


def normalized_force_at(samples: Column, peak: Column, point: Column) -> Column:
    """Linearly interpolate a null-free curve at one of ``SHAPE_POINTS`` evenly spaced points, normalized by ``peak``.

    Pass precomputed columns rather than expressions, which would be re-evaluated at every reference.
    """
    position = point.cast("double") * (array_size(samples) - 1) / (SHAPE_POINTS - 1)
    lower_index = position.cast("int")
    # Normalize before interpolating so scaled copies of a curve produce exactly the same shape.
    start = get(samples, lower_index) / peak
    end = coalesce(get(samples, lower_index + 1) / peak, start)
    return start + (end - start) * (position - lower_index)


def shape(samples: Column, peak: Column) -> Column:
    """Resample a null-free curve with :func:`normalized_force_at`, so curves of any length and scale are comparable."""
    return array(
        *[
            normalized_force_at(samples, peak, lit(point))
            for point in range(SHAPE_POINTS)
        ]
    )


def samples_from_peak(samples: Column) -> Column:
    """Return the samples from the peak (inclusive) to the end of the curve."""
    return F.slice(samples, peak_position(samples) + 1, array_size(samples))


def slope(samples: Column) -> Column:
    """Return the least-squares slope of force against position, or null with fewer than two valid samples."""

    def fit(positions: Column) -> Column:
        n = array_size(positions)
        mean_position = try_divide(total(positions), array_size(positions))
        deviations = zip_with(
            positions,
            array_repeat(mean_position, n),
            lambda position, mean: position - mean,
        )
        forces = valid_samples(samples).cast("array<double>")
        return bind_once(
            deviations,
            lambda x: try_divide(_dot_product(x, forces), _dot_product(x, x)),
        )

    all_positions = sequence(lit(0), array_size(samples) - 1)
    valid_positions = array_compact(
        transform(samples, lambda force, i: when(force.isNotNull(), i))
    )
    return bind_once(
        when(is_complete(samples), all_positions)
        .otherwise(valid_positions)
        .cast("array<double>"),
        fit,
    )


def _dot_product(left: Column, right: Column) -> Column:
    return total(zip_with(left, right, lambda a, b: a * b))


def repetitions(samples: Column) -> Column:
    """Detect repetitions as an array of ``(start_pos, end_pos, rep_peak)``. The curve's peak must be positive.

    Uses hysteresis: a repetition starts at half the peak and ends at a quarter of it, so noise around
    one threshold is not counted twice. ``end_pos`` is null if the curve ends mid-repetition.
    """

    def mark_samples(high_threshold: Column, low_threshold: Column) -> Column:
        """Encode high samples as their position and low samples as its bitwise complement, which is negative."""
        markers = transform(
            samples,
            lambda force, i: when(force >= high_threshold, i).when(
                force <= low_threshold, bitwise_not(i)
            ),
        )
        return array_compact(markers)

    def find_edges(markers: Column) -> Column:
        """Keep the markers where the sign changes, starting with a rising edge."""
        lagged = array_prepend(markers, -1)
        return array_compact(
            zip_with(
                markers,
                lagged,
                lambda curr, prev: when(curr.bitwiseXOR(prev) < 0, curr),
            )
        )

    def pair_edges(edges: Column) -> Column:
        def build_repetition(start: Column, i: Column) -> Column:
            end = bitwise_not(get(edges, i + 1))
            segment = F.slice(
                samples, start + 1, coalesce(end, array_size(samples)) - start
            )
            rep = struct(
                start.alias("start_pos"),
                end.alias("end_pos"),
                peak_force(segment).alias("rep_peak"),
            )
            return when(start >= 0, rep)

        return array_compact(transform(edges, build_repetition))

    peak = peak_force(samples)
    half_peak = peak - shiftright(peak, 1)
    quarter_peak = shiftright(peak, 2)
    markers = bind_once(
        half_peak,
        lambda high: bind_once(quarter_peak, lambda low: mark_samples(high, low)),
    )
    return bind_once(bind_once(markers, find_edges), pair_edges)


def moving_average(samples: Column, position: Column, radius: int = 2) -> Column:
    """Return the mean of the non-null samples within ``radius`` positions of ``position``."""
    window_values = [
        get(samples, position + offset).cast("double")
        for offset in range(-radius, radius + 1)
    ]
    n_valid = sum(value.isNotNull().cast("int") for value in window_values)
    return try_divide(
        sum(coalesce(value, lit(0.0)) for value in window_values), n_valid
    )

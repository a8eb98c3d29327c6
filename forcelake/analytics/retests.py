"""Retest chain resolution and test-retest reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    var_samp,
    when,
    xxhash64,
)

from forcelake.functions.curves import PEAK_RANGE_N, peak_force
from forcelake.operators.chains import resolve_roots
from forcelake.operators.joins import join_lookup
from forcelake.operators.latest import get_latest_versions
from forcelake.storage import materialize

_TEST_SETUP_COLUMNS = ("user_id", "exercise_type", "muscle", "side")


def retest_chains(measurements: DataFrame) -> DataFrame:
    """Return each measurement id's baseline, its depth in the chain and the number of ids sharing that baseline.

    If an id has conflicting rows, the smallest ``retest_of`` is used. ``looped`` flags ids that never
    reach a baseline because of a cycle.
    """
    edges = (
        measurements.filter(col("measurement_id").isNotNull())
        .groupBy(col("measurement_id").alias("node"))
        .agg(F.min("retest_of").alias("parent"))
    )
    resolved = resolve_roots(edges)
    # Most measurements are never repeated, so only aggregate baselines that have retests.
    retest_counts = (
        resolved.filter(col("depth") > 0)
        .groupBy("root")
        .agg(count("*").alias("n_retests"))
    )
    has_cycle = col("root").isNull()
    return join_lookup(
        resolved, materialize(retest_counts, "families"), "root", "left"
    ).select(
        col("node").alias("measurement_id"),
        col("root").alias("baseline_id"),
        "depth",
        when(~has_cycle, coalesce("n_retests", lit(0)) + 1).alias("family_size"),
        has_cycle.alias("looped"),
    )


def compute_retest_agreement(measurements: DataFrame) -> DataFrame:
    """Summarize the peak force difference between retests and their parent tests, per raw label and muscle.

    Uses the latest version of each measurement. Both tests must have a plausible peak and the same user, label,
    muscle and side. ``typical_error`` is the measurement noise of a single test; smaller changes are not meaningful.
    """
    fields = [*_TEST_SETUP_COLUMNS, "retest_of", "peak"]
    versions = measurements.withColumn("peak", peak_force(col("samples"))).select(
        "measurement_id", "received_at", *fields
    )
    latest = get_latest_versions(
        versions, "measurement_id", ["received_at", *fields]
    ).drop("received_at")
    tests = materialize(
        latest.filter(col("peak").between(*PEAK_RANGE_N)).dropna(
            subset=_TEST_SETUP_COLUMNS
        ),
        "tests",
    )

    retests = tests.filter(col("retest_of") != col("measurement_id"))
    # Hash the setup columns so each lookup row is just three numbers, regardless of string length.
    parents = tests.select(
        col("measurement_id").alias("retest_of"),
        xxhash64(*_TEST_SETUP_COLUMNS).alias("earlier_setup"),
        col("peak").alias("earlier_peak"),
    )
    pairs = join_lookup(retests, parents, "retest_of", "inner").filter(
        col("earlier_setup") == xxhash64(*_TEST_SETUP_COLUMNS)
    )
    change = col("peak") - col("earlier_peak")
    return pairs.groupBy("exercise_type", "muscle").agg(
        count("*").alias("n_pairs"),
        avg("earlier_peak").alias("mean_peak"),
        avg(change).alias("mean_change"),
        sqrt(var_samp(change) / 2).alias("typical_error"),
    )

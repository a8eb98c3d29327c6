"""Mix sources to target weights with Pareto order sampling, using only built-in DataFrame functions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. For the remaining 0.4, each
document draws a uniform number ``u`` and is ranked by its random odds ``u / (1 - u)`` divided by its inclusion odds.
The lowest-ranked documents get one extra copy until the remainder of the target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forcelake.llm.tasks import unique_column_name
from forcelake.storage import materialize


def assign_round_robin_weights(
    docs: DataFrame, weights: list[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    sources = docs.select(col(source_column).alias("source")).distinct()
    return sources.withColumn(
        "weight",
        get(lit([float(weight) for weight in weights]), source_index % len(weights)),
    )


def _join_on_source(
    df: DataFrame, source: Column, per_source_df: DataFrame
) -> DataFrame:
    """Null-safe left join on the source. A materialized table is broadcast only if Spark finds it small enough."""
    join_key = unique_column_name(df, "_source")
    return df.join(
        per_source_df.withColumnRenamed("source", join_key),
        source.eqNullSafe(col(join_key)),
        "left",
    ).drop(join_key)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute one target per source by water-filling: its weight times a common level, up to the source's cap.

    Sources are sorted by the level at which they reach their caps. Each prefix gives a candidate level at which the
    other sources would absorb the remaining budget. No candidate is too high and one is exact, so the maximum is used.
    """
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        avg("preference").alias("usual"),
    )
    weighted_df = _join_on_source(
        source_stats,
        col("source"),
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
    )
    weighted_df = weighted_df.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    cap = when(col("weight") > 0, col("source_size") * max_copies).otherwise(0)
    cap_window = Window.orderBy(try_divide(cap, col("weight")), "source")
    global_window = Window.partitionBy()
    allocated_size = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    candidate_level = try_divide(
        F.sum("source_size").over(global_window) * total_share - allocated_size,
        remaining_weight,
    )
    level = coalesce(F.max("proposal").over(global_window), lit(0.0))
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    return (
        weighted_df.withColumn("proposal", candidate_level)
        .withColumn("target", least(cap.cast("double"), level * col("weight")))
        .withColumn("certain", floor(sampling_rate))
        .withColumn("fraction", sampling_rate - col("certain"))
        .select(
            "source",
            "source_size",
            "target",
            "certain",
            "fraction",
            "documents",
            "usual",
        )
    )


def _pareto_rank(
    key: Column,
    preference: Column,
    fraction: Column,
    mean_preference: Column,
    seed: int,
) -> Column:
    """Return random odds divided by inclusion odds, or null if the sampling rate has no fractional part."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2.0**52
    inclusion_odds = fraction / (1 - fraction) * preference / mean_preference
    return try_divide(uniform / (1 - uniform), inclusion_odds)


def _compute_rank_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's rank cutoff. A document is selected if at least half of it fits in the sample.

    A source's n documents are split into sqrt(n) bins by rank. Only the bin totals and the bin containing the cutoff
    are sorted, so no single task processes all of a large source.
    """
    fraction = col("fraction")
    scaled_rank = col("rank") * fraction / (1 - fraction)
    ranked_df = (
        _join_on_source(doc_sizes, col("source"), targets)
        .withColumn(
            "rank",
            _pareto_rank(col("key"), col("preference"), fraction, col("usual"), seed),
        )
        .filter(fraction > 0)
        .withColumn("bin", floor(scaled_rank / (1 + scaled_rank) * sqrt("documents")))
        .withColumn("sample_size", fraction * col("source_size"))
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    cutoff_bins = (
        ranked_df.groupBy("source", "bin", "sample_size")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", col("sample_size") - cumulative_size + col("size"))
        .filter((col("room") > 0) & (col("room") <= col("size")))
        .select("source", col("bin").alias("last_bin"), "room")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    return (
        _join_on_source(ranked_df, col("source"), materialize(cutoff_bins, "bins"))
        .filter(col("bin") == col("last_bin"))
        .groupBy("source", "rank", "room")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", cumulative_size - col("size") / 2 <= col("room"))
        .groupBy("source")
        .agg(
            F.max(when(col("fits"), col("rank"))).alias("last_in"),
            F.min("rank").alias("first_of_bin"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    preference: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Add or replace the ``output`` column, a struct of ``size``, ``source_size``, ``target`` and ``copies``.

    A budget of ``total_share`` times the total size is allocated by ``weights``, a table of ``source`` and ``weight``.
    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed. A source's sampled
    size is within half a document of its target. A document's inclusion odds are proportional to ``preference``.

    Null is treated as a regular source, and a source without a positive weight gets no copies. A null or negative size
    counts as 0, and a null or non-positive preference as 1. Sampling is deterministic: random draws depend only on the
    id and ``seed``, and tied rows, such as duplicates, are selected or skipped together. The documents are scanned twice
    and never sorted; the table of sources, with one row each, is processed in a single task.
    """
    size = greatest(size.cast("long"), lit(0))
    preference = (
        lit(1.0)
        if preference is None
        else when(preference > 0, preference.cast("double")).otherwise(1.0)
    )
    sampling_inputs = struct(
        col(id_column).alias("key"), size.alias("size"), preference.alias("preference")
    )
    inputs_column = unique_column_name(docs, "_row")
    plan_column = unique_column_name(docs, "_plan")
    prepared_df = docs.withColumn(inputs_column, sampling_inputs)
    doc_sizes = materialize(
        prepared_df.select(col(source_column).alias("source"), f"{inputs_column}.*"),
        "sizes",
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, total_share, max_copies), "targets"
    )
    plans = _join_on_source(
        targets, col("source"), _compute_rank_cutoffs(doc_sizes, targets, seed)
    )
    plans = materialize(
        plans.select("source", struct(*plans.columns[1:]).alias(plan_column)), "mix"
    )

    inputs = col(inputs_column)
    plan = col(plan_column)
    rank = _pareto_rank(
        inputs["key"], inputs["preference"], plan["fraction"], plan["usual"], seed
    )
    is_sampled = (rank < plan["first_of_bin"]) | (rank <= plan["last_in"])
    mix_struct = struct(
        inputs["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["certain"] + when(is_sampled, 1).otherwise(0)).alias("copies"),
    )
    planned_df = _join_on_source(prepared_df, col(source_column), plans)
    return planned_df.withColumn(output, mix_struct).drop(inputs_column, plan_column)


def replicate_rows(planned_df: DataFrame, mix_column: str = "mix") -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times and drop ``mix_column``."""
    repeats = array_repeat(lit(0), col(mix_column)["copies"].cast("int"))
    return planned_df.withColumn(mix_column, explode(repeats)).drop(mix_column)

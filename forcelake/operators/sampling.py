"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from forcelake.operators.joins import join_group_stats
from forcelake.schemas import get_quoted_columns
from forcelake.storage import materialize

COPIES_PER_TASK = 50_000

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    stratum_column: str,
    share: float,
    seed: int,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Sample the fraction ``share`` of each stratum, rounded up, and add the stratum size as ``stratum_rows``.

    Each row is hashed with the seed and the rows with the lowest hashes are selected, so the sample
    is independent of input partitioning. A histogram of the hashes locates each stratum's cutoff
    bucket, and only that bucket (about 1/4096 of the stratum's rows) is sorted.
    """
    fraction = Fraction(str(share))
    if not 0 < fraction <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    columns = get_quoted_columns(df)
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    row_hash = xxhash64(
        lit(seed), *columns, *[column.isNull() for column in columns], "_copy"
    )
    hashed_df = materialize(
        _number_duplicates(df, copies_per_task).select(
            *columns, row_hash.alias("_ticket")
        ),
        "tickets",
    )
    hashed_df = hashed_df.withColumn(
        "_bucket", shiftright("_ticket", 64 - _BUCKET_BITS)
    )

    stratum_window = Window.partitionBy(stratum_column)
    stratum_size = F.sum("count").over(stratum_window)
    ceil_numerator = (
        stratum_size.cast("decimal(38, 0)") * fraction.numerator
        + fraction.denominator
        - 1
    )
    sample_size = call_function("div", ceil_numerator, lit(fraction.denominator))
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    cutoffs_df = (
        hashed_df.groupBy(stratum_column, "_bucket")
        .count()
        .withColumns(
            {"stratum_rows": stratum_size, "_wanted": sample_size - preceding_count}
        )
        .filter(col("_wanted").between(1, col("count")))
        .select(stratum_column, "stratum_rows", "_wanted", col("_bucket").alias("_cut"))
    )

    joined_df = join_group_stats(
        hashed_df, materialize(cutoffs_df, "cuts"), [stratum_column], "inner"
    )
    rank = row_number().over(stratum_window.orderBy("_ticket", *columns))
    cutoff_bucket_df = joined_df.filter(col("_bucket") == col("_cut")).withColumn(
        "_rank", rank
    )
    sampled_dfs = [
        joined_df.filter(col("_bucket") < col("_cut")),
        cutoff_bucket_df.filter(col("_rank") <= col("_wanted")),
    ]
    return DataFrame.union(
        *[sampled_df.select(*columns, "stratum_rows") for sampled_df in sampled_dfs]
    )


def _number_duplicates(df: DataFrame, copies_per_task: int) -> DataFrame:
    """Number identical rows from 0 in ``_copy``, splitting heavily duplicated rows across tasks to avoid skew."""
    counts_df = df.groupBy(get_quoted_columns(df)).agg(count("*").alias("_n_copies"))
    last_copy_index = col("_n_copies") - 1
    small_groups_df = counts_df.filter(last_copy_index < copies_per_task).withColumn(
        "_from", lit(0).cast("long")
    )
    large_groups_df = (
        counts_df.filter(last_copy_index >= copies_per_task)
        .withColumn(
            "_from", explode(sequence(lit(0), last_copy_index, lit(copies_per_task)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_from", "_n_copies"
        )
    )
    copy_indices = sequence(
        "_from", least(col("_from") + copies_per_task - 1, last_copy_index)
    )
    return (
        small_groups_df.unionByName(large_groups_df)
        .withColumn("_copy", explode(copy_indices))
        .drop("_from", "_n_copies")
    )

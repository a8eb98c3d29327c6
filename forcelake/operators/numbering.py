"""Row numbers and running aggregates that never put a whole table or group into one task.

Both range-partition the rows into blocks, compute results within each block, and then apply an
offset from the preceding blocks. The blocks are materialized first, because Spark samples new
boundaries every time it runs a range shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from forcelake.operators.columns import ROW_ID_BITS
from forcelake.operators.joins import join_group_stats
from forcelake.storage import create_local_df, materialize

_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], blocks: int | None
) -> DataFrame:
    return (
        df.repartitionByRange(blocks, *order_by)
        if blocks
        else df.repartitionByRange(*order_by)
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1 in the given order. Tied rows get adjacent numbers."""
    # A unique tiebreaker lets a block boundary fall inside a long run of tied rows.
    tagged_df = df.withColumn("_arrival", monotonically_increasing_id())
    sorted_df = _range_partition(
        tagged_df, [*order_by, "_arrival"], blocks
    ).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.drop("_arrival").withColumn("_place", monotonically_increasing_id()),
        "numbered",
    )
    indexed_df = indexed_df.withColumn("_block", shiftright("_place", ROW_ID_BITS))

    block_sizes = sorted(indexed_df.groupBy("_block").count().collect())
    block_starts = accumulate((size for _, size in block_sizes), initial=1)
    offsets = [
        (block, start - (block << ROW_ID_BITS))
        for (block, _), start in zip(block_sizes, block_starts)
    ]
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "_block long, _shift long")
    )
    numbered_df = indexed_df.join(offsets_df, "_block").withColumn(
        name, col("_place") + col("_shift")
    )
    return numbered_df.drop("_block", "_place", "_shift")


def with_preceding_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[Literal["sum", "min", "max"], Column]],
    blocks: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group, or null if there are none.

    Equivalent to a window frame from unbounded preceding to 1 preceding. ``order_by`` must be
    unique within a group.
    """
    partitioned_df = _range_partition(
        df, [*partition_by, *order_by], blocks
    ).withColumn("_block", spark_partition_id())
    blocks_df = materialize(partitioned_df, "blocks")
    keys = ["_block", *partition_by]
    specs = {
        name: (*_AGGREGATES[agg_type], value)
        for name, (agg_type, value) in aggregates.items()
    }

    block_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        blocks_df.groupBy(*keys)
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, _, value) in specs.items()])
        .select(
            *keys,
            count("*").over(block_window).alias("_n_earlier"),
            *[
                agg_fn(name).over(block_window).alias(f"_carried_{name}")
                for name, (agg_fn, _, _) in specs.items()
            ],
        )
    )
    # Only a block's first group can have started in an earlier block, so this broadcasts at most one row per block.
    broadcast_carry_df = broadcast(
        carry_df.filter(col("_n_earlier") > 0).drop("_n_earlier")
    )

    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = blocks_df.withColumns(
        {
            name: agg_fn(value).over(row_window)
            for name, (agg_fn, _, value) in specs.items()
        }
    )
    return (
        join_group_stats(partial_df, broadcast_carry_df, keys)
        .withColumns(
            {
                name: merge_fn(col(name), col(f"_carried_{name}"))
                for name, (_, merge_fn, _) in specs.items()
            }
        )
        .drop("_block", *[f"_carried_{name}" for name in specs])
    )

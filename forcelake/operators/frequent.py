"""Find a column's most frequent values without shuffling its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# With this many counters, the estimation error is below 0.05% of the total row count.
_SKETCH_SIZE = 5000
_MERGE_PARTITIONS = 256


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values estimated to be in at least ``min_fraction`` of rows, with ``approx_rows`` and exact ``n_total``.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled.
    """
    sketch_size = lit(_SKETCH_SIZE)
    sketch = call_function("approx_top_k_accumulate", col(column), sketch_size)
    # Merge in two stages so that no single task has to combine the sketches of every input task.
    partial_sketches = (
        df.withColumn("_merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("_merger")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), sketch_size)
    estimates = merged_sketch.select(
        inline(top_k).alias(column, "approx_rows"), "n_total"
    )
    return estimates.filter(col("approx_rows") >= min_fraction * col("n_total"))

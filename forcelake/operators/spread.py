"""Increase parallelism for inputs with too few partitions to use all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame that has fewer partitions than cores; otherwise return it unchanged.

    The shuffle is only worthwhile before expensive per-row work, such as a Python function or model training.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )

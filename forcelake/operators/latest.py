"""Deduplicate rows by key, keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from forcelake.schemas import quoted


def get_latest_versions(
    df: DataFrame, key: str, order_by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each non-null ``key``; nulls rank lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    If ``count_as`` is set, a column of that name holds the number of versions.
    """
    other_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    version = struct(*[quoted(name) for name in [*order_by, *other_columns]])
    counts = [count("*").alias(count_as)] if count_as else []
    latest_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias("_version"), *counts)
    )
    columns = [
        col(key) if name == key else col("_version")[name].alias(name)
        for name in df.columns
    ]
    return latest_df.select(*columns, *([count_as] if count_as else []))

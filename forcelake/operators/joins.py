"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from forcelake.operators.frequent import find_frequent_values
from forcelake.schemas import make_unique_column_name

BROADCAST_LIMIT_SETTING = "spark.forcelake.broadcastKeys"

# A key is hot if it has at least this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join group statistics, such as per-label or per-day aggregates, onto each row using null-safe equality.

    Use this instead of a window over the key, which would send a whole group to one task. Spark
    broadcasts ``stats_df`` if it measures it as small. Otherwise the null-safe condition gives each
    side its own shuffle, which adaptive query execution needs to split a hot key.
    """
    key_aliases = {
        key: make_unique_column_name(df, f"_attached_{i}", stats_df)
        for i, key in enumerate(keys)
    }
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    )
    return df.join(stats_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def can_broadcast(spark: SparkSession, n_keys: int) -> bool:
    return n_keys <= int(spark.conf.get(BROADCAST_LIMIT_SETTING, "500000"))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, n_keys: int | None = None
) -> DataFrame:
    """Join a narrow lookup table that has one row per key and grows with the data. Null keys never match.

    The table is broadcast if it has at most ``spark.forcelake.broadcastKeys`` keys (default 500,000).
    Otherwise, the hot keys of ``df`` are detected in a scan of the key column and salted. The table
    is counted unless ``n_keys`` gives an upper bound, so it should be cheap to read twice.
    """
    spark = df.sparkSession
    n_keys = lookup_df.count() if n_keys is None else n_keys
    if can_broadcast(spark, n_keys):
        return df.join(broadcast(lookup_df), key, how)

    is_hot = col(key).isNull() | col(key).isin(_find_hot_keys(df, key))
    n_salts = max(16, spark.sparkContext.defaultParallelism)
    salt_column = make_unique_column_name(df, "_salt", lookup_df)
    # Derive the salt from the input partition ID so that it is deterministic across task retries.
    salted_df = df.withColumn(
        salt_column, when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn(salt_column, explode(salts)), [key, salt_column], how
    ).drop(salt_column)


def _find_hot_keys(df: DataFrame, key: str) -> list:
    frequent_keys = find_frequent_values(
        df.select(key).dropna(), key, _HOT_KEY_FRACTION
    )
    return [row[key] for row in frequent_keys.filter(col("approx_rows") > 1).collect()]

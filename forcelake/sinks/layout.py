"""Repartition rows to control the output file layout. The row limit selects one of two layouts.

``ONE_FILE``
    Each partition is written by a single task to exactly one file, regardless of size.
a row count
    A partition within the limit gets one file. A larger one is split across tasks and gets fewer than twice the
    minimum number of files. This requires row counts per key up front, computed from the Parquet key columns.
    Only small partitions share a task, and only shared tasks sort, so the rows buffered per task don't grow with the table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from forcelake.operators.joins import join_group_stats
from forcelake.schemas import get_quoted_columns, quoted, make_unique_column_name
from forcelake.storage import create_local_df, materialize

DAY_KEYS = ("year", "date")

ONE_FILE = None
# Produces files of a few hundred megabytes at the typical measurement size.
ROW_LIMIT = 2_000_000

# Target average row count for a task that writes multiple partitions and so must sort all its rows first.
TASK_ROWS_SETTING = "spark.forcelake.taskRows"
# Hash partitioning only balances these tasks if several of the largest keys fit in one task.
_KEYS_PER_TASK = 4
# Input bytes per task when rewriting files without a shuffle. The default roughly matches the row target above.
TASK_BYTES_SETTING = "spark.forcelake.taskBytes"

WRITE_SETTINGS = {
    # Writes have per-file overhead, so even small outputs are worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # With the default, many small files inflate the estimated cost so much that all large files are packed into one task.
    "spark.sql.files.openCostInBytes": "128k",
    # A task only falls back to sorting at its second partition, so a large partition is written without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

_SIMPLE_PLAN_NODE = re.compile(
    r"[ :+-]*(?:Project|Filter|Union|LocalRelation|Repartition \d+, false|Relation .* parquet$)"
)
_TASK_RANGE_TYPE = "struct<first: int, count: int>"


def get_rewrite_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for rewriting files without a shuffle, where each task sorts all the small files it reads.

    Small files are packed into tasks of at most ``spark.forcelake.taskBytes``. A larger file, or each of its row groups,
    is read by a dedicated task.
    """
    return {
        **WRITE_SETTINGS,
        "spark.sql.files.maxPartitionBytes": spark.conf.get(TASK_BYTES_SETTING, "16m"),
    }


def _materialize_if_needed(df: DataFrame) -> DataFrame:
    """Return ``df`` as a simple Parquet scan, so that counting by key reads only the key columns.

    Plans that involve parsing, joins, aggregations or Python are materialized first to avoid recomputation.
    """
    plan_nodes = df._jdf.queryExecution().optimizedPlan().treeString().splitlines()
    is_simple_scan = all(
        _SIMPLE_PLAN_NODE.match(node) and "from_json" not in node for node in plan_nodes
    )
    return df if is_simple_scan else materialize(df, "rows")


def gather_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_limit: int | None,
    row_weight: Column | None = None,
) -> DataFrame:
    """Repartition so each key goes to one task or, with a limit, a key with n rows to ``ceil(n / row_limit)`` tasks.

    With a limit, tasks are assigned from the row counts, so no Spark setting can coalesce or split them. Small
    keys share tasks of about ``spark.forcelake.taskRows`` rows, while large keys get dedicated tasks. Only
    large keys are collected and broadcast, and there are fewer of them than tasks.

    If rows are exploded after the shuffle, ``row_weight`` gives each row's output row count (counted as at least one).
    """
    if row_limit is ONE_FILE:
        return df.repartition(*keys)
    spark, df = df.sparkSession, _materialize_if_needed(df)
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, "250000"))
    is_large = col("count") > min(row_limit, rows_per_task // _KEYS_PER_TASK)
    row_count = (
        count("*") if row_weight is None else F.sum(greatest(row_weight, lit(1)))
    )
    key_counts_df = df.groupBy(struct(*keys).alias("key")).agg(row_count.alias("count"))
    [(num_small_keys, small_key_rows, large_keys)] = key_counts_df.agg(
        count_if(~is_large),
        zeroifnull(F.sum(when(~is_large, col("count")))),
        sort_array(collect_list(when(is_large, struct("key", "count")))),
    ).collect()
    min_shared_tasks = math.ceil(small_key_rows / min(row_limit, rows_per_task))
    num_shared_tasks = max(
        min(spark.sparkContext.defaultParallelism, num_small_keys), min_shared_tasks, 1
    )
    if not large_keys:
        return df.repartition(num_shared_tasks, *keys)

    task_counts = [math.ceil(num_rows / row_limit) for _, num_rows in large_keys]
    *offsets, num_tasks = accumulate(task_counts, initial=num_shared_tasks)
    task_col = make_unique_column_name(df, "tasks")
    schema = StructType([*df.select(*keys).schema]).add(
        task_col, StructType.fromDDL(_TASK_RANGE_TYPE)
    )
    ranges_df = create_local_df(
        spark,
        [
            (*key, task_range)
            for (key, _), task_range in zip(large_keys, zip(offsets, task_counts))
        ],
        schema,
    )
    # Salting with the input partition ID also spreads duplicate rows, and is deterministic across task retries.
    hashable_cols = [
        quoted(column)
        for column, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    dedicated_task_id = col(task_col)["first"] + pmod(
        xxhash64(spark_partition_id(), *hashable_cols), col(task_col)["count"]
    )
    task_id = coalesce(dedicated_task_id, pmod(F.hash(*keys), lit(num_shared_tasks)))
    assigned_df = join_group_stats(df, broadcast(ranges_df), keys).select(
        *get_quoted_columns(df), task_id.cast("int").alias(task_col)
    )
    return assigned_df.repartitionById(num_tasks, task_col).drop(task_col)

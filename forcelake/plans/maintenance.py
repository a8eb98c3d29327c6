"""In-place dataset maintenance. Each job rewrites only the affected partitions and is safe to rerun if interrupted."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    year,
)

from forcelake.functions.dates import parse_date_lenient
from forcelake.operators.columns import require_columns
from forcelake.operators.joins import can_broadcast, join_lookup
from forcelake.operators.latest import get_latest_versions
from forcelake.plans.dataset import transform_for_tables
from forcelake.plans.transform import KEY
from forcelake.schemas import get_quoted_columns
from forcelake.sinks.layout import ONE_FILE
from forcelake.sinks.table import NULL_PARTITION, PartitionedTable
from forcelake.storage import materialize

SOURCE_COLUMN = "source"

# Tie-breakers for versions of a measurement with the same received_at, in priority order.
_TIE_BREAKERS = ("start_time", "exercise_type", "user_id")


def _transform_delivery(
    dataset: PartitionedTable, records: DataFrame, source: str
) -> DataFrame:
    return transform_for_tables([dataset], records, keep_key=True).withColumn(
        SOURCE_COLUMN, lit(source)
    )


def overwrite_date_partitions(
    dataset: PartitionedTable, records: DataFrame, source: str
) -> None:
    """Overwrite the date partitions present in the delivery, tagging the new rows with ``source``."""
    dataset.overwrite_partitions(_transform_delivery(dataset, records, source))


def upsert_delivery(dataset: PartitionedTable, records: DataFrame, source: str) -> None:
    """Upsert a delivery into a dataset that holds the latest version of each ``measurement_id``.

    The version with the latest ``received_at`` is kept; on a tie, this delivery takes precedence over other sources.
    A record whose date changes is removed from its old partition. Records without an id are dropped.
    Versions are compared on a narrow projection, so only the upserted rows are shuffled in full.
    They are appended as new files, so only partitions containing superseded rows are rewritten.
    """
    latest = get_latest_versions(
        _transform_delivery(dataset, records, source),
        KEY,
        ["received_at", *_TIE_BREAKERS],
    )
    if dataset.schema() is None:
        dataset.overwrite_partitions(latest)
        return
    require_columns(dataset.read([]), [KEY])
    incoming = materialize(dataset.fit(latest), "delivery")

    def build_sort_key(is_this_source: Column) -> Column:
        return struct(
            "received_at", is_this_source.alias("is_this_source"), *_TIE_BREAKERS
        )

    incoming_ranks = incoming.select(KEY, build_sort_key(lit(True)).alias("_rank"))
    existing_ranks = (
        dataset.read()
        .join(incoming.select(KEY), KEY, "left_semi")
        .groupBy(KEY)
        .agg(
            F.max(build_sort_key(col(SOURCE_COLUMN).eqNullSafe(source))).alias(
                "_held_rank"
            ),
            collect_set(dataset.folder()).alias("_old_folders"),
        )
    )
    should_upsert = col("_held_rank").isNull() | (col("_rank") > col("_held_rank"))
    upsert_keys = materialize(
        incoming_ranks.join(existing_ranks, KEY, "left")
        .filter(should_upsert)
        .select(KEY, "_old_folders"),
        "winners",
    )

    stale_keys = upsert_keys.select(KEY, explode("_old_folders").alias("folder"))
    stale_counts = dict(sorted(stale_keys.groupBy("folder").count().collect()))
    if stale_counts:
        dataset.save_aside(
            *[
                df.select(get_quoted_columns(incoming))
                for df in read_excluding_ids(dataset, stale_keys, stale_counts)
            ]
        )
    upserts = incoming.join(upsert_keys.select(KEY), KEY, "left_semi").select(
        get_quoted_columns(incoming)
    )
    dataset.commit(
        incoming.schema,
        list(stale_counts),
        added=dataset.gathered(upserts),
        gather=False,
    )


def read_excluding_ids(
    dataset: PartitionedTable, excluded_ids: DataFrame, id_counts: dict[str, int]
) -> Iterator[DataFrame]:
    """Yield the rows of the partitions in ``id_counts``, omitting the ids listed per ``folder`` in ``excluded_ids``.

    Partitions are read in batches whose ids can be broadcast, which avoids a shuffle regardless of delivery
    size. Only a partition that exceeds the broadcast limit on its own falls back to a shuffle join on the id.
    """
    batches: list[list[str]] = []
    n_batch_ids = 0
    for partition, n_ids in id_counts.items():
        if not batches or not can_broadcast(dataset.spark, n_batch_ids + n_ids):
            batches.append([])
            n_batch_ids = 0
        batches[-1].append(partition)
        n_batch_ids += n_ids
    for partitions in batches:
        ids = excluded_ids.filter(
            col("folder").between(partitions[0], partitions[-1])
        ).select(KEY)
        yield join_lookup(
            dataset.read(partitions),
            ids,
            KEY,
            "left_anti",
            sum(map(id_counts.get, partitions)),
        )


def repair_undated(dataset: PartitionedTable) -> None:
    """Move rows with a null date to the correct partition if their start time parses in a fallback format.

    Only ``date`` and ``year`` change. Only the null-date partition is rewritten; each target partition
    has a new file appended, so the cost doesn't depend on the size of the targets.
    """
    dataset.recover()
    undated_partition = "/".join(
        f"{key}={NULL_PARTITION}" for key in dataset.partition_by
    )
    parsed_date = parse_date_lenient(col("start_time"))
    repaired = (
        dataset.read([undated_partition])
        .withColumn("date", parsed_date)
        .withColumn("year", year("date"))
    )
    dated_df = repaired.filter(col("date").isNotNull())
    if not dated_df.isEmpty():
        dataset.save_aside(repaired.filter(col("date").isNull()))
        dataset.commit(
            repaired.schema,
            [undated_partition],
            added=dataset.gathered(dated_df),
            gather=False,
        )


def erase_users(dataset: PartitionedTable, requests: DataFrame) -> None:
    """Delete every row whose ``user_id`` is in ``requests``, leaving all other rows unchanged.

    The dataset is not shuffled as long as the user ids can be broadcast. If a killed writer left a
    staging directory, which may still contain erased rows, raise ``RuntimeError`` after applying the erasure.
    """
    dataset.recover()
    existing = dataset.read()
    user_id = (
        col("user_id").try_cast(existing.schema["user_id"].dataType).alias("user_id")
    )
    users = materialize(requests.select(user_id).dropna().distinct(), "users")
    n_users = users.count()
    partitions = dataset.folders_of(
        join_lookup(existing, users, "user_id", "left_semi", n_users)
    )
    if partitions:
        remaining = join_lookup(
            dataset.read(partitions), users, "user_id", "left_anti", n_users
        )
        dataset.rewrite(
            remaining.select(get_quoted_columns(existing)),
            partitions,
            gather=not can_broadcast(dataset.spark, n_users),
        )
    else:
        dataset.clear_saved_rows()
    if orphaned_dirs := dataset.abandoned_folders():
        raise RuntimeError(
            f"The erasure is incomplete: killed writers have left rows in {', '.join(orphaned_dirs)}. "
            "Make sure that no writer is running, remove those folders, and erase again."
        )


def compact(table: PartitionedTable, row_limit: int | None = ONE_FILE) -> list[str]:
    """Compact each partition into a single file, regardless of size, and return the rewritten partitions.

    With a ``row_limit``, larger partitions are split across tasks instead, and are skipped unless they
    have more files than such a write could produce.
    """
    table = PartitionedTable(table.spark, table.path, table.partition_by, row_limit)
    table.recover()
    fragmented = (
        table.files()
        .groupBy("folder")
        .agg(count("*").alias("n_files"))
        .filter(col("n_files") > 1)
    )
    if row_limit is not ONE_FILE:
        row_counts = table.read().groupBy(table.folder().alias("folder")).count()
        min_files = ceil(col("count") / row_limit)
        fragmented = fragmented.join(row_counts, "folder").filter(
            col("n_files") >= 2 * min_files
        )
    partitions = sorted(row.folder for row in fragmented.select("folder").collect())
    table.rewrite(table.read(partitions), partitions)
    return partitions

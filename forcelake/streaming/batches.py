"""Utilities for writing each micro-batch of a stream to tables exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from forcelake.sinks.table import PartitionedTable
from forcelake.storage import join_path, materialize, read_text


@dataclass(frozen=True)
class FileStream:
    """A file stream with executor-side listing, for folders that Spark's file source can't handle.

    Spark's source skips hidden files and tracks all seen paths in one process. Here, each trigger anti-joins
    ``list_files`` with a manifest in the checkpoint and records new files under the batch ID before calling
    ``read_files``, so a replayed batch reads the same files. ``no_rows`` is an empty DataFrame with the batch schema.
    """

    list_files: Callable[[SparkSession], DataFrame]
    read_files: Callable[[DataFrame], DataFrame]
    no_rows: DataFrame

    def triggers(self) -> DataFrame:
        return (
            self.no_rows.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def batch(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> DataFrame | None:
        """Read the files not assigned to an earlier batch, or return ``None`` if there are none."""
        manifest = PartitionedTable(spark, join_path(checkpoint, "files"), ["batch_no"])
        partition = f"batch_no={batch_id}"
        manifest.recover()
        if partition not in manifest.folders():
            new_files = self.list_files(spark)
            if manifest.schema() is not None:
                new_files = new_files.join(
                    manifest.read(), new_files.columns, "left_anti"
                )
            manifest.add(
                new_files.hint("rebalance").withColumn(
                    "batch_no", lit(batch_id).cast("long")
                )
            )
        return (
            self.read_files(manifest.read([partition]).drop("batch_no"))
            if partition in manifest.folders()
            else None
        )


def start_foreach_batch(
    stream: DataFrame | FileStream,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, load_id)`` for each micro-batch.

    The ``load_id`` is stable across replays and unique across checkpoints.
    """
    file_stream = stream if isinstance(stream, FileStream) else None

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            read_text(batch.sparkSession, join_path(checkpoint, "metadata"))
        )["id"]
        df = (
            file_stream.batch(batch.sparkSession, checkpoint, batch_id)
            if file_stream
            else batch
        )
        if df is not None:
            handler(df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        (file_stream.triggers() if file_stream else stream)
        .writeStream.outputMode(output_mode)
        .trigger(**trigger)
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .start()
    )


def upsert(
    table: PartitionedTable,
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    load_id: str | None,
    touched: Callable[
        [PartitionedTable, DataFrame], list[str]
    ] = PartitionedTable.folders_of,
) -> None:
    """Upsert ``changes`` into the table by applying ``merge`` to their union with the existing rows.

    Only the partitions returned by ``touched`` are read and atomically rewritten. Each ``load_id`` is
    applied once; pass ``None`` if ``merge`` is already idempotent for replayed batches.
    """
    table.recover()
    if load_id is not None and table.has_load(load_id):
        return
    changes = materialize(changes, "changes")
    partitions = touched(table, changes)
    table.rewrite(
        merge(table.read(partitions).unionByName(changes)), partitions, load_id
    )

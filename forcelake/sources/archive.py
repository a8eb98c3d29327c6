"""Restore upload folders and log stores that were archived as Parquet tables.

The jobs read files, so a replay unpacks the archive first. Spark's writers choose their own file
names, so the executors write these files directly through Arrow's file systems. The target folder
must be accessible to all executors: a ``file:`` path must be on a shared mount.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from forcelake.operators.spread import spread
from forcelake.sources.files import resolve_filesystem
from forcelake.storage import make_folder, qualify_path, new_scratch_path

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPRESSIONS = {".gz": "gzip", ".bz2": "bz2", ".lz4": "lz4", ".zst": "zstd"}


def unpack_uploads(lines_df: DataFrame, folder: str | None = None) -> str:
    """Write ``(file_path, line_no, line)`` rows as files in ``folder`` (default: a new scratch path) and return it.

    Each file is streamed in full by a single task and keeps its original name.
    """
    spark = lines_df.sparkSession
    folder = folder or new_scratch_path(spark, "uploads")
    text_df = lines_df.select(
        col("file_path").alias("path"),
        "line_no",
        concat("line", lit("\n")).alias("text"),
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, text_df.rdd.getNumPartitions()
    )
    _write_files(
        text_df.repartition(n_partitions, "path").sortWithinPartitions(
            "path", "line_no"
        ),
        folder,
    )
    return folder


def unpack_logs(logs_df: DataFrame, store: str | None = None) -> str:
    """Write ``(object_key, body)`` rows as gzipped files in ``store`` (default: a new scratch path) and return it."""
    store = store or new_scratch_path(logs_df.sparkSession, "log-store")
    _write_files(
        spread(
            logs_df.select(col("object_key").alias("path"), col("body").alias("text"))
        ),
        store,
    )
    return store


def _write_files(chunks_df: DataFrame, folder: str) -> None:
    """Write consecutive rows with the same ``path`` as one file, compressed according to its extension."""
    make_folder(chunks_df.sparkSession, folder)
    write_fn = partial(_write_partition, qualify_path(chunks_df.sparkSession, folder))
    chunks_df.select("path", "text").mapInArrow(write_fn, "path string").write.format(
        "noop"
    ).mode("append").save()


def _write_partition(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(root_uri)
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["text"].to_pylist())
    )
    for path, file_rows in groupby(rows, key=itemgetter(0)):
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"Archived path leaves its folder: {path!r}")
        target = posixpath.join(root, path)
        parent, name = posixpath.split(target)
        # Write to a hidden temporary file so that readers and task retries never see a partial file.
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.draft")
        compression = _COMPRESSIONS.get(posixpath.splitext(name)[1])
        file_system.create_dir(parent)
        with file_system.open_output_stream(
            temp_path, compression=compression, buffer_size=1 << 16
        ) as output:
            for _, text in file_rows:
                output.write(text.encode())
        file_system.move(temp_path, target)
    return iter(())

"""List and read files on the executors, using paths from a DataFrame.

Spark's built-in readers collect all paths on the driver and skip names that start with ``_`` or a dot. These functions
do neither. They use Arrow's file systems, which read credentials from the executors' environment; a ``file:``
folder must be on a shared mount.
"""

from __future__ import annotations

import errno
import gzip
import io
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import TextIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import LongType, StringType, StructType

from forcelake.schemas import get_quoted_columns, make_unique_column_name
from forcelake.storage import qualify_path

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TextSplitter = Callable[[TextIO], Iterable[str]]

_BATCH_CHARACTERS = 4 << 20
_BATCH_ROWS = 10_000


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-qualified folder URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition by path hash. Paths are small but expensive to process, so Spark would create too few tasks."""
    spark = paths_df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return paths_df.repartition(n_partitions, xxhash64(paths_df.columns[-1]))


def _list_partition(
    root_uri: str, kind: fs.FileType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(root_uri)
    paths = []
    for folder in (folder for batch in batches for folder in batch[0].to_pylist()):
        try:
            entries = file_system.get_file_info(
                fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            )
        except NotADirectoryError:
            continue
        paths += [
            f"{folder}/{entry.base_name}" for entry in entries if entry.type == kind
        ]
        if len(paths) >= _BATCH_ROWS:
            yield pa.record_batch({"path": paths})
            paths = []
    if paths:
        yield pa.record_batch({"path": paths})


def list_folder_entries(
    root: str, df: DataFrame, folder: Column, kind: fs.FileType
) -> DataFrame:
    """List entries of type ``kind`` in each row's ``folder``, if it exists, as ``path`` relative to ``root``."""
    list_fn = partial(_list_partition, qualify_path(df.sparkSession, root), kind)
    return _repartition_paths(df.select(folder.alias("folder"))).mapInArrow(
        list_fn, "path string"
    )


def _open_if_present(
    file_system: fs.FileSystem, root: str, path: str | None
) -> pa.NativeFile:
    """Open the file, or return an empty stream if it is missing or its path could resolve to a different name."""
    if path is None or "\0" in path or {"", ".", ".."}.intersection(path.split("/")):
        return pa.BufferReader(b"")
    try:
        return file_system.open_input_stream(f"{root}/{path}", compression=None)
    except OSError as error:
        is_missing = error.errno in (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)
        if is_missing or not file_system.get_file_info(f"{root}/{path}").is_file:
            return pa.BufferReader(b"")
        raise


def _read_file_chunks(
    file_system: fs.FileSystem, root: str, path: str | None, pieces: TextSplitter
) -> Iterator[str]:
    try:
        with _open_if_present(file_system, root, path) as compressed:
            yield from pieces(
                io.TextIOWrapper(
                    gzip.GzipFile(fileobj=compressed), "utf-8", "replace", newline=""
                )
            )
    except (OSError, EOFError, zlib.error) as error:
        raise OSError(f"Failed to read {root}/{path}: {error}") from error


def _read_partition(
    root_uri: str, pieces: TextSplitter, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(root_uri)

    def build_output_batch(
        batch: pa.RecordBatch, chunks: list[tuple[int, int, str]]
    ) -> pa.RecordBatch:
        row_indices, *fields = map(pa.array, zip(*chunks))
        chunk_array = pa.StructArray.from_arrays(fields, ["number", "text"])
        return batch.take(row_indices).set_column(
            batch.num_columns - 1, name, chunk_array
        )

    for batch in batches:
        chunks, n_characters = [], 0
        for row_index, path in enumerate(batch[name].to_pylist()):
            for chunk_number, text in enumerate(
                _read_file_chunks(file_system, root, path, pieces), 1
            ):
                chunks.append((row_index, chunk_number, text))
                n_characters += len(text)
                if n_characters >= _BATCH_CHARACTERS or len(chunks) >= _BATCH_ROWS:
                    yield build_output_batch(batch, chunks)
                    chunks, n_characters = [], 0
        if chunks:
            yield build_output_batch(batch, chunks)


def read_gzipped(
    root: str,
    df: DataFrame,
    path: Column,
    pieces: TextSplitter,
    text_column: str,
    number_column: str | None = None,
) -> DataFrame:
    """Read the gzipped UTF-8 file at each row's ``path`` under ``root``, repeating the row for each text chunk.

    No folders are listed and no other files are opened. ``pieces`` splits the stream, with its line endings preserved,
    into chunks that are numbered from 1. A missing file is treated as empty; any other failure raises an error.
    """
    temp_col = make_unique_column_name(df, "piece")
    schema = StructType([*df.schema]).add(
        temp_col, StructType().add("number", LongType()).add("text", StringType())
    )
    read_fn = partial(
        _read_partition, qualify_path(df.sparkSession, root), pieces, temp_col
    )
    chunks_df = _repartition_paths(
        df.select(*get_quoted_columns(df), path.alias(temp_col))
    ).mapInArrow(read_fn, schema)
    extra_columns = {number_column: col(temp_col)["number"]} if number_column else {}
    return chunks_df.withColumns(
        {**extra_columns, text_column: col(temp_col)["text"]}
    ).drop(temp_col)


def whole_text(file: TextIO) -> Iterable[str]:
    return [file.read()]


def runs_of_lines(file: TextIO) -> Iterable[str]:
    """Split the text into chunks of bounded size that end on line boundaries."""
    return iter(lambda: file.read(_BATCH_CHARACTERS) + file.readline(), "")

"""Utilities for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from forcelake.storage import new_scratch_path, write_bytes

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.write(source, source.relative_to(package_dir.parent))
    archive_path = new_scratch_path(spark, package_dir.name) + ".zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_app_ids.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application and reduce the Arrow batch size.

    The default batch is 64 MB, with several copies held inside and outside the JVM. Because evaluation is lazy, the
    smaller size stays set on the session. A user-configured size is not overridden.
    """
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        # Leave headroom: a batch includes the row that exceeds this limit and should still fit in one slice.
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES * 7 // 8))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def as_text(column: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``limit``. An oversized row gets its own slice and is not split."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to keep per-character arrays small."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def make_text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``function(texts, *other_arrays)`` on size-limited slices of rows.

    Individual texts are never split, and null texts are passed as empty strings.
    """
    prepare_workers(spark)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        sizes = pc.binary_length(arrays[0]).to_numpy()
        return pa.concat_arrays(
            [
                function(*[array[rows] for array in arrays])
                for rows in slice_by_size(sizes)
            ]
        )

    udf = arrow_udf(apply_in_slices, return_type)
    return lambda text, *other_columns: udf(as_text(text), *other_columns)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int = 1 << 19
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, keeping each key in one table."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)

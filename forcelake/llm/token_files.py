"""Binary token files for training: one concatenated token id array, sharded, with Elias-Fano document boundaries.

A dataset folder contains two files per shard:

- ``<shard>.bin``: concatenated little-endian token ids, 2 bytes each if the vocabulary allows, otherwise 4.
- ``<shard>.idx``: a header, followed by the document boundaries and document ids as two Elias-Fano sequences.

It also contains ``manifest``, a Parquet table listing each shard and its ``start`` offset in the global array. The
manifest is written last and is the source of truth for which shards belong to the dataset. Each task attempt uses
unique file names, so retries and speculative execution cannot corrupt the dataset.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forcelake.llm.elias_fano import EliasFano
from forcelake.llm.tasks import (
    SLICE_ROWS,
    to_list_array,
    as_text,
    slice_by_size,
    lengths_to_offsets,
    prepare_workers,
    split_text_batches,
)
from forcelake.llm.tokenizer_files import (
    ID_TYPE,
    TextEncoder,
    load_tokenizer,
    broadcast_tokenizer,
)
from forcelake.storage import escape_glob, exists, join_path, materialize, qualify_path

_MAGIC = b"FLTOKEN1"
# Fields: magic bytes, bytes per token id, number of leading documents with a null id, first non-null document id.
_HEADER = struct.Struct("<8sBIq")
_MAX_SHARD_DOCUMENTS = 1 << 20


@dataclass(frozen=True)
class ShardIndex:
    """Index of each document's token offsets and id within a shard. Ids are stored relative to the first id."""

    id_bytes: int
    n_unnamed: int
    first_id: int
    boundaries: EliasFano
    distances: EliasFano

    @classmethod
    def build(cls, doc_ids: pa.Array, lengths: np.ndarray, id_bytes: int) -> ShardIndex:
        non_null_ids = doc_ids.drop_null().to_numpy()
        relative_ids = EliasFano.encode(
            non_null_ids.view(np.uint64) - non_null_ids[:1].view(np.uint64)
        )
        first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        return cls(
            id_bytes,
            doc_ids.null_count,
            first_id,
            EliasFano.encode(lengths_to_offsets(lengths)),
            relative_ids,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        magic, *fields = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("This is not the index of a token shard.")
        boundaries, end = EliasFano.from_bytes(data, _HEADER.size)
        return cls(*fields, boundaries, EliasFano.from_bytes(data, end)[0])

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(_MAGIC, self.id_bytes, self.n_unnamed, self.first_id)
        return header + self.boundaries.to_bytes() + self.distances.to_bytes()

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def offsets(self, first: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents in ``[first, stop)``, followed by the end offset of the last."""
        return self.boundaries.select(np.arange(first, stop + 1)).astype(np.int64)

    def doc_ids(self, first: int, stop: int) -> pa.Array:
        indices = np.arange(first, stop) - self.n_unnamed
        ids = np.zeros(len(indices), np.int64)
        ids[indices >= 0] = (
            self.distances.select(indices[indices >= 0]).view(np.int64) + self.first_id
        )
        return pa.array(ids, mask=indices < 0)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@lru_cache(1)
def _build_library_encoder(definition: str) -> TextEncoder:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    return TextEncoder(tokenizer, encode)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    id_bytes: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    encode = _build_library_encoder(definition)
    slices = split_text_batches(batches)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    shard_number = 0
    while (batch := next(slices, None)) is not None:
        name = f"shard-{partition_id:07d}-{shard_number:05d}-{attempt_id}"
        doc_ids = []
        lengths = []
        n_documents = 0
        n_tokens = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}.bin") as token_file:
            while batch is not None:
                ids, offsets = encode(batch["text"])
                token_file.write(
                    np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
                )
                doc_ids.append(pa.concat_arrays([batch["id"]]))
                lengths.append(np.diff(offsets) + 1)
                n_documents, n_tokens = n_documents + len(batch), n_tokens + len(
                    ids
                ) + len(batch)
                has_capacity = (
                    n_tokens < shard_tokens and n_documents < _MAX_SHARD_DOCUMENTS
                )
                batch = next(slices, None) if has_capacity else None
        with file_system.open_output_stream(f"{path}/{name}.idx") as index_file:
            index_file.write(
                ShardIndex.build(
                    pa.concat_arrays(doc_ids), np.concatenate(lengths), id_bytes
                ).to_bytes()
            )
        yield pa.record_batch(
            {"shard": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )
        shard_number += 1


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 28,
) -> None:
    """Encode each full text with the tokenizers library, append ``end_id``, and write the tokens in document id order.

    Texts are range-partitioned by id in a single shuffle, and each task writes shards of about ``shard_tokens`` tokens.
    A null or empty text is written as just ``end_id``. Null ids sort first, and rows with duplicate ids are all
    written, ordered by text. An empty input produces an empty manifest. Other columns are ignored. ``folder`` must be
    accessible from all executors and must not already contain a dataset.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = qualify_path(spark, folder)
    if exists(spark, join_path(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files.")
    definition = broadcast_tokenizer(spark, tokenizer_file)
    id_bytes = (
        2
        if max(end_id, *load_tokenizer(definition.value).get_vocab().values()) < 1 << 16
        else 4
    )
    shards = (
        docs.select(
            col(id_column).cast("long").alias("id"), as_text(text_column).alias("text")
        )
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(
            lambda batches: _write_shards(
                batches, folder, definition.value, end_id, id_bytes, shard_tokens
            ),
            "shard string, n_documents long, n_tokens long",
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    materialize(shards, "shards").withColumn("start", start).write.parquet(
        join_path(folder, "manifest")
    )


def _read_shard(folder: str, shard: str, start: int) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_stream(f"{path}/{shard}.idx") as index_file:
        index = ShardIndex.from_bytes(index_file.read())
    with file_system.open_input_file(f"{path}/{shard}.bin") as token_file:
        for first in range(0, len(index), SLICE_ROWS):
            stop = min(first + SLICE_ROWS, len(index))
            offsets, doc_ids = index.offsets(first, stop), index.doc_ids(first, stop)
            for rows in slice_by_size(np.diff(offsets)):
                bounds = offsets[rows.start : rows.stop + 1]
                data = token_file.read_at(
                    (bounds[-1] - bounds[0]) * index.id_bytes,
                    bounds[0] * index.id_bytes,
                )
                ids = to_list_array(
                    np.frombuffer(data, f"<u{index.id_bytes}").astype(ID_TYPE),
                    bounds - bounds[0],
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids[rows], "start": start + bounds[:-1], "ids": ids}
                )


def read_token_files(
    spark: SparkSession,
    folder: str,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = "doc_id long, start long, ids array<int>",
) -> DataFrame:
    """Read one row per document: ``doc_id``, its global ``start`` offset, and its token ``ids`` including the end id.

    ``convert`` maps each batch to ``schema`` in the Python worker that reads it, before the ids are copied to Spark.
    """
    prepare_workers(spark)
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(escape_glob(join_path(folder, "manifest"))).select(
        "shard", "start"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from map(convert, _read_shard(folder, **entry))

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )

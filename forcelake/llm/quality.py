"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each pairwise feature interaction is the dot product of two low-rank factor vectors. The sum over all pairs is
``(square of the sum - sum of the squares) / 2`` per factor, so scoring is linear in a text's number of features.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, xxhash64
from xxhash import xxh3_64, xxh3_64_intdigest

from forcelake.llm.sparse import CsrMatrix, minimise, segment_sums, sigmoid
from forcelake.llm.tasks import (
    to_list_array,
    flatten_list_array,
    offsets_to_segment_ids,
    flatten_bytes,
    make_text_udf,
)
from forcelake.llm.text import (
    WORD_BOUNDARY,
    hash_words,
    is_long,
    flatten_non_empty,
    iter_text_chunks,
)

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "'\"():;-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                n
                for n, members in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1

# Feature vector layout: bias term, text statistics, hashed metadata values, hashed words.
_N_STATISTICS = len(_CHARACTER_CLASSES) + 7
_METADATA_FEATURE_OFFSET = 1 + _N_STATISTICS
_METADATA_BUCKETS = 1 << 10
_WORD_FEATURE_OFFSET = _METADATA_FEATURE_OFFSET + _METADATA_BUCKETS
_WORD_BUCKETS = 1 << 13
_N_FEATURES = _WORD_FEATURE_OFFSET + _WORD_BUCKETS


def _count_codes(codes: np.ndarray, offsets: np.ndarray) -> CsrMatrix:
    """Count the occurrences of each code per segment."""
    keys, counts = np.unique(
        (offsets_to_segment_ids(offsets) << 32) | codes.astype(np.int64),
        return_counts=True,
    )
    return CsrMatrix(
        keys & 0xFFFFFFFF, counts, np.searchsorted(keys >> 32, np.arange(len(offsets)))
    )


def _duplicate_fraction(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    return (lengths - np.diff(_count_codes(codes, offsets).offsets)) / np.maximum(
        lengths, 1
    )


def _lag_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous value within each segment, or 0 for a segment's first element."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1][np.diff(offsets) > 0]] = 0
    return lagged


def _hash_trigrams(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the trigram ending at each word."""
    lagged = _lag_within_segments(words, offsets)
    return (
        words
        + np.uint64(3) * lagged
        + np.uint64(9) * _lag_within_segments(lagged, offsets)
    ) >> np.uint64(32)


class _TextMetrics(NamedTuple):
    """Per-text word bucket, character class and adjacent duplicate word counts, and duplicate trigram/line ratios."""

    words: CsrMatrix
    classes: np.ndarray
    n_doubled: np.ndarray
    repeated_triples: np.ndarray
    repeated_lines: np.ndarray


def _compute_text_metrics(texts: pa.Array) -> _TextMetrics:
    hashes, indices, offsets = hash_words(texts)
    words, (data, byte_offsets) = hashes[indices], flatten_bytes(texts)
    class_bins = (
        offsets_to_segment_ids(byte_offsets) * _N_CLASSES + _CLASS_BY_BYTE[data]
    )
    lines, line_offsets = flatten_non_empty(pc.split_pattern(texts, "\n"))
    return _TextMetrics(
        _count_codes(words % np.uint64(_WORD_BUCKETS), offsets),
        np.bincount(class_bins, minlength=len(texts) * _N_CLASSES).reshape(
            -1, _N_CLASSES
        ),
        segment_sums(words == _lag_within_segments(words, offsets), offsets),
        _duplicate_fraction(_hash_trigrams(words, offsets), offsets),
        _duplicate_fraction(lines.dictionary_encode().indices.to_numpy(), line_offsets),
    )


def _compute_text_metrics_chunked(texts: pa.Array) -> _TextMetrics:
    """Compute metrics for one long text in chunks. Holds one chunk, plus four bytes per word and eight per line."""
    bucket_counts = np.zeros(_WORD_BUCKETS, np.int64)
    class_counts = np.zeros(_N_CLASSES, np.int64)
    n_adjacent_duplicates = 0
    trigram_hashes = []
    line_hashes = []
    words = np.zeros(2, np.uint64)
    line_hasher = xxh3_64()
    for chunk in iter_text_chunks(texts, WORD_BOUNDARY):
        hashes, indices, _ = hash_words(pa.array([chunk]))
        words = np.append(words[-2:], hashes[indices])
        bucket_counts += np.bincount(
            (words[2:] % np.uint64(_WORD_BUCKETS)).astype(np.intp),
            minlength=_WORD_BUCKETS,
        )
        n_adjacent_duplicates += np.count_nonzero(words[2:] == words[1:-1])
        trigram_hashes.append(
            _hash_trigrams(words, np.array([0, len(words)]))[2:].astype(np.uint32)
        )

        data = chunk.encode()
        class_counts += list(
            map(data.translate(_CLASS_BY_BYTE).count, range(_N_CLASSES))
        )
        first, *rest = data.split(b"\n")
        line_hasher.update(first)
        if rest:
            line_hashes.append(
                np.array(
                    [line_hasher.intdigest(), *map(xxh3_64_intdigest, rest[:-1])],
                    np.uint64,
                )
            )
            line_hasher = xxh3_64(rest[-1])
    line_hashes = np.concatenate(
        [*line_hashes, np.array([line_hasher.intdigest()], np.uint64)]
    )

    def compute_duplicate_fraction(codes: np.ndarray) -> np.ndarray:
        codes.sort()
        return np.array(
            [np.count_nonzero(codes[1:] == codes[:-1]) / max(len(codes), 1)]
        )

    nonzero_buckets = np.flatnonzero(bucket_counts)
    return _TextMetrics(
        CsrMatrix(
            nonzero_buckets,
            bucket_counts[nonzero_buckets],
            np.array([0, len(nonzero_buckets)]),
        ),
        class_counts[None],
        np.array([n_adjacent_duplicates]),
        compute_duplicate_fraction(np.concatenate(trigram_hashes)),
        compute_duplicate_fraction(line_hashes[line_hashes != xxh3_64_intdigest(b"")]),
    )


def _compute_statistics(metrics: _TextMetrics, n_words: np.ndarray) -> np.ndarray:
    counts = metrics.words
    n_bytes = np.maximum(metrics.classes.sum(axis=1), 1)
    return np.column_stack(
        [
            np.sqrt(metrics.classes[:, 1:] / n_bytes[:, None]),
            np.log(n_words),
            np.log(n_bytes / n_words),
            np.diff(counts.offsets) / n_words,
            segment_sums(counts.values * (counts.values - 1), counts.offsets)
            / n_words**2,
            metrics.n_doubled / n_words,
            metrics.repeated_triples,
            metrics.repeated_lines,
        ]
    )


def features(texts: pa.Array, metadata: pa.ListArray) -> CsrMatrix:
    """Build one feature row per text. Word weights are square roots of relative frequency, giving unit L2 norm."""
    metrics = (
        _compute_text_metrics_chunked(texts)
        if is_long(texts)
        else _compute_text_metrics(texts)
    )
    counts = metrics.words
    n_words = np.maximum(segment_sums(counts.values, counts.offsets), 1)
    dense = np.column_stack(
        [np.ones(len(texts)), _compute_statistics(metrics, n_words)]
    )
    metadata_hashes, metadata_offsets = flatten_list_array(metadata)
    word_rows = offsets_to_segment_ids(counts.offsets)
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    return CsrMatrix.summed(
        np.concatenate(
            [dense_rows, offsets_to_segment_ids(metadata_offsets), word_rows]
        ),
        np.concatenate(
            [
                dense_columns,
                _METADATA_FEATURE_OFFSET + metadata_hashes % _METADATA_BUCKETS,
                _WORD_FEATURE_OFFSET + counts.columns,
            ]
        ),
        np.concatenate(
            [
                dense.ravel(),
                np.ones(len(metadata_hashes)),
                np.sqrt(counts.values / n_words[word_rows]),
            ]
        ),
        len(texts),
    )


def compute_margins(
    parameters: np.ndarray, rows: CsrMatrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log odds and per-factor sums. ``parameters`` holds linear weights, then one row per factor."""
    weights, factors = parameters[0], parameters[1:]
    factor_sums = np.array([rows.dot(factor) for factor in factors])
    sum_of_squares = rows.with_values(rows.values**2).dot((factors**2).sum(axis=0))
    return (
        rows.dot(weights) + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2,
        factor_sums,
    )


@dataclass(frozen=True)
class QualityModel:
    """Model parameters (a fixed 75 KB per row), with the mean and scale used to standardise each feature."""

    parameters: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def standardised(self, rows: CsrMatrix) -> CsrMatrix:
        return rows.with_values(
            np.clip(
                (rows.values - self.mean[rows.columns]) / self.spread[rows.columns],
                -5,
                5,
            )
        )

    def probabilities(self, rows: CsrMatrix) -> np.ndarray:
        return sigmoid(compute_margins(self.parameters, self.standardised(rows))[0])


def _fit(
    rows: CsrMatrix, labels: np.ndarray, rank: int, steps: int, penalty: float = 1e-3
) -> QualityModel:
    mean = np.zeros(_N_FEATURES)
    scale = np.ones(_N_FEATURES)
    if not len(rows):
        return QualityModel(np.zeros((1 + rank, _N_FEATURES)), mean, scale)
    statistics = rows.values[
        rows.offsets[:-1, None] + np.arange(1, _METADATA_FEATURE_OFFSET)
    ]
    mean[1:_METADATA_FEATURE_OFFSET], scale[1:_METADATA_FEATURE_OFFSET] = (
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.02,
    )
    initial_model = QualityModel(
        np.random.default_rng(0).normal(0, 0.01, (1 + rank, _N_FEATURES)), mean, scale
    )

    def compute_gradient(
        parameters: np.ndarray, batch_indices: np.ndarray
    ) -> np.ndarray:
        batch = initial_model.standardised(rows.take(batch_indices))
        logits, factor_sums = compute_margins(parameters, batch)
        errors = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        gradient = np.array(
            [
                batch.transposed_dot(row_weights, _N_FEATURES)
                for row_weights in (errors, *(errors * factor_sums))
            ]
        )
        gradient[1:] -= parameters[1:] * batch.with_values(
            batch.values**2
        ).transposed_dot(errors, _N_FEATURES)
        return gradient + penalty * parameters

    return QualityModel(
        minimise(
            initial_model.parameters, compute_gradient, len(rows), steps, rate=0.03
        ),
        mean,
        scale,
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    return array(*[xxhash64(lit(n), value) for n, value in enumerate(metadata)]).cast(
        "array<long>"
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 10_000,
    rank: int = 8,
    steps: int = 400,
) -> QualityModel:
    """Train on documents labelled 1 (good) or 0 (poor). ``metadata`` lists categorical columns of ``docs``.

    At most ``max_examples`` labelled documents are sampled by id hash. Features are extracted on the executors, so
    raw text is never collected. Null ids and other label values are ignored; an id with multiple rows or labels
    counts once, with its mean label. With no training examples, every text scores 0.5.
    """
    texts = docs.select(
        col(id_column).alias("id"),
        col(text_column).alias("text"),
        _hash_metadata(metadata).alias("meta"),
    )
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .join(texts.select("id"), "id", "semi")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )

    def extract_features(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        rows = features(texts, metadata)
        arrays = [
            to_list_array(rows.columns.astype("i2"), rows.offsets),
            to_list_array(rows.values.astype("f4"), rows.offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    features_udf = make_text_udf(
        docs.sparkSession,
        extract_features,
        "struct<columns: array<short>, values: array<float>>",
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", features_udf("text", "meta").alias("row"))
        .groupBy("id", "label")
        .agg(F.min("row").alias("row"))
        .select("id", "label", "row.*")
        .toArrow()
        .sort_by("id")
    )
    (columns, offsets), (values, _) = flatten_list_array(
        examples["columns"]
    ), flatten_list_array(examples["values"])
    return _fit(
        CsrMatrix(columns, values, offsets), examples["label"].to_numpy(), rank, steps
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    metadata: Sequence[Column | str] = (),
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add or replace the ``output`` column with the probability that the full text is of good quality.

    ``metadata`` must match training; null is a separate category. Null texts are scored as empty strings, identical
    rows get identical scores, and very long texts are processed in overlapping chunks. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_probabilities(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(features(texts, metadata)))

    score_udf = make_text_udf(docs.sparkSession, predict_probabilities, "double")
    return docs.withColumn(output, score_udf(text_column, _hash_metadata(metadata)))

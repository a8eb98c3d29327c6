"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from forcelake.llm.sparse import segment_sums
from forcelake.llm.tasks import (
    as_text,
    prepare_workers,
    make_text_udf,
    split_text_batches,
    unique_column_name,
)
from forcelake.llm.text import (
    CHARACTER_BOUNDARY,
    to_code_points,
    hash_ngrams,
    is_long,
    iter_text_chunks,
)
from forcelake.storage import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = range(1, 5)
_HASH_BITS = 16
_N_BUCKETS = 1 << _HASH_BITS
_SPACE_CODE_POINT = ord(" ")
_LANGUAGE_BLOCK_SIZE = 128
# The most likely language so far, its log likelihood, and the sum of all languages' likelihoods relative to its own.
_RUNNING_SCORE_SCHEMA = "struct<lang: string, best: double, total: double>"


@dataclass(frozen=True)
class LanguageModel:
    """Materialized n-gram ``count`` per ``language`` and ``bucket``. The sentinel bucket holds the document count."""

    counts: DataFrame
    n_languages: int


@dataclass(frozen=True)
class _LanguageBlock:
    """Log priors and one row of log probabilities per language. Each row's last entry (the sentinel bucket) is 0."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table = np.full(len(characters), _SPACE_CODE_POINT, np.uint32)
    table[letters] = np.strings.lower(characters[letters]).astype("U1").view(np.uint32)
    return table


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of non-letters to one space, so punctuation and digits don't affect scores."""
    code_points, offsets = to_code_points(texts)
    folded = _build_case_fold_table()[code_points]
    is_space = folded == _SPACE_CODE_POINT
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return folded[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hash buckets with per-text offsets, padding each text with a space at both ends."""
    if not is_long(texts):
        code_points, offsets = _normalize_texts(
            pc.binary_join_element_wise("", texts, "", " ")
        )
        yield from (
            (buckets, offsets)
            for buckets in hash_ngrams(code_points, offsets, NGRAM_ORDERS, _HASH_BITS)
        )
        return
    overlap = ""
    for chunk in chain(" ", iter_text_chunks(texts, CHARACTER_BOUNDARY), " "):
        code_points, offsets = _normalize_texts(pa.array([overlap + chunk]))
        for order, buckets in zip(
            NGRAM_ORDERS, hash_ngrams(code_points, offsets, NGRAM_ORDERS, _HASH_BITS)
        ):
            buckets[: max(0, len(overlap) - order + 1)] = _N_BUCKETS
            yield buckets, offsets
        overlap = "".join(map(chr, code_points[1 - max(NGRAM_ORDERS) :]))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )

    for batch in split_text_batches(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(_N_BUCKETS + 1, np.int64)
            )
            for buckets, _ in _hash_ngrams(texts):
                counts[:-1] += np.bincount(buckets, minlength=_N_BUCKETS + 1)[:-1]
            counts[-1] += len(texts)
            if len(counts_by_language) > _LANGUAGE_BLOCK_SIZE:
                yield from flush_counts()
    yield from flush_counts()


def train_language_model(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a model by counting n-grams over the full text of every labelled document, for any number of labels.

    Null texts are treated as empty, duplicate rows are each counted, and very long texts are processed in overlapping
    chunks.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        col(label_column).cast("string").alias("language"),
        as_text(text_column).alias("text"),
    )
    partial_counts = labelled.dropna().mapInArrow(
        _count_ngrams, "language string, bucket long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "bucket").agg(F.sum("count").alias("count")),
        "ngrams",
    )
    return LanguageModel(counts, counts.filter(col("bucket") == _N_BUCKETS).count())


def _iter_language_blocks(
    model: LanguageModel, block_size: int, smoothing: float
) -> Iterator[_LanguageBlock]:
    """Yield the log-probability matrix one block of ``block_size`` languages at a time, sorted by language."""
    is_seen = np.zeros(_N_BUCKETS + 1, bool)
    is_seen[model.counts.select("bucket").distinct().toArrow()["bucket"].to_numpy()] = (
        True
    )
    remaining = model.counts
    for _ in range(0, model.n_languages, block_size):
        languages_df = (
            remaining.filter(col("bucket") == _N_BUCKETS)
            .orderBy("language")
            .limit(block_size)
        )
        languages = [row.language for row in languages_df.collect()]
        entries = remaining.filter(col("language") <= languages[-1]).select(
            array_position(lit(languages), col("language")).cast("short"),
            col("bucket").cast("int"),
            "count",
        )
        language_positions, buckets, counts = (
            column.to_numpy() for column in entries.toArrow().columns
        )
        matrix = np.zeros((len(languages), _N_BUCKETS + 1), np.float32)
        matrix[language_positions - 1, buckets] = counts
        log_priors = np.log(matrix[:, -1], dtype=float)
        for matrix_row in matrix:
            smoothed = matrix_row[:-1].astype(float) + smoothing
            # Mask n-grams unseen in every language, which would otherwise favour the one with the least training text.
            matrix_row[:-1], matrix_row[-1] = (
                np.log(smoothed / smoothed.sum()) * is_seen[:-1],
                0,
            )
        yield _LanguageBlock(languages, log_priors, matrix)
        remaining = model.counts.filter(col("language") > languages[-1])


def _update_running_scores(
    shared: Broadcast, texts: pa.Array, so_far: pa.StructArray
) -> pa.Array:
    """Update each text's running score with one block of languages. ``total`` is 0 for texts without letters."""
    block: _LanguageBlock = shared.value
    log_scores = np.tile(block.log_priors[:, None], len(texts))
    has_letter = np.zeros(len(texts), bool)
    for buckets, offsets in _hash_ngrams(texts):
        log_scores += [
            segment_sums(log_probs.take(buckets), offsets)
            for log_probs in block.log_probabilities
        ]
        has_letter |= np.diff(offsets) > 1
    labels, best, total = (
        field.to_numpy(zero_copy_only=False) for field in so_far.flatten()
    )
    new_best = np.maximum(best, log_scores.max(axis=0))
    labels = np.where(
        has_letter & (new_best > best),
        np.array(block.languages, object)[log_scores.argmax(axis=0)],
        labels,
    )
    total = (
        total * np.exp(best - new_best) + np.exp(log_scores - new_best).sum(axis=0)
    ) * has_letter
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), new_best, total], ["lang", "best", "total"]
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output: str = "language",
    smoothing: float = 0.1,
    block_size: int = 256,
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of the most likely ``lang`` and its posterior ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty. Ties go
    to the label that sorts first. Very long texts are processed in overlapping chunks, and no rows are shuffled.

    The matrix is broadcast in blocks of ``block_size`` languages, at 256 KB per language. Scores are materialized after
    every block except the last, so a task holds one block at a time. The result doesn't depend on the block size.
    """
    spark = docs.sparkSession
    score_column = unique_column_name(docs, f"{output}_standing")
    scored = docs.withColumn(
        score_column,
        struct(lit(UNDETERMINED), lit(-np.inf), lit(0.0)).cast(_RUNNING_SCORE_SCHEMA),
    )
    for block_number, block in enumerate(
        _iter_language_blocks(model, block_size, smoothing), 1
    ):
        block_broadcast = spark.sparkContext.broadcast(block)
        scored = scored.withColumn(
            score_column,
            make_text_udf(
                spark,
                partial(_update_running_scores, block_broadcast),
                _RUNNING_SCORE_SCHEMA,
            )(text_column, score_column),
        )
        if block_number * block_size < model.n_languages:
            scored = materialize(scored, "languages")
            block_broadcast.destroy()
    lang = col(score_column)["lang"]
    score = zeroifnull(try_divide(lit(1.0), col(score_column)["total"]))
    return scored.withColumn(
        output, struct(lang.alias("lang"), score.alias("score"))
    ).drop(score_column)

"""Language-model scoring with a probabilistic suffix tree over words.

The root is a unigram model of the training tokens. Each deeper node is a context (the preceding few tokens) with its
own next-token distribution: frequent successors get a discounted probability, and the remaining mass backs off to the
context's suffix. A context is retained only if its distribution diverges enough from that of its suffix. Each token is
scored using the longest retained context that precedes it.

The tree is stored as a table keyed by 64-bit n-gram hash. It has no size limit and is built one level per pass. An
n-gram is counted only if a bounded-size membership filter reports that both of its (n-1)-grams may be frequent, so no
frequent n-gram is missed.

Backoff is additive in log space, so each n-gram has a single weight: its adjustment to the score of its last token,
plus the backoff weight it applies to the next token. A text's score is the sum of its n-gram weights. The most frequent
n-grams are broadcast and the rest are joined by key, so the query plan is the same at any scale and shuffles no text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    ln,
    log10,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from forcelake.llm.lookups import KeyFilter, HashLookupTable, argsort_keys
from forcelake.llm.sparse import segment_sums
from forcelake.llm.tasks import (
    to_list_array,
    as_text,
    flatten_list_array,
    offsets_to_segment_ids,
    prepare_workers,
    split_text_batches,
)
from forcelake.llm.text import hash_words
from forcelake.storage import materialize

ROOT_SMOOTHING = 0.1
DISCOUNT = 0.75
MAX_BROADCAST_ROWS = 3_000_000
MAX_FILTER_BYTES = 64 << 20
# A space is never a word, so it is a safe sentinel for the end token.
_END_TOKEN_HASH = np.uint64(xxh3_64_intdigest(b" "))
_ROTATION_BITS = 7
_MAX_BUFFERED_NGRAMS = 1 << 21
_NGRAMS_PER_BATCH = 1 << 16
_NGRAM_COUNT_SCHEMA = "context long, token long, count long"


@dataclass(frozen=True)
class SuffixTree:
    """A trained tree. ``entries`` holds the ``key``, ``count`` and ``weight`` of every word and frequent n-gram.

    A word's weight is relative to the probability of an unknown word. ``root_weight`` is the weight under the unigram
    model alone: positive for words and 0 for longer n-grams.
    """

    entries: DataFrame
    min_count: int
    depth: int
    train_tokens: int
    vocabulary_size: int

    @property
    def root_total(self) -> float:
        return self.train_tokens + ROOT_SMOOTHING * (self.vocabulary_size + 1)


def _extend_ngram_key(run: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Extend the n-gram key ``run`` with ``token``. The empty n-gram has key 0, so a unigram's key is its token."""
    return (
        (run << np.uint64(_ROTATION_BITS)) | (run >> np.uint64(64 - _ROTATION_BITS))
    ) ^ token


def _extend_ngram_key_column(run: Column, token: Column) -> Column:
    return (
        shiftleft(run, _ROTATION_BITS)
        .bitwiseOR(shiftrightunsigned(run, 64 - _ROTATION_BITS))
        .bitwiseXOR(token)
    )


class _TokenBatch:
    """The hashed tokens of a batch of texts, with the end token appended to each text."""

    def __init__(self, batch: pa.RecordBatch):
        hashes, indices, offsets = hash_words(batch["text"])
        self.distinct = np.append(hashes, _END_TOKEN_HASH)
        self.places = np.insert(indices, offsets[1:], len(hashes))
        self.offsets = offsets + np.arange(len(offsets))
        self.keys = self.distinct[self.places]
        self._n_before = (
            np.arange(len(self.keys))
            - self.offsets[offsets_to_segment_ids(self.offsets)]
        )

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and keys of all n-grams of ``length`` tokens that lie within a single text."""
        ends = np.flatnonzero(self._n_before >= length - 1)
        return ends, reduce(
            _extend_ngram_key,
            [self.keys[ends - lag] for lag in reversed(range(length))],
        )

    def contexts(
        self, ends: np.ndarray, keys: np.ndarray, is_frequent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs of frequent n-grams that end at consecutive positions in the same text.

        For each pair, return the end position of the second n-gram and the key of the first, which is its context.
        """
        indices = np.flatnonzero(
            is_frequent[:-1] & is_frequent[1:] & (np.diff(ends) == 1)
        )
        indices = indices[self._n_before[ends[indices + 1]] > 0]
        return ends[indices + 1], keys[indices]


def _sum_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    """Group (context, token, count) rows by n-gram and sum their counts."""
    keys = _extend_ngram_key(ngrams[:, 0], ngrams[:, 1])
    order = argsort_keys(keys)
    keys = keys.take(order)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    merged = ngrams.take(order.take(starts), axis=0)
    merged[:, 2] = np.add.reduceat(ngrams[:, 2].take(order), starts)
    return merged


def _preaggregate_counts(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine counts map-side in a bounded buffer, so a task emits each n-gram only once per flush."""
    buffer: list[np.ndarray] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_NGRAMS:
            ngrams, buffer = np.concatenate(buffer), []
            yield _sum_ngram_counts(ngrams)
    if sum(map(len, buffer)):
        yield _sum_ngram_counts(np.concatenate(buffer))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_unigrams(tokens: _TokenBatch) -> np.ndarray:
        counts = np.bincount(tokens.places).astype(np.uint64)
        return np.column_stack([np.zeros_like(counts), tokens.distinct, counts])

    for unigrams in _preaggregate_counts(
        count_unigrams(_TokenBatch(batch)) for batch in split_text_batches(batches)
    ):
        yield pa.record_batch(
            {
                "key": unigrams[:, 1].astype(np.int64),
                "count": unigrams[:, 2].astype(np.int64),
            }
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, depth: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Count candidate n-grams with ``depth`` context tokens, packed into one row per key shard in each batch."""

    def find_candidates(tokens: _TokenBatch) -> np.ndarray:
        ends, keys = tokens.runs(depth)
        ends, contexts = tokens.contexts(ends, keys, frequent.value.passes(keys))
        return np.column_stack([contexts, tokens.keys[ends], np.ones_like(contexts)])

    for ngrams in _preaggregate_counts(
        find_candidates(_TokenBatch(batch)) for batch in split_text_batches(batches)
    ):
        shard_ids = _extend_ngram_key(ngrams[:, 0], ngrams[:, 1]) % np.uint64(shards)
        # Keep n-grams with the same context adjacent to improve shuffle compression.
        order = argsort_keys(
            (shard_ids << 64 - shards.bit_length())
            | (ngrams[:, 0] >> shards.bit_length())
        )
        for rows in np.array_split(order, len(ngrams) // _NGRAMS_PER_BATCH + 1):
            unique_shards, starts = np.unique(shard_ids.take(rows), return_index=True)
            packed = to_list_array(
                ngrams.take(rows, axis=0).view(np.int64).ravel(),
                3 * np.append(starts, len(rows)),
            )
            yield pa.record_batch(
                {"shard": unique_shards.view(np.int64), "runs": packed}
            )


def _filter_frequent_ngrams(shard: pa.Table, min_count: int) -> pa.Table:
    ngrams = _sum_ngram_counts(
        flatten_list_array(shard["runs"])[0].view(np.uint64).reshape(-1, 3)
    )
    return pa.table(
        list(ngrams[ngrams[:, 2] >= min_count].astype(np.int64).T),
        ["context", "token", "count"],
    )


def _prune_contexts(
    ngrams: DataFrame, previous_level: DataFrame, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Return the new level's n-grams, with their model probability ``p`` and ``weight``, and its retained contexts.

    A context is retained if its log-likelihood gain (its count times the Kullback-Leibler divergence from its suffix's
    distribution) is at least ``min_gain`` nats per stored successor token.
    """
    contexts = previous_level.select("key", "count", "suffix").toDF(
        "context", "seen", "tail"
    )
    suffix_probs = previous_level.select("key", "p").toDF("suffix", "inherited")
    candidates = materialize(
        ngrams.join(contexts, "context")
        .withColumn("suffix", _extend_ngram_key_column(col("tail"), col("token")))
        .join(suffix_probs, "suffix")
        .withColumn("own", (col("count") - DISCOUNT) / col("seen"))
        .withColumn("key", _extend_ngram_key_column(col("context"), col("token")))
        .drop("tail", "token"),
        "runs",
    )
    backoff_mass = 1 - F.sum("own")
    backoff = backoff_mass / greatest(1 - F.sum("inherited"), lit(1e-15))
    divergence = F.sum(
        col("own") * ln(col("own") / col("inherited"))
    ) + backoff_mass * ln(backoff)
    context_stats = candidates.groupBy("context").agg(
        backoff.alias("backoff"),
        (F.max("seen") * divergence >= min_gain * count("*")).alias("diverges"),
    )
    retained = materialize(
        context_stats.filter("diverges").drop("diverges"), "contexts"
    )
    is_retained = col("backoff").isNotNull()
    level = candidates.join(retained, "context", "left").select(
        "key",
        "suffix",
        "count",
        when(is_retained, col("own")).otherwise(col("inherited")).alias("p"),
        zeroifnull(log10(col("own") / col("backoff") / col("inherited"))).alias(
            "weight"
        ),
    )
    return level, retained


def train_suffix_tree(
    docs: DataFrame,
    text_column: str = "text",
    max_depth: int = 3,
    min_count: int = 12,
    min_gain: float = 2.0,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> SuffixTree:
    """Train a suffix tree on the full text of every document.

    Tokens are ASCII-lowercased words plus one end token per text. Contexts have up to ``max_depth`` tokens and store
    the successors seen at least ``min_count`` times. Null texts are treated as empty, duplicate rows are all counted,
    and an empty input yields an empty vocabulary. Only a membership filter of up to ``max_filter_bytes`` is collected
    or broadcast, and its size does not affect the result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(as_text(text_column).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "key long, count long"
    ).repartition("key")
    vocabulary = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "vocabulary"
    )
    n_tokens, n_distinct = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    root_total = n_tokens + ROOT_SMOOTHING * (n_distinct + 1)
    root = vocabulary.withColumn("p", (col("count") + ROOT_SMOOTHING) / root_total)

    level = root.filter(col("count") >= min_count).withColumn(
        "suffix", lit(0).cast("long")
    )
    root_weight = log10(1 + col("count") / ROOT_SMOOTHING)
    words = vocabulary.select(
        "key", "count", root_weight.alias("weight"), root_weight.alias("root_weight")
    )
    parts = [words.filter(col("count") >= min_count)]
    depth = 0
    n_shards = n_tokens // _MAX_BUFFERED_NGRAMS + 1
    while depth < max_depth and not level.isEmpty():
        depth += 1
        frequent_filter = docs.sparkSession.sparkContext.broadcast(
            KeyFilter.of(level, max_filter_bytes)
        )
        count_partition = partial(
            _count_ngrams, frequent=frequent_filter, depth=depth, shards=n_shards
        )
        by_shard = texts.mapInArrow(
            count_partition, "shard long, runs array<long>"
        ).groupBy("shard")
        ngrams = by_shard.applyInArrow(
            lambda shard: _filter_frequent_ngrams(shard, min_count), _NGRAM_COUNT_SCHEMA
        )
        level, retained = _prune_contexts(ngrams, level, min_gain)
        frequent_filter.destroy()
        parts.append(level.select("key", "count", "weight", lit(0.0)))
        parts.append(retained.select("context", lit(0), log10("backoff"), lit(0.0)))

    merged = (
        reduce(DataFrame.union, parts)
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in words.columns[1:]])
    )
    entries = materialize(merged.union(words.filter(col("count") < min_count)), "tree")
    return SuffixTree(entries, min_count, depth, n_tokens, n_distinct)


def _find_broadcast_min_count(tree: SuffixTree, max_rows: int) -> int:
    """Return a count threshold that selects at most ``max_rows`` entries to broadcast.

    Rare words are always excluded because they are numerous and seldom looked up.
    """
    n_rows = 0
    frequent = tree.entries.filter(col("count") >= tree.min_count)
    for n_bits, n_entries in sorted(
        frequent.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        if (n_rows := n_rows + n_entries) > max_rows:
            return 1 << n_bits
    return tree.min_count


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial scores from the broadcast n-grams, with the keys left to join in ``other_runs``."""
    lookup, tail_filter = shared.value
    for batch in split_text_batches(batches):
        tokens = _TokenBatch(batch)
        slots = lookup.find(tokens.distinct)
        root_weights, weights = (
            lookup.columns[name][slots].take(tokens.places)
            for name in ("root_weight", "weight")
        )
        is_frequent = ((slots >= 0) | tail_filter.passes(tokens.distinct)).take(
            tokens.places
        )
        ends = np.arange(len(tokens.keys))
        keys = tokens.keys
        unresolved = [(ends[root_weights == 0], keys[root_weights == 0])]
        for _ in range(depth):
            ends, contexts = tokens.contexts(ends, keys, is_frequent)
            keys = _extend_ngram_key(contexts, tokens.keys.take(ends))
            slots = lookup.find(keys)
            weights[ends] += lookup.columns["weight"].take(slots)
            needs_join = (slots < 0) & tail_filter.passes(keys)
            is_frequent = (slots >= 0) | needs_join
            unresolved.append((ends[needs_join], keys[needs_join]))
        ends, keys = map(np.concatenate, zip(*unresolved))
        order = np.argsort(ends, kind="stable")
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": segment_sums(root_weights > 0, tokens.offsets).astype(
                    np.int64
                ),
                "base_score": segment_sums(root_weights, tokens.offsets),
                "score": segment_sums(weights, tokens.offsets),
                "other_runs": to_list_array(
                    keys[order].view(np.int64),
                    np.searchsorted(ends[order], tokens.offsets),
                ),
            }
        )


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each input row's id, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the tree, and ``base_score`` is the same under the
    unigram model. A null or empty text is scored as just the end token. Ids are passed through, so they may be null or
    duplicated. Other columns are ignored. The two limits cap the broadcast size and do not affect the result.
    """
    prepare_workers(docs.sparkSession)
    is_broadcast = col("count") >= _find_broadcast_min_count(tree, max_broadcast_rows)
    lookup = HashLookupTable.of(
        tree.entries.filter(is_broadcast).drop("count").toArrow()
    )
    tail = tree.entries.filter(~is_broadcast)
    tail_filter = KeyFilter.of(
        tail.filter(col("count") >= tree.min_count), max_filter_bytes
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast((lookup, tail_filter))

    texts = docs.select(col(id_column).alias("id"), as_text(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(
        partial(_score_batches, shared=broadcast_lookups, depth=tree.depth),
        f"id {id_type}, n_tokens long, n_known long, base_score double, score double, other_runs array<long>",
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    is_word = col("root_weight") > 0
    aggs = {
        "n_known": count_if(is_word),
        "base_score": F.sum("root_weight"),
        "score": F.sum("weight"),
    }
    keys = scored.select("row", explode("other_runs").alias("key"))
    tail_sums = (
        keys.join(tail, "key")
        .groupBy("row")
        .agg(*[expr.alias(f"more_{name}") for name, expr in aggs.items()])
    )
    totals = {name: col(name) + zeroifnull(f"more_{name}") for name in aggs}
    all_unknown_score = col("n_tokens") * math.log10(ROOT_SMOOTHING / tree.root_total)
    return scored.join(tail_sums, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        totals["n_known"].alias("n_known"),
        *[
            (all_unknown_score + totals[name]).alias(name)
            for name in ("base_score", "score")
        ],
    )

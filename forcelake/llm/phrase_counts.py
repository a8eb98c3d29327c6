"""Exact counts of all frequent words and phrases in a corpus, using dynamic itemset counting.

The corpus is split into a few shards, which are scanned round-robin, each by all executors. A phrase is activated as
soon as its prefix and suffix (the phrase without its last or first word) both reach the threshold. It is then counted
for one full cycle over the shards, starting from any shard, so a single scan counts phrases of all lengths.
(Brin, Motwani, Ullman and Tsur, "Dynamic itemset counting and implication rules for market basket data", 1997.)

Counters are stored in a table keyed by phrase text. Scans never read it: they look up active phrases in a
bounded-size :class:`ActivationSchedule`, so the query plan is independent of corpus size.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    conv,
    length,
    lit,
    pmod,
    shiftright,
    substr,
    substring,
    substring_index,
)
from xxhash import xxh3_64_intdigest

from forcelake.llm.tasks import (
    SLICE_ROWS,
    as_text,
    prepare_workers,
    flatten_bytes,
    split_text_batches,
)
from forcelake.storage import create_local_df, materialize

_SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "\t" + _SEGMENT_DELIMITERS).encode(),
    (string.ascii_lowercase + " " + "\n" * len(_SEGMENT_DELIMITERS)).encode(),
)
_WORD_END = re.compile(rb"[ \n]")

_NEVER_ACTIVATED = 255
_SLOTS_PER_PHRASE = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Counter keys are nearly unique, so Parquet would build a dictionary only to discard it.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary#key": "false"}
_BLOCK_SCHEMA = "scope string, text binary, n_words long, n_borrowed long, shard long"
# Key layout: last scan of the counter's cycle (1 byte), word count (1 byte), phrase, newline, scope.
# Spark aggregates significantly faster on one packed key column than on four separate ones.
_COUNTER_SCHEMA = "key binary, occurrences long"


def _segment_texts(texts: list[bytes]) -> bytes:
    """Lowercase and concatenate texts, ending each word with a space, or a newline if it ends a segment."""
    data = b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE)
    for pattern, replacement in (
        (b"  ", b" "),
        (b" \n", b"\n"),
        (b"\n ", b"\n"),
        (b"\n\n", b"\n"),
    ):
        while pattern in data:
            data = data.replace(pattern, replacement)
    return data.lstrip(b" \n")


def _split_into_blocks(
    segments: bytes, overlap: int, block_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield (block, word count, overlap count), appending up to ``overlap`` words to complete boundary phrases."""
    start = 0
    while start < len(segments):
        stop = end = _WORD_END.search(
            segments, min(start + block_bytes, len(segments) - 1)
        ).end()
        n_overlap = 0
        while n_overlap < overlap and segments[end - 1] == ord(" "):
            end = _WORD_END.search(segments, end).end()
            n_overlap = n_overlap + 1
        yield segments[start:end], segments.count(b" ", start, stop) + segments.count(
            b"\n", start, stop
        ), n_overlap
        start = stop


def _group_by_scope(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for scope in pc.unique(batch["scope"]):
        yield scope.as_py(), batch.filter(pc.equal(batch["scope"], scope))


def _assign_blocks_to_shards(
    n_shards: int, overlap: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_counter = count(TaskContext.get().partitionId())
    for batch in split_text_batches(batches):
        shard = next(shard_counter) % n_shards
        for scope, docs in _group_by_scope(batch):
            blocks = _split_into_blocks(
                _segment_texts(docs["text"].cast(pa.binary()).to_pylist()),
                overlap,
                block_bytes,
            )
            while rows := [
                (scope, *block, shard) for block in islice(blocks, SLICE_ROWS)
            ]:
                yield pa.record_batch(
                    list(zip(*rows)),
                    ["scope", "text", "n_words", "n_borrowed", "shard"],
                )


def _combine_hashes(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    hashes = (hashes * _GOLDEN_RATIO + more) * _GOLDEN_RATIO
    return hashes ^ (hashes >> np.uint64(32))


class _HashedWords:
    """Word offsets and hashes for a block. Each hash covers the scope, word length, and first and last eight bytes."""

    def __init__(self, scope: str, block: bytes):
        self.data = np.frombuffer(block, np.uint8)
        self.ends = np.flatnonzero((self.data == ord(" ")) | (self.data == ord("\n")))
        self.starts = np.append(0, self.ends[:-1] + 1)
        self.continues = self.data[self.ends] == ord(" ")

        lengths = self.ends - self.starts
        byte_windows = np.ndarray(len(block), "<u8", block + bytes(8), strides=1)
        masks = _BYTE_MASKS[np.minimum(lengths, 8)]
        self.hashes = lengths.astype(np.uint64) + np.uint64(xxh3_64_intdigest(scope))
        for offsets in (self.starts, np.maximum(self.starts, self.ends - 8)):
            self.hashes = _combine_hashes(self.hashes, byte_windows[offsets] & masks)

    def phrases(self, start_indices: np.ndarray, n_words: int) -> pa.Array:
        words = [
            self._words_and_gaps.take(2 * (start_indices + offset))
            for offset in range(n_words)
        ]
        return pc.binary_join_element_wise(*words, b" ") if n_words > 1 else words[0]

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        offsets = np.column_stack([self.starts, self.ends]).astype(np.int32).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class ActivationSchedule:
    """Hash table mapping each slot to the first scan after a phrase in that slot reached the threshold.

    Slots are write-once, so all scans agree on when a phrase's cycle starts. Hash collisions can only start a cycle
    early or unnecessarily. That costs extra work, but every count still covers exactly one full cycle.
    """

    scans: np.ndarray
    n_entered: int = 0

    def first_scans(self, hashes: np.ndarray) -> np.ndarray:
        return self.scans[hashes.view(np.int64) & (len(self.scans) - 1)]

    def with_frequent(
        self, counters: DataFrame, scan: int, max_slot_bits: int
    ) -> ActivationSchedule:
        """Return a copy, grown as needed, with ``counters`` added at ``scan``. Collects at most one bit per slot."""
        hashes = (
            counters.select("key")
            .hint("rebalance", "key")
            .mapInArrow(_hash_phrases, "hash long")
        )
        slot = pmod("hash", lit(1 << max_slot_bits))
        bit = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
        bitmap = (
            hashes.groupBy(shiftright(slot, 6).alias("line"))
            .agg(bit_or(bit).alias("bits"))
            .toArrow()
        )
        mask_indices = bitmap["line"].to_numpy()
        masks = bitmap["bits"].to_numpy()

        def iter_new_slots() -> Iterator[np.ndarray]:
            for slots in (
                mask_indices[(masks >> bit_index) & 1 == 1] * 64 + bit_index
                for bit_index in range(64)
            ):
                yield slots[self.first_scans(slots) == _NEVER_ACTIVATED]

        n_entries = self.n_entered + sum(map(len, iter_new_slots()))
        slot_bits = min((n_entries * _SLOTS_PER_PHRASE).bit_length(), max_slot_bits)
        scans = np.tile(self.scans, max(1, (1 << slot_bits) // len(self.scans)))
        for slots in iter_new_slots():
            scans[slots % len(scans)] = scan
        return ActivationSchedule(scans, n_entries)


def _hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases_by_scope_and_length = defaultdict(list)
        for key in batch["key"].to_pylist():
            phrase, _, scope = key[2:].partition(b"\n")
            phrases_by_scope_and_length[scope.decode(), key[1]].append(phrase)
        for (scope, n_words), phrases in phrases_by_scope_and_length.items():
            word_hashes = _HashedWords(
                scope, b"\n".join([*phrases, b""])
            ).hashes.reshape(-1, n_words)
            yield pa.record_batch(
                {"hash": reduce(_combine_hashes, word_hashes.T).astype(np.int64)}
            )


def _iter_activated_phrases(
    words: _HashedWords, schedule: ActivationSchedule, max_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each phrase length with the first-word indices and activation scans of its activated phrases."""
    starts = np.arange(len(words.ends))
    hashes = words.hashes
    first_scans = np.zeros(len(starts), np.uint8)
    yield 1, starts, first_scans
    for n_words in range(2, max_words + 1):
        frequent_since = np.maximum(first_scans, schedule.first_scans(hashes))
        first_scans = np.maximum(frequent_since[:-1], frequent_since[1:])
        candidates = np.flatnonzero(
            (first_scans != _NEVER_ACTIVATED)
            & (np.diff(starts) == 1)
            & words.continues[starts[:-1]]
        )
        starts = starts[candidates]
        first_scans = first_scans[candidates]
        hashes = _combine_hashes(hashes[candidates], words.hashes[starts + n_words - 1])
        yield n_words, starts, first_scans


def _count_active_phrases(
    schedule: Broadcast,
    scan: int,
    n_shards: int,
    max_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for scope, blocks in (
        group
        for batch in split_text_batches(batches)
        for group in _group_by_scope(batch)
    ):
        words = _HashedWords(scope, flatten_bytes(blocks["text"])[0].tobytes())
        run_lengths = np.column_stack([blocks["n_words"], blocks["n_borrowed"]])
        non_overlap_mask = np.repeat(
            np.tile([True, False], len(run_lengths)), run_lengths.ravel()
        )
        for n_words, starts, first_scans in _iter_activated_phrases(
            words, schedule.value, max_words
        ):
            for first_scan in range(max(0, scan - n_shards + 1), scan + 1):
                active_starts = starts[first_scans == first_scan]
                if len(active_starts := active_starts[non_overlap_mask[active_starts]]):
                    phrases, occurrences = (
                        words.phrases(active_starts, n_words).value_counts().flatten()
                    )
                    key_prefix = bytes([first_scan + n_shards - 1, n_words])
                    key_suffix = f"\n{scope}".encode()
                    keys = pc.binary_join_element_wise(
                        key_prefix, phrases, key_suffix, b""
                    )
                    yield pa.record_batch({"key": keys, "occurrences": occurrences})


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent phrase counts and per-scope word totals.

    ``phrases`` has columns ``scope``, ``phrase``, ``n_words``, ``occurrences`` and ``first_scan`` (the start of the
    phrase's cycle). ``totals`` has one row per ``scope``, with its total word count in ``n_words``.
    """

    phrases: DataFrame
    totals: DataFrame


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    scope: Column | None = None,
    text_column: str = "text",
    n_shards: int = 3,
    max_slot_bits: int = 27,
    block_bytes: int = 4096,
) -> PhraseCounts:
    """Return exact counts of phrases of 1 to ``max_words`` words occurring at least ``min_count`` times in a ``scope``.

    Texts are ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, then into words on spaces and tabs.
    Phrases never span segments, and overlapping occurrences all count. Null texts and scopes are treated as empty
    strings, and rows are not deduplicated. Long texts are processed in blocks of about ``block_bytes``.

    The schedule uses at most ``2 ** max_slot_bits`` bytes. Its size, block size and ``n_shards`` do not affect counts.
    """
    if (
        min(min_count, max_words, n_shards) < 1
        or max_words * n_shards >= _NEVER_ACTIVATED
    ):
        raise ValueError(
            f"min_count, max_words and n_shards must be positive, and allow fewer than {_NEVER_ACTIVATED} scans."
        )
    spark = docs.sparkSession
    prepare_workers(spark)
    scope = lit("") if scope is None else as_text(scope.cast("string"))
    texts = docs.select(scope.alias("scope"), as_text(text_column).alias("text"))
    blocks = texts.mapInArrow(
        partial(_assign_blocks_to_shards, n_shards, max_words - 1, block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks = materialize(blocks, "shards", partition_by=["shard"], compression="zstd")

    schedule = ActivationSchedule(np.full(64, _NEVER_ACTIVATED, np.uint8))
    counters = create_local_df(spark, [], _COUNTER_SCHEMA)
    completed_dfs = []
    last_scan = substring("key", 1, 1)
    n_words = substring("key", 2, 1)
    is_frequent = col("occurrences") >= min_count
    scan, n_scans = 0, n_shards
    while scan < n_scans:
        broadcast_schedule = spark.sparkContext.broadcast(schedule)
        current_scan = lit(bytes([scan]))
        shard = blocks.filter(col("shard") == scan % n_shards).drop("shard")
        shard_counts = shard.mapInArrow(
            partial(
                _count_active_phrases, broadcast_schedule, scan, n_shards, max_words
            ),
            _COUNTER_SCHEMA,
        )
        merged_counts = (
            shard_counts.union(counters)
            .groupBy("key")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        counters = materialize(
            merged_counts.filter(is_frequent | (last_scan > current_scan)),
            "counters",
            **_PLAIN_ENCODING_OPTIONS,
        )
        broadcast_schedule.destroy()

        extensible = counters.filter(is_frequent & (n_words < lit(bytes([max_words]))))
        prev_n_entries = schedule.n_entered
        schedule = schedule.with_frequent(extensible, scan + 1, max_slot_bits)
        if schedule.n_entered > prev_n_entries:
            n_scans = scan + 1 + n_shards
        completed_dfs.append(counters.filter(is_frequent & (last_scan == current_scan)))
        counters = counters.filter(last_scan > current_scan)
        scan += 1

    phrase_and_scope = substr("key", lit(3)).cast("string")
    phrase = substring_index(phrase_and_scope, "\n", 1)
    phrases = reduce(DataFrame.union, completed_dfs).select(
        substr(phrase_and_scope, length(phrase) + 2).alias("scope"),
        phrase.alias("phrase"),
        _byte_to_int(n_words).alias("n_words"),
        "occurrences",
        (_byte_to_int(last_scan) - n_shards + 1).alias("first_scan"),
    )
    totals = blocks.groupBy("scope").agg(F.sum("n_words").alias("n_words"))
    return PhraseCounts(
        materialize(phrases.hint("rebalance", "phrase"), "phrases"), totals
    )


def _byte_to_int(byte: Column) -> Column:
    return conv(F.hex(byte), 16, 10).cast("int")

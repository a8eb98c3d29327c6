"""SimHash near-duplicate detection, using a similarity join on a segment-popcount embedding.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments' popcounts.
Flipping a bit changes one coordinate by 1, so Manhattan distance is a lower bound on Hamming distance. Points within
distance ``d`` differ in at most ``d`` coordinates. With the coordinates partitioned into ``d + k`` groups, they
therefore share a cell in at least one of the grids spanned by ``k`` groups. Candidate pairs in a cell are filtered by
Manhattan distance and then verified by exact Hamming distance, so there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forcelake.llm.components import (
    EDGE_SCHEMA,
    stars,
    union_components,
    add_component_ids,
)
from forcelake.llm.tasks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    flatten_bytes,
    make_text_udf,
    unique_column_name,
    rebatch_by_key,
)
from forcelake.llm.text import WORD_BOUNDARY, is_long, split_words, iter_text_chunks
from forcelake.operators.joins import join_lookup
from forcelake.storage import materialize

SEED = 42
# Popcounts of wider segments concentrate around their mean and are less selective: 32 two-bit segments retain
# 45 bits of a fingerprint's selectivity, while 8 eight-bit segments retain only 19.
SEGMENT_BITS = 2
_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1
# Approximate cost of shuffling one point, measured in within-cell comparisons.
_COMPARISONS_PER_SHUFFLE = 100
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_bit_votes(
    words: pa.Array, offsets: np.ndarray, shingle_words: int
) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number with it clear."""
    data, word_starts = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    text_ids = offsets_to_segment_ids(shingle_offsets)
    first_word = np.arange(len(text_ids)) + (offsets - shingle_offsets)[text_ids]
    starts = word_starts[first_word]
    ends = (
        word_starts[np.minimum(first_word + shingle_words, offsets[text_ids + 1])] - 1
    )

    buffer = data.tobytes()
    digests = (
        xxh64_intdigest(buffer[start:end], SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    votes = [
        np.bincount(text_ids * 256 + byte, minlength=len(n_words) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hash_bytes.T
    ]
    return 2 * np.hstack(votes) - n_shingles[:, None]


def _compute_bit_votes_chunked(texts: pa.Array, shingle_words: int) -> np.ndarray:
    votes, words = [], pa.array([], pa.string())
    for chunk in iter_text_chunks(texts, WORD_BOUNDARY):
        overlap = words[max(0, len(words) - shingle_words + 1) :]
        words = pa.concat_arrays(
            [overlap, split_words(pc.ascii_lower(pa.array([chunk])))[0]]
        )
        if len(words) >= shingle_words:
            votes.append(
                _compute_bit_votes(words, np.array([0, len(words)]), shingle_words)
            )
    return (
        sum(votes)
        if votes
        else _compute_bit_votes(words, np.array([0, len(words)]), shingle_words)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    if is_long(texts):
        votes = _compute_bit_votes_chunked(texts, shingle_words)
    else:
        votes = _compute_bit_votes(*split_words(pc.ascii_lower(texts)), shingle_words)
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def embedding(fingerprint: Column) -> Column:
    """Replace each segment with its unary-encoded popcount, so XOR and popcount give the Manhattan distance."""
    popcounts = [
        (
            start,
            bit_count(shiftrightunsigned(fingerprint, start).bitwiseAND(_SEGMENT_MASK)),
        )
        for start in range(0, 64, SEGMENT_BITS)
    ]
    one = lit(1).cast("long")
    unary = [
        shiftleft(call_function("shiftleft", one, count) - 1, start)
        for start, count in popcounts
    ]
    return reduce(Column.bitwiseOR, unary)


def build_grid_masks(max_distance: int, grid_groups: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting that grid's coordinates from an embedding."""
    n_groups = max_distance + grid_groups
    starts = range(0, 64, SEGMENT_BITS)
    group_masks = [
        sum(_SEGMENT_MASK << start for start in starts[group::n_groups])
        for group in range(n_groups)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(group_masks, grid_groups)
    ]


def choose_grid_groups(n_points: int, max_distance: int) -> int:
    """Choose the number of groups per grid that minimises the estimated shuffle and within-cell comparison cost.

    The estimate assumes random fingerprints. Real ones are more skewed, so the result is never below three.
    """
    collision_probability = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
    n_segments = 64 // SEGMENT_BITS

    def estimate_cost(groups: int) -> float:
        candidates_per_point = n_points * collision_probability ** (
            n_segments * groups / (max_distance + groups)
        )
        return math.comb(max_distance + groups, groups) * (
            _COMPARISONS_PER_SHUFFLE + candidates_per_point / 2
        )

    return min(range(3, 9), key=estimate_cost)


def _build_tiles(points: DataFrame, masks: list[int], block_size: int) -> DataFrame:
    """Assign each point to its cell in every grid. Skewed cells are split into blocks, with one tile per block pair."""
    cells = array(
        *[
            xxhash64(lit(n), col("point").bitwiseAND(lit(mask)))
            for n, mask in enumerate(masks)
        ]
    )
    point_cells = points.select("node", "point", explode(cells).alias("cell"))
    skewed_cells = (
        point_cells.groupBy("cell").count().filter(col("count") > 2 * block_size)
    )
    skewed_cells = materialize(
        skewed_cells.select("cell", ceil(col("count") / block_size).alias("blocks")),
        "cells",
    )
    block = pmod(xxhash64("node"), col("blocks"))
    other_blocks = array_remove(
        sequence(lit(0).cast("long"), col("blocks") - 1), col("block")
    )
    return (
        point_cells.join(skewed_cells, "cell", "left")
        .withColumn("block", block)
        .withColumn("partner", explode_outer(other_blocks))
        .select(
            xxhash64(
                "cell", least("block", "partner"), greatest("block", "partner")
            ).alias("tile"),
            "node",
            "point",
        )
    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Sweep each tile in coordinate-sum order and yield a spanning forest instead of every matching pair."""
    for rows in rebatch_by_key(batches, "tile"):
        tile, fingerprint, point = (
            rows[name].to_numpy() for name in ("tile", "node", "point")
        )
        nodes, node_indices = np.unique(fingerprint, return_inverse=True)
        roots = np.arange(len(nodes))
        fingerprint = fingerprint.view(np.uint64)
        point = point.view(np.uint64)
        popcount = np.bitwise_count(point).astype(np.int64)
        sort_key = lengths_to_offsets(tile[1:] != tile[:-1]) * 256 + popcount
        window_end = np.searchsorted(sort_key, sort_key + max_distance, "right")
        left, step = np.arange(len(rows)), 1
        while len(left := left[left + step < window_end[left]]):
            candidates = left[
                np.bitwise_count(point[left] ^ point[left + step]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprint[candidates] ^ fingerprint[candidates + step]
                )
                <= max_distance
            ]
            union_components(roots, node_indices[matches], node_indices[matches + step])
            step += 1
        yield stars(nodes, roots)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    grid_groups: int | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and 64-bit ``fingerprint`` columns. The input is read twice.

    Fingerprints are deduplicated before the join. ``grid_groups`` and ``block_size`` affect the plan, not the result:
    more groups give more grids with sparser cells, which pays off as the corpus grows. By default ``grid_groups`` is
    chosen from the number of distinct fingerprints.
    """
    distinct = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("id").alias("id")
    )
    points = materialize(distinct.withColumn("point", embedding(col("node"))), "points")
    grid_groups = grid_groups or choose_grid_groups(points.count(), max_distance)
    edges = (
        _build_tiles(points, build_grid_masks(max_distance, grid_groups), block_size)
        .repartition("tile")
        .sortWithinPartitions("tile", bit_count("point"))
        .mapInArrow(
            partial(_build_spanning_forest, max_distance=max_distance), EDGE_SCHEMA
        )
    )
    groups = add_component_ids(points.select("node", "id"), edges)
    return fingerprints.join(
        groups.select(col("node").alias("fingerprint"), "component_id"), "fingerprint"
    )


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    grid_groups: int | None = None,
) -> DataFrame:
    """Return each document's id, 64-bit ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes, so ties give 0.
    Shingles are ASCII-lowercased n-grams of ``shingle_words`` words, or all words of a shorter text. Texts that are
    null or have no words get fingerprint 0 and are matched like any other. Duplicate rows are preserved. A null id is
    never chosen as the smallest. Very long texts are processed in overlapping chunks. Other columns are ignored.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints = docs.select(
        col(id_column).alias("id"), fingerprint_udf(text_column).alias("fingerprint")
    )
    grouped = group_fingerprints(
        materialize(fingerprints, "fingerprints"), max_distance, grid_groups
    )
    return grouped.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Rows that share an id are grouped independently by their text, and ties within a group go to the smaller text
    hash. Among rows with the same id and text, an arbitrary one is kept. Empty input returns an empty DataFrame.

    Text is not shuffled as long as the keys of the dropped rows are few enough to broadcast. Otherwise each text is
    shuffled once, and heavily duplicated rows are spread across many tasks to avoid skew.
    """
    key = unique_column_name(docs, "_key")
    doc_id = col(id_column)
    sort_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("text"),
    )
    keyed_docs = docs.withColumn(key, sort_key)
    join_key = col(key).cast("string")
    key_counts = (
        find_simhash_groups(keyed_docs, shingle_words, max_distance, key, text_column)
        .groupBy(join_key.alias(key), (col(key) == col("component_id")).alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count"), "surplus"
    )
    n_duplicate_keys, n_tied_keys = duplicate_keys.agg(
        F.count("*"), count_if("stays")
    ).first()

    keyed_docs = keyed_docs.withColumn(key, join_key)
    deduplicated = join_lookup(
        keyed_docs, duplicate_keys.select(key), key, "left_anti", n_duplicate_keys
    )
    if n_tied_keys:
        tied_docs = join_lookup(
            keyed_docs,
            duplicate_keys.filter("stays").select(key),
            key,
            "left_semi",
            n_tied_keys,
        )
        deduplicated = deduplicated.unionByName(tied_docs.dropDuplicates([key]))
    return deduplicated.drop(key)

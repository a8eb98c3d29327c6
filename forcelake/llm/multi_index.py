"""Near-duplicate detection for embeddings using an inverted multi-index.

Each half of a unit vector is quantised with its own codebook, and the two codes identify its cell in a product grid.
Each vector probes as many of its nearest cells as the target recall requires, and every candidate pair is verified
by its exact cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from forcelake.llm.components import union_components, add_component_ids
from forcelake.llm.tasks import to_list_array, prepare_workers
from forcelake.llm.vectors import (
    as_matrix,
    is_valid_vector,
    fit_kmeans,
    squared_distances,
    normalize_rows,
)
from forcelake.storage import materialize

# A strip is up to 64 adjacent cells of one grid row. A vector is shuffled once to each strip it probes, with a
# bitmask of the cells it probes there.
_CELLS_PER_STRIP = 64
_MAX_CODES = 1024
_BATCH_ROWS = 1024
_GROUP_KEYS = ["scope", "width", "strip"]


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search ``margin``: how far beyond the nearest cell to probe, in squared distance."""

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def excess(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each half, the squared distance to every codeword minus that to the nearest codeword."""
        halves = np.split(unit_vectors, [self.first.shape[1]], axis=1)
        first, second = (
            squared_distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        )
        return first - first.min(axis=1, keepdims=True), second - second.min(
            axis=1, keepdims=True
        )

    def traverse(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a batched multi-sequence traversal and return the vector index, grid row and column of each probe.

        With the codes of both halves sorted by distance, the frontier moves from ranks (i, j) to (i, j + 1), and from
        (i, 0) also to (i + 1, 0). So each cell is reached once, after a nearer one, and a path ends at the margin.
        The output starts with every vector's probe of its own cell.
        """
        first, second = self.excess(unit_vectors)
        rows = np.argsort(first, axis=1, kind="stable")
        columns = np.argsort(second, axis=1, kind="stable")
        first, second = (
            np.pad(np.sort(d), ((0, 0), (0, 1)), constant_values=np.inf)
            for d in (first, second)
        )
        vector_idx = np.arange(len(unit_vectors))
        i = np.zeros_like(vector_idx)
        j = np.zeros_like(vector_idx)
        probes = []
        while len(vector_idx):
            probes.append((vector_idx, rows[vector_idx, i], columns[vector_idx, j]))
            is_row_start = j == 0
            vector_idx = np.append(vector_idx, vector_idx[is_row_start])
            i = np.append(i, i[is_row_start] + 1)
            j = np.append(j + 1, j[is_row_start])
            within_margin = first[vector_idx, i] + second[vector_idx, j] <= self.margin
            vector_idx = vector_idx[within_margin]
            i = i[within_margin]
            j = j[within_margin]
        return tuple(np.concatenate(part) for part in zip(*probes))


def fit_multi_index(
    sample: np.ndarray, n_codes: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Fit the codebooks on unit vectors and calibrate the margin on synthetic pairs at the similarity threshold.

    Each trial rotates a sample vector towards another until its cosine with the original equals the threshold, and
    records the margin needed to reach the rotated vector's cell. More similar pairs have higher recall.
    """
    rng = np.random.default_rng(0)
    halves = np.split(sample, [sample.shape[1] // 2], axis=1)
    index = MultiIndex(
        *[fit_kmeans(half, min(n_codes, len(sample)), rng) for half in halves]
    )
    required_margins = []
    for _ in range(16):
        anchors, directions = sample[rng.integers(len(sample), size=(2, _BATCH_ROWS))]
        directions = directions + rng.normal(0, 1e-6, directions.shape)
        orthogonal = normalize_rows(
            directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
        )
        rotated = threshold * anchors + math.sqrt(max(1 - threshold**2, 0)) * orthogonal
        excess_pairs = zip(index.excess(anchors), index.excess(rotated))
        required_margins.append(
            sum(
                anchor_excess[
                    np.arange(len(anchor_excess)), rotated_excess.argmin(axis=1)
                ]
                for anchor_excess, rotated_excess in excess_pairs
            )
        )
    return replace(
        index, margin=float(np.quantile(required_margins, target_recall)) + 1e-9
    )


def _assign_cells(index: MultiIndex, vectors: pa.Array) -> pa.Array:
    """Return each vector's own strip and cell, plus the strips it probes with a cell bitmask for each."""
    vector_idx, row, column = index.traverse(
        normalize_rows(as_matrix(vectors, index.width))
    )
    strip, cell = np.divmod(row * _MAX_CODES + column, _CELLS_PER_STRIP)
    probe_keys, key_idx = np.unique((vector_idx << 32) | strip, return_inverse=True)
    masks = np.zeros(len(probe_keys), np.int64)
    np.bitwise_or.at(masks, key_idx, 1 << cell)
    offsets = np.searchsorted(probe_keys >> 32, np.arange(len(vectors) + 1))
    nearest = slice(len(vectors))
    fields = [
        strip[nearest],
        1 << cell[nearest],
        to_list_array(probe_keys & 0xFFFFFFFF, offsets),
        to_list_array(masks, offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["strip", "cell", "strips", "masks"])


def _build_tiles(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Emit indexed and probe rows per strip. Skewed strips split both sides into blocks, one tile per block pair."""
    common_columns = [
        "scope",
        size("vector").alias("width"),
        "node",
        "id",
        "copies",
        "vector",
    ]
    own_cell = col("place.cell").alias("cells")
    indexed_df = assigned_df.select(
        *common_columns, "place.strip", own_cell, lit(True).alias("resident")
    )
    probes = inline(arrays_zip("place.strips", "place.masks")).alias("strip", "cells")
    combined_df = indexed_df.unionByName(
        assigned_df.select(*common_columns, probes, lit(False).alias("resident"))
    )

    is_indexed = col("resident")
    block_counts = combined_df.groupBy(*_GROUP_KEYS).agg(
        ceil(count_if(is_indexed) / block_size).alias("resident_blocks"),
        ceil(count_if(~is_indexed) / (8 * block_size)).alias("visitor_blocks"),
    )
    skewed_strips = materialize(
        block_counts.filter(greatest("resident_blocks", "visitor_blocks") > 1), "strips"
    )
    n_indexed_blocks, n_probe_blocks = (
        greatest(col(name), lit(1)) for name in ("resident_blocks", "visitor_blocks")
    )
    own_block = pmod(
        xxhash64("node"), when(is_indexed, n_indexed_blocks).otherwise(n_probe_blocks)
    )
    other_blocks = sequence(
        lit(0).cast("long"),
        when(is_indexed, n_probe_blocks).otherwise(n_indexed_blocks) - 1,
    )
    tile = when(is_indexed, own_block * n_probe_blocks + col("other")).otherwise(
        col("other") * n_probe_blocks + own_block
    )
    replicated_df = combined_df.join(skewed_strips, _GROUP_KEYS, "left").withColumn(
        "other", explode(other_blocks)
    )
    return replicated_df.select(*combined_df.columns, tile.alias("tile"))


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node with its link count and the smallest node in its component, within this tile.

    A pair is considered only where the vector with the smaller id probes the other, so it is counted once.
    """
    is_indexed, cells, copies = (
        tile[name].to_numpy() for name in ("resident", "cells", "copies")
    )
    node_keys = np.column_stack([tile["id"].to_numpy(), tile["node"].to_numpy()])
    node_keys, node_idx = np.unique(node_keys, axis=0, return_inverse=True)
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))
    link_counts = np.zeros(len(node_keys), np.int64)
    roots = np.arange(len(node_keys))
    for cell in np.unique(cells[is_indexed]):
        indexed_rows = np.flatnonzero(is_indexed & (cells == cell))
        probe_rows = np.flatnonzero(~is_indexed & (cells & cell != 0))
        for probe_batch in np.array_split(
            probe_rows, len(probe_rows) * len(indexed_rows) // (1 << 20) + 1
        ):
            is_linked = (
                unit_vectors[probe_batch] @ unit_vectors[indexed_rows].T >= threshold
            ) & (node_idx[probe_batch, None] < node_idx[indexed_rows])
            if is_linked.any():
                link_counts[node_idx[probe_batch]] += is_linked @ copies[indexed_rows]
                link_counts[node_idx[indexed_rows]] += copies[probe_batch] @ is_linked
                left, right = np.nonzero(is_linked)
                union_components(
                    roots, node_idx[probe_batch[left]], node_idx[indexed_rows[right]]
                )
    nodes = node_keys[:, 1]
    has_links = link_counts > 0
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table(
        {
            "node": nodes[has_links],
            "root": min_nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    target_recall: float = 0.995,
    sample_size: int = 32_768,
    cell_size: int = 32,
    block_size: int = 4096,
) -> DataFrame:
    """Return each row's integer id, ``n_links`` to other rows, and ``component_id``, the smallest id in its component.

    Vectors with the same dimension, and the same value in the ``within`` column if given, are linked when found to have
    a cosine similarity of at least ``threshold``. Recall is ``target_recall`` at the threshold and higher above it.
    Identical vectors, as in duplicate rows, are always linked. A row has no links if its id or ``within`` value is
    null, or if its vector is null, empty or zero or has a null or non-finite element. Other columns are ignored.

    The index is fitted on at most ``sample_size`` vectors, with cells sized for about ``cell_size`` comparable vectors,
    and then applied to all vectors. ``block_size`` bounds per-task memory and does not affect the result.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    vectors_df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        (col(within) if within else lit(0)).alias("scope"),
        col(vector_column).alias("vector"),
    )
    is_valid = (
        col("id").isNotNull()
        & col("scope").isNotNull()
        & is_valid_vector(col("vector"))
    )
    invalid_df = vectors_df.filter(~is_valid).select(
        col("id").alias(id_column),
        lit(0).cast("long").alias("n_links"),
        col("id").alias("component_id"),
    )
    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy("scope", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    max_scope_size = distinct_df.groupBy("scope").count().agg(F.max("count")).first()[0]
    if not max_scope_size:
        return invalid_df

    sample = (
        distinct_df.orderBy(xxhash64("id"), "vector")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    n_codes = min(math.ceil(math.sqrt(max_scope_size / cell_size)), _MAX_CODES)
    broadcast_index = spark.sparkContext.broadcast(
        fit_multi_index(
            normalize_rows(as_matrix(sample)), n_codes, threshold, target_recall
        )
    )

    @arrow_udf(
        "struct<strip: long, cell: long, strips: array<long>, masks: array<long>>"
    )
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _BATCH_ROWS)
        return pa.concat_arrays(
            [
                _assign_cells(
                    broadcast_index.value, vectors[start : start + _BATCH_ROWS]
                )
                for start in starts
            ]
        )

    tiles = _build_tiles(
        materialize(
            distinct_df.withColumn("place", assign_cells_udf("vector")), "placed"
        ),
        block_size,
    )
    tile_links = tiles.groupBy(*_GROUP_KEYS, "tile").applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, threshold),
        "node long, root long, links long",
    )
    tile_links = materialize(tile_links, "links")
    edges = tile_links.filter(col("node") != col("root"))
    components_df = (
        add_component_ids(distinct_df.select("node", "id"), edges)
        .join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(distinct_df.drop("id"), "node")
        .select(
            "scope",
            "vector",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            "component_id",
        )
    )
    valid_df = vectors_df.filter(is_valid).join(components_df, ["scope", "vector"])
    return valid_df.select(
        col("id").alias(id_column), "n_links", "component_id"
    ).unionByName(invalid_df)

"""Approximate nearest neighbour search by cosine similarity, using a robust-pruned directed graph per shard.

A shard is a k-means cell, or part of an oversized one. Within a shard, a greedy search of the current graph finds
candidate neighbours for each new vector. Pruning drops a candidate if a selected neighbour is closer to it by a factor
of ``alpha``, which keeps edge directions diverse. A query probes enough nearby cells to meet the target recall, as
measured on a sample, and runs a beam search in each of their shards. The per-shard top results are then merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    explode_outer,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from forcelake.llm.tasks import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    prepare_workers,
)
from forcelake.llm.vectors import (
    as_matrix,
    is_valid_vector,
    fit_kmeans,
    find_nearest_centroids,
    squared_distances,
    normalize_rows,
)
from forcelake.operators.joins import join_group_stats
from forcelake.storage import create_local_df, materialize

_N_ENTRY_POINTS = 32
_BATCH_SIZE = 512
_NO_NODE = -1
_NODE_SCHEMA = "width int, cell long, shard long, node long, ids array<long>, edges array<int>, is_entry boolean"
_SHARD_KEYS = ["width", "cell", "shard"]
# Fallback cell, used when there are no centroids or a vector's dimension differs from theirs.
_UNROUTED = -1
_SAMPLES_PER_CELL = 32
_N_TRIALS = 2048


@dataclass(frozen=True)
class Router:
    """Routing table with the centroid and vector count of each cell, and the number of cells a query probes."""

    centres: np.ndarray
    cells: np.ndarray
    sizes: np.ndarray
    n_probes: int

    def visits(self, vectors: pa.Array, min_candidates: int) -> pa.Array:
        """Return each vector's ``n_probes`` nearest cells, adding more until they hold ``min_candidates`` vectors."""
        width = self.centres.shape[1]
        nearest = np.argsort(
            squared_distances(normalize_rows(as_matrix(vectors, width)), self.centres),
            kind="stable",
        )
        n_preceding = self.sizes[nearest].cumsum(axis=1) - self.sizes[nearest]
        rank = np.arange(len(self.cells))
        is_routed = (np.diff(flatten_list_array(vectors)[1]) == width)[:, None]
        is_probed = np.where(
            is_routed,
            (rank < self.n_probes) | (n_preceding < min_candidates),
            rank == 0,
        )
        return to_list_array(
            np.where(is_routed, self.cells[nearest], _UNROUTED)[is_probed],
            lengths_to_offsets(is_probed.sum(axis=1)),
        )


def estimate_n_probes(
    sample: np.ndarray, centroids: np.ndarray, target_recall: float, k: int = 5
) -> int:
    """Estimate how many cells to probe to reach ``target_recall`` for the ``k`` nearest neighbours in the sample.

    Neighbours in the full dataset are closer than those in a sample, so their recall is at least as high.
    """
    assigned_cells = find_nearest_centroids(sample, centroids)
    required_probes = []
    k = min(k, len(sample) - 1)
    for trials in np.array_split(
        np.arange(min(len(sample), _N_TRIALS)), _N_TRIALS // 64
    ):
        cosines = sample[trials] @ sample.T
        cosines[np.arange(len(trials)), trials] = -np.inf
        distances = squared_distances(sample[trials], centroids)
        neighbour_cell_distances = np.take_along_axis(
            distances, assigned_cells[np.argpartition(cosines, -k)[:, -k:]], axis=1
        )
        required_probes.append(
            (distances[:, None, :] <= neighbour_cell_distances[:, :, None]).sum(axis=2)
        )
    return int(
        np.quantile(np.concatenate(required_probes), target_recall, method="higher")
    )


def _route_to_cells(
    df: DataFrame, router: Router | None, min_candidates: int = 0
) -> DataFrame:
    """Explode each row into one row per ``cell`` it probes."""
    if router is None:
        return df.withColumn("cell", lit(_UNROUTED).cast("long"))
    broadcast_router = df.sparkSession.sparkContext.broadcast(router)

    @arrow_udf("array<long>")
    def route_vectors_udf(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _BATCH_SIZE]
            for start in range(0, len(vectors), _BATCH_SIZE)
        )
        return pa.concat_arrays(
            [broadcast_router.value.visits(batch, min_candidates) for batch in batches]
        )

    return df.withColumn("cell", explode_outer(route_vectors_udf("vector")))


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int, *extra_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return [
        np.take_along_axis(values, order, axis=1)
        for values in (nodes, scores, *extra_arrays)
    ]


def beam_search(
    unit_vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found for each query in a batch, nearest first and padded with -1."""
    seen = np.zeros((len(queries), len(unit_vectors) + 1), bool)
    seen[:, entry_points] = seen[:, _NO_NODE] = True
    nodes = np.tile(
        np.append(entry_points, np.full(beam_width, _NO_NODE)), (len(queries), 1)
    )
    scores = np.pad(
        queries @ unit_vectors[entry_points].T,
        ((0, 0), (0, beam_width)),
        constant_values=-np.inf,
    )
    nodes, scores = _select_top_k(nodes, scores, beam_width)
    unexpanded = nodes != _NO_NODE
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best = unexpanded[active].argmax(axis=1)
        unexpanded[active, best] = False
        neighbours = edges[nodes[active, best]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        neighbour_scores = (unit_vectors[neighbours] @ queries[active, :, None])[
            :, :, 0
        ]
        nodes[active], scores[active], unexpanded[active] = _select_top_k(
            np.hstack([nodes[active], np.where(is_new, neighbours, _NO_NODE)]),
            np.hstack([scores[active], np.where(is_new, neighbour_scores, -np.inf)]),
            beam_width,
            np.hstack([unexpanded[active], is_new]),
        )
    return nodes


def robust_prune(
    unit_vectors: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each point's candidates, padded with -1.

    A strict pass runs first, so that neighbours in a dense cluster cannot displace the edges leading out of it. A
    relaxed pass then fills the remaining slots.
    """
    scores = np.where(
        candidates != _NO_NODE,
        (unit_vectors[candidates] @ unit_vectors[points, :, None])[:, :, 0],
        -np.inf,
    )
    candidates, scores = _select_top_k(candidates, scores, candidates.shape[1])
    vectors = unit_vectors[candidates]
    # Between unit vectors, one minus the cosine is half the squared distance.
    pairwise_dist = np.maximum(1 - vectors @ vectors.transpose(0, 2, 1), 0)
    dist_to_point = np.maximum(1 - scores, 0)
    selected = np.zeros(candidates.shape, bool)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    free_slots = np.full(len(points), degree)
    for factor in (1.0, alpha**2):
        for i in range(candidates.shape[1]):
            accepted = (
                (factor * dist_to_selected[:, i] > dist_to_point[:, i])
                & ~selected[:, i]
                & (free_slots > 0)
            )
            selected[accepted, i] = True
            free_slots -= accepted
            dist_to_selected[accepted, i + 1 :] = np.minimum(
                dist_to_selected[accepted, i + 1 :], pairwise_dist[accepted, i, i + 1 :]
            )
    selected_idx = np.argsort(~selected, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(
        np.where(selected, candidates, _NO_NODE), selected_idx, axis=1
    )


def _add_reverse_edges(
    unit_vectors: np.ndarray, edges: np.ndarray, sources: np.ndarray, alpha: float
) -> None:
    """Add the reverse of each edge from ``sources`` in place, pruning nodes that exceed the maximum degree."""
    degree = edges.shape[1]
    row, column = np.nonzero(edges[sources] != _NO_NODE)
    order = np.argsort(edges[sources[row], column], kind="stable")
    source = sources[row[order]]
    target = edges[sources[row], column][order]
    rounds, slot = np.divmod(
        np.arange(len(target)) - np.searchsorted(target, target), degree
    )
    for in_round in (rounds == round_idx for round_idx in np.unique(rounds)):
        points, point_idx = np.unique(target[in_round], return_inverse=True)
        candidates = np.hstack(
            [edges[points], np.full((len(points), slot[in_round].max() + 1), _NO_NODE)]
        )
        candidates[point_idx, degree + slot[in_round]] = source[in_round]
        candidates = -np.sort(-candidates, axis=1)
        edges[points] = candidates[:, :degree]
        overflow_rows = np.flatnonzero(candidates[:, degree] != _NO_NODE)
        for batch in (
            overflow_rows[start : start + _BATCH_SIZE]
            for start in range(0, len(overflow_rows), _BATCH_SIZE)
        ):
            edges[points[batch]] = robust_prune(
                unit_vectors, points[batch], candidates[batch], degree, alpha
            )


def build_graph(
    unit_vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's adjacency list, padded with -1, and a set of entry points that reaches every node."""
    order = np.random.default_rng(0).permutation(len(unit_vectors))
    edges = np.full((len(unit_vectors), degree), _NO_NODE)
    n_inserted = 1
    while n_inserted < len(unit_vectors):
        points = order[n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE)]
        candidates = beam_search(
            unit_vectors,
            edges,
            order[: min(n_inserted, _N_ENTRY_POINTS)],
            unit_vectors[points],
            max(beam_width, degree),
        )
        edges[points] = robust_prune(unit_vectors, points, candidates, degree, alpha)
        _add_reverse_edges(unit_vectors, edges, points, alpha)
        n_inserted += len(points)

    reachable = np.zeros(len(unit_vectors), bool)
    frontier = order[:_N_ENTRY_POINTS]
    while len(frontier):
        reachable[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[(frontier != _NO_NODE) & ~reachable[frontier]]
    return edges, np.append(order[:_N_ENTRY_POINTS], np.flatnonzero(~reachable))


def _index_shard(
    shard: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    """Build a shard's graph, one row per node. Duplicates share a node, as pruning would disconnect all but one."""
    ids = shard["id"].to_numpy()
    _, vector_idx = np.unique(as_matrix(shard["vector"]), axis=0, return_inverse=True)
    order = np.lexsort((ids, vector_idx))
    _, starts = np.unique(vector_idx[order], return_index=True)
    nodes = shard.take(order[starts]).drop_columns("id")
    edges, entry_points = build_graph(
        normalize_rows(as_matrix(nodes["vector"])).astype(np.float32),
        degree,
        beam_width,
        alpha,
    )
    graph_columns = {
        "node": np.arange(len(nodes)),
        "ids": to_list_array(ids[order], np.append(starts, len(order))),
        "edges": to_list_array(
            edges.astype(np.int32).ravel(), np.arange(len(nodes) + 1) * degree
        ),
        "is_entry": np.isin(np.arange(len(nodes)), entry_points),
    }
    return pa.table({name: nodes[name] for name in nodes.column_names} | graph_columns)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid_df = vectors_df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated_df.withColumn("width", size("vector")), "vectors")


def _sample_vectors(df: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` vectors by id hash and return those of the most common dimension, normalized."""
    sample = df.orderBy(xxhash64("id")).limit(sample_size).toArrow()
    widths = sample["width"].to_numpy()
    return normalize_rows(
        as_matrix(sample["vector"].filter(widths == np.bincount(widths).argmax()))
    ).astype(np.float32)


def build_neighbour_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_size: int = 8192,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
    target_recall: float = 0.98,
    sample_size: int = 32_768,
) -> DataFrame:
    """Build an index with about ``shard_size`` rows per shard, as a materialized table that can be saved and reused.

    A row is dropped if its integer id is null, or if its vector is null, empty or zero or has a null or non-finite
    element. Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.

    Centroids are fitted on at most ``sample_size`` vectors, with at most one cell per 32 samples, so increase it as
    the corpus grows. The same sample is used to estimate how many cells to probe to reach ``target_recall``.
    """
    prepare_workers(embeddings.sparkSession)
    vectors_df = _prepare_vectors(embeddings, id_column, vector_column)
    n_shards, router, n_probes = (
        max(math.ceil(vectors_df.count() / shard_size), 1),
        None,
        1,
    )
    if (
        n_shards > 1
        and len(sample := _sample_vectors(vectors_df, sample_size)) >= _SAMPLES_PER_CELL
    ):
        centroids = fit_kmeans(
            sample,
            min(n_shards, len(sample) // _SAMPLES_PER_CELL),
            np.random.default_rng(0),
        )
        n_probes = estimate_n_probes(sample, centroids, target_recall)
        router = Router(
            centroids, np.arange(len(centroids)), np.ones(len(centroids)), n_probes=1
        )
    assigned_df = (
        materialize(_route_to_cells(vectors_df, router), "cells")
        if router
        else _route_to_cells(vectors_df, None)
    )

    shards_per_cell = ceil(count("*") / shard_size).alias("n_parts")
    shard_counts = materialize(
        assigned_df.groupBy("width", "cell").agg(shards_per_cell), "parts"
    )
    sharded_df = join_group_stats(
        assigned_df, shard_counts, ["width", "cell"]
    ).withColumn("shard", pmod(xxhash64("id"), col("n_parts")))
    shards = (
        sharded_df.drop("n_parts")
        .repartition(4 * n_shards, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
    )
    schema = (
        f"vector {vectors_df.schema['vector'].dataType.simpleString()}, {_NODE_SCHEMA}"
    )
    nodes = shards.applyInArrow(
        lambda shard: _index_shard(shard, degree, beam_width, alpha), schema
    )
    # Store the routing metadata on the first node of each shard.
    routes = (
        [
            (cell, 0, centroid, n_probes)
            for cell, centroid in enumerate(router.centres.tolist())
        ]
        if router
        else []
    )
    routes = create_local_df(
        vectors_df.sparkSession,
        routes,
        "cell long, node long, centre array<float>, n_probes int",
    )
    return materialize(nodes.join(broadcast(routes), ["cell", "node"], "left"), "graph")


def _load_router(shards: DataFrame) -> Router | None:
    """Rebuild an index's router by collecting one row per cell."""
    grouped_shards = shards.filter(col("cell") != _UNROUTED).groupBy("cell")
    cell_stats = (
        grouped_shards.agg(first("centre"), F.sum("size"), F.max("n_probes"))
        .toArrow()
        .sort_by("cell")
    )
    cells, centroids, sizes, n_probes = cell_stats.columns
    return (
        Router(
            as_matrix(centroids),
            cells.to_numpy(),
            sizes.to_numpy(),
            n_probes[0].as_py(),
        )
        if len(cell_stats)
        else None
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` matches in one shard, ranked by double-precision cosine similarity."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        exact_vectors, (ids, id_offsets) = normalize_rows(
            as_matrix(nodes["vector"])
        ), flatten_list_array(nodes["ids"])
        unit_vectors = exact_vectors.astype(np.float32)
        edges = flatten_list_array(nodes["edges"])[0].reshape(len(nodes), -1)
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        for batch in (
            queries.slice(start, _BATCH_SIZE)
            for start in range(0, len(queries), _BATCH_SIZE)
        ):
            query_vectors = normalize_rows(as_matrix(batch["vector"]))
            query_ids = batch["id"].to_numpy()
            candidates = beam_search(
                unit_vectors,
                edges,
                entry_points,
                query_vectors.astype(np.float32),
                max(beam_width, k + 1),
            )
            query_idx = np.nonzero(candidates != _NO_NODE)[0]
            node_idx = candidates[candidates != _NO_NODE]
            scores = (query_vectors[query_idx] * exact_vectors[node_idx]).sum(axis=1)
            # Ties are broken by smallest id, so only a node's first k + 1 ids can be in the top k.
            n_ids = np.minimum(np.diff(id_offsets)[node_idx], k + 1)
            neighbour_ids = ids[
                np.arange(n_ids.sum())
                + np.repeat(
                    id_offsets[node_idx] - lengths_to_offsets(n_ids)[:-1], n_ids
                )
            ]
            query_idx = np.repeat(query_idx, n_ids)
            scores = np.repeat(scores, n_ids)
            order = np.lexsort((neighbour_ids, -scores, query_idx))
            order = order[
                (neighbour_ids[order] != query_ids[query_idx[order]])
                | (not skip_own_id)
            ]
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < k
            ]
            results.append(
                (query_ids[query_idx[top_k]], neighbour_ids[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )


def search_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam_width: int = 128,
    skip_own_id: bool = True,
    block_size: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, the id and exact ``score``.

    Ties are broken by smallest id, and only vectors with the query's dimension are candidates. Queries are filtered and
    deduplicated like indexed rows. Only the centroid routing table is broadcast. Each task searches one shard for about
    ``block_size`` queries, so a shard is replicated only if more queries than that are routed to it.
    """
    prepare_workers(index.sparkSession)
    routing_aggs = [
        first(name, ignorenulls=True).alias(name) for name in ("centre", "n_probes")
    ]
    shards = materialize(
        index.groupBy(_SHARD_KEYS).agg(F.sum(size("ids")).alias("size"), *routing_aggs),
        "shards",
    )
    probes = materialize(
        _route_to_cells(
            _prepare_vectors(queries, id_column, vector_column),
            _load_router(shards),
            k + 1,
        ),
        "visits",
    )
    n_blocks = ceil(count("*") / block_size).alias("n_blocks")
    tiles = shards.select(_SHARD_KEYS).join(
        probes.groupBy("width", "cell").agg(n_blocks), ["width", "cell"]
    )
    tiles = materialize(tiles, "tiles")

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, beam_width, skip_own_id)

    block_ids = explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
    nodes = (
        index.drop("centre", "n_probes")
        .join(tiles, _SHARD_KEYS)
        .withColumn("block", block_ids)
    )
    query_blocks = probes.join(tiles, ["width", "cell"]).withColumn(
        "block", pmod(xxhash64("id"), col("n_blocks"))
    )
    cogrouped = (
        nodes.drop("n_blocks")
        .groupBy(*_SHARD_KEYS, "block")
        .cogroup(query_blocks.drop("n_blocks").groupBy(*_SHARD_KEYS, "block"))
    )
    candidates = cogrouped.applyInArrow(
        search_tile, "query_id long, id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    ).filter(col("rank") <= k)

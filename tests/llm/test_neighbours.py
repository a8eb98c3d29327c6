"""Test graph-based approximate nearest-neighbour search against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from forcelake.llm import queries
from forcelake.llm.neighbour_graph import (
    build_neighbour_index,
    estimate_n_probes,
    robust_prune,
    search_neighbours,
)
from forcelake.llm.vectors import fit_kmeans, normalize_rows
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows: list, vectors: np.ndarray, query_ids: range) -> float:
    unit_vectors = normalize_rows(vectors)
    cosines = np.array(
        [(unit_vectors * unit_vectors[query_id]).sum(axis=1) for query_id in query_ids]
    )
    cosines[np.arange(len(query_ids)), query_ids] = -np.inf
    true_neighbours = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    assert sorted((row.query_id, row.rank) for row in rows) == list(
        product(query_ids, range(1, 6))
    )
    assert all(
        row.score
        == pytest.approx(cosines[query_ids.index(row.query_id), row.vec_id], abs=1e-12)
        for row in rows
    )
    return np.mean(
        [row.vec_id in true_neighbours[query_ids.index(row.query_id)] for row in rows]
    )


def test_recall_on_sample_embeddings(spark, medium_dir):
    embeddings = read_table(spark, medium_dir, "embeddings").orderBy("vec_id")
    vectors = np.array([row.embedding for row in embeddings.collect()])
    assert (
        recall(
            queries.nearest_embeddings(spark, medium_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_duplicate_clusters(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    vectors[0::3] = vectors[0] + 0.05 * rng.normal(size=(2000, 48))
    vectors[1::12] = vectors[1]
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_neighbour_index(df, shard_size=2000)
    assert sorted(
        vec_id for row in index.select("ids").collect() for vec_id in row.ids
    ) == list(range(6000))
    rows = search_neighbours(
        index, df.filter("vec_id % 25 = 0"), block_size=100
    ).collect()
    assert recall(rows, vectors, range(0, 6000, 25)) >= 0.95


def generate_topic_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    topics = rng.normal(size=(200, 32))
    return topics[rng.integers(len(topics), size=n_vectors)] + 0.6 * rng.normal(
        size=(n_vectors, 32)
    )


def test_probe_count_grows_sublinearly_with_cell_count():
    sample = normalize_rows(generate_topic_vectors(10_000))
    coarse_probes, fine_probes = (
        estimate_n_probes(sample, fit_kmeans(sample, n, np.random.default_rng(0)), 0.98)
        for n in (12, 120)
    )
    assert fine_probes <= 2 * coarse_probes < 12


def test_query_routing_preserves_recall_and_returns_enough_candidates(spark):
    vectors = generate_topic_vectors(4000)
    df = create_local_df(
        spark,
        [*enumerate(vectors.tolist()), (-1, [1.0, 0.0]), (-2, [0.0, 1.0])],
        VECTORS_SCHEMA,
    )
    index = build_neighbour_index(df, shard_size=200)
    n_cells, n_probes = index.selectExpr(
        "count(DISTINCT cell)", "max(n_probes)"
    ).first()
    assert n_probes <= n_cells / 4
    rows = search_neighbours(index, df.filter("vec_id % 25 = 0")).collect()
    assert recall(rows, vectors, range(0, 4000, 25)) >= 0.95
    large_k_df = search_neighbours(index, df.filter("vec_id IN (-1, 0)"), k=2000)
    assert dict(large_k_df.groupBy("query_id").count().collect()) == {-1: 1, 0: 2000}


def test_robust_prune_prefers_diverse_neighbour_over_closer_occluded_one():
    angles = np.radians([0, 10, 12, -40])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        unit_vectors, np.array([0]), np.array([[2, -1, 3, 1]]), degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_search_handles_edge_case_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    rows += [
        (13, [1.0, 0.0]),
        (12, [1.0, 0.0]),
        (12, [1.0, 0.0]),
        (11, [4e300, 0.0]),
        (10, [0.0, -2.0]),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    actual = (
        search_neighbours(build_neighbour_index(df), df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.vec_id, row.score) for row in actual] == [
        *[(10, neighbour_id, 0.0) for neighbour_id in (11, 12, 13)],
        *[(11, 12, 1.0), (11, 13, 1.0), (11, 10, 0.0)],
        *[(12, 11, 1.0), (12, 13, 1.0), (12, 10, 0.0)],
        *[(13, 11, 1.0), (13, 12, 1.0), (13, 10, 0.0)],
    ]
    assert search_neighbours(build_neighbour_index(df.limit(0)), df).collect() == []
    assert search_neighbours(build_neighbour_index(df), df.limit(0)).collect() == []

"""Test SimHash, the inverted multi-index and connected components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forcelake.llm import components, queries
from forcelake.llm.components import EDGE_SCHEMA, connected_components
from forcelake.llm.multi_index import find_embedding_duplicate_groups, fit_multi_index
from forcelake.llm.simhash import (
    choose_grid_groups,
    drop_near_duplicates,
    embedding,
    group_fingerprints,
    find_simhash_groups,
)
from forcelake.llm.vectors import normalize_rows
from forcelake.operators.joins import BROADCAST_LIMIT_SETTING
from forcelake.session import sql_settings
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_executed_plan

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
VECTORS_SCHEMA = "vec_id long, embedding array<double>, topic int"


def plain_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def test_connected_components_on_long_chain_star_and_pairs(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *[(1000, n) for n in range(900, 1000)]]
    edges += [(n, n + 1) for n in range(2000, 2020, 2)]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], EDGE_SCHEMA
    )
    with sql_settings(spark, NO_COALESCE_CONFIG):
        actual = {
            node: row.root
            for node, row in collect_by_id(
                connected_components(edges_df), "node"
            ).items()
        }
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_simhash_matches_reference_on_sample_corpus(spark, medium_dir):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = reference_duplicate_groups(fingerprints)
    actual = collect_by_id(queries.simhash_duplicates(spark, medium_dir))
    assert {n: tuple(row) for n, row in actual.items()} == {
        n: (n, f"{fingerprints[n]:016x}", groups[n]) for n in texts
    }


def test_simhash_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie between two", LONG_TEXT, LONG_TEXT + " end"]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_duplicate_groups(fingerprints)
    docs = make_documents_df(
        spark, [*texts, "one", "one"], [*range(len(texts)), 3, None]
    )
    expected = [
        (n, to_signed_int64(fingerprints[n]), groups[n]) for n in [*fingerprints, 3]
    ]
    expected.append((None, to_signed_int64(fingerprints[3]), 3))
    assert sorted(map(tuple, find_simhash_groups(docs).collect()), key=str) == sorted(
        expected, key=str
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_by_id(deduped_df)) == set(groups.values())
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, settings):
    first, second, third, fourth, fifth = (
        generate_text(random.Random(seed), 50) for seed in range(5)
    )
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (2, third),
        (2, third.replace(" ", "  ")),
        (None, first),
    ]
    rows += [(None, fourth), (None, fourth), (None, fifth), (None, None), (None, "")]
    docs = create_local_df(
        spark, [(*row, "mine") for row in rows], "doc_id long, text string, _key string"
    )
    with sql_settings(spark, settings):
        actual = [
            (row.doc_id, row.text or "", row["_key"])
            for row in drop_near_duplicates(docs).collect()
        ]
    expected = [
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
        (None, fifth),
        (None, ""),
    ]
    assert Counter((n, text.replace("  ", " "), key) for n, text, key in actual) == {
        (*e, "mine"): 1 for e in expected
    }


def test_text_is_not_shuffled_when_few_rows_are_dropped(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    deduped_df = drop_near_duplicates(docs)
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    assert set(collect_by_id(deduped_df)) == {
        row.component_id for row in find_simhash_groups(docs).collect()
    }


def test_text_is_not_reshuffled_after_join(spark, small_dir):
    with sql_settings(spark, NO_BROADCAST_CONFIG):
        plan = get_executed_plan(
            drop_near_duplicates(read_table(spark, small_dir, "documents"))
        )
    post_join_plan, join, _ = plan.partition("SortMergeJoin")
    assert join and "Exchange" not in post_join_plan


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    numbers = [0, 2**64 - 1, *[random.Random(n).getrandbits(64) for n in range(20)]]
    df = create_local_df(
        spark, [(to_signed_int64(number),) for number in numbers], "bits long"
    )
    points = {
        row[0] % 2**64: row[1] % 2**64
        for row in df.select("bits", embedding(df.bits)).collect()
    }
    for a, b in combinations(numbers, 2):
        distance = sum(
            abs((a >> start & 3).bit_count() - (b >> start & 3).bit_count())
            for start in range(0, 64, 2)
        )
        assert (points[a] ^ points[b]).bit_count() == distance <= (a ^ b).bit_count()


def test_grid_groups_increase_with_corpus_size():
    grid_groups = [
        choose_grid_groups(n_points, 3) for n_points in (0, 10**6, 10**10, 10**11)
    ]
    assert grid_groups == [3, 3, 4, 6]


@pytest.mark.parametrize(("grid_groups", "block_size"), [(3, 1024), (1, 8), (6, 1024)])
def test_fingerprint_groups_match_reference_with_skewed_cells(
    spark, grid_groups, block_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(700)
    ]
    fingerprints = {
        n: (centres[0] if n % 2 else rng.choice(centres)) ^ mask
        for n, mask in enumerate(flip_masks)
    }
    df = create_local_df(
        spark,
        [(n, to_signed_int64(bits)) for n, bits in fingerprints.items()],
        "id long, fingerprint long",
    )
    with sql_settings(spark, NO_COALESCE_CONFIG):
        actual = collect_by_id(group_fingerprints(df, 3, grid_groups, block_size), "id")
    assert {
        n: row.component_id for n, row in actual.items()
    } == reference_duplicate_groups(fingerprints)


def test_drops_near_duplicates_and_keeps_unrelated_texts(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, 3000) for _ in range(10)]
    texts = [*originals, *[text.upper().replace(" ", "\n") for text in originals]]
    texts += [f"{text} ps" for text in originals]
    assert set(
        collect_by_id(drop_near_duplicates(make_documents_df(spark, texts)))
    ) == set(range(10))


def generate_clustered_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs above and below the similarity threshold, plus one near- and one exact-duplicate cluster."""
    rng = np.random.default_rng(4)
    centres = normalize_rows(rng.normal(size=(600, 32)))
    cluster_ids = np.concatenate(
        [np.arange(600), np.arange(600), np.zeros(300, int), np.ones(100, int)]
    )
    noise = np.concatenate(
        [np.zeros(600), rng.uniform(0.02, 0.09, 600), np.full(300, 0.02), np.zeros(100)]
    )
    return (
        centres[cluster_ids] + noise[:, None] * rng.normal(size=(len(cluster_ids), 32)),
        cluster_ids % 2,
    )


def test_traversal_visits_exactly_the_cells_within_the_margin():
    unit_vectors = normalize_rows(generate_clustered_vectors()[0])
    index = fit_multi_index(unit_vectors, 9, 0.93, 0.99)
    first_excess, second_excess = index.excess(unit_vectors[:50])
    expected = np.argwhere(
        first_excess[:, :, None] + second_excess[:, None, :] <= index.margin
    )
    assert sorted(zip(*index.traverse(unit_vectors[:50]))) == sorted(
        map(tuple, expected)
    )
    assert len(expected) < 50 * 81 / 2


def test_embedding_duplicate_recall_against_brute_force(spark):
    vectors, topics = generate_clustered_vectors()
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (topics[:, None] == topics)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    groups = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    df = create_local_df(
        spark,
        zip(range(len(unit_vectors)), vectors.tolist(), topics.tolist()),
        VECTORS_SCHEMA,
    )
    actual = collect_by_id(
        find_embedding_duplicate_groups(df, within="topic", cell_size=8), "vec_id"
    )
    n_links = np.array([actual[n].n_links for n in range(len(unit_vectors))])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links[adjacency.sum(axis=1) == 1].mean() > 0.98
    assert n_links.sum() > 0.99 * adjacency.sum()
    assert all(groups[row.component_id] == groups[n] for n, row in actual.items())
    assert np.mean([row.component_id == groups[n] for n, row in actual.items()]) > 0.99
    assert (
        collect_by_id(
            find_embedding_duplicate_groups(
                df, within="topic", cell_size=8, block_size=16
            ),
            "vec_id",
        )
        == actual
    )


def test_embedding_duplicate_groups_handle_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, -0.0], 1),
        (32, [1.0, 0.01], 1),
        (32, [1.0, 0.01], 1),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    expected = [*singletons, (30, 3, 30), (31, 3, 30), (32, 3, 30), (32, 3, 30)]
    assert sorted(
        map(tuple, find_embedding_duplicate_groups(df, within="topic").collect()),
        key=str,
    ) == sorted(expected, key=str)
    assert find_embedding_duplicate_groups(df.limit(0)).collect() == []


def test_query_returns_a_row_for_every_embedding(spark, small_dir):
    rows = collect_by_id(queries.embedding_duplicates(spark, small_dir), "vec_id")
    assert len(rows) == read_table(spark, small_dir, "embeddings").count()
    assert all(row.kept == (row.component_id == n) for n, row in rows.items())


def test_dense_cluster_with_permuted_ids_creates_no_hot_key(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=16) + 0.01 * rng.normal(size=(1500, 16))
    df = create_local_df(
        spark,
        zip(rng.permutation(1500).tolist(), vectors.tolist(), [0] * 1500),
        VECTORS_SCHEMA,
    )
    with mock.patch.object(
        components, "connected_components", wraps=connected_components
    ) as components_spy:
        rows = find_embedding_duplicate_groups(df).collect()
    assert {row.component_id for row in rows} == {0} and np.mean(
        [row.n_links for row in rows]
    ) > 0.99 * 1499
    edges_per_key = Counter(
        row.node for row in components_spy.call_args.args[0].collect()
    )
    assert len(edges_per_key) == 1499 and max(edges_per_key.values()) <= 7


def test_query_links_only_pairs_above_threshold_with_same_label(spark, tmp_path):
    basis = np.linalg.qr(np.random.default_rng(6).normal(size=(12, 12)))[0]
    pair_specs = [
        (0.9301, 1, 1),
        (0.9299, 1, 1),
        (0.99, 1, 2),
        (0.99, None, None),
        (0.99, 2, None),
        (0.97, 2, 2),
    ]
    rows = []
    for pair_index, (cosine, *labels) in enumerate(pair_specs):
        base, orthogonal = basis[2 * pair_index : 2 * pair_index + 2]
        rows += zip(
            [
                base.tolist(),
                (3 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)).tolist(),
            ],
            labels,
        )
    schema = "vec_id long, embedding array<float>, label int"
    df = create_local_df(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    linked = {0: (1, 0, True), 1: (1, 0, False), 10: (1, 10, True), 11: (1, 10, False)}
    actual = collect_by_id(queries.embedding_duplicates(spark, str(tmp_path)), "vec_id")
    assert {n: tuple(row)[1:] for n, row in actual.items()} == {
        n: linked.get(n, (0, n, True)) for n in range(12)
    }

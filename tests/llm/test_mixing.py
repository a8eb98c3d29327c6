"""Test mix targets against iterative redistribution, and sampling against a full sort of each source."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from forcelake.llm import mixing, queries
from forcelake.llm.mixing import plan_mix, replicate_rows, assign_round_robin_weights
from forcelake.llm.text import word_count
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df, materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_executed_plan

SIZES_SCHEMA = "doc_id long, source string, words long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, remaining = (
        {name: i % 3 + 1 for i, name in enumerate(names)},
        {},
        sum(sizes.values()),
    )
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def assert_meets_targets(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    targets = reference_targets(
        {
            name: sum(row.size for row in source_rows)
            for name, source_rows in rows_by_source.items()
        }
    )
    for name, source_rows in rows_by_source.items():
        assert all(row.target == pytest.approx(targets[name]) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_meets_targets_with_capped_skewed_and_null_sources(spark):
    rng = random.Random(1)
    counts = {
        "hot": 3000,
        "Zed": 400,
        "a": 3,
        "é": 150,
        "\U0001f600": 700,
        "\uff5e": 300,
        None: 250,
        "": 40,
    }
    rows = [
        (name, rng.randint(0, 500))
        for name, count in counts.items()
        for _ in range(count)
    ]
    rows += [("nothing", 0), ("nothing", None), ("hot", -3)]
    docs = with_conflicting_columns(
        create_local_df(spark, [(n, *row) for n, row in enumerate(rows)], SIZES_SCHEMA)
    )

    def collect_mix_plan(df):
        return collect_by_id(
            queries.add_mix_plan(df, col("words"), "mix").select(
                "doc_id", "source", "mix.*"
            )
        )

    mix_plan = collect_mix_plan(docs)
    assert len(mix_plan) == len(rows)
    assert_meets_targets(list(mix_plan.values()))
    assert collect_mix_plan(docs.repartition(5)) == mix_plan


def test_inclusion_odds_are_proportional_to_preference(spark):
    docs = create_local_df(spark, [(n, "only", 1) for n in range(20_000)], SIZES_SCHEMA)
    preference = when(col("doc_id") % 2 == 0, 9).when(col("doc_id") % 4 == 1, -1)
    planned_df = plan_mix(
        docs,
        assign_round_robin_weights(docs, [1]),
        col("words"),
        preference,
        total_share=1.5,
    )
    extra_copies = Counter(
        row.doc_id % 2 for row in planned_df.where("mix.copies = 2").collect()
    )
    assert extra_copies.total() == 10_000
    # Odds of 3:1 and 1:3 give an odds ratio of 9 and the required sample size.
    assert extra_copies[0] / 10_000 == pytest.approx(0.75, abs=0.015)


def test_mix_handles_missing_weights_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        create_local_df(
            spark,
            [(1, "a", 5), (1, "a", 5), (None, "a", 5), (2, "b", 30)],
            SIZES_SCHEMA,
        )
    )
    mixed_df = replicate_rows(
        plan_mix(
            docs,
            create_local_df(spark, [("a", 1.0), ("c", 9.0)], WEIGHTS_SCHEMA),
            col("words"),
        )
    )
    assert mixed_df.columns == [name for name in docs.columns if name != "mix"]
    assert Counter((row.doc_id, row.size, row._row) for row in mixed_df.collect()) == {
        (1, "mine", "mine"): 6,
        (None, "mine", "mine"): 3,
    }
    assert queries.add_mix_plan(docs.limit(0), col("words"), "mix").collect() == []


def test_word_count_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    rows = (
        make_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(word_count("text"))
        .collect()
    )
    assert [row[0] for row in rows] == [len(words_of(text)) for text in texts]


def test_source_mix_meets_targets_without_python_udfs(spark, medium_dir):
    materialize_spy = mock.Mock(wraps=materialize)
    with mock.patch.object(mixing, "materialize", materialize_spy), mock.patch.object(
        queries, "materialize", materialize_spy
    ):
        mix_df = queries.source_mix(spark, medium_dir)
    rows = collect_by_id(mix_df)
    sizes = {
        row.doc_id: len(words_of(row.text))
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    assert {n: row.size for n, row in rows.items()} == sizes
    assert all(row.taken == row.size * row.copies for row in rows.values())
    assert_meets_targets(list(rows.values()))
    plans = [
        get_executed_plan(df)
        for df in (*[call.args[0] for call in materialize_spy.call_args_list], mix_df)
    ]
    assert len(plans) > 3 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_sample_matches_full_sort_of_each_source(spark, medium_dir):
    rows_by_source = defaultdict(list)
    for row in (
        queries.source_mix(spark, medium_dir)
        .withColumn("bits", xxhash64(lit(0), "doc_id"))
        .collect()
    ):
        rows_by_source[row.source].append(row)

    def pareto_rank(row) -> float:
        uniform = (row.bits % 2**64) / 2**64
        return uniform / (1 - uniform) / math.log2(row.size + 2)

    for source_rows in rows_by_source.values():
        base_copies, remaining = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        for row in sorted(source_rows, key=pareto_rank):
            assert row.copies == base_copies + (
                remaining > 0 and row.size / 2 <= remaining
            )
            remaining -= row.size

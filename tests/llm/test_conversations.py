"""Test conversation repair against an exhaustive search of edit sequences. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import length, lit, replace

from forcelake.llm.conversations import repair_conversations, build_repair_report
from forcelake.llm.edit_paths import EDIT_OPS, EditCosts, EditGraph
from forcelake.llm.tasks import lengths_to_offsets
from forcelake.storage import create_local_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain_repair import group_sorted_turns, reference_report
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "usr", "User", "", None]


def make_conversations_df(spark, turns, id_type: str = "long"):
    df = create_local_df(
        spark, turns, f"conv_id {id_type}, turn long, role string, text string"
    ).repartition(3)
    return with_conflicting_columns(df).withColumns(
        {name: lit("mine") for name in ("conv", "part", "rows", "cost")}
    )


def assert_report_matches_reference(
    report_df, turns, costs: EditCosts = EditCosts()
) -> None:
    assert_same_rows(
        collect_sorted_rows(report_df),
        [
            (conv_id, *reference_report(conv_turns, costs))
            for conv_id, conv_turns in group_sorted_turns(turns).items()
        ],
    )


def generate_malformed_turns(rng: random.Random, conv_id, n_rows: int) -> list[tuple]:
    def generate_row(index: int) -> tuple:
        turn = rng.choice([index] * 8 + [index + 3, index - 1, None])
        text = rng.choice(
            [f"Line {index}.", f"Why {index}? \n", f"cut {index}"] * 3
            + ["Yes!", "", " \v", None]
        )
        return conv_id, turn, rng.choice(ROLES), text

    return [generate_row(index) for index in range(n_rows)]


def test_all_short_conversations_match_reference(spark):
    turn_variants = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""])
    )
    templates = [
        template
        for n_rows in (1, 2, 3)
        for template in product(turn_variants, repeat=n_rows)
    ]
    turns = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, template in enumerate(templates)
        for turn, (role, text) in enumerate(template)
    ]
    assert_report_matches_reference(
        build_repair_report(repair_conversations(make_conversations_df(spark, turns))),
        turns,
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_malformed_conversations_match_reference(spark, costs):
    rng = random.Random(5)
    turns = [
        row
        for conv_id in [None, *range(300)]
        for row in generate_malformed_turns(rng, conv_id, rng.randint(1, 24))
    ]
    turns += [
        (1000, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(1001, None, "user", "Hi.")] * 3
    assert_report_matches_reference(
        build_repair_report(
            repair_conversations(make_conversations_df(spark, turns), costs)
        ),
        turns,
        costs,
    )


def test_returns_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "user", "Hello!"),
    ]
    turns += [(1, 5, "user", "And")]
    [repaired] = repair_conversations(make_conversations_df(spark, turns)).collect()
    # KKDRD has the same cost but loses the lexicographic tie-break.
    assert (repaired.audit, repaired.cost, repaired.part) == ("KKDIKR", 8, None)
    assert repaired.turns[:3] == [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (None, "assistant", ""),
    ]
    assert repaired.turns[3:] == [(4, "user", "Hello!"), (5, "assistant", "And")]
    [repaired_single_turn] = repair_conversations(
        make_conversations_df(spark, turns[1:2])
    ).collect()
    assert repaired_single_turn.turns == [(1, "user", "Hi."), (None, "assistant", "")]


@pytest.mark.parametrize(
    "options", [{}, {"part_bits": 1, "part_bytes": 20, "fan_bits": 8}]
)
def test_splits_long_conversations_into_bounded_parts_without_changing_edits(
    spark, options
):
    rng = random.Random(7)
    turns = [
        *generate_malformed_turns(rng, "long", 700),
        *generate_malformed_turns(rng, None, 300),
        *generate_malformed_turns(rng, "short", 2),
    ]
    turns += [("copies", 1, "user", "Same.")] * 600 + [
        ("large", turn, "user", LONG_TEXT[turn:]) for turn in range(3)
    ]
    repaired_df = repair_conversations(
        make_conversations_df(spark, turns, "string"), **options
    )
    assert_report_matches_reference(build_repair_report(repaired_df), turns)
    part_sizes = collect_sorted_rows(
        repaired_df.select("conv_id", length(replace("audit", lit("I"))))
    )
    assert max(n_rows for _, n_rows in part_sizes) <= 1 << options.get("part_bits", 8)
    assert [n_rows for conv_id, n_rows in part_sizes if conv_id == "large"] == [1, 1, 1]


def test_ranks_order_nodes_by_full_audit_string():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 2, 9, 40])
    graph = EditGraph(
        rng.integers(12, size=lengths.sum()), lengths_to_offsets(lengths), EditCosts()
    )

    def build_audit(node: int) -> str:
        return (
            ""
            if graph.letters[node] < 0
            else EDIT_OPS[graph.letters[node]] + build_audit(graph.jumps[0][node])
        )

    audits = [build_audit(node) for node in range(graph.ranks.size)]
    assert (
        graph.ranks.ravel().tolist()
        == np.unique(audits, return_inverse=True)[1].tolist()
    )
    assert len(graph.jumps) == (max(map(len, audits)) - 1).bit_length() + 1


def test_gap_count_is_null_on_overflow(spark):
    turns = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    assert collect_sorted_rows(
        build_repair_report(repair_conversations(make_conversations_df(spark, turns))),
        "gaps",
        "audit",
    ) == [(None, "KK")]


def test_typical_conversations_are_shuffled_once(spark, small_dir):
    report_df = build_repair_report(
        repair_conversations(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    )
    assert get_executed_plan(report_df).count("Exchange") == 1


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            build_repair_report(repair_conversations(make_conversations_df(spark, [])))
        )
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)

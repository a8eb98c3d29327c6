"""Test exact deduplication against an in-memory reference that groups by full text."""

from __future__ import annotations

from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import lit, md5, octet_length

from forcelake.llm import exact_duplicates, queries
from forcelake.llm.duckdb_sql import EQUAL_TEXT_GROUPS_SQL
from forcelake.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from forcelake.operators.joins import BROADCAST_LIMIT_SETTING
from forcelake.session import sql_settings
from forcelake.storage import materialize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT[:-1] + "!",
    "two",
    "ONE",
    "one ",
    "é",
    "é",
    *["hot"] * 40,
]
# A hash function that forces collisions between all texts of the same byte length.
BY_LENGTH = octet_length


def reference_duplicate_groups(texts, select_keep_id) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (member_id, select_keep_id(ids), len(ids), member_id == select_keep_id(ids))
        for ids in groups.values()
        for member_id in ids
    )


@pytest.mark.parametrize("broadcast_limit", ["500000", "0"])
@pytest.mark.parametrize("content_hash", [md5, BY_LENGTH])
def test_groups_byte_identical_texts(spark, content_hash, broadcast_limit):
    docs_df = make_documents_df(spark, TEXTS).withColumns(
        {name: lit("mine") for name in ("hash", "content", "keep_id")}
    )
    with sql_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert collect_sorted_rows(
            find_exact_duplicate_groups(docs_df, content_hash=content_hash)
        ) == reference_duplicate_groups(TEXTS, min)


@pytest.mark.parametrize(("keep", "keeper"), [("smallest", min), ("largest", max)])
def test_deduplication_keeps_canonical_rows_with_all_columns(spark, keep, keeper):
    docs_df = make_documents_df(spark, TEXTS).withColumns(
        {name: lit("mine") for name in ("row", "order", "content")}
    )
    assert collect_sorted_rows(
        find_exact_duplicate_groups(docs_df, keep=keep)
    ) == reference_duplicate_groups(TEXTS, keeper)
    deduplicated_df = drop_exact_duplicates(docs_df, keep=keep, content_hash=BY_LENGTH)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        doc_id
        for doc_id, *_, is_kept in reference_duplicate_groups(TEXTS, keeper)
        if is_kept
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, TEXTS[doc_id]) for doc_id in expected_ids
    ]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_handles_null_and_duplicate_ids(spark, keep):
    docs_df = make_documents_df(
        spark, ["a", "a", "a", "b", "b", "c"], [None, 1, 1, None, None, 1]
    )
    assert collect_sorted_rows(find_exact_duplicate_groups(docs_df, keep=keep)) == [
        *[(None, None, 2, True)] * 2,
        (None, 1, 3, False),
        (1, 1, 1, True),
        *[(1, 1, 3, True)] * 2,
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(docs_df, keep=keep), "doc_id", "text"
    ) == [(None, "b"), (1, "a"), (1, "c")]


def test_empty_table(spark):
    assert (
        collect_sorted_rows(find_exact_duplicate_groups(make_documents_df(spark, [])))
        == collect_sorted_rows(drop_exact_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_query_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir), medium_dir, EQUAL_TEXT_GROUPS_SQL
    )


def test_query_case_folds_only_ascii_letters(spark, tmp_path):
    texts = [*TEXTS, "É a", "É A", "é a", "K", "K", "k"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        queries.exact_duplicates(spark, str(tmp_path)),
        str(tmp_path),
        EQUAL_TEXT_GROUPS_SQL,
    )


@pytest.mark.parametrize("broadcast_limit", ["500000", "0"])
def test_plans_avoid_python_udfs_and_partially_aggregate_before_shuffle(
    spark, small_dir, broadcast_limit
):
    with (
        sql_settings(
            spark,
            {
                BROADCAST_LIMIT_SETTING: broadcast_limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ),
        mock.patch.object(
            exact_duplicates, "materialize", wraps=materialize
        ) as materialize_spy,
    ):
        result_df = queries.exact_duplicates(spark, small_dir)
        plans = {
            call.args[1]: get_executed_plan(call.args[0])
            for call in materialize_spy.call_args_list
        } | {"result": get_executed_plan(result_df)}
    assert not [
        name for name, plan in plans.items() if "Python" in plan or "Arrow" in plan
    ]
    plan_lines = plans["groups"].splitlines()
    scan_index = next(i for i, line in enumerate(plan_lines) if "text:string" in line)
    first_shuffle_index = max(
        i
        for i, line in enumerate(plan_lines[:scan_index])
        if "Exchange hashpartitioning" in line
    )
    assert "partial_count" in plan_lines[first_shuffle_index + 1]

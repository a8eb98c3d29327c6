from __future__ import annotations

import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from forcelake.operators import queries
from forcelake.operators.chains import resolve_roots
from forcelake.operators.indexed import from_indexed_frame, to_indexed_frame
from forcelake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_group_stats,
    join_lookup,
)
from forcelake.operators.numbering import add_row_numbers, with_preceding_aggregates
from forcelake.operators.rewrite_rules import apply_rewrite_rules
from forcelake.operators.row_function import apply_to_rows
from forcelake.operators.sampling import stratified_sample
from forcelake.session import sql_settings
from forcelake.sources.tables import read_measurements
from forcelake.storage import create_local_df, materialize
from tests.support import (
    make_measurement,
    make_measurements_df,
    get_executed_plan,
    collect_sorted_rows,
    parse_utc,
    values,
)

LARGE_INT = 2**53 + 1


def test_row_function_receives_python_values_without_precision_loss(spark):
    device = {"serial": "D1", "model": None, "firmware": None}
    received_at = parse_utc("2019-01-01 10:00:00")
    records = [
        make_measurement(
            LARGE_INT,
            retest_of=LARGE_INT,
            device=device,
            samples=[LARGE_INT, None],
            received_at=received_at,
        ),
        make_measurement(None),
    ]

    def describe_row(row: pd.Series) -> dict:
        observed = (
            row.name,
            "measurement_id" in row,
            row["retest_of"],
            row["device"],
            row["samples"],
            row["weight_kg"],
        )
        return {
            "seen": repr(observed),
            "later": row["received_at"],
            "year": row["year"] + 1,
        }

    df = make_measurements_df(spark, records)
    result_df = apply_to_rows(
        df, describe_row, "seen string, later timestamp, year int"
    )
    assert result_df.columns == [*df.columns, "seen", "later"]
    assert collect_sorted_rows(result_df, "retest_of", "year", "later", "seen") == [
        (None, 2020, None, repr((None, False, None, None, None, None))),
        (
            LARGE_INT,
            2020,
            received_at,
            repr((LARGE_INT, False, LARGE_INT, device, [LARGE_INT, None], None)),
        ),
    ]


@pytest.mark.parametrize("count", [0, 1, 25_000])
def test_row_function_preserves_types_for_any_row_count(spark, count):
    df = spark.range(count).select(
        (col("id") + LARGE_INT).alias("whole"), lit(0.5).alias("fraction")
    )
    result_df = apply_to_rows(
        df, lambda row: pd.Series({"next": row["whole"] + 1}), "next long", key=None
    )
    assert result_df.dtypes == [
        ("whole", "bigint"),
        ("fraction", "double"),
        ("next", "bigint"),
    ]
    assert values(result_df, "next") == list(
        range(LARGE_INT + 1, LARGE_INT + 1 + count)
    )


def test_error_in_the_row_function_fails_the_job(spark):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        apply_to_rows(
            make_measurements_df(spark, [make_measurement()]),
            lambda row: {"x": 1 / 0},
            "x double",
        ).collect()


def test_index_is_excluded_from_columns_and_dropped_by_default(spark):
    df = make_measurements_df(
        spark,
        [
            make_measurement(LARGE_INT),
            make_measurement(LARGE_INT),
            make_measurement(None),
        ],
    )
    indexed_df = to_indexed_frame(df)
    assert (
        indexed_df.index.name == "measurement_id"
        and "measurement_id" not in indexed_df.columns
    )
    assert collect_sorted_rows(
        from_indexed_frame(indexed_df, keep_index=True)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(from_indexed_frame(indexed_df)) == collect_sorted_rows(
        df.drop("measurement_id")
    )


def test_indexed_frame_roundtrip_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        queries.indexed_frame_roundtrip(spark, small_dir)
    )


def test_assigned_row_ids_are_unique(spark, awkward_dir):
    ids = values(queries.assign_row_id(spark, awkward_dir), "exercise_id")
    assert len(set(ids)) == len(ids) == read_measurements(spark, awkward_dir).count()


@pytest.mark.parametrize("rules_per_pass", [2, 100])
def test_rewrite_rules_apply_in_order_across_passes(spark, rules_per_pass):
    chained_rules = [(n, "abcde"[n], "bcdef"[n]) for n in range(5)]
    rules_df = create_local_df(
        spark, chained_rules[::-1], "rule_no long, old_text string, new_text string"
    )
    texts_df = create_local_df(
        spark, [("aa",), ("d.",), ("x",), (None,)], "text string"
    )
    result_df = apply_rewrite_rules(
        texts_df, "text", rules_df, rules_per_pass=rules_per_pass
    )
    assert collect_sorted_rows(result_df) == [(None, 0), ("f.", 2), ("ff", 5), ("x", 0)]


def test_row_numbers_are_consecutive_across_blocks_and_ties(spark):
    keys = [None] * 5 + [5] * 600 + list(range(300))
    random.Random(1).shuffle(keys)
    df = create_local_df(spark, [(key,) for key in keys], "key int").repartition(3)
    expected = sorted(keys, key=lambda key: -1 if key is None else key)
    assert collect_sorted_rows(
        add_row_numbers(df, ["key"], "number", blocks=9), "number", "key"
    ) == list(enumerate(expected, start=1))


def test_preceding_aggregates_match_native_window_functions(spark):
    choose = random.Random(2).choice
    records = [
        (choose([None, "hot", "hot", "hot", "a", "b"]), n, choose([None, *range(50)]))
        for n in range(500)
    ]
    df = create_local_df(spark, records, "key string, n int, value long")
    value = col("value")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        [desc("n")],
        {agg_name: (agg_name, value) for agg_name in ("sum", "min", "max")},
        blocks=11,
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select(
            "*",
            *[
                agg_func(value).over(preceding_window)
                for agg_func in (F.sum, F.min, F.max)
            ],
        )
    )


def test_join_group_stats_uses_skew_join_when_broadcast_is_disabled(spark):
    key = when(col("id") % 2 == 0, None).otherwise(col("id")).alias("key")
    df = spark.range(0, 40_000, 1, 8).select(
        key, sha2(col("id").cast("string"), 256).alias("payload")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with sql_settings(spark, skew_join_conf):
        result_df = join_group_stats(df, df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in result_df.collect()) == {
            20_000: 20_000,
            1: 20_000,
        }
        assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_salts_hot_and_null_keys_above_broadcast_limit(spark, how):
    id_col = col("id")
    df = spark.range(0, 9000, 1, 8).select(
        when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col).alias("key"), id_col
    )
    lookup_df = spark.range(0, 9000, 2).select(
        id_col.alias("key"), (id_col + 1).alias("value")
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert collect_sorted_rows(join_lookup(df, lookup_df, "key", how)) == expected

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, {BROADCAST_LIMIT_SETTING: "10", **shuffle_join_conf}):
        joined_df = join_lookup(df, lookup_df, "key", how)
        assert collect_sorted_rows(
            joined_df
        ) == expected and "Broadcast" not in get_executed_plan(joined_df)
        partition_ids_df = (
            joined_df.where(coalesce("key", lit(0)) == 0)
            .select(spark_partition_id())
            .distinct()
        )
        assert partition_ids_df.count() >= 4


@pytest.fixture
def strata(spark):
    records = [("copies", 0)] * 900 + [("copies", n) for n in range(1, 1101)]
    records += [(None, n) for n in range(41)] + [("one", None)]
    return create_local_df(spark, records, "label string, n int")


def test_sample_has_exact_stratum_sizes_and_treats_duplicates_as_separate_rows(strata):
    sample = collect_sorted_rows(
        stratified_sample(strata, "label", 0.05, seed=1, copies_per_task=64)
    )
    assert Counter((label, size) for label, _, size in sample) == {
        ("copies", 2000): 100,
        (None, 41): 3,
        ("one", 1): 1,
    }
    sample_counts = Counter((label, n) for label, n, _ in sample)
    assert not sample_counts - Counter(collect_sorted_rows(strata))
    assert abs(sample_counts["copies", 0] - 45) <= 5 * math.sqrt(100 * 0.45 * 0.55)


def test_sample_depends_on_seed_but_not_on_partitioning(strata):
    sample = collect_sorted_rows(stratified_sample(strata, "label", 0.1, seed=1))
    assert (
        collect_sorted_rows(
            stratified_sample(
                strata.repartition(5), "label", 0.1, seed=1, copies_per_task=7
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(strata, "label", 0.1, seed=2)) != sample
    )
    assert collect_sorted_rows(
        stratified_sample(strata, "label", 1, seed=1), "label", "n"
    ) == collect_sorted_rows(strata)


def test_measurement_sample_is_representative(spark, medium_dir):
    population = collect_sorted_rows(
        read_measurements(spark, medium_dir), "exercise_type", "year"
    )
    sample = collect_sorted_rows(
        queries.sample_by_exercise_type(spark, medium_dir), "exercise_type", "year"
    )
    stratum_sizes = Counter(label for label, _ in population)
    assert Counter(label for label, _ in sample) == {
        label: -(-size // 20) for label, size in stratum_sizes.items()
    }

    def compute_pre_2020_share(records):
        years = [year for label, year in records if label == "METER"]
        return sum(year is not None and year < 2020 for year in years) / len(years)

    share = compute_pre_2020_share(population)
    assert abs(compute_pre_2020_share(sample) - share) <= 5 * math.sqrt(
        share * (1 - share) / (stratum_sizes["METER"] / 20)
    )


@pytest.mark.parametrize("broadcast_keys", ["0", "1000"])
def test_resolve_roots_handles_long_chains_high_fanout_and_cycles(
    spark, broadcast_keys
):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        **dict.fromkeys(range(100, 150), 3),
    }
    parents |= {
        200: 999,
        201: 200,
        300: 300,
        301: 300,
        400: 401,
        401: 402,
        402: 400,
        403: 402,
        404: 403,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = materialize(
        create_local_df(spark, parents.items(), "node long, parent long")
    )
    with sql_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_keys}):
        assert collect_sorted_rows(resolve_roots(edges_df)) == [
            (node, *find_root_and_depth(node)) for node in sorted(parents)
        ]

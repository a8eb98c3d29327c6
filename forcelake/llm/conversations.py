"""Repair conversations to an optional system turn followed by alternating user and assistant turns.

A typical conversation is shuffled once and repaired as a whole. A long one is split into parts that executors
summarise in parallel. A tree aggregation of the summaries resolves the state at each boundary, and the parts are then
repaired independently, with the same result. Only one small integer per row is sent to Python; see ``edit_paths``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from forcelake.llm import edit_paths as paths
from forcelake.llm.edit_paths import EditCosts, EditGraph, PathSummary
from forcelake.llm.tasks import (
    to_list_array,
    as_text,
    slice_by_size,
    flatten_list_array,
    prepare_workers,
)
from forcelake.operators.joins import join_group_stats
from forcelake.storage import materialize

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE_CHARS = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = list(".!?")
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_STATE_BY_ROLE_INITIAL = {"s": paths.SYSTEM, "u": paths.USER, "a": paths.ASSISTANT}
_BATCH_ROWS = 8192
_COUNT_COLUMNS = [*FAULTS, "illegal", "cost"]
_REPAIR_SCHEMA = "struct<cost: long, audit: string, written: array<struct<letter: long, row: long, state: long>>>"


def _classify_fault(is_first: Column) -> Column:
    last_char = right(rtrim("text", lit(_WHITESPACE_CHARS)), lit(1))
    return (
        when(last_char == "", "blank")
        .when(~is_first, "duplicate")
        .when(~last_char.isin(_SENTENCE_TERMINATORS), "truncated")
    )


def _role_initial(row: Column) -> Column:
    return left(row["role"], lit(1))


def _encode_row_kind(row: Column) -> Column:
    fault_code = when(row["fault"].isNull(), paths.SOUND).when(
        row["fault"] == "truncated", paths.TRUNCATED
    )
    role_states = [
        when(_role_initial(row) == initial, state)
        for initial, state in _STATE_BY_ROLE_INITIAL.items()
    ]
    return fault_code.otherwise(paths.UNUSABLE) * len(paths.STATES) + coalesce(
        *role_states, lit(paths.START)
    )


def _collect_sorted_rows(df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Group by ``keys`` and collect each group into a ``rows`` array sorted by ``place``."""
    sorted_rows = sort_array(
        collect_list(struct("place", "turn", "role", "text", "fault"))
    )
    return df.groupBy(*keys).agg(
        sorted_rows.alias("rows"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )


def _apply_to_edit_graphs(
    func: Callable[..., pa.Array],
    return_type: str,
    costs: EditCosts,
    *extra_columns: str,
) -> Column:
    """Apply ``func(graph, *extra_columns)`` to the ``rows`` of each part, in batches that bound the graph size."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        row_kinds, *extra_arrays = arrays
        return pa.concat_arrays(
            [
                func(
                    EditGraph(*flatten_list_array(row_kinds[batch]), costs),
                    *[array[batch].to_numpy() for array in extra_arrays],
                )
                for batch in slice_by_size(
                    np.diff(flatten_list_array(row_kinds)[1]), _BATCH_ROWS
                )
            ]
        )

    return arrow_udf(apply_in_batches, return_type)(
        transform("rows", _encode_row_kind), *extra_columns
    )


def _compute_repairs(
    graph: EditGraph, entries: np.ndarray, goals: np.ndarray
) -> pa.Array:
    cost, edits = graph.least_paths(entries, goals)
    run_ids = np.arange(len(cost) + 1)
    is_retained = edits.letter != paths.DELETE
    op_codes = np.frombuffer(paths.EDIT_OPS.encode(), np.uint8)[edits.letter]
    offsets = np.searchsorted(edits.run, run_ids).astype(np.int32)
    audits = pa.StringArray.from_buffers(
        len(cost), pa.py_buffer(offsets), pa.py_buffer(op_codes)
    )
    output_edits = pa.StructArray.from_arrays(
        [field[is_retained] for field in edits[1:]], edits._fields[1:]
    )
    output_edits = to_list_array(
        output_edits, np.searchsorted(edits.run[is_retained], run_ids)
    )
    return pa.StructArray.from_arrays(
        [cost, audits, output_edits], ["cost", "audit", "written"]
    )


def _packed(summaries: PathSummary) -> pa.Array:
    values = np.stack(summaries, axis=-3).ravel()
    return to_list_array(
        values, np.arange(0, len(values) + 1, len(summaries) * len(paths.STATES) ** 2)
    )


def _deserialize_summaries(children: pa.Table) -> list[PathSummary]:
    shape = len(children), -1, len(paths.STATES), len(paths.STATES)
    return [
        PathSummary(*matrices)
        for matrices in flatten_list_array(children["summary"])[0].reshape(shape)
    ]


def _merge_child_summaries(children: pa.Table) -> pa.Table:
    summary = _packed(
        paths.merge_summaries(_deserialize_summaries(children.sort_by("part")))[0]
    )
    return pa.table(
        {
            "conv": children["conv"][:1],
            "part": children["parent"][:1],
            "summary": summary,
        }
    )


def _resolve_child_states(children: pa.Table, costs: EditCosts) -> pa.Table:
    children = children.sort_by("part")
    entry, goal = (children[name][0].as_py() for name in ("entry", "goal"))
    states = pa.array(
        paths.trace_boundary_states(
            _deserialize_summaries(children), entry, goal, costs
        ),
        pa.int32(),
    )
    return pa.table(
        {
            "conv": children["conv"],
            "part": children["part"],
            "entry": states[:-1],
            "goal": states[1:],
        }
    )


def _add_start_and_goal_states(df: DataFrame) -> DataFrame:
    return df.withColumns({"entry": lit(paths.START), "goal": lit(paths.CLOSING)})


def _resolve_boundary_states(
    summaries: DataFrame, fan_bits: int, costs: EditCosts
) -> DataFrame:
    """Resolve each part's ``entry`` and ``goal``. A task gets at most ``2 ** fan_bits`` summaries per conversation."""
    if summaries.groupBy("conv").count().filter(col("count") > 1 << fan_bits).isEmpty():
        children = _add_start_and_goal_states(summaries.withColumn("parent", lit(0)))
    else:
        children = summaries.withColumn("parent", shiftright("part", fan_bits))
        parents = children.groupBy("conv", "parent").applyInArrow(
            _merge_child_summaries, summaries.schema
        )
        parent_states = _resolve_boundary_states(
            materialize(parents, "summaries"), fan_bits, costs
        )
        children = join_group_stats(
            children,
            parent_states.withColumnRenamed("part", "parent"),
            ["conv", "parent"],
        )
    schema = children.select("conv", "part", "entry", "goal").schema.toNullable()
    return children.groupBy("conv", "parent").applyInArrow(
        lambda table: _resolve_child_states(table, costs), schema
    )


def _collect_unsplit_conversations(df: DataFrame) -> DataFrame:
    indexed_df = df.repartition("conv").withColumn(
        "place",
        row_number()
        .over(Window.partitionBy("conv").orderBy("turn", "role", "text"))
        .cast("long"),
    )
    is_first = col("place") == F.min("place").over(
        Window.partitionBy("conv", "role", "text")
    )
    grouped_df = _collect_sorted_rows(
        indexed_df.withColumn("fault", _classify_fault(is_first)), "conv"
    )
    return _add_start_and_goal_states(
        grouped_df.withColumn("part", lit(None).cast("long"))
    )


def _parts(
    df: DataFrame, part_bits: int, part_bytes: int, fan_bits: int, costs: EditCosts
) -> DataFrame:
    # Use the input partition ID as the last sort key so that even heavily duplicated rows are spread across tasks.
    sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(
        "conv", "turn", "role", "text", "origin"
    )
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "turns"
    )
    first_occurrences = (
        indexed_df.groupBy("conv", "role", "text")
        .agg(F.min("place").alias("first"))
        .select("first")
    )
    classified_df = indexed_df.join(
        first_occurrences, col("place") == col("first"), "left"
    ).withColumns(
        {
            "fault": _classify_fault(col("first").isNotNull()),
            "block": shiftright("place", part_bits),
        }
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("conv", "block").orderBy("place")
    )
    split_df = classified_df.withColumn("piece", floor(cumulative_bytes / part_bytes))
    parts = materialize(
        _collect_sorted_rows(
            split_df, "conv", "block", "piece", part=F.min("place")
        ).drop("block", "piece"),
        "parts",
    )

    summary = _apply_to_edit_graphs(
        lambda graph: _packed(graph.summaries()), "array<long>", costs
    )
    summaries = materialize(
        parts.select("conv", "part", summary.alias("summary")), "summaries"
    )
    return parts.join(
        materialize(
            _resolve_boundary_states(summaries, fan_bits, costs).drop("conv"), "states"
        ),
        "part",
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    rows = col("rows")

    def apply_edit(edit: Column) -> Column:
        row = when(edit["letter"] != paths.INSERT, get(rows, edit["row"].cast("int")))
        expected_role = when(edit["state"] == paths.USER, "user").otherwise("assistant")
        role = when(edit["letter"] == paths.KEEP, row["role"]).otherwise(expected_role)
        return struct(
            row["turn"].alias("turn"),
            role.alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
        )

    def is_invalid_transition(row: Column, index: Column) -> Column:
        return ~concat(_role_initial(get(rows, index - 1)), _role_initial(row)).isin(
            _VALID_ROLE_TRANSITIONS
        )

    def count_faults(fault: str) -> Column:
        return size(F.filter(rows["fault"], lambda row_fault: row_fault == fault))

    counts = {fault: count_faults(fault) for fault in FAULTS} | {
        "illegal": size(F.filter(rows, is_invalid_transition))
    }
    return parts.withColumn(
        "repair",
        _apply_to_edit_graphs(_compute_repairs, _REPAIR_SCHEMA, costs, "entry", "goal"),
    ).select(
        "conv",
        "part",
        transform("repair.written", apply_edit).alias("turns"),
        "repair.audit",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        "repair.cost",
        array_min(rows["turn"]).alias("first_turn"),
        array_max(rows["turn"]).alias("last_turn"),
        size(array_distinct(array_compact(rows["turn"]))).cast("long").alias("n_turns"),
        _role_initial(rows[0]).alias("first_initial"),
        _role_initial(element_at(rows, -1)).alias("last_initial"),
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    part_bits: int = 8,
    part_bytes: int = 1 << 20,
    fan_bits: int = 16,
) -> DataFrame:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has the ID column, an integer ``turn``, ``role`` and ``text``; other columns are ignored. Rows are sorted
    by turn (nulls first), then role and text. A null role or text is treated as empty, and null IDs form one
    conversation. Each row gets the first fault that applies: blank, duplicate (same role and text as an earlier row,
    including exact duplicate rows), or truncated (not ending in one of ``.!?``). Blank and duplicate rows are deleted.
    Others are kept, relabelled with the expected role, or deleted, and empty turns are inserted as needed. Cost ties
    are broken by the smallest ``audit``.

    Returns one row per conversation, with a null ``part``: the repaired ``turns`` (``turn``, which is null for an
    insert, ``role`` and ``text``), the ``audit`` string of edit codes K, R, D and I, the total ``cost``, and counts of
    each fault and of ``illegal`` role transitions. A conversation exceeding ``2 ** part_bits`` rows or ``part_bytes``
    bytes is returned in parts of about that size, to be read in ``part`` order; individual texts are never split.
    These two limits and ``fan_bits`` bound task memory and don't affect the edits. Empty input produces empty output.
    """
    prepare_workers(turns.sparkSession)
    df = turns.select(
        col(id_column).alias("conv"),
        col("turn").cast("long"),
        as_text("role").alias("role"),
        as_text("text").alias("text"),
    )
    is_long = (F.count("*") > 1 << part_bits) | (
        F.sum(octet_length("text")) > part_bytes
    )
    long_conv_ids = materialize(
        df.groupBy("conv")
        .agg(is_long.alias("is_long"))
        .filter("is_long")
        .select("conv"),
        "long",
    )
    if long_conv_ids.isEmpty():
        repaired = _repair_parts(_collect_unsplit_conversations(df), costs)
    else:
        unsplit_df = _collect_unsplit_conversations(
            join_group_stats(df, long_conv_ids, ["conv"], "left_anti")
        )
        parts = _parts(
            join_group_stats(df, long_conv_ids, ["conv"], "left_semi"),
            part_bits,
            part_bytes,
            fan_bits,
            costs,
        )
        repaired = _repair_parts(unsplit_df, costs).unionByName(
            _repair_parts(parts, costs)
        )
    return repaired.withColumnRenamed("conv", id_column)


def _merge_parts(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each conversation's sorted parts into one row, streaming one part at a time."""
    parts = (
        {**part, "schema": batch.schema}
        for batch in batches
        for part in batch.to_pylist()
    )
    for _, conversation in groupby(parts, itemgetter("conv")):
        merged, audits, digest, separator = None, [], hashlib.sha256(), b""
        for part in conversation:
            audits.append(part["audit"])
            if part["repaired"]:
                digest.update(separator + part["repaired"].encode())
                separator = b"\n"
            if merged is None:
                merged = part
                continue
            merged["illegal"] += (
                merged["last_initial"] + part["first_initial"]
                not in _VALID_ROLE_TRANSITIONS
            )
            merged["n_turns"] -= (
                part["n_turns"] > 0 and merged["last_turn"] == part["first_turn"]
            )
            merged |= {
                name: merged[name] + part[name] for name in (*_COUNT_COLUMNS, "n_turns")
            }
            merged |= {name: part[name] for name in ("last_turn", "last_initial")}
            if merged["first_turn"] is None:
                merged["first_turn"] = part["first_turn"]
        merged |= {"audit": "".join(audits), "repaired": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist([merged], merged["schema"]).select(names)


def build_repair_report(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Report counts, ``audit`` and ``repaired_sha256`` per conversation from :func:`repair_conversations` output.

    ``gaps`` is the number of turns missing between the first and the last, or null if that overflows 64 bits. The
    digest covers the ``role:text`` lines. SHA-256 can't be computed in parallel, so the parts of a long conversation
    are streamed through a single task, which keeps only the audit in memory.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    parts = repaired.withColumnRenamed(id_column, "conv").withColumn(
        "repaired", array_join(lines, "\n")
    )
    columns = [
        "conv",
        *_COUNT_COLUMNS,
        "audit",
        "repaired",
        "first_turn",
        "last_turn",
        "n_turns",
    ]
    unsplit_df = (
        parts.filter(col("part").isNull())
        .withColumn("repaired", sha2("repaired", 256))
        .select(columns)
    )
    split_df = parts.filter(col("part").isNotNull()).drop("turns").repartition("conv")
    merged_df = split_df.sortWithinPartitions("conv", "part").mapInArrow(
        partial(_merge_parts, columns), unsplit_df.schema
    )

    missing_turns = (
        col("last_turn").cast("decimal(21, 0)") - col("first_turn") + 1 - col("n_turns")
    )
    gaps = when(col("n_turns") > 0, missing_turns.try_cast("long")).otherwise(0)
    return unsplit_df.unionByName(merged_df).select(
        col("conv").alias(id_column),
        gaps.alias("gaps"),
        *_COUNT_COLUMNS,
        "audit",
        col("repaired").alias("repaired_sha256"),
    )

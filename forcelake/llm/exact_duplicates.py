"""Exact deduplication using only DataFrame functions: group by a 128-bit hash, then verify by comparing bytes.

Only ids and hashes are shuffled for all rows. Texts are shuffled only for verification, and map-side aggregation means
that a duplicate group sends one text per task regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    md5,
    min_by,
    struct,
)

from forcelake.operators.joins import join_group_stats, can_broadcast, join_lookup
from forcelake.schemas import get_quoted_columns
from forcelake.storage import materialize

KeepStrategy = Literal["smallest", "largest"]
HashFunction = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def _as_bytes(content: Column | str) -> Column:
    return coalesce(content, lit("")).cast("binary")


def _get_keep_aggregate(keep: KeepStrategy) -> Callable[[str], Column]:
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return _KEEP_AGGREGATES[keep]


def _group_by_content(
    df: DataFrame, hashes: DataFrame, n_hashes: int, keep: KeepStrategy
) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` for each distinct ``content`` whose hash is in ``hashes``."""

    def aggregate_groups(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("hash", "content").agg(
            _get_keep_aggregate(keep)("id").alias("keep_id"),
            count("*").alias("group_size"),
        )

    if can_broadcast(df.sparkSession, n_hashes):
        return aggregate_groups(df.join(broadcast(hashes), "hash", "left_semi"))
    # An inner join runs after the aggregation, where the join key is no longer skewed; a semi join would be pushed down.
    return aggregate_groups(df).join(hashes, "hash")


def _find_duplicate_hashes(df: DataFrame) -> tuple[DataFrame, int]:
    duplicate_hashes = materialize(
        df.groupBy("hash").count().filter(col("count") > 1).select("hash"), "hashes"
    )
    return duplicate_hashes, duplicate_hashes.count()


def find_exact_duplicate_groups(
    docs: DataFrame,
    content: Column | str = "text",
    id_column: str = "doc_id",
    keep: KeepStrategy = "smallest",
    carry: Mapping[str, Column] | None = None,
    content_hash: HashFunction = md5,
) -> DataFrame:
    """Return each row's id, the ``keep_id`` and ``group_size`` of its duplicate group, and a ``kept`` flag.

    ``content`` is a text column, or an expression that normalises one. Null is treated as empty, and texts of any
    length are compared in full. ``keep`` selects the smallest (default) or largest id in each group. A null id is kept
    only if its group has no other id. Repeated rows are each counted and get the same result. ``carry`` maps extra
    output column names to expressions; all other columns are ignored. Empty input gives an empty result.

    ``content_hash`` collisions are resolved by comparing content, so crafted MD5 collisions don't affect the result.
    """
    carry = dict(carry or {})
    df = docs.select(
        col(id_column).alias("id"),
        _as_bytes(content).alias("content"),
        *[expr.alias(f"carried_{index}") for index, expr in enumerate(carry.values())],
    ).withColumn("hash", content_hash(col("content")))
    hashed = materialize(df.drop("content"), "hashed")

    groups = materialize(
        _group_by_content(df, *_find_duplicate_hashes(hashed), keep).drop("content"),
        "groups",
    )
    collisions, n_collisions = _find_duplicate_hashes(groups)
    if n_collisions:
        non_colliding = join_lookup(
            hashed, collisions, "hash", "left_anti", n_collisions
        )
        colliding = join_lookup(df, collisions, "hash", "left_semi", n_collisions)
        resolved = join_group_stats(
            colliding,
            _group_by_content(df, collisions, n_collisions, keep),
            ["hash", "content"],
        )
        annotated = join_lookup(non_colliding, groups, "hash", "left").unionByName(
            resolved.drop("content")
        )
    else:
        annotated = join_lookup(hashed, groups, "hash", "left")

    keep_id = coalesce("keep_id", "id")
    return annotated.select(
        col("id").alias(id_column),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("id").eqNullSafe(keep_id).alias("kept"),
        *[col(f"carried_{index}").alias(name) for index, name in enumerate(carry)],
    )


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    id_column: str = "doc_id",
    keep: KeepStrategy = "smallest",
    content_hash: HashFunction = md5,
) -> DataFrame:
    """Deduplicate in one shuffle, returning all columns of the rows that :func:`find_exact_duplicate_groups` keeps.

    Exactly one row is kept per distinct text, even if its id is duplicated or null.
    """
    keep_smallest = _get_keep_aggregate(keep) is F.min
    doc_id = col(id_column)
    df = docs.select(
        _as_bytes(content).alias("content"),
        struct(doc_id.isNull() if keep_smallest else doc_id.isNotNull(), doc_id).alias(
            "order"
        ),
        struct(*get_quoted_columns(docs)).alias("row"),
    )
    canonical_row = (min_by if keep_smallest else max_by)("row", "order")
    return (
        df.groupBy(content_hash(col("content")), "content")
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )

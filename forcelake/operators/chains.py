"""Resolve the root of each node in a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, try_add, when

from forcelake.operators.joins import join_lookup
from forcelake.storage import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given unique ``(node, parent)`` rows.

    A node whose parent is null or unknown is a root. Both columns are null for a node that is in
    a cycle or leads into one. Pointer jumping doubles the distance covered in each iteration, so a
    chain of length n takes log n iterations. Resolved nodes are written only once.
    """
    edges = materialize(edges.select("node", "parent"), "links")
    parent_lookup = edges.select(
        col("node").alias("parent"), col("parent").isNull().alias("_is_top")
    )
    roots = edges.filter(col("parent").isNull()).select(
        "node", col("node").alias("root"), lit(0).alias("depth")
    )

    # ``target`` is the ancestor reached so far, ``depth`` the distance to it, and ``done`` whether it is a root.
    is_orphan = col("_is_top").isNull()
    state_df, n_unresolved, _ = _checkpoint_iteration(
        join_lookup(
            edges.filter(col("parent").isNotNull()), parent_lookup, "parent", "left"
        ).select(
            "node",
            when(is_orphan, col("node")).otherwise(col("parent")).alias("target"),
            when(is_orphan, 0).otherwise(1).alias("depth"),
            coalesce("_is_top", lit(True)).alias("done"),
        )
    )
    resolved_df = state_df.filter("done")
    while n_unresolved:
        unresolved_df = state_df.filter(~col("done"))
        ancestors = resolved_df.union(unresolved_df).toDF(
            "target", "_target", "_depth", "_done"
        )
        ancestor_lookup = ancestors.join(
            unresolved_df.select("target").distinct(), "target", "left_semi"
        )
        state_df, n_unresolved, n_resolved = _checkpoint_iteration(
            join_lookup(
                unresolved_df, ancestor_lookup, "target", "inner", n_keys=n_unresolved
            ).select(
                "node",
                col("_target").alias("target"),
                try_add("depth", "_depth").alias("depth"),
                col("_done").alias("done"),
            )
        )
        # Each iteration resolves at least the node closest to a root. If none was resolved, only cycles remain.
        if not n_resolved:
            break
        resolved_df = resolved_df.union(state_df.filter("done"))

    cyclic_df = state_df.filter(~col("done")).select("node", lit(None), lit(None))
    return roots.union(resolved_df.drop("done")).union(cyclic_df)


def _checkpoint_iteration(state_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize an iteration's state and count its unresolved and resolved nodes."""
    materialized_df = materialize(state_df, "climbers")
    n_unresolved, n_resolved = materialized_df.agg(
        count_if(~col("done")), count_if("done")
    ).first()
    return materialized_df, n_unresolved, n_resolved

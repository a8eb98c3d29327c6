"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from forcelake.llm.tasks import prepare_workers, rebatch_by_key
from forcelake.storage import materialize

EDGE_SCHEMA = "node long, root long"


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each (left, right) pair in place; ``roots`` maps each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def stars(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its component's root, giving fewer edges than nodes."""
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        nodes, endpoint_indices = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_components(roots, *endpoint_indices.reshape(2, -1))
        yield stars(nodes, roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints_df = edges.select("node", lit(1).alias("up"), lit(0).alias("down")).union(
        edges.select("root", lit(0), lit(1))
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given ``edges`` from ``node`` to a smaller ``root``.

    Each iteration contracts each partition's edges into stars, then points every node at its root's root (pointer
    jumping). Edges are partitioned by their larger endpoint. Pass in stars rooted at their smallest node, so that each
    key has one edge per star it belongs to, even in a giant component. Spark's skew join handling covers the join on
    the smaller endpoint. Every iteration is materialized, so losing an executor costs at most one iteration.
    """
    prepare_workers(edges.sparkSession)
    while True:
        partitioned_df = (
            edges.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA), "stars"
        )
        if _is_star_forest(edges):
            return edges
        grandparents_df = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("higher")
        )
        edges = edges.join(grandparents_df, "root", "left").select(
            "node", coalesce("higher", "root").alias("root")
        )


def add_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each component's smallest ``id`` as ``component_id``. ``nodes`` must have a unique ``node`` and an ``id``."""
    with_roots_df = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    return with_roots_df.join(component_ids_df, "root").drop("root")

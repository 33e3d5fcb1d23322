"""Connected components: a distributed implementation and an in-memory union-find for use within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from clickmill.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. A component's ID is its smallest node, which has no row.

    Each iteration links every node to its smallest neighbour, flattens the resulting trees by pointer jumping,
    and contracts the edges to the tree roots. Both loops take a logarithmic number of iterations. Each iteration
    is materialized to shared storage, so losing an executor costs at most one iteration.
    """
    edges = _orient_edges(edges.toDF("node", "component"))
    labels = None
    while True:
        roots = compress_paths(
            edges.groupBy("node").agg(F.min("component").alias("component"))
        )
        labels = (
            roots
            if labels is None
            else materialized(
                relabel_by_component(labels, "component", roots).unionByName(roots)
            )
        )
        edges = materialized(
            _orient_edges(
                relabel_by_component(
                    relabel_by_component(edges, "node", roots), "component", roots
                )
            ).distinct()
        )
        if edges.isEmpty():
            return labels


def relabel_by_component(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the IDs in ``column`` with their component IDs. IDs without a label are left unchanged."""
    joined_df = df.join(
        labels.toDF("_node", "_component"), col(column) == col("_node"), "left"
    )
    return joined_df.withColumn(column, coalesce("_component", column)).select(
        *df.columns
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]``. ``roots`` maps each index to the smallest index in its component."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "component")
    return (
        edges.where(col("node") != col("component"))
        .select(greatest(*endpoints), least(*endpoints))
        .toDF(*endpoints)
    )


def compress_paths(parents: DataFrame) -> DataFrame:
    """Point every ``node`` of a forest directly at its root. The input's ``component`` column holds the parent."""
    while True:
        parents = materialized(parents)
        if (
            parents.select(col("component").alias("node"))
            .distinct()
            .join(parents, "node", "left_semi")
            .isEmpty()
        ):
            return parents
        parents = relabel_by_component(parents, "component", parents)

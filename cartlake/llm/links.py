"""Aggregate per-tile links into each item's link count and connected component.

Identical items share one ``node`` with a ``copies`` count. Nodes are split into blocks of bounded
size, and a tile compares two blocks, so each pair appears in at most one tile. A tile emits one row
per linked node instead of one per pair, which limits shuffle volume for large near-duplicate groups.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
)

from cartlake.llm.execution import (
    Batches,
    rebatch_by_rows,
    map_batches,
    materialize_and_free_shuffles,
)
from cartlake.operators.components import component_roots

TILE_REPORT_SCHEMA = "node long, links long, root long"
_BRIDGES_PER_TASK = 1_000_000

# Row indices, column indices and the boolean adjacency matrix between them.
LinkMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_tile_report(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's link count and minimum connected node, given unique index pairs."""
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = _min_connected_nodes(nodes, left, right)
    return pa.record_batch({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def build_tile_report_from_matrices(
    nodes: np.ndarray, copies: np.ndarray, matrices: Iterable[LinkMatrix]
) -> pa.RecordBatch:
    """Build the same report as ``build_tile_report`` for a tile with too many pairs to enumerate.

    Each link must appear once in the adjacency matrices. In each pass, every node follows one link
    to another component, which at least halves the number of components left to merge.
    """
    component_ids = indices = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for rows, columns, adjacency in matrices:
        link_counts[rows] += adjacency @ copies[columns]
        link_counts[columns] += np.einsum("i,ij->j", copies[rows], adjacency)
        while (
            cross_links := adjacency
            & (component_ids[rows, None] != component_ids[columns])
        ).any():
            row_mask = cross_links.any(axis=1)
            column_mask = cross_links.any(axis=0)
            left = np.append(
                rows[row_mask], rows[cross_links.argmax(axis=0)[column_mask]]
            )
            right = np.append(
                columns[cross_links.argmax(axis=1)[row_mask]], columns[column_mask]
            )
            component_ids = _min_connected_nodes(
                indices, component_ids[left], component_ids[right]
            )[component_ids]
    roots = _min_connected_nodes(nodes, indices, component_ids)
    return pa.record_batch({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def with_components(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Add link counts and components from tile reports to nodes with ``copies`` and ``first_id``.

    ``n_links`` is the number of other items each copy is linked to, including its exact duplicates.
    ``class_id`` is the minimum id in the component, and ``leads`` flags its one representative node.
    """
    linked_nodes = materialize_and_free_shuffles(
        reports.groupBy("node").agg(
            F.sum("links").alias("links"), collect_set("root").alias("tile_roots")
        )
    )
    nodes_with_roots = materialize_and_free_shuffles(
        nodes.join(linked_nodes, "node", "left")
        .withColumn("tile_root", coalesce(array_min("tile_roots"), "node"))
        .join(
            _merge_tile_roots(linked_nodes).toDF("tile_root", "root"),
            "tile_root",
            "left",
        )
        .select(*nodes.columns, "links", coalesce("root", "tile_root").alias("root"))
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "node")).alias(
        "leader"
    )
    return nodes_with_roots.join(
        materialize_and_free_shuffles(
            nodes_with_roots.groupBy("root").agg(representative)
        ),
        "root",
    ).select(
        *nodes.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        col("leader.first_id").alias("class_id"),
        (col("leader.node") == col("node")).alias("leads"),
    )


def _merge_tile_roots(linked_nodes: DataFrame) -> DataFrame:
    """Map tile-local roots that are connected through a shared node to their global root."""
    edges = linked_nodes.selectExpr(
        "explode(tile_roots) AS a", "array_min(tile_roots) AS b"
    )
    edges = edges.where("a <> b")
    # Contract edges within each task first to save most distributed connected-components iterations.
    coalesced_edges = edges.coalesce(edges.count() // _BRIDGES_PER_TASK + 1)
    return component_roots(
        map_batches(coalesced_edges, _contract_edges, "a long, b long")
    )


def _contract_edges(batches: Batches) -> Batches:
    for edges in rebatch_by_rows(batches, _BRIDGES_PER_TASK):
        nodes, endpoints = np.unique([edges["a"], edges["b"]], return_inverse=True)
        yield pa.record_batch(
            {"a": nodes, "b": _min_connected_nodes(nodes, *endpoints)}
        )


def _min_connected_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node connected to each index, using hooking and pointer jumping."""
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, parents, nodes)
    return min_nodes[parents]

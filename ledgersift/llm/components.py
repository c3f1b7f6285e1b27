"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

MAX_EDGES_PER_TASK = 1_000_000


def merged(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return union-find labels after adding the edges. Each label is the smallest index in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node reachable through the edges in the same partition."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if pairs:
            nodes, endpoints = np.unique(
                np.concatenate(pairs).ravel(), return_inverse=True
            )
            labels = merged(np.arange(len(nodes)), endpoints[::2], endpoints[1::2])
            yield pa.record_batch({"node": nodes, "component": nodes[labels]})

    return edges.mapInArrow(label_partition, "node long, component long")


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> MaterializedFrame:
    """Label each `node` that has a neighbor with the smallest node ID in its `component`.

    `edges` must have two non-null long columns. Edges are range-partitioned into about `max_edges_per_task`
    rows each, which colocates a typical node's edges and splits those of a high-degree node. Each task contracts
    its local subgraph. Nodes that span partitions connect the results into a much smaller graph, solved recursively.
    """
    normalized = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    unique_edges = save(normalized.distinct())
    if unique_edges.count <= max_edges_per_task:
        return advance(
            unique_edges, _find_local_components(unique_edges.rows.coalesce(1))
        )
    bidirectional = unique_edges.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned = bidirectional.repartitionByRange(
        math.ceil(2 * unique_edges.count / max_edges_per_task), "a", "b"
    )
    parent = expr("min(component) OVER (PARTITION BY node)")
    local = advance(
        unique_edges, _find_local_components(partitioned).withColumn("parent", parent)
    )
    roots = connected_components(
        local.rows.select("component", "parent"), max_edges_per_task
    )
    parents = (
        local.rows.filter("component = parent").select("node", "parent").distinct()
    )
    labelled = lookup_join(
        parents, roots.rows.toDF("parent", "top"), ["parent"], "left", roots.count
    )
    result = advance(
        local, labelled.selectExpr("node", "coalesce(top, parent) AS component")
    )
    roots.discard()
    return result


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> MaterializedFrame:
    """Return the `nodes` that have duplicates, each with its group's representative in `head`.

    A node represents `copies` identical rows, of which `first` is the smallest. `head` is the minimum
    `first` in the connected component. Nodes with a single row and no edges are omitted.
    """
    components = connected_components(edges)
    labelled = lookup_join(nodes, components.rows, ["node"], "left", components.count)
    duplicates = labelled.filter("component IS NOT NULL OR copies > 1")
    members = advance(
        components, duplicates.withColumn("component", coalesce("component", "node"))
    )
    representatives = members.rows.groupBy("component").agg(
        F.min("first").alias("head")
    )
    return advance(
        members,
        lookup_join(
            members.rows, representatives, ["component"], "inner", members.count
        ),
    )

"""Distributed connected components for edge lists of any size and topology."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from tramlake.llm.storage import Store

EDGES_PER_TASK = 250_000


def union_edges(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find forest where ``root`` maps each node to the smallest in its component."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]


def _label_partitions(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.stack(batch.columns) for batch in batches]:
            nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
            root = np.arange(len(nodes))
            union_edges(root, *endpoints.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "component": nodes[root]})

    return edges.mapInArrow(label_partition, "node bigint, component bigint")


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(node, component)`` for every edge endpoint, labelling each component with its smallest node id.

    Each task finds local components for about ``edges_per_task`` edges. When a node appears in several tasks, its
    local roots are connected, and the contracted graph is solved recursively until it fits in one task. Edges are
    keyed by a random endpoint, so a chain shrinks by a constant factor per pass, and range-partitioned, so the
    edges of a high-degree node are spread across tasks.
    """
    edges = store(edges.toDF("node", "other"))
    num_tasks = math.ceil(edges.count() / edges_per_task)
    if num_tasks <= 1:
        return store(_label_partitions(edges.coalesce(1)))

    partition_key = least(xxhash64("node", lit(seed)), xxhash64("other", lit(seed)))
    roots = store(
        _label_partitions(
            edges.repartitionByRange(num_tasks, partition_key, "node", "other")
        )
    )
    min_roots = store(roots.groupBy("node").agg(F.min("component").alias("lowest")))
    root_edges = (
        roots.join(min_roots, "node")
        .filter(col("component") != col("lowest"))
        .select("component", "lowest")
    )
    root_labels = connected_components(
        root_edges.distinct(), store, edges_per_task, seed + 1
    ).toDF("lowest", "component")
    resolved = min_roots.join(root_labels, "lowest", "left")
    return store(
        resolved.select("node", coalesce("component", "lowest").alias("component"))
    )

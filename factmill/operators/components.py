"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from factmill.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the component's smallest string or numeric id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014); the iteration count
    is logarithmic in the longest path. Every edge points from the larger node to the smaller.
    Each iteration also contracts components locally within each Arrow batch.
    """
    node, root = col("node"), col("root")
    node_type = edges.schema["node"].dataType.simpleString()
    while True:
        edges = edges.mapInArrow(
            _contract_local_components, f"node {node_type}, root {node_type}"
        )
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = edges.groupBy(node.alias("via")).agg(
            F.min(root).alias("lowest")
        )
        edges = (
            edges.withColumnRenamed("root", "via")
            .join(min_neighbours, "via", "left")
            .select(node, coalesce("lowest", "via").alias("root"))
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = edges.groupBy(node).agg(F.min(root).alias("lowest"))
        rewired_edges = edges.join(min_neighbours, "node").select(
            explode(array(node, root)), "lowest"
        )
        edges = rewired_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and never appears as a ``root``."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), count("*").alias("degree")
    )
    return degrees.filter((col("is_node") == 1) & (col("degree") > 1)).isEmpty()


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = to_star_edges(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
        yield pa.record_batch(
            [pa.array(ids, batch[0].type) for ids in endpoints], ["node", "root"]
        )


def to_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its component's smallest node, using union-find."""
    node_ids, node_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    sources, targets = node_indices.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while (parent[sources] != parent[targets]).any():
        roots = np.stack([parent[sources], parent[targets]])
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
    return node_ids[non_roots], node_ids[parent[non_roots]]

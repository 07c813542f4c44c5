"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and no task needs
to hold a whole component in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gaugehouse.operators.joins import lookup_join
from gaugehouse.scratch import checkpoint, checkpoint_with_metrics

# How many Arrow batches of edges a task contracts at once, and how many edges they usually hold.
_MAX_BUFFERED_BATCHES = 100
_MAX_BUFFERED_EDGES = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges from ``node`` to ``other``.

    A component is identified by its minimum node id. That root node is omitted from the result.
    """
    edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    # Edges in the same partition tend to share a component, so the first pass needs no shuffle.
    edges, metrics = checkpoint_with_metrics(edges, n_edges=count("*"))
    edges = edges.coalesce(metrics["n_edges"] // _MAX_BUFFERED_EDGES + 1)
    while True:
        edges = checkpoint(
            edges.mapInArrow(_contract_edge_batches, "high long, low long")
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(checkpoint(_large_star(edges))).hint("rebalance", "high")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root][is_leaf]


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left", spread=["high"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"], spread=["low"])
    child_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        child_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return nodes.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into equivalent stars to reduce the iteration count."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        high, low = to_star_edges(*pa.Table.from_batches(chunk).columns)
        yield pa.record_batch({"high": high, "low": low})

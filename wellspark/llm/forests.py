"""Sparsify graph edges within each partition while preserving connectivity.

A cluster of near duplicates has far more edges than nodes. A spanning forest connects the same
components with about one edge per node, so only those edges need to be shuffled and stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellspark.llm.workers import prepare_workers

# Number of edges a task buffers before sparsifying them, which takes about 30 MB.
MAX_BUFFERED_EDGES = 1 << 18


def union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the given edges and return each node's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each connected component's smallest node to each of its other nodes."""
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    root_nodes = nodes[union_trees(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.record_batch({"a": root_nodes, "b": nodes}).filter(root_nodes != nodes)


def sparsify_edges(
    edges: DataFrame, max_buffered_edges: int = MAX_BUFFERED_EDGES
) -> DataFrame:
    """Return edges ``a < b`` with the same connected components as the input, without a shuffle.

    ``edges`` must have two non-null 64-bit integer columns. Nodes with only self-loops are dropped,
    and empty input gives empty output.
    """

    def sparsify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for batch in batches:
            buffer.append(batch)
            count += len(batch)
            if count >= max_buffered_edges:
                yield _build_star_edges(buffer)
                buffer, count = [], 0
        if count:
            yield _build_star_edges(buffer)

    prepare_workers(edges.sparkSession)
    return edges.mapInArrow(sparsify_partition, "a long, b long")

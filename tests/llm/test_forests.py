"""Tests for connectivity-preserving edge sparsification."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import row_counts, components, table
from wellspark.llm.forests import MAX_BUFFERED_EDGES, sparsify_edges


def collect_sparsified_edges(
    spark, edges, max_buffered_edges: int = MAX_BUFFERED_EDGES
) -> list[tuple[int, int]]:
    edges_df = table(spark, edges, one=pa.int64(), other=pa.int64()).select(
        "one", "other"
    )
    return list(
        row_counts(sparsify_edges(edges_df, max_buffered_edges), "a", "b").elements()
    )


@pytest.mark.parametrize("links_at_once", [25, MAX_BUFFERED_EDGES])
def test_sparsification_preserves_connected_components(spark, configure, links_at_once):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    rng = random.Random(0)
    nodes = [-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(400))]
    edges = [tuple(rng.choices(nodes, k=2)) for _ in range(260)]
    edges += [*edges[:20], (nodes[1], nodes[0]), (nodes[2], nodes[2])]
    sparse_edges = collect_sparsified_edges(spark, edges, links_at_once)
    assert all(a < b for a, b in sparse_edges)
    assert components(nodes, sparse_edges) == components(nodes, edges)


def test_clique_yields_fewer_edges_than_nodes_per_partition(spark):
    nodes, num_partitions = range(100), 3
    sparse_edges = collect_sparsified_edges(spark, combinations(nodes, 2))
    assert len(sparse_edges) < num_partitions * len(nodes)
    assert components(nodes, sparse_edges)[0] == set(nodes)


def test_empty_input_and_self_loops_yield_no_edges(spark):
    assert (
        collect_sparsified_edges(spark, [])
        == collect_sparsified_edges(spark, [(7, 7)])
        == []
    )

"""Iterative graph operators.

Each iteration is persisted to truncate lineage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wellspark.operators.joins import splittable
from wellspark.sources.workspace import checkpoint, materialize

# Pointer jumping around a cycle doubles the hop count indefinitely; no real path is this long.
MAX_HOPS = 2**31 - 1


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Run one iteration of ``find_nearest_targets``.

    Each row of ``paths`` is either a node's shortest known route to a ``target``, or an unresolved
    path that ends at the node ``via``. An unresolved path is extended with its end node's route.
    If the end node has exactly one unresolved path, the two are concatenated (pointer jumping),
    which halves the length of every chain.
    """
    endpoints = paths.groupBy(col("node").alias("end")).agg(
        expr("min(hops) FILTER (WHERE via IS NULL) AS route_hops"),
        expr("min(target) AS route_target"),
        expr("count(via) AS exits"),
        expr("min(hops) FILTER (WHERE via IS NOT NULL) AS exit_hops"),
        expr("min(via) AS exit_via"),
    )
    extensions_sql = """inline(array(
        named_struct('via', string(NULL), 'hops', hops + route_hops, 'target', route_target),
        named_struct(
            'via', IF(exits = 1, exit_via, via),
            'hops', IF(exits > 1, hops, hops + exit_hops),
            'target', string(NULL)
        )
    ))"""
    extended_paths = (
        paths.join(splittable(endpoints, "end"), expr("via = end"))
        .selectExpr("node", extensions_sql)
        .filter(f"hops <= {MAX_HOPS} AND NOT via <=> node")
        .withColumn("improved", isnull("via"))
    )
    return (
        paths.filter("via IS NULL")
        .withColumn("improved", lit(False))
        .unionByName(extended_paths)
        .groupBy("node", "via")
        .agg(F.min(struct("hops", "target", "improved")).alias("best"))
        .select("node", "via", "best.*")
    )


def find_nearest_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its ``hops`` for every ``node`` that can reach a target.

    ``links`` is a directed edge list (source, destination) and ``targets`` has one column. Ties are
    broken by the smallest target. Cycles are allowed, and a chain of n nodes converges in O(log n)
    iterations.
    """
    target_nodes = targets.toDF("node")
    non_target_edges = links.toDF("node", "via").join(target_nodes, "node", "left_anti")
    paths = checkpoint(
        target_nodes.selectExpr(
            "node", "string(NULL) AS via", "0L AS hops", "node AS target"
        ).union(non_target_edges.selectExpr("node", "via", "1L", "NULL"))
    )
    while True:
        paths = checkpoint(_extend_paths(paths))
        if paths.filter("improved").isEmpty():
            return paths.filter("via IS NULL").selectExpr(
                "node", "target", "int(hops) AS hops"
            )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.toDF("_from", "_to")
    joined = df.join(mapping, col(column) == col("_from"), "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_from", "_to")


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` is a two-column undirected edge list; represent an isolated node as a self-loop. Each
    iteration merges every node into its neighbour with the lowest hash, which shrinks any graph by
    a constant fraction on average (randomised contraction; Bögeholz, Brand and Todor, 2020). The
    merge mappings are materialised so that each iteration aggregates its edges only once and the
    later, smaller iterations join without a shuffle.
    """
    mappings = []
    edges = materialize(links.toDF("a", "b").distinct(), "links")
    while not mappings or not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_hash_neighbour = min_by(
            "neighbour", xxhash64(lit(len(mappings)), "neighbour")
        )
        mapping = materialize(
            adjacency.groupBy("node").agg(min_hash_neighbour.alias("component")),
            "merges",
        )
        contracted_edges = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a <> b"
        )
        canonical_edges = contracted_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct(), "links")
        mappings.append(mapping)

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    labels = materialize(labels, "components")
    min_nodes = labels.groupBy("component").agg(F.min("node"))
    return _relabel(labels, "component", splittable(min_nodes, "component"))

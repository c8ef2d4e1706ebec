"""Group near-duplicate embeddings using a pivot-permutation index.

Identical vectors are indexed once. Each posting list is split into size-bounded tiles, where
candidate pairs are selected by shared pivot count and verified by cosine similarity. A tile emits
only edge counts and a spanning forest, so a cluster's pairs are never materialized as a table.

Large, dense clusters also skip internal pairwise comparison. Vectors within half the threshold
angle of a centroid share a ``clump`` id, and by the triangle inequality they all match each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from wellspark.llm.directions import (
    find_centroids,
    cosine_similarities,
    nearest_centroid,
)
from wellspark.llm.forests import union_trees
from wellspark.llm.pivot_index import PivotIndex, tune_index
from wellspark.llm.workers import prepare_workers
from wellspark.operators.graph import connected_components
from wellspark.operators.joins import broadcast_if_small, splittable
from wellspark.sources.workspace import materialize

# Posting lists are split into parts sized at twice the mean list length, with a lower bound in
# vectors and an upper bound in vector elements. Vectors within a part are compared in blocks.
MIN_PART_SIZE = 256
MAX_PART_ELEMENTS = 1 << 22
BLOCK_VECTORS = 1024

CLUSTER_SAMPLE_SIZE = 4096

# A posting list is hot if it exceeds both the part size and this multiple of the mean list length.
HOT_LIST_FACTOR = 3

DIGEST_COLUMNS = ["digest_1", "digest_2"]
POSTING_LIST_KEY = ["dimensions", "pivot"]
TILE_KEY = [*POSTING_LIST_KEY, "low_part", "high_part"]

Indexes = Mapping[int, PivotIndex]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = rows["dimensions"].to_numpy()
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _add_computed_column(
    vectors: DataFrame,
    name: str,
    kind: str,
    compute: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a column of SQL type ``kind`` by applying ``compute`` to equal-length embedding batches."""

    def append_column(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in _group_by_length(batch):
                values = compute(_to_matrix(group["embedding"]))
                yield group.append_column(name, pa.array(list(values)))

    return vectors.mapInArrow(append_column, f"{vectors.schema.toDDL()}, {name} {kind}")


def _add_digest(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and a 128-bit digest, null unless finite and non-zero."""
    is_finite_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    is_valid = expr(f"{is_finite_sql} AND exists(embedding, x -> x <> 0)")
    digests = {
        name: when(is_valid, xxhash64(lit(name), "embedding"))
        for name in DIGEST_COLUMNS
    }
    return embeddings.select("vec_id", "embedding").withColumns(digests)


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    grouped = rows.dropna(subset=DIGEST_COLUMNS).groupBy(*DIGEST_COLUMNS)
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    extra_columns = {
        "dimensions": size("embedding"),
        "vector": monotonically_increasing_id(),
    }
    return materialize(deduplicated.withColumns(extra_columns), "vectors")


def _build_postings(vectors: DataFrame, indexes: Indexes) -> DataFrame:
    """Explode each vector into one row per posting list it belongs to, keyed by ``pivot``."""
    prefix_lengths = map_from_arrays(
        lit(list(indexes)), lit([i.posted for i in indexes.values()])
    )
    prefix_length = prefix_lengths.cast("map<int, int>")[col("dimensions")]
    return vectors.withColumn(
        "pivot", explode(F.slice("permutation", 1, prefix_length))
    )


def _assign_graph_nodes(
    vectors: DataFrame,
    indexes: Indexes,
    threshold: float,
    hot_list_threshold: float,
    sample_size: int,
) -> DataFrame:
    """Add a similarity graph ``node``: the vector's own id, or its dense cluster's negative id.

    Centroids come from a sample of the hot posting lists. Clusters that the sample misses fall back
    to pairwise comparison.
    """
    postings = _build_postings(vectors, indexes)
    hot_lists = (
        postings.groupBy(*POSTING_LIST_KEY)
        .count()
        .filter(col("count") > hot_list_threshold)
    )
    hot_postings = postings.join(
        broadcast_if_small(hot_lists), POSTING_LIST_KEY
    ).orderBy(*DIGEST_COLUMNS)
    sample = hot_postings.select("dimensions", "embedding").limit(sample_size).toArrow()
    centroids = {
        dimensions: find_centroids(_to_matrix(rows["embedding"]), threshold)
        for dimensions, rows in _group_by_length(sample)
    }
    if not any(map(len, centroids.values())):
        return vectors.withColumn("node", col("vector"))

    def assign_clusters(matrix: np.ndarray) -> np.ndarray:
        return nearest_centroid(
            matrix, centroids.get(matrix.shape[1], matrix[:0]), threshold
        )

    node = expr("IF(clump < 0, vector, -shiftleft(bigint(dimensions), 32) - clump)")
    return materialize(
        _add_computed_column(vectors, "clump", "long", assign_clusters).withColumn(
            "node", node
        )
    )


def _assign_tiles(postings: DataFrame, part_vectors: int) -> DataFrame:
    """Replicate postings to tiles, one per pair of a list's parts not in the same dense cluster."""
    clustered = postings.withColumn("clump", least("node", lit(0)))
    list_window = Window.partitionBy(*POSTING_LIST_KEY)
    layout = (
        clustered.groupBy(*POSTING_LIST_KEY, "clump")
        .agg(ceil(F.count("*") / part_vectors).alias("parts"))
        .withColumn(
            "first_part",
            F.sum("parts").over(list_window.orderBy("clump")) - col("parts"),
        )
        .withColumn("skipped", expr("IF(clump < 0, parts, 0)"))
        .withColumn("partners", F.sum("parts").over(list_window) - col("skipped"))
        .filter("partners > 0")
    )
    partners_sql = (
        "transform(sequence(0L, partners - 1), n -> IF(n < first_part, n, n + skipped))"
    )
    return (
        clustered.join(broadcast_if_small(layout), [*POSTING_LIST_KEY, "clump"])
        .withColumn("part", expr("first_part + pmod(xxhash64(vector), parts)"))
        .withColumn("partner", explode(expr(partners_sql)))
        .withColumn("low_part", least("part", "partner"))
        .withColumn("high_part", greatest("part", "partner"))
        .select(
            *TILE_KEY, "part", "vector", "node", "copies", "permutation", "embedding"
        )
    )


def _iter_block_pairs(
    part_ids: np.ndarray, low_part: int, high_part: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return pairs of row-index blocks that cover each row pair from a tile's two parts once."""

    def split_into_blocks(part_id: int) -> list[np.ndarray]:
        rows = np.flatnonzero(part_ids == part_id)
        return [
            rows[start : start + BLOCK_VECTORS]
            for start in range(0, len(rows), BLOCK_VECTORS)
        ]

    if low_part == high_part:
        return combinations_with_replacement(split_into_blocks(low_part), 2)
    return product(split_into_blocks(low_part), split_into_blocks(high_part))


def _verified_links(tiles: DataFrame, indexes: Indexes, threshold: float) -> DataFrame:
    """Return ``links`` (edge count), ``node`` and union-find ``root`` per tile and matched ``vector``."""

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        dimensions, pivot, low_part, high_part = (value.as_py() for value in key)
        part_ids, node_ids, copies = (
            tile[name].to_numpy() for name in ("part", "node", "copies")
        )
        permutations = _to_matrix(tile["permutation"])
        vectors = _to_matrix(tile["embedding"])
        edge_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_block_pairs(part_ids, low_part, high_part):
            candidates = indexes[dimensions].candidates(
                permutations[left], permutations[right], pivot
            )
            if left is right:
                candidates = np.triu(candidates, 1)
            rows = candidates.any(axis=1)
            columns = candidates.any(axis=0)
            left = left[rows]
            right = right[columns]
            candidates = candidates[rows][:, columns]
            verified = candidates & (
                cosine_similarities(vectors[left], vectors[right]) >= threshold
            )
            edge_counts[left] += verified @ copies[right]
            edge_counts[right] += copies[left] @ verified
            rows, columns = np.nonzero(verified)
            roots = union_trees(roots, left[rows], right[columns])
        result = {
            "vector": tile["vector"],
            "links": edge_counts,
            "node": node_ids,
            "root": node_ids[roots],
        }
        return pa.table(result).filter(edge_counts > 0)

    return tiles.groupBy(*TILE_KEY).applyInArrow(
        verify_tile, "vector long, links long, node long, root long"
    )


def _summarize_vectors(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the digest, ``n_links`` and ``component_id`` of each distinct vector."""
    nodes = materialize(
        vectors.groupBy("node")
        .agg(F.sum("copies").alias("node_rows"), F.min("first_id").alias("first_id"))
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        vectors.join(
            nodes.join(splittable(component_ids, "component"), "component"), "node"
        )
        .join(
            edges.groupBy("vector").agg(F.sum("links").alias("links")), "vector", "left"
        )
        .selectExpr(
            *DIGEST_COLUMNS,
            "coalesce(links, 0) + node_rows - 1 AS n_links",
            "component_id",
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    part_vectors: int | None = None,
    clump_sample: int = CLUSTER_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding`` row.

    Two rows match if their double-precision cosine similarity is at least ``threshold``. The index
    is tuned to reach ``recall`` for pairs exactly at the threshold, and never matches a pair below
    it. Each connected component is labeled with its smallest id, and the row with that id is kept.
    Every vector is indexed; at most ``clump_sample`` are collected to detect dense clusters.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Vectors of different lengths never match, and identical valid vectors always do. Rows with
    duplicate ids are treated as separate vectors. A ``component_id`` is null only if all member ids
    are null. Other columns are dropped, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    prepare_workers(embeddings.sparkSession)
    rows = _add_digest(embeddings)
    vectors = _distinct_vectors(rows)
    counts = dict(vectors.groupBy("dimensions").count().collect())
    indexes = {
        n: tune_index(n, count, threshold, recall, seed) for n, count in counts.items()
    }

    def compute_permutations(matrix: np.ndarray) -> np.ndarray:
        return indexes[matrix.shape[1]].permutations(matrix)

    vectors = materialize(
        _add_computed_column(vectors, "permutation", "array<int>", compute_permutations)
    )
    mean_list_length = max(
        (counts[n] * i.posted / i.pivots for n, i in indexes.items()), default=0
    )
    max_part_size = MAX_PART_ELEMENTS // max(counts, default=1)
    part_vectors = part_vectors or max(
        min(int(2 * mean_list_length), max_part_size), MIN_PART_SIZE
    )
    hot_list_threshold = max(part_vectors, HOT_LIST_FACTOR * mean_list_length)
    vectors = _assign_graph_nodes(
        vectors, indexes, threshold, hot_list_threshold, clump_sample
    )
    tiles = _assign_tiles(_build_postings(vectors, indexes), part_vectors)
    edges = materialize(_verified_links(tiles, indexes, threshold), "links")

    component_id = coalesce("component_id", "vec_id")
    return rows.join(_summarize_vectors(vectors, edges), DIGEST_COLUMNS, "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )

"""Tests for embedding deduplication with the pivot-permutation index against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import row_counts, components, table
from wellspark.llm import embedding_dedup, queries
from wellspark.llm.embedding_dedup import find_near_duplicate_vectors
from wellspark.llm.pivot_index import count_shared_pivots, tune_index

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(
    "dimensions, count", [(2, 5000), (8, 10**5), (64, 10**6), (384, 10**5)]
)
def test_tuned_index_generalizes_to_unseen_pairs(dimensions, count):
    rng = np.random.default_rng(5)
    index = tune_index(dimensions, count, 0.95, 0.99)
    vectors = unit(rng.standard_normal((1000, dimensions)))
    left = index.permutations(vectors)
    right = index.permutations(perturb_to_cosine(vectors, 0.95, rng))
    shares_posting = (
        count_shared_pivots(left[:, : index.posted], right[:, : index.posted]) > 0
    )
    candidates = shares_posting & (count_shared_pivots(left, right) >= index.min_shared)
    assert candidates.diagonal().mean() > 0.97
    assert dimensions < 64 or candidates.mean() < 0.005


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = unit(rng.standard_normal((600, 64)))
    above = perturb_to_cosine(base[:400], 0.9501, rng)
    below = perturb_to_cosine(base[400:], 0.9499, rng)
    vectors = np.vstack([base, 7 * above, below])
    rows = sorted(
        find_near_duplicate_vectors(
            embeddings(spark, enumerate(vectors.tolist()))
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() / expected.sum() >= 0.97
    for row in rows:
        assert row.component_id == (row.vec_id % 600 if row.n_links else row.vec_id)


@pytest.mark.parametrize("clump_sample", [0, 500])
def test_counts_clusters_duplicates_and_chains_across_tiles(
    spark, as_if_large, clump_sample
):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((150, 32)))
    chain = [base[1:2]]
    for _ in range(30):
        chain.append(perturb_to_cosine(chain[-1], 0.99, rng))
    cluster = perturb_to_cosine(np.repeat(base[:1], 120, axis=0), 0.998, rng)
    border_points = perturb_to_cosine(np.repeat(base[:1], 30, axis=0), 0.975, rng)
    vectors = np.vstack(
        [base, cluster, border_points, np.repeat(cluster[:2], 20, axis=0), *chain]
    )
    adjacency = brute_force_adjacency(vectors)
    component_by_node = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), min(members), n == min(members))
        for n, members in component_by_node.items()
    ]
    input_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        input_df, recall=1, part_vectors=32, clump_sample=clump_sample
    )
    assert row_counts(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_verify = embedding_dedup._verified_links

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_verified_links", verify_spy)
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((8000, 64)))
    vectors = np.vstack(
        [base, perturb_to_cosine(np.repeat(base[:1], 4000, axis=0), 0.995, rng)]
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), part_vectors=256
    )
    assert row_counts(result_df.filter("n_links > 0"), "n_links", "component_id") == {
        (4000, 0): 4001
    }
    # On top of the postings, each part of the dense cluster is paired with one part of other vectors.
    assert tile_row_counts[0] <= tune_index(64, len(vectors), 0.95, 0.99).posted * (
        len(vectors) + 4000
    )


def test_counts_loose_cluster_across_blocks_of_large_tiles(spark):
    angles = np.random.default_rng(3).uniform(0, 0.5, 2600)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    input_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        input_df, recall=1, part_vectors=1500, clump_sample=0
    )
    expected = [
        (n, degree, 0, n == 0)
        for n, degree in enumerate(brute_force_adjacency(vectors).sum(axis=1))
    ]
    assert row_counts(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        *(
            ((100 + n, vector), (100 + n, 0, 100 + n, True))
            for n, vector in enumerate(invalid_vectors)
        ),
        ((1, [3.0, 4.0]), (1, 4, 1, True)),
        *[((2, [3e300, 4e300]), (2, 4, 1, False))] * 2,
        ((3, [3e-300, 4e-300]), (3, 4, 1, False)),
        ((None, [3.0, 4.1]), (None, 4, 1, False)),
        ((None, [-3.0, 4.0]), (None, 0, None, True)),
        ((4, [3.0, 4.0, 0.0]), (4, 0, 4, True)),
        ((5, [1.0, 0.0, 0.0, 0.0, 0.0]), (5, 1, 5, True)),
        ((6, [19.0, 5.0, 3.0, 2.0, 1.0]), (6, 1, 5, False)),
        ((7, [2.0]), (7, 1, 7, True)),
        ((8, [5.0]), (8, 1, 7, False)),
    ]
    rows, expected = zip(*cases)
    assert row_counts(
        find_near_duplicate_vectors(embeddings(spark, rows)), *RESULT_COLUMNS
    ) == Counter(expected)
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_source):
    source_rows = sorted(
        spark.read.parquet(f"{small_source}/embeddings.parquet").collect()
    )
    expected = brute_force_adjacency(
        np.array([row.embedding for row in source_rows])
    ).sum(axis=1)
    report_rows = sorted(queries.embedding_duplicates(spark, small_source).collect())
    assert [row.n_links for row in report_rows] == expected.tolist()

"""Permutation index of vectors by their nearest pivots (Chávez, Figueroa and Navarro, 2008).

Pivots are seeded random unit vectors. The probability that two vectors share pivots therefore
depends only on the angle between them, so an index can be tuned once for pairs exactly at the
threshold, and its recall holds regardless of how the data is clustered.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from wellspark.llm.directions import unit

PERMUTATION_LENGTH = 16

# Using this factor times sqrt(vector count) pivots balances indexing cost against comparison cost.
PIVOT_COUNT_FACTOR = 4

# Maximum number of elements in the pivot matrix (64 MB) and in one block of pivot similarities.
MAX_PIVOT_ELEMENTS = 1 << 24
MAX_BLOCK_ELEMENTS = 1 << 21

TUNING_PAIRS = 2000


@lru_cache(maxsize=1)
def _generate_pivots(count: int, dimensions: int, seed: int) -> np.ndarray:
    pivots = np.random.default_rng(seed).standard_normal(
        (count, dimensions), np.float32
    )
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


@dataclass(frozen=True)
class PivotIndex:
    """Inverted index that adds each vector to the posting lists of its ``posted`` nearest pivots.

    Two vectors in the same list are a candidate pair if their permutations share at least
    ``min_shared`` pivots.
    """

    dimensions: int
    pivots: int = 1
    posted: int = 1
    min_shared: int = 1
    seed: int = 0

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's nearest pivots, nearest first."""
        pivots = _generate_pivots(self.pivots, self.dimensions, self.seed)
        length = min(PERMUTATION_LENGTH, self.pivots)
        block_size = max(MAX_BLOCK_ELEMENTS // self.pivots, 1)
        result = np.empty((len(vectors), length), np.int32)
        for start in range(0, len(vectors), block_size):
            neg_similarity = (
                -unit(vectors[start : start + block_size]).astype(np.float32) @ pivots.T
            )
            nearest = np.argpartition(neg_similarity, length - 1)[:, :length]
            order = np.argsort(np.take_along_axis(neg_similarity, nearest, 1))
            result[start : start + block_size] = np.take_along_axis(nearest, order, 1)
        return result

    def candidates(self, left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the permutation pairs to verify in one pivot's posting list.

        A pair that co-occurs in several lists is verified only in the one with the lowest pivot id.
        """
        shared_lower = count_shared_pivots(
            left[:, : self.posted], right[:, : self.posted], below=pivot
        )
        return (count_shared_pivots(left, right) >= self.min_shared) & (
            shared_lower == 0
        )


def tune_index(
    dimensions: int, count: int, threshold: float, recall: float, seed: int = 0
) -> PivotIndex:
    """Return the most selective index for ``count`` vectors that meets the target ``recall``.

    Recall is measured on the worst case: random pairs whose cosine similarity equals the threshold.
    Closer pairs are found more often. In low dimensions, a large set of pivots would lie closer
    together than such a pair, so fewer pivots are used.
    """
    if dimensions < 2:
        return PivotIndex(dimensions, seed=seed)
    anchors, orthogonal = np.random.default_rng([seed, 1]).standard_normal(
        (2, TUNING_PAIRS, dimensions)
    )
    anchors = unit(anchors)
    orthogonal = unit(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal

    num_pivots = min(
        math.ceil(PIVOT_COUNT_FACTOR * math.sqrt(count)),
        MAX_PIVOT_ELEMENTS // dimensions,
    )
    while num_pivots > 1:
        index = PivotIndex(dimensions, num_pivots, seed=seed)
        matches = (
            index.permutations(anchors)[:, :, None]
            == index.permutations(neighbours)[:, None, :]
        )
        shared_counts = matches.sum(axis=(1, 2))
        length = matches.shape[1]
        for num_postings in range(1, length // 2 + 1):
            shares_list = matches[:, :num_postings, :num_postings].any(axis=(1, 2))
            for min_shared in range(length, 0, -1):
                if (shares_list & (shared_counts >= min_shared)).mean() >= recall:
                    return replace(index, posted=num_postings, min_shared=min_shared)
        num_pivots //= 2
    return PivotIndex(dimensions, seed=seed)


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the shared pivot ids less than ``below`` for each ``left`` and ``right`` row pair."""
    pivots, inverse = np.unique(right, return_inverse=True)
    # One posting list per pivot, stored as a bitmap of the right rows, plus a trailing empty list.
    bitmaps = np.zeros((len(pivots) + 1, len(right)), np.uint8)
    bitmaps[inverse.reshape(right.shape), np.arange(len(right))[:, None]] = (
        right < below
    )
    bitmap_indices = np.where(
        np.isin(left, pivots), pivots.searchsorted(left), len(pivots)
    )
    return sum(bitmaps[column] for column in bitmap_indices.T)

"""Cosine similarity and clustering for row vectors. All rows must be non-zero and finite."""

from __future__ import annotations

import math

import numpy as np

# Minimum number of similar sampled vectors needed to form a centroid.
MIN_CLUSTER_SIZE = 8

# Well above the rounding error of a cosine, so the half-angle bound never gives a false positive.
SAFETY_MARGIN = 1e-9


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row."""
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise double-precision cosine similarities between ``left`` and ``right`` rows."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def find_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster the sample by similarity to a leader; return the large clusters' centroids."""
    remaining, centroids = unit(sample), []
    while len(remaining):
        in_cluster = np.append(True, remaining[1:] @ remaining[0] >= threshold)
        if in_cluster.sum() >= MIN_CLUSTER_SIZE:
            centroids.append(remaining[in_cluster].mean(axis=0))
        remaining = remaining[~in_cluster]
    return np.reshape(centroids, (-1, sample.shape[1]))


def nearest_centroid(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of each vector's nearest centroid within half the threshold angle, or -1."""
    half_angle_cosine = np.full(
        (len(vectors), 1), math.sqrt((1 + threshold) / 2) + SAFETY_MARGIN
    )
    return (
        np.hstack((half_angle_cosine, cosine_similarities(vectors, centroids))).argmax(
            axis=1
        )
        - 1
    )

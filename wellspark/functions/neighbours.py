"""The two vectorized steps of the nearest-neighbour search, which run on Spark executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Z-order keys quantize each coordinate to KEY_BITS bits over [-KEY_EXTENT, KEY_EXTENT].
KEY_BITS = 20
KEY_EXTENT = 64.0


def _to_matrix(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.flatten().to_numpy().reshape(len(fingerprints), -1)


def z_order_keys(points: np.ndarray, seed: int) -> pa.Array:
    """Compute locality-preserving Z-order keys after a seeded random rotation and shift."""
    rng = np.random.default_rng(seed)
    num_dims = points.shape[1]
    rotation, _ = np.linalg.qr(rng.standard_normal((num_dims, num_dims)))
    transformed = points @ rotation + rng.uniform(-KEY_EXTENT, KEY_EXTENT, num_dims) / 4
    quantized = np.clip(
        (transformed / KEY_EXTENT + 1) / 2 * 2**KEY_BITS, 0, 2**KEY_BITS - 1
    ).astype(np.int32)
    bits = (
        quantized[:, None, :]
        >> np.arange(KEY_BITS - 1, -1, -1, dtype=np.int32)[:, None]
        & 1
    )
    return pa.array(
        map(bytes, np.packbits(bits.reshape(len(points), -1), axis=1)), pa.binary()
    )


def add_z_order_keys(
    batches: Iterator[pa.RecordBatch], num_curves: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per ``curve``, adding its fingerprint's Z-order ``key`` on that curve."""
    for batch in filter(len, batches):
        points = _to_matrix(batch["fingerprint"])
        for curve in range(num_curves):
            curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
            yield curve_batch.append_column("key", z_order_keys(points, curve))


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return the ``ids`` and ``distances`` of each well's ``k`` nearest neighbours in the block."""
    block = block.sort_by("well_id")
    points = _to_matrix(block["fingerprint"].combine_chunks())
    k = min(k, len(points) - 1)
    centred = points - points.mean(axis=0)
    # Squared distances, minus a per-row constant that does not affect the ranking.
    relative_sq_distances = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(relative_sq_distances, np.inf)
    neighbour_indices = np.argpartition(relative_sq_distances, k, axis=1)[:, :k]
    distances = np.linalg.norm(points[neighbour_indices] - points[:, None, :], axis=2)
    offsets = np.arange(len(points) + 1) * k
    neighbour_ids = block["well_id"].combine_chunks().take(neighbour_indices.ravel())
    return (
        block.select(["well_id", "formation"])
        .append_column("ids", pa.ListArray.from_arrays(offsets, neighbour_ids))
        .append_column(
            "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
        )
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Helpers for preparing the dimension side of a join whose other side may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr, xxhash64

from wellspark.sources.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.wellspark.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
BYTES_PER_FIELD = 16


def splittable(dimension: DataFrame, key: str) -> DataFrame:
    """Repartition a dimension so that adaptive query execution (AQE) can split skewed join keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A table that
    was just grouped by the join key would reuse its partitioning, sending all rows of a hot key to
    one task, so that partitioning is discarded here. Unlike round-robin, hash partitioning is
    deterministic when a task is retried. Spark still broadcasts the table if it is small enough.
    """
    return dimension.repartition(xxhash64(key))


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Checkpoint a flat table and broadcast it only if its estimated size is within the limit.

    Knowing the size in advance avoids shuffling the large side. Above the limit the table goes
    through a shuffle join, where AQE can split skewed partitions.
    """
    dtypes = dimension.dtypes
    string_size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in dtypes
        if dtype == "string"
    ]
    row_bytes_sql = " + ".join(
        [f"{BYTES_PER_FIELD * len(dtypes)}L", *string_size_exprs]
    )
    observation = Observation()
    checkpointed = checkpoint(
        dimension.observe(observation, expr(f"sum({row_bytes_sql}) AS size"))
    )
    limit_bytes = checkpointed.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return (
        broadcast(checkpointed)
        if (observation.get["size"] or 0) <= int(limit_bytes)
        else checkpointed
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )

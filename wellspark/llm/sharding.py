"""Dealing records into weighted shards by rendezvous hashing, using only built-in functions.

Every shard draws an exponential waiting time from the record's key, at a rate equal to its weight,
and the first to arrive takes the record (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker,
2005). No draw depends on the other shards. So a new or heavier shard takes records only for
itself, and a retired one gives up only its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from wellspark.operators.ranking import with_row_number

# A draw keeps this many bits of its hash, so that it is exact as a double and never 0 or 1.
UNIFORM_BITS = 52


def _hash_key(key: str, seed: int) -> Column:
    """Keys are hashed as text, so that widening a column's type moves no record."""
    return xxhash64(lit(seed).cast("long"), col(key).cast("string"))


def assign_rendezvous_shard(
    key: str, weights: Sequence[float], seed: int = 0
) -> Column:
    """The shard of a key column: an index into ``weights``, drawn in proportion to them.

    A weight of 0 retires a shard without renumbering the others. Null is a key like any other.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )

    def arrival(weight: Column, shard: Column) -> Column:
        draw = shiftrightunsigned(
            xxhash64(_hash_key(key, seed), shard), 64 - UNIFORM_BITS
        )
        speed = weight / -log((draw + 0.5) / float(2**UNIFORM_BITS))
        return struct(speed.alias("speed"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), arrival)
    ).shard


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each record's ``shard``, and its ``slot`` there, which counts from 0 without gaps.

    Slots follow a hash of the key, which shuffles a shard the same way on every run. They come from
    a range sort, so no shard is numbered in one task. Every row stays: those with equal or null
    keys share a shard and take neighbouring slots in any order. Columns that are already called
    ``shard`` or ``slot`` are replaced, and an empty table stays empty.
    """
    placed = records.select(
        struct("*").alias("record"),
        assign_rendezvous_shard(key, weights, seed).alias("shard"),
        _hash_key(key, seed).alias("key_hash"),
        xxhash64(struct("*").cast("string")).alias("tie_break"),
    )
    numbered = with_row_number(placed, ["key_hash", "tie_break"], by=["shard"])
    kept = (
        col("record")[name].alias(name)
        for name in records.drop("shard", "slot").columns
    )
    return numbered.select(*kept, "shard", (col("position") - 1).alias("slot"))


def write_shards(
    records: DataFrame,
    folder: str,
    weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write the records as Parquet to a new folder, with a subfolder ``shard=<n>`` for each shard.

    A large shard is written by many tasks. Its files, taken by name, hold the keys in slot order.
    """
    order = ("shard", _hash_key(key, seed))
    placed = records.withColumn("shard", assign_rendezvous_shard(key, weights, seed))
    spread = placed.repartitionByRange(*order, xxhash64(struct(*placed).cast("string")))
    spread.sortWithinPartitions(*order).write.partitionBy("shard").parquet(folder)

"""Nearest-neighbour search for analog wells: those in the same formation with similar early rates.

A well's fingerprint is the vector of log rates for its first six producing months. Wells are
compared by the Euclidean distance between their fingerprints, rounded to six decimal places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    posexplode,
    size,
    sort_array,
    sqrt,
    transform,
)

from wellspark.functions.neighbours import add_z_order_keys, nearest_in_block
from wellspark.functions.numeric import round_half_away
from wellspark.operators.decline import collect_rate_histories
from wellspark.operators.joins import broadcast_if_small
from wellspark.operators.ranking import get_top_n_per_group, with_row_number
from wellspark.sources.workspace import checkpoint

FINGERPRINT_MONTHS = 6
DISTANCE_DECIMALS = 6


def fingerprints(series: DataFrame, formations: DataFrame) -> DataFrame:
    """Return each well's ``formation``, ``fingerprint``, producing ``months`` and ``last_rate``."""
    histories_df = collect_rate_histories(series, FINGERPRINT_MONTHS).join(
        formations, "well_id"
    )
    return checkpoint(
        histories_df.select(
            "well_id",
            "formation",
            F.slice("log_rates", 1, FINGERPRINT_MONTHS).alias("fingerprint"),
            size("months").cast("long").alias("months"),
            element_at("rates", -1).alias("last_rate"),
        )
    )


def find_approx_analogs(
    wells: DataFrame, k: int = 10, num_curves: int = 6, block_size: int = 1024
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of every fingerprinted well, in linear time.

    Each formation is sorted along a Z-order curve and split into evenly sized blocks, and wells are
    compared only within a block. Each additional curve has different block boundaries and recovers
    neighbours that the others missed. The defaults give about 98% recall on a million wells. A
    formation that fits in one block gets a single exact search.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            "A block must hold at least twice as many wells as a well and its matches"
        )
    keyed_df = wells.select("well_id", "formation", "fingerprint").mapInArrow(
        lambda batches: add_z_order_keys(batches, num_curves),
        "well_id string, formation string, fingerprint array<double>, curve bigint, key binary",
    )
    candidates_df = (
        with_row_number(keyed_df, ["key", "well_id"], ["formation", "curve"])
        .withColumn("blocks", ceil(col("total_rows") / block_size))
        .filter("blocks > 1 OR curve = 0")
        .selectExpr(
            *keyed_df.drop("key").columns,
            "(position - 1) * blocks div total_rows AS block",
        )
        .groupBy("formation", "curve", "block")
        .applyInArrow(
            lambda block: nearest_in_block(block, k),
            "well_id string, formation string, ids array<string>, distances array<double>",
        )
    )
    rounded_distances = transform(
        "distances", lambda distance: round_half_away(distance, DISTANCE_DECIMALS)
    )
    matches = collect_list(arrays_zip(rounded_distances.alias("distance"), "ids"))
    top_k = F.slice(array_distinct(sort_array(flatten(matches))), 1, k)
    return (
        candidates_df.groupBy("well_id", "formation")
        .agg(top_k.alias("nearest"))
        .select("well_id", "formation", posexplode("nearest").alias("index", "match"))
        .selectExpr(
            "well_id",
            "index + 1 AS position",
            "formation",
            "match.ids AS comparable_id",
            "match.distance AS distance",
        )
    )


def find_exact_analogs(targets: DataFrame, wells: DataFrame, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest fingerprinted wells for each well in ``targets``.

    A small set of targets is broadcast and each task keeps only its local top ``k`` per target,
    which avoids shuffling ``wells``. The cost grows with the number of targets; to find analogs for
    all wells, use ``find_approx_analogs``.
    """
    query_df = wells.join(targets.select("well_id"), "well_id", "left_semi").selectExpr(
        "well_id", "formation", "fingerprint AS sought"
    )
    candidates_df = wells.withColumnsRenamed(
        {
            "well_id": "analog_id",
            "months": "analog_months",
            "last_rate": "analog_last_rate",
        }
    )
    squared_diffs = (
        f"pow(fingerprint[{i}] - sought[{i}], 2)" for i in range(FINGERPRINT_MONTHS)
    )
    distance = round_half_away(sqrt(expr(" + ".join(squared_diffs))), DISTANCE_DECIMALS)
    output_cols = ["analog_id", "distance", "analog_months", "analog_last_rate"]
    distances_df = (
        candidates_df.join(broadcast_if_small(query_df), "formation")
        .filter("analog_id <> well_id")
        .withColumn("distance", distance)
        .select("well_id", *output_cols)
    )
    nearest_df = get_top_n_per_group(
        distances_df, ["distance", "analog_id"], k, ["well_id"]
    )
    return nearest_df.select("well_id", "position", *output_cols)

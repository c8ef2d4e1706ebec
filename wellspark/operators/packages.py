"""Cluster each seller's neighbouring wells into asset packages using exact, grid-based DBSCAN.

To avoid a pairwise self-join, wells with the same operator and coordinates are aggregated into a
*site*, and sites are bucketed into cubic grid *cells* small enough that all sites in a cell are
neighbours. Each site is compared only with nearby cells, and packages are the connected components
of cells. Sites per cell are bounded, because coordinates are centres of quarter-mile subdivisions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    floor,
    radians,
    sin,
    struct,
)

from wellspark.functions.numeric import exact_sum
from wellspark.operators.graph import connected_components
from wellspark.operators.joins import splittable
from wellspark.sources.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0

SITE_KEYS = ["operator_baid", "latitude", "longitude"]
AXES = ("x", "y", "z")
CELL_KEYS = ["operator_baid", *(f"cell_{axis}" for axis in AXES)]

# A cell's diagonal equals the search radius, so neighbours are at most two cells away on each axis.
# That five-cell range always spans two adjacent blocks of four cells.
CELL_SEARCH_RADIUS = 2
BLOCK_SIDE = 2 * CELL_SEARCH_RADIUS


def _build_sites(wells: DataFrame, chord_length: float) -> DataFrame:
    """Aggregate wells into sites with totals, unit-sphere coordinates and grid cell indices."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    coordinates = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    cell_size = chord_length / math.sqrt(len(AXES))
    return (
        wells.dropna(subset=SITE_KEYS)
        .groupBy(*SITE_KEYS)
        .agg(
            F.min("well_id").alias("site_id"),
            count("*").alias("wells"),
            exact_sum("recent_boe_per_day").alias("boe_per_day"),
            exact_sum("deal_score").alias("score_total"),
        )
        .withColumns(coordinates)
        .withColumns({f"cell_{axis}": floor(col(axis) / cell_size) for axis in AXES})
    )


def _join_neighbour_cells(query_sites: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each query site to nearby cells of ``sites``, adding ``other_cell`` and ``members``."""
    cells = (
        sites.groupBy(*CELL_KEYS)
        .agg(
            F.min("site_id").alias("other_cell"),
            collect_list(struct(*AXES, "wells")).alias("members"),
        )
        .withColumns(
            {f"block_{a}": expr(f"floor(cell_{a} / {BLOCK_SIDE})") for a in AXES}
        )
        .withColumnsRenamed({f"cell_{axis}": f"other_{axis}" for axis in AXES})
    )
    for axis in AXES:
        first_block = expr(
            f"floor((cell_{axis} - {CELL_SEARCH_RADIUS}) / {BLOCK_SIDE})"
        )
        query_sites = query_sites.withColumn(
            f"block_{axis}", explode(array(first_block, first_block + 1))
        )
    return query_sites.join(
        cells, ["operator_baid", *(f"block_{axis}" for axis in AXES)]
    ).filter(
        " AND ".join(
            f"abs(cell_{axis} - other_{axis}) <= {CELL_SEARCH_RADIUS}" for axis in AXES
        )
    )


def _is_neighbour_sql(chord_length: float) -> str:
    squared_distance_sql = " + ".join(
        f"pow(member.{axis} - {axis}, 2)" for axis in AXES
    )
    return f"{squared_distance_sql} <= {chord_length**2}D"


def _flag_core_sites(
    sites: DataFrame, chord_length: float, min_wells: int
) -> DataFrame:
    """Add ``is_core``. Neighbours are counted only for sites whose own cell has too few wells."""
    is_dense_cell = F.sum("wells").over(Window.partitionBy(*CELL_KEYS)) >= min_wells
    sites = checkpoint(sites.withColumn("crowded", is_dense_cell))
    neighbours_sql = f"filter(members, member -> {_is_neighbour_sql(chord_length)})"
    well_count_sql = (
        f"aggregate({neighbours_sql}.wells, 0L, (total, wells) -> total + wells)"
    )
    neighbour_counts = (
        _join_neighbour_cells(
            sites.filter("NOT crowded").select("site_id", *CELL_KEYS, *AXES), sites
        )
        .groupBy("site_id")
        .agg(F.sum(expr(well_count_sql)).alias("neighbours"))
    )
    is_core = col("crowded") | (col("neighbours") >= min_wells)
    return sites.join(neighbour_counts, "site_id", "left").withColumn(
        "is_core", is_core
    )


def _assign_package_ids(sites: DataFrame, chord_length: float) -> DataFrame:
    """Assign each site the smallest ``package_id`` of its core neighbours, dropping noise sites."""
    cell_id = expr("min(IF(is_core, site_id, NULL))").over(
        Window.partitionBy(*CELL_KEYS)
    )
    sites = checkpoint(sites.withColumn("own_cell", cell_id))
    query_sites = sites.select("site_id", "is_core", "own_cell", *CELL_KEYS, *AXES)
    site_cell_pairs = checkpoint(
        _join_neighbour_cells(query_sites, sites.filter("is_core"))
        .filter(f"exists(members, member -> {_is_neighbour_sql(chord_length)})")
        .select("site_id", "is_core", "own_cell", "other_cell")
    )
    packages = connected_components(
        site_cell_pairs.filter("is_core").select("own_cell", "other_cell")
    )
    assignments = (
        site_cell_pairs.join(packages.toDF("other_cell", "package_id"), "other_cell")
        .groupBy("site_id")
        .agg(F.min("package_id").alias("package_id"))
    )
    return checkpoint(sites.join(assignments, "site_id"))


def cluster_asset_packages(
    scored_wells: DataFrame, radius_km: float = 10.0, min_wells: int = 8
) -> DataFrame:
    """Return each well's DBSCAN role and its package's id, size, rate and mean score.

    A *core* well has at least ``min_wells`` of its operator's wells within the radius, including
    itself. Core wells within the radius of each other share a package, identified by their smallest
    well id. Other wells within the radius of a core well are *border* wells of its package. The
    rest are *noise* and have null package columns.
    """
    chord_length = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    wells = checkpoint(
        scored_wells.select("well_id", *SITE_KEYS, "recent_boe_per_day", "deal_score")
    )
    sites = _assign_package_ids(
        _flag_core_sites(_build_sites(wells, chord_length), chord_length, min_wells),
        chord_length,
    )
    package_totals = sites.groupBy("package_id").agg(
        F.sum("wells").alias("package_wells"),
        exact_sum("boe_per_day").alias("package_boe_per_day"),
        (exact_sum("score_total") / F.sum("wells")).alias("package_avg_score"),
    )
    site_packages = sites.select(*SITE_KEYS, "is_core", "package_id").join(
        splittable(package_totals, "package_id"), "package_id"
    )
    role_sql = "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END AS role"
    return wells.join(site_packages, SITE_KEYS, "left").selectExpr(
        "well_id", "operator_baid", role_sql, *package_totals.columns
    )

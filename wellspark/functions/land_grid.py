"""Validate Dominion Land Survey (DLS) locations and convert them to approximate coordinates.

Townships are six miles square. They are numbered north from the 49th parallel, and ranges are
numbered west from a meridian. A township has 6 x 6 sections and a section has 4 x 4 legal
subdivisions (LSDs); both are numbered in serpentine order from the south-east corner. Road
allowances and correction lines are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, floor, least, radians

# Inclusive (min, max) bounds for the five components of a location.
GRID_BOUNDS = {
    "township": (1, 126),
    "range_num": (1, 30),
    "meridian": (4, 6),
    "section": (1, 36),
    "lsd": (1, 16),
}

SECTIONS_PER_SIDE = 6
SUBDIVISIONS_PER_SIDE = 4
KM_PER_MILE = 1.609344
KM_PER_DEGREE_NORTH = 111.2
KM_PER_DEGREE_AT_EQUATOR = 111.32
BASE_LATITUDE = 49
FOURTH_MERIDIAN_DEGREES = 110
DEGREES_BETWEEN_MERIDIANS = 4


def _is_valid_sql(col_name: str, component: str) -> str:
    min_value, max_value = GRID_BOUNDS[component]
    # Check for digits first: the cast would accept a sign, and is slow on invalid input.
    only_digits = f"trim(`{col_name}`) <> '' AND trim(LEADING '0123456789' FROM trim(`{col_name}`)) = ''"
    return f"{only_digits} AND try_cast(`{col_name}` AS INT) BETWEEN {min_value} AND {max_value}"


def is_on_grid(columns: Mapping[str, str] | None = None) -> Column:
    """Check that all five components are digit strings within bounds, ignoring surrounding spaces.

    ``columns`` maps each component to its string column. By default, the component names are used.
    """
    checks = (
        _is_valid_sql(columns[component] if columns else component, component)
        for component in GRID_BOUNDS
    )
    return expr(f"({' AND '.join(checks)}) IS TRUE")


def _row(cell_number: Column, grid_size: int) -> Column:
    return floor((cell_number - 1) / grid_size)


def _column(cell_number: Column, grid_size: int) -> Column:
    position = (cell_number - 1) % (2 * grid_size)
    return least(position, 2 * grid_size - 1 - position)


def _offset_miles(
    township_or_range: Column, section_offset: Column, lsd_offset: Column
) -> Column:
    whole_miles = SECTIONS_PER_SIDE * (township_or_range - 1) + section_offset
    return whole_miles + (lsd_offset + 0.5) / SUBDIVISIONS_PER_SIDE


def grid_latitude(township: Column, section: Column, lsd: Column) -> Column:
    """Return the latitude of a subdivision's centre, in degrees."""
    miles_north = _offset_miles(
        township, _row(section, SECTIONS_PER_SIDE), _row(lsd, SUBDIVISIONS_PER_SIDE)
    )
    return BASE_LATITUDE + miles_north * KM_PER_MILE / KM_PER_DEGREE_NORTH


def grid_longitude(
    meridian: Column, range_num: Column, section: Column, lsd: Column, latitude: Column
) -> Column:
    """Return the longitude of a subdivision's centre, in degrees (negative for west)."""
    miles_west = _offset_miles(
        range_num,
        _column(section, SECTIONS_PER_SIDE),
        _column(lsd, SUBDIVISIONS_PER_SIDE),
    )
    meridian_degrees = FOURTH_MERIDIAN_DEGREES + DEGREES_BETWEEN_MERIDIANS * (
        meridian - 4
    )
    return -(
        meridian_degrees
        + miles_west * KM_PER_MILE / (KM_PER_DEGREE_AT_EQUATOR * cos(radians(latitude)))
    )

"""Build the facility table with each facility's latest attributes, coordinates and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    sequence,
    struct,
    when,
)

from wellspark.functions.codes import facility_type
from wellspark.functions.land_grid import (
    GRID_BOUNDS,
    grid_latitude,
    grid_longitude,
    is_on_grid,
)
from wellspark.functions.numeric import clamp
from wellspark.operators.latest import get_attribute_versions, get_latest_attributes

# Maps each attribute to its source column. The order is used to break ties within a month.
FACILITY_ATTRIBUTES = {
    "facility_name": "ReportingFacilityName",
    "facility_type_code": "ReportingFacilityType",
    "facility_subtype": "ReportingFacilitySubTypeDesc",
    "operator_baid": "OperatorBAID",
    "operator_name": "OperatorName",
    "township": "FacilityTownship",
    "range_num": "FacilityRange",
    "meridian": "FacilityMeridian",
    "section": "FacilitySection",
    "lsd": "FacilityLegalSubdivision",
    "dls_location": "ReportingFacilityLocation",
}

BOUNDING_BOX_COLUMNS = ["lat_min", "lat_max", "lon_min", "lon_max"]


def get_facility_versions(volumetrics: DataFrame) -> DataFrame:
    """Return each facility's attribute versions, usable as ``history`` in place of its raw lines."""
    lines = volumetrics.withColumnRenamed("ReportingFacilityID", "facility_id")
    return get_attribute_versions(lines, "facility_id", FACILITY_ATTRIBUTES)


def get_facility_attributes(
    volumetrics: DataFrame, through: str | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Return each facility's latest attributes, optionally only up to and including ``through``."""
    lines = volumetrics.withColumnRenamed("ReportingFacilityID", "facility_id")
    return get_latest_attributes(
        lines, "facility_id", FACILITY_ATTRIBUTES, through, history
    )


def build_facilities(
    volumetrics: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return one row per facility, with its latest reported attributes and its type name."""
    type_name = facility_type("facility_type_code")
    return get_facility_attributes(volumetrics, history=history).withColumn(
        "facility_type", type_name
    )


def geocode_facilities(facilities: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``; both are null unless every location field is valid."""
    parsed_grid = struct(
        *(expr(f"try_cast({field} AS INT) AS {field}") for field in GRID_BOUNDS)
    )
    township, range_num, meridian, section, lsd = (
        col(f"_grid.{field}") for field in GRID_BOUNDS
    )
    longitude = grid_longitude(meridian, range_num, section, lsd, col("latitude"))
    return (
        facilities.withColumn("_grid", when(is_on_grid(), parsed_grid))
        .withColumn("latitude", grid_latitude(township, section, lsd))
        .withColumn("longitude", longitude)
        .drop("_grid")
    )


def assign_regions(facilities: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """Add the ``region`` whose bounding box contains the facility, breaking ties alphabetically.

    Lower bounds are inclusive and upper bounds are exclusive. Boxes are binned by every integer
    degree of latitude they overlap, which makes the lookup an equi-join that cannot duplicate
    facility rows.
    """
    south, north = (
        floor(clamp(col(bound), -90.0, 90.0)) for bound in ("lat_min", "lat_max")
    )
    boxes_by_degree = (
        region_boxes.dropna(subset=BOUNDING_BOX_COLUMNS)
        .withColumn("_degree", explode(sequence(south, north)))
        .groupBy("_degree")
        .agg(collect_list(struct("region", *BOUNDING_BOX_COLUMNS)).alias("_boxes"))
    )
    region_expr = """array_min(filter(_boxes, box ->
        box.lat_min <= latitude AND latitude < box.lat_max
        AND box.lon_min <= longitude AND longitude < box.lon_max
    ).region)"""
    return (
        facilities.join(boxes_by_degree, expr("floor(latitude) = _degree"), "left")
        .withColumn("region", expr(region_expr))
        .drop("_degree", "_boxes")
    )


def build_geocoded_facilities(
    volumetrics: DataFrame, region_boxes: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build the complete facility table with attributes, coordinates and region."""
    return assign_regions(
        geocode_facilities(build_facilities(volumetrics, history)), region_boxes
    )

"""Facility report transformations: code labels, unit conversion, enrichment and aggregation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    when,
)

from wellspark.functions.codes import (
    activity_name,
    facility_type,
    family_unit,
    product_family,
)
from wellspark.functions.months import in_month_range
from wellspark.functions.numeric import exact_sum, finite_or_null, round_half_away
from wellspark.functions.units import FieldUnits
from wellspark.operators.joins import broadcast_if_small
from wellspark.session import run_concurrently

LINE_COLUMN_ALIASES = {
    "ProductionMonth": "production_month",
    "ReportingFacilityID": "facility_id",
    "OperatorBAID": "operator_baid",
    "ActivityID": "activity_id",
    "ProductID": "product_id",
    "FromToID": "from_to_id",
    "Volume": "volume",
}


def filter_months(
    reports: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Filter facility or well reports to months from ``start`` (inclusive) to ``end`` (exclusive)."""
    return reports.filter(in_month_range("ProductionMonth", start, end))


def filter_production(volumetrics: DataFrame) -> DataFrame:
    """Filter to production lines. Other activities move or use previously produced volumes."""
    return volumetrics.filter("ActivityID = 'PROD'")


def classify_products(volumetrics: DataFrame) -> DataFrame:
    """Add each line's ``product_family``."""
    return volumetrics.withColumn("product_family", product_family())


def normalize_report_lines(volumetrics: DataFrame) -> DataFrame:
    """Add the product family, standardize column names and set non-finite volumes to null."""
    lines = classify_products(volumetrics).withColumnsRenamed(LINE_COLUMN_ALIASES)
    return lines.withColumn("volume", finite_or_null("volume"))


def add_code_labels(volumetrics: DataFrame) -> DataFrame:
    """Label each line with its product family, activity name and facility type."""
    return normalize_report_lines(volumetrics).select(
        "production_month",
        "facility_id",
        "activity_id",
        "product_id",
        "product_family",
        activity_name("activity_id").alias("activity_name"),
        facility_type().alias("facility_type"),
    )


def convert_units(
    volumetrics: DataFrame, units: FieldUnits = FieldUnits()
) -> DataFrame:
    """Convert volumes to barrels or MCF, daily rates and BOE; null where a unit does not apply."""
    family = col("product_family")
    volume = col("volume")
    is_gas = family == "gas"
    is_oil = family.isin("oil", "condensate")
    bbl = when(is_oil | (family == "water"), volume * units.bbl_per_m3)
    mcf = when(is_gas, volume * units.mcf_per_e3m3)
    return normalize_report_lines(volumetrics).select(
        "production_month",
        "facility_id",
        "activity_id",
        "product_family",
        "volume",
        bbl.alias("bbl"),
        (bbl / units.days_per_month).alias("bbl_per_day"),
        mcf.alias("mcf"),
        (mcf / units.days_per_month).alias("mcf_per_day"),
        when(is_oil, bbl).when(is_gas, volume * units.boe_per_e3m3).alias("boe"),
    )


def enrich_volumetrics(
    volumetrics: DataFrame, facilities: DataFrame, operators: DataFrame
) -> DataFrame:
    """Enrich each line with the current attributes of its facility and reporting operator."""
    dimensions = (
        facilities.selectExpr(
            "facility_id",
            "facility_name",
            "facility_type",
            "region",
            "operator_baid AS current_operator_baid",
        ),
        operators.selectExpr(
            "operator_baid",
            "operator_name",
            "facility_count AS operator_facility_count",
        ),
    )
    facility_dim, operator_dim = run_concurrently(
        volumetrics.sparkSession,
        *(partial(broadcast_if_small, table) for table in dimensions),
    )
    lines = normalize_report_lines(volumetrics).select(
        "production_month",
        "facility_id",
        "operator_baid",
        "activity_id",
        "product_id",
        "volume",
    )
    return (
        lines.join(facility_dim, "facility_id", "left")
        .join(operator_dim, "operator_baid", "left")
        .select(*lines.columns, *facility_dim.columns[1:], *operator_dim.columns[1:])
    )


def aggregate_production_by_family(volumetrics: DataFrame) -> DataFrame:
    """Aggregate line count, facility count and volume by operator, month and product family."""
    return (
        normalize_report_lines(filter_production(volumetrics))
        .groupBy("operator_baid", "production_month", "product_family")
        .agg(
            family_unit().alias("unit"),
            count("*").alias("line_count"),
            count_distinct("facility_id").alias("facility_count"),
            exact_sum("volume").alias("volume"),
        )
    )


def compute_operator_daily_oil(
    volumetrics: DataFrame, units: FieldUnits = FieldUnits()
) -> DataFrame:
    """Return average bbl/day per operator name over the months it reported oil, highest first."""
    days = count_distinct("production_month") * units.days_per_month
    daily_rate = round_half_away(exact_sum("volume") * units.bbl_per_m3 / days, 0)
    return (
        normalize_report_lines(filter_production(volumetrics))
        .filter("product_family = 'oil'")
        .groupBy("OperatorName")
        .agg(daily_rate.alias("avg_bbl_per_day"))
        .orderBy(desc_nulls_last("avg_bbl_per_day"), asc_nulls_last("OperatorName"))
    )

"""Jobs that compute production metrics from the facility and well reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.functions.units import FieldUnits
from wellspark.operators import companies, facilities, fluids, production, wells
from wellspark.sources.reader import load_table, load_tables


def label_codes(spark: SparkSession, source: str) -> DataFrame:
    """Label each facility report row with its product family, activity name and facility type."""
    return production.add_code_labels(load_table(spark, source, "volumetrics"))


def convert_units(
    spark: SparkSession, source: str, units: FieldUnits = FieldUnits()
) -> DataFrame:
    """Convert each facility report row to barrels or MCF, a daily rate and BOE."""
    return production.convert_units(load_table(spark, source, "volumetrics"), units)


def enrich_volumetrics(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each facility report row with current facility and operator attributes."""
    volumetrics, region_boxes = load_tables(
        spark, source, "volumetrics", "region_boxes"
    )
    return production.enrich_volumetrics(
        volumetrics,
        facilities.build_geocoded_facilities(volumetrics, region_boxes),
        companies.build_operators(volumetrics),
    )


def production_by_family(
    spark: SparkSession, source: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Aggregate production by operator, month and product family for months in ``[start, end)``."""
    volumetrics = load_table(spark, source, "volumetrics")
    return production.aggregate_production_by_family(
        production.filter_months(volumetrics, start, end)
    )


def operator_daily_oil(
    spark: SparkSession, source: str, units: FieldUnits = FieldUnits()
) -> DataFrame:
    """Rank operators by average daily oil production in barrels."""
    return production.compute_operator_daily_oil(
        load_table(spark, source, "volumetrics"), units
    )


def well_months(
    spark: SparkSession, source: str, null_as_zero: bool = False
) -> DataFrame:
    """Parse well report measures as numbers and sum each liquid's mixed and separated volumes."""
    liquid_cols = (
        "oil_m3",
        "cond_m3",
        "propane_m3",
        "butane_m3",
        "pentane_m3",
        "ethane_m3",
    )
    key_exprs = ("well_id AS WellID", "production_month AS ProductionMonth")
    monthly_volumes = fluids.build_well_months(
        load_table(spark, source, "ngl_volumes"), null_as_zero
    )
    return monthly_volumes.selectExpr(*key_exprs, "gas_e3m3", *liquid_cols, "energy_gj")


def enrich_well_months(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each well report with the well's current facility, operator, field and formation."""
    reports, field_codes, formation_codes = load_tables(
        spark, source, "ngl_volumes", "field_codes", "formation_codes"
    )
    well_attributes = wells.classify_formations(
        wells.build_wells(reports, field_codes), formation_codes
    )
    return fluids.enrich_well_months(reports, well_attributes)


def attach_prices(spark: SparkSession, source: str) -> DataFrame:
    """Join each well report to the benchmark prices for its production month."""
    reports, market_prices = load_tables(spark, source, "ngl_volumes", "market_prices")
    monthly_volumes = fluids.build_well_months(reports).select(
        "well_id", "production_month", "gas_e3m3", "oil_m3", "cond_m3"
    )
    return fluids.attach_prices(monthly_volumes, market_prices)


def well_fluid_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute the gas-oil ratio, well class (oil or gas) and water cut for each well report."""
    return (
        fluids.build_well_months(load_table(spark, source, "ngl_volumes"))
        .transform(fluids.gas_oil_ratio)
        .transform(fluids.oil_water_cut)
        .select(
            "well_id",
            "production_month",
            "gas_oil_ratio",
            "well_class",
            "oil_water_cut",
        )
    )


def ngl_yields(spark: SparkSession, source: str) -> DataFrame:
    """Compute the liquid-gas ratio, component yields and shrinkage for each well report."""
    ratio_cols = ("liquid_gas_ratio", *fluids.YIELD_VOLUMES, "shrinkage")
    return (
        fluids.build_well_months(load_table(spark, source, "ngl_volumes"))
        .transform(fluids.liquid_gas_ratio)
        .transform(fluids.component_yields)
        .transform(fluids.shrinkage)
        .select("well_id", "production_month", *ratio_cols)
    )

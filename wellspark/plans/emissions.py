"""Emissions jobs: flaring, venting and fuel use by facility and by operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import emissions, market
from wellspark.operators.facilities import (
    build_facilities,
    get_facility_attributes,
    geocode_facilities,
)
from wellspark.plans.tables import build_operators
from wellspark.sources.catalog import TargetSchema
from wellspark.sources.reader import load_table, load_tables


def _load_emissions_with_operators(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    volumetrics = load_table(spark, source, "volumetrics")
    facilities = get_facility_attributes(volumetrics, through="operator_name")
    return emissions.build_facility_emissions(volumetrics), facilities


def _load_emissions_with_locations(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    volumetrics = load_table(spark, source, "volumetrics")
    facilities = geocode_facilities(build_facilities(volumetrics))
    return emissions.build_facility_emissions(volumetrics), facilities


def build_facility_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate produced, flared, vented and fuel gas by facility and month."""
    return emissions.build_facility_emissions(load_table(spark, source, "volumetrics"))


def emissions_intensity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each facility's mean monthly ratio of emitted to produced gas."""
    return emissions.emissions_intensity(build_facility_emissions(spark, source))


def emissions_by_facility(spark: SparkSession, source: str) -> DataFrame:
    """Return lifetime gas volumes and intensities per facility, with name, operator and location."""
    return emissions.aggregate_emissions_by_facility(
        *_load_emissions_with_locations(spark, source)
    )


def flare_intensity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each facility's ratio of total flared gas to total produced gas."""
    return emissions.flare_intensity(*_load_emissions_with_operators(spark, source))


def operator_emissions_scorecard(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Publish monthly emissions, facility intensities and the operator ranking built from them."""
    monthly_emissions, facilities = _load_emissions_with_operators(spark, source)
    operators = build_operators(spark, source)
    target = TargetSchema(spark, schema)
    monthly_emissions = target.publish("facility_emissions", monthly_emissions)
    facility_intensities = emissions.aggregate_emissions_by_facility(
        monthly_emissions, facilities
    )
    facility_intensities = target.publish("facility_intensities", facility_intensities)
    scorecard = emissions.build_operator_scorecard(facility_intensities, operators)
    return target.publish("operator_emissions_scorecard", scorecard)


def facility_month_economics(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Publish volumes, revenue, netback and the value of lost gas per facility and month."""
    tables = load_tables(spark, source, "volumetrics", "market_prices")
    economics = market.facility_month_economics(*tables)
    return TargetSchema(spark, schema).publish("facility_month_economics", economics)


def operator_emissions_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each operator's month-over-month flare and vent intensity."""
    return emissions.compute_operator_emissions_trend(
        *_load_emissions_with_operators(spark, source)
    )


def top_flaring_facilities(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Return each operator's top ``n`` facilities by flare intensity."""
    return emissions.find_worst_flaring_facilities(
        *_load_emissions_with_locations(spark, source), n
    )


def classify_facility_emission_trends(spark: SparkSession, source: str) -> DataFrame:
    """Classify each facility's emissions intensity as improving, stable or worsening."""
    return emissions.tag_facility_emission_trends(
        build_facility_emissions(spark, source)
    )


def worst_flare_month_map(spark: SparkSession, source: str) -> DataFrame:
    """Build map data showing where flaring rose from the first month to the peak-intensity month."""
    return emissions.build_worst_flare_month_map(
        *_load_emissions_with_locations(spark, source)
    )

"""Row-level transforms of monthly well reports: volumes, ratios, yields, attributes and prices.

A derived value is null if any of its inputs is null or its denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, try_divide, when

from wellspark.functions.numeric import finite_or_null, zero_if_null
from wellspark.operators.cleaning import (
    WELL_MONTH_KEYS,
    normalize_reports,
    normalize_well_reports,
)
from wellspark.operators.joins import broadcast_if_small
from wellspark.sources.schemas import NGL_COMPONENTS, NGL_MEASURES

VOLUME_MEASURES = {
    "gas_e3m3": "GasProduction",
    "oil_m3": "OilProduction",
    "cond_m3": "CondensateProduction",
    "water_m3": "WaterProduction",
    "residue_e3m3": "ResidueGasVolume",
    "energy_gj": "Energy",
}

YIELD_VOLUMES = {
    "ethane_yield": "ethane_m3",
    "propane_yield": "propane_m3",
    "butane_yield": "butane_m3",
    "pentane_yield": "pentane_m3",
    "condensate_yield": "cond_m3",
}

MARKET_PRICE_COLUMNS = ("wti_usd_bbl", "wcs_cad_bbl", "aeco_cad_gj", "usd_cad")

# Minimum gas-oil ratio, in e3m3 of gas per m3 of oil, to classify a well as a gas well.
GAS_WELL_RATIO = 1.0


def build_well_months(reports: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """Return one parsed row per report with a well ID, summing each NGL's mix and spec volumes.

    Some wells report zeros as blanks; set ``null_as_zero`` to treat null measures as 0.
    """
    measures = [*VOLUME_MEASURES.values(), *NGL_MEASURES]
    normalized = normalize_well_reports(reports, measures)
    if null_as_zero:
        normalized = normalized.withColumns(
            {measure: zero_if_null(measure) for measure in measures}
        )
    return normalized.selectExpr(
        *WELL_MONTH_KEYS,
        *(f"{measure} AS {name}" for name, measure in VOLUME_MEASURES.items()),
        *(
            f"{mix} + {spec} AS {name}_m3"
            for name, (mix, spec) in NGL_COMPONENTS.items()
        ),
    )


def gas_oil_ratio(months: DataFrame) -> DataFrame:
    """Add ``gas_oil_ratio`` and ``well_class``.

    A well with gas but zero oil has a null ratio and is classified as a gas well.
    """
    ratio = try_divide("gas_e3m3", "oil_m3")
    is_gas = (ratio >= GAS_WELL_RATIO) | expr("oil_m3 = 0 AND gas_e3m3 > 0")
    well_class = when(ratio < GAS_WELL_RATIO, "oil").when(is_gas, "gas")
    return months.withColumns({"gas_oil_ratio": ratio, "well_class": well_class})


def oil_water_cut(months: DataFrame) -> DataFrame:
    """Add water / (water + oil). Unlike the scored table's water cut, this excludes condensate."""
    return months.withColumn(
        "oil_water_cut", expr("try_divide(water_m3, water_m3 + oil_m3)")
    )


def component_yields(months: DataFrame) -> DataFrame:
    """Add the yield of each liquid, in m3 recovered per e3m3 of raw gas."""
    return months.withColumns(
        {name: try_divide(volume, "gas_e3m3") for name, volume in YIELD_VOLUMES.items()}
    )


def liquid_gas_ratio(months: DataFrame) -> DataFrame:
    """Add the combined yield of all five liquids, in m3 per e3m3 of raw gas."""
    total_liquids = expr(" + ".join(YIELD_VOLUMES.values()))
    return months.withColumn("liquid_gas_ratio", try_divide(total_liquids, "gas_e3m3"))


def shrinkage(months: DataFrame) -> DataFrame:
    """Add the fraction of raw gas that remains after processing."""
    return months.withColumn("shrinkage", try_divide("residue_e3m3", "gas_e3m3"))


def attach_prices(months: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Left join monthly benchmark prices; ``priced`` flags months present in ``market_prices``."""
    prices = market_prices.select(
        col("production_month").alias("price_month"),
        *(finite_or_null(column).alias(column) for column in MARKET_PRICE_COLUMNS),
    )
    return (
        months.join(prices, expr("production_month = price_month"), "left")
        .withColumn("priced", isnotnull("price_month"))
        .drop("price_month")
    )


def enrich_well_months(reports: DataFrame, wells: DataFrame) -> DataFrame:
    """Left join current well attributes onto the reports, keeping those without a well ID."""
    current_attributes = wells.selectExpr(
        "well_id",
        "facility_id AS current_facility_id",
        "operator_baid AS current_operator_baid",
        "field_name",
        "field_display_name",
        "formation",
        "first_production_month",
    )
    normalized = normalize_reports(
        reports, ["GasProduction", "OilProduction"]
    ).selectExpr(
        *WELL_MONTH_KEYS,
        "operator_baid",
        "GasProduction AS gas_e3m3",
        "OilProduction AS oil_m3",
    )
    return normalized.join(broadcast_if_small(current_attributes), "well_id", "left")

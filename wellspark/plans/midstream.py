"""Midstream jobs: transfer reconciliation, gas routing and liquids recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import network, yields
from wellspark.operators.facilities import get_facility_attributes
from wellspark.operators.yields import DriftRules
from wellspark.sources.reader import load_table


def transfer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the transfer volumes reported by sending and receiving facilities."""
    return network.reconcile_transfers(load_table(spark, source, "volumetrics"))


def facility_gas_balance(
    spark: SparkSession, source: str, tolerance: float = 0.05
) -> DataFrame:
    """Check that each facility's monthly report accounts for all gas produced and received."""
    return network.compute_facility_gas_balance(
        load_table(spark, source, "volumetrics"), tolerance
    )


def gas_route_to_plant(spark: SparkSession, source: str) -> DataFrame:
    """Find each facility's nearest downstream gas plant and the number of hops to it."""
    volumetrics = load_table(spark, source, "volumetrics")
    facilities = get_facility_attributes(volumetrics, through="facility_type_code")
    return network.find_nearest_gas_plants(volumetrics, facilities)


def plant_recovery_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank gas plants by the liquids recovered from the gas routed to them."""
    reports = load_table(spark, source, "ngl_volumes")
    return yields.rank_plants_by_recovery(reports, gas_route_to_plant(spark, source))


def plant_component_yields(spark: SparkSession, source: str) -> DataFrame:
    """Compute each gas plant's yield and rank per liquid component, as waterfall chart steps."""
    reports = load_table(spark, source, "ngl_volumes")
    return yields.compute_plant_component_yields(
        reports, gas_route_to_plant(spark, source)
    )


def yield_drift_alerts(
    spark: SparkSession, source: str, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Compare each facility's monthly liquids yield to its trailing baseline and flag drift."""
    reports = load_table(spark, source, "ngl_volumes")
    return yields.detect_yield_drift(yields.compute_monthly_recovery(reports), rules)

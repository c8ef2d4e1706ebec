"""Operator peer benchmarking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import benchmarking, emissions
from wellspark.operators.facilities import get_facility_attributes
from wellspark.operators.payout import aggregate_payer_volumes
from wellspark.operators.royalty_owed import royalty_owed
from wellspark.plans.royalties import ROYALTY_TABLES
from wellspark.plans.tables import operator_well_counts
from wellspark.sources.reader import load_table, load_tables


def operator_peer_benchmark(
    spark: SparkSession, source: str, year: int = 2025
) -> DataFrame:
    """Benchmark operators against similar-sized peers on ``year`` growth, yield, emissions and royalty."""
    volumetrics, reports, par_prices, well_costs = load_tables(
        spark, source, "volumetrics", *ROYALTY_TABLES
    )
    volumes = aggregate_payer_volumes(reports)
    facility_intensities = emissions.aggregate_emissions_by_facility(
        emissions.build_facility_emissions(volumetrics),
        get_facility_attributes(volumetrics, through="operator_baid"),
    )
    return benchmarking.benchmark_against_peers(
        operator_well_counts(spark, source),
        benchmarking.compute_production_metrics(volumes, year),
        emissions.compute_operator_intensities(facility_intensities).select(
            "operator_baid", "emissions_intensity"
        ),
        benchmarking.royalty_shares(
            royalty_owed(volumes, par_prices, well_costs, by_well=True)
        ),
    )


def approx_active_wells(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct counts of producing wells by operator, month, both and overall."""
    return benchmarking.approx_count_active_wells(
        load_table(spark, source, "ngl_volumes")
    )

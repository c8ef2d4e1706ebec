"""Royalty estimation jobs: formula rates, payout, amounts owed and their effect on scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellspark.functions.royalty import SCHEDULES
from wellspark.operators import payout
from wellspark.operators import royalty_owed as amounts
from wellspark.operators import royalty_rates as rates
from wellspark.operators.cleaning import WELL_MONTH_KEYS
from wellspark.operators.fluids import build_well_months
from wellspark.operators.royalty_rates import EquivalenceFactors
from wellspark.operators.scoring import ScoringRules
from wellspark.plans.scoring import eligible_wells
from wellspark.sources.reader import load_table, load_tables

ROYALTY_TABLES = ("ngl_volumes", "par_prices", "well_costs")


def _load_equivalent_volumes_with_prices(spark: SparkSession, source: str) -> DataFrame:
    reports, par_prices = load_tables(spark, source, "ngl_volumes", "par_prices")
    return rates.attach_par_prices(
        rates.equivalent_volumes(build_well_months(reports)), par_prices
    )


def _load_reported_volumes_with_prices(spark: SparkSession, source: str) -> DataFrame:
    reports, par_prices = load_tables(spark, source, "ngl_volumes", "par_prices")
    return rates.attach_par_prices(
        payout.aggregate_well_month_volumes(reports), par_prices
    )


def _load_effective_royalties(spark: SparkSession, source: str) -> DataFrame:
    well_costs = load_table(spark, source, "well_costs")
    return payout.add_effective_royalty_rates(
        _load_reported_volumes_with_prices(spark, source), well_costs
    )


def equivalent_volumes(
    spark: SparkSession, source: str, factors: EquivalenceFactors = EquivalenceFactors()
) -> DataFrame:
    """Compute the oil-equivalent and gas-equivalent volumes for each well report."""
    well_months = build_well_months(load_table(spark, source, "ngl_volumes"))
    quantities = rates.equivalent_volumes(well_months, factors)
    return quantities.select(*WELL_MONTH_KEYS, *rates.QUANTITY_COLUMNS)


def oil_royalty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the formula royalty rate on oil, condensate and pentane for each well report."""
    return rates.compute_royalty_rates(
        _load_equivalent_volumes_with_prices(spark, source), SCHEDULES["oil"]
    )


def gas_royalty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the formula royalty rate on natural gas and ethane for each well report."""
    return rates.compute_royalty_rates(
        _load_equivalent_volumes_with_prices(spark, source), SCHEDULES["gas"]
    )


def propane_royalty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the formula royalty rate on propane for each well report."""
    return rates.compute_royalty_rates(
        _load_equivalent_volumes_with_prices(spark, source), SCHEDULES["propane"]
    )


def butane_royalty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the formula royalty rate on butane for each well report."""
    return rates.compute_royalty_rates(
        _load_equivalent_volumes_with_prices(spark, source), SCHEDULES["butane"]
    )


def royalty_rates_from_sql(spark: SparkSession, source: str) -> DataFrame:
    """Register the four rate formulas as SQL functions and summarize rates by month and product."""
    return rates.summarize_monthly_rates(
        _load_equivalent_volumes_with_prices(spark, source)
    )


def cost_allowance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each well's cost allowance: the revenue it can earn at the minimum royalty rate."""
    allowances = rates.compute_cost_allowance(load_table(spark, source, "well_costs"))
    return allowances.select("well_id", "y_factor", "allowance")


def cumulative_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute each well's monthly and cumulative revenue at par prices."""
    revenue = payout.cumulative_revenue(
        _load_reported_volumes_with_prices(spark, source)
    )
    return revenue.select(*WELL_MONTH_KEYS, "revenue", "cumulative_revenue")


def effective_royalty(spark: SparkSession, source: str) -> DataFrame:
    """Compute royalty rates per well and month: the minimum until payout, then the formula rates."""
    effective_rates = _load_effective_royalties(spark, source)
    return effective_rates.select(
        *WELL_MONTH_KEYS, "prior_revenue", "paid_out", *payout.RATE_COLUMNS
    )


def payout_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each well's payout status, payout month and remaining cost allowance."""
    well_costs = load_table(spark, source, "well_costs")
    return payout.compute_payout_status(
        _load_reported_volumes_with_prices(spark, source), well_costs
    )


def royalty_owed(spark: SparkSession, source: str) -> DataFrame:
    """Compute gross revenue and royalty by well, month, reporting facility and operator."""
    reports, par_prices, well_costs = load_tables(spark, source, *ROYALTY_TABLES)
    return amounts.royalty_owed(
        payout.aggregate_payer_volumes(reports), par_prices, well_costs
    )


def royalty_statement(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue, royalty and netback by facility, operator and month, with subtotals."""
    return amounts.build_royalty_statement(royalty_owed(spark, source))


def price_sensitivity(
    spark: SparkSession, source: str, changes_pct: Sequence[int] = (-30, -15, 0, 15, 30)
) -> DataFrame:
    """Compute revenue, royalty and paid-out wells per operator under each oil price scenario."""
    reports, par_prices, well_costs = load_tables(spark, source, *ROYALTY_TABLES)
    volumes = payout.aggregate_payer_volumes(reports)
    return amounts.compute_price_sensitivity(
        volumes, par_prices, well_costs, changes_pct
    )


def royalty_aware_scores(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each deal score alongside a variant whose netback uses par prices and effective royalties."""
    candidates = eligible_wells(spark, source, rules)
    return amounts.compute_royalty_aware_scores(
        candidates, _load_effective_royalties(spark, source), rules
    )

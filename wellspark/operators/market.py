"""Well and facility valuation at benchmark prices: WCS heavy oil for liquids and AECO for gas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from wellspark.functions.numeric import (
    exact_add,
    exact_sum,
    finite_or_null,
    net_add,
    safe_divide,
)
from wellspark.functions.units import BOE_PER_M3, boe
from wellspark.operators.emissions import FACILITY_MONTH_KEYS
from wellspark.operators.fluids import GAS_WELL_RATIO
from wellspark.operators.metrics import Economics, netback, recent_boe
from wellspark.operators.production import normalize_report_lines
from wellspark.operators.ranking import with_row_number
from wellspark.operators.scoring import DECLINE_THRESHOLD
from wellspark.operators.screening import (
    FACET_WILDCARD,
    PaybackTerms,
    score_sort_order,
    with_payback,
)
from wellspark.sources.workspace import checkpoint

GJ_PER_E3M3 = 35

SCREEN_COLUMNS = """
    well_id operator_baid operator_name operator_well_count formation latitude longitude
    recent_boe_per_day production_trend_pct gas_oil_ratio deal_score price_month market_netback
    acquisition_cost annual_cash_flow payback_years
""".split()


@dataclass(frozen=True)
class BuyerLimits:
    """A formation filter and upper limits on gas-oil ratio, trend, seller size and payback time."""

    formation: str = FACET_WILDCARD
    max_gor: float = GAS_WELL_RATIO
    max_trend: float = DECLINE_THRESHOLD
    max_wells: int = 50
    max_years: float = 3.0


def _compute_unit_prices(market_prices: DataFrame) -> DataFrame:
    return market_prices.select(
        "production_month",
        finite_or_null("wcs_cad_bbl").alias("oil_per_bbl"),
        (finite_or_null("aeco_cad_gj") * GJ_PER_E3M3).alias("gas_per_e3m3"),
    )


def screen_at_market_prices(
    scored_wells: DataFrame,
    market_prices: DataFrame,
    limits: BuyerLimits = BuyerLimits(),
) -> DataFrame:
    """Return all wells within a buyer's limits at the latest prices, ranked by shortest payback.

    Uses the latest month that has both oil and gas prices. If there is none, the result is empty.
    """
    latest_price_row = (
        _compute_unit_prices(market_prices)
        .dropna()
        .orderBy(desc("production_month"))
        .first()
    )
    price_month, *prices = latest_price_row or (None, 0.0, 0.0)
    terms = PaybackTerms(
        max_years=limits.max_years,
        operator_wells_below=limits.max_wells,
        gas_oil_ratio_below=limits.max_gor,
        trend_below=limits.max_trend,
    )
    if limits.formation != FACET_WILDCARD:
        scored_wells = scored_wells.filter(col("formation") == limits.formation)
    eligible_wells = (
        with_payback(netback(recent_boe(scored_wells), Economics(*prices)), terms)
        .withColumnRenamed("netback_cad_per_boe", "market_netback")
        .withColumn("price_month", lit(price_month).cast("string"))
        .filter("is_target AND price_month IS NOT NULL")
        .select(*SCREEN_COLUMNS)
    )
    ranked = with_row_number(
        checkpoint(eligible_wells), [desc("market_netback"), *score_sort_order()]
    )
    return ranked.select("position", *SCREEN_COLUMNS)


def facility_month_economics(
    volumetrics: DataFrame, market_prices: DataFrame, economics: Economics = Economics()
) -> DataFrame:
    """Compute volumes, revenue, netback and flared and vented gas value per facility and month.

    Only the royalty share and operating cost of ``economics`` are used. A value is null if a price
    it depends on is missing for the month.
    """

    def sum_activity_volume(
        name: str, activity: str, families_sql: str = "'gas'"
    ) -> Column:
        condition = f"activity_id = '{activity}' AND product_family IN ({families_sql})"
        return exact_sum("volume", condition, default=0).alias(name)

    volumes = (
        normalize_report_lines(volumetrics)
        .filter("facility_id IS NOT NULL")
        .groupBy(*FACILITY_MONTH_KEYS, "operator_baid")
        .agg(
            sum_activity_volume("liquids_m3", "PROD", "'oil', 'condensate'"),
            sum_activity_volume("gas_e3m3", "PROD"),
            sum_activity_volume("flare_volume", "FLARE"),
            sum_activity_volume("vent_volume", "VENT"),
            sum_activity_volume("fuel_volume", "FUEL"),
        )
    )
    # max() on a string column forces a sort aggregate, so apply it after pre-aggregating the lines.
    monthly = volumes.groupBy(*FACILITY_MONTH_KEYS).agg(
        F.max("operator_baid").alias("operator_baid"),
        *(exact_sum(name).alias(name) for name in volumes.columns[3:]),
    )
    liquids = col("liquids_m3")
    gas = col("gas_e3m3")
    gas_price = col("gas_per_e3m3")
    revenue = net_add(liquids * BOE_PER_M3 * col("oil_per_bbl"), gas * gas_price)
    net_revenue_per_boe = safe_divide(
        revenue * (1 - economics.royalty_share), boe(liquids, gas)
    )
    return monthly.join(
        _compute_unit_prices(market_prices), "production_month", "left"
    ).select(
        *monthly.columns,
        boe(liquids, gas).alias("boe"),
        revenue.alias("gross_revenue"),
        (exact_add("flare_volume", "vent_volume") * gas_price).alias("lost_gas_value"),
        (net_revenue_per_boe - economics.opex_per_boe).alias("netback_cad_per_boe"),
    )

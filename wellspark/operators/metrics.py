"""Per-well acquisition metrics: production rate, fluid mix, trend and netback.

The metrics compare mean monthly volumes in a recent and an early window. A missing mean is treated
as 0, a ratio is null unless its denominator is positive, and only final values are rounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wellspark.functions.months import month_ordinal
from wellspark.functions.numeric import (
    ExactMean,
    exact_sum,
    net_add,
    zero_if_null,
    safe_divide,
    round_half_away,
)
from wellspark.functions.units import BOE_PER_M3, DAYS_PER_MONTH, boe
from wellspark.operators.cleaning import normalize_well_reports
from wellspark.operators.production import filter_months
from wellspark.operators.wells import FLUID_TOTALS

# Maps each window mean's column suffix to its source measure. The early window does not need water.
EARLY_FLUID_MEASURES = {
    "gas_e3m3": "GasProduction",
    "oil_m3": "OilProduction",
    "cond_m3": "CondensateProduction",
}
RECENT_FLUID_MEASURES = EARLY_FLUID_MEASURES | {"water_m3": "WaterProduction"}


@dataclass(frozen=True)
class MetricWindows:
    """Two open-ended month windows: on or after ``recent_from``, and before ``early_before``."""

    recent_from: str = "2025-07"
    early_before: str = "2024-07"

    def __post_init__(self) -> None:
        if month_ordinal(self.early_before) > month_ordinal(self.recent_from):
            raise ValueError("The early window must end before the recent one begins")

    @property
    def is_recent(self) -> str:
        """The SQL predicate that matches reports in the recent window."""
        return f"production_month >= '{self.recent_from}'"

    @property
    def recent_means(self) -> list[ExactMean]:
        """The mean of each fluid in the recent window."""
        return [
            ExactMean(f"recent_{fluid}", m, self.is_recent)
            for fluid, m in RECENT_FLUID_MEASURES.items()
        ]

    @property
    def early_means(self) -> list[ExactMean]:
        """The mean of each fluid in the early window."""
        is_early = f"production_month < '{self.early_before}'"
        return [
            ExactMean(f"early_{fluid}", m, is_early)
            for fluid, m in EARLY_FLUID_MEASURES.items()
        ]


@dataclass(frozen=True)
class Economics:
    """Flat price and cost assumptions, in CAD, used to estimate the netback."""

    oil_per_bbl: float = 75.0
    gas_per_e3m3: float = 87.5
    royalty_share: float = 0.15
    opex_per_boe: float = 12.0


def _recent_aggregates(windows: MetricWindows) -> list[Column]:
    """Return the recent means and ``recent_months``, which counts reports, not distinct months."""
    report_count = expr(f"count_if({windows.is_recent}) AS recent_months")
    return [report_count, *(mean.of_rows() for mean in windows.recent_means)]


def _early_aggregates(windows: MetricWindows) -> list[Column]:
    return [mean.of_rows() for mean in windows.early_means]


def _aggregate_by_well(reports: DataFrame, aggregates: list[Column]) -> DataFrame:
    return (
        normalize_well_reports(reports, list(RECENT_FLUID_MEASURES.values()))
        .groupBy("well_id")
        .agg(*aggregates)
    )


def compute_window_averages(
    reports: DataFrame, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute the recent and early means for every well in a single scan of the reports."""
    return _aggregate_by_well(
        reports, _recent_aggregates(windows) + _early_aggregates(windows)
    )


def compute_totals_and_averages(
    reports: DataFrame, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute the lifetime fluid totals and window means that ``add_well_metrics`` requires."""
    totals = [exact_sum(measure).alias(name) for name, measure in FLUID_TOTALS.items()]
    return _aggregate_by_well(
        reports, totals + _recent_aggregates(windows) + _early_aggregates(windows)
    )


def compute_recent_averages(
    reports: DataFrame, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute the means for wells with a recent report, reading only the recent months."""
    return _aggregate_by_well(
        filter_months(reports, start=windows.recent_from), _recent_aggregates(windows)
    )


def compute_early_averages(
    reports: DataFrame, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute the means for wells with an early report, reading only the early months."""
    return _aggregate_by_well(
        filter_months(reports, end=windows.early_before), _early_aggregates(windows)
    )


def recent_boe(wells: DataFrame) -> DataFrame:
    """Add the unrounded monthly BOE that the rates, cuts and netback are computed from."""
    liquids = zero_if_null("recent_oil_m3") + zero_if_null("recent_cond_m3")
    return wells.withColumns(
        {
            "recent_liquids_boe": liquids * BOE_PER_M3,
            "recent_boe": boe(liquids, zero_if_null("recent_gas_e3m3")),
        }
    )


def window_boe(wells: DataFrame) -> DataFrame:
    """Add ``recent_boe`` and ``early_boe``, the baseline for the production trend."""
    liquids = col("early_oil_m3") + zero_if_null("early_cond_m3")
    return recent_boe(wells).withColumn(
        "early_boe", boe(liquids, zero_if_null("early_gas_e3m3"))
    )


def cumulative_boe(wells: DataFrame) -> DataFrame:
    """Add ``cum_boe``, the well's lifetime production in BOE."""
    liquids = zero_if_null("total_oil_m3") + zero_if_null("total_condensate_m3")
    return wells.withColumn(
        "cum_boe", round_half_away(boe(liquids, zero_if_null("total_gas_e3m3")), 1)
    )


def recent_rates(wells: DataFrame) -> DataFrame:
    """Add the recent BOE per month and per day."""
    return wells.withColumns(
        {
            "recent_boe_monthly": round_half_away("recent_boe", 1),
            "recent_boe_per_day": round_half_away(
                col("recent_boe") / DAYS_PER_MONTH, 1
            ),
        }
    )


def liquids_cut(wells: DataFrame) -> DataFrame:
    """Add the share of recent BOE that is oil or condensate."""
    share = safe_divide("recent_liquids_boe", "recent_boe")
    return wells.withColumn("liquids_cut", round_half_away(share, 3))


def water_cut(wells: DataFrame) -> DataFrame:
    """Add water's share of total recent liquid volume (oil, condensate and water)."""
    water = zero_if_null("recent_water_m3")
    total_liquid = net_add(
        zero_if_null("recent_oil_m3"), zero_if_null("recent_cond_m3"), water
    )
    return wells.withColumn(
        "water_cut", round_half_away(safe_divide(water, total_liquid), 3)
    )


def production_trend(wells: DataFrame) -> DataFrame:
    """Add the fractional change from early to recent BOE; null if the early oil mean is missing."""
    change = safe_divide("recent_boe", "early_boe") - 1
    return wells.withColumn("production_trend_pct", round_half_away(change, 3))


def netback(wells: DataFrame, economics: Economics = Economics()) -> DataFrame:
    """Add the netback: recent revenue per BOE, net of a flat royalty and operating cost."""
    revenue = (
        col("recent_liquids_boe") * economics.oil_per_bbl
        + zero_if_null("recent_gas_e3m3") * economics.gas_per_e3m3
    )
    net_revenue_per_boe = safe_divide(
        revenue * (1 - economics.royalty_share), "recent_boe"
    )
    return wells.withColumn(
        "netback_cad_per_boe",
        round_half_away(net_revenue_per_boe - economics.opex_per_boe, 1),
    )


def add_well_metrics(wells: DataFrame, economics: Economics = Economics()) -> DataFrame:
    """Add all metrics. ``wells`` must include the lifetime totals and both windows' means."""
    return (
        wells.transform(window_boe)
        .transform(cumulative_boe)
        .transform(recent_rates)
        .transform(liquids_cut)
        .transform(water_cut)
        .transform(production_trend)
        .transform(netback, economics)
    )

"""Royalty forecasts by operator.

Forecast volumes are appended to each well's history and run through the actual payout and rate
rules, so the result reflects par prices and accounts for wells that are about to pay out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
)

from wellspark.functions.months import in_month_range, shift_month
from wellspark.functions.numeric import exact_sum, safe_divide, round_half_away
from wellspark.functions.units import DAYS_PER_MONTH
from wellspark.operators import payout
from wellspark.operators.cleaning import WELL_MONTH_KEYS, normalize_well_reports
from wellspark.operators.decline import build_rate_series
from wellspark.operators.forecasting import (
    fit_trends,
    explode_forecast_months,
    project_trends,
)
from wellspark.operators.royalty_owed import royalty
from wellspark.operators.royalty_rates import attach_par_prices
from wellspark.sources.workspace import checkpoint


def _forecast_volumes(
    history: DataFrame, trends: DataFrame, cutoff: str, horizon: int
) -> DataFrame:
    """Forecast royalty volumes by splitting each well's forecast BOE by its historical product mix."""
    product_mix = payout.sum_volumes(history, ["well_id"])
    scale = safe_divide(
        col("forecast_boe_per_day") * DAYS_PER_MONTH, payout.volume_boe()
    )
    return (
        project_trends(trends.join(product_mix, "well_id"), cutoff, horizon)
        .withColumn("scale", scale)
        .selectExpr(
            *WELL_MONTH_KEYS, *(f"{v} * scale AS {v}" for v in payout.ROYALTY_VOLUMES)
        )
    )


def _get_well_operators(reports: DataFrame, month: str) -> DataFrame:
    """Return each well's reporting operator in ``month``, taking the max ID if there are several."""
    month_reports = normalize_well_reports(reports).filter(
        col("production_month") == month
    )
    reports_with_operator = month_reports.filter("operator_baid IS NOT NULL")
    return reports_with_operator.groupBy("well_id").agg(
        F.max("operator_baid").alias("operator_baid")
    )


def _aggregate_by_operator(amounts: DataFrame, cutoff: str, horizon: int) -> DataFrame:
    """Sum ``actual`` and ``forecast`` royalties by operator, with a row for every forecast month."""
    totals = struct(
        count("*").alias("wells"),
        F.sum("actual").alias("actual"),
        exact_sum("forecast").alias("forecast"),
    )
    totals_by_month = map_from_entries(
        collect_list(struct("production_month", "totals"))
    )
    baseline = col("by_month")[shift_month(cutoff, -1)]
    current = expr("by_month[production_month]")
    return (
        amounts.groupBy("operator_baid", "production_month")
        .agg(totals.alias("totals"))
        .groupBy("operator_baid")
        .agg(totals_by_month.alias("by_month"))
        .withColumn("production_month", explode_forecast_months(cutoff, horizon))
        .select(
            "operator_baid",
            "production_month",
            baseline["wells"].alias("well_count"),
            coalesce(baseline["actual"], lit(0.0)).alias("last_royalty"),
            coalesce(current["actual"], lit(0.0)).alias("actual_royalty"),
            greatest(current["forecast"], lit(0.0)).alias("forecast_royalty"),
        )
    )


def forecast_royalties(
    reports: DataFrame,
    par_prices: DataFrame,
    well_costs: DataFrame,
    cutoff: str,
    horizon: int,
) -> DataFrame:
    """Return forecast, last and actual royalty by month for each operator's wells at the cutoff."""

    def get_rated_months(months: DataFrame, start: str) -> DataFrame:
        rated = payout.add_effective_royalty_rates(
            attach_par_prices(months, par_prices), well_costs
        )
        return rated.filter(
            in_month_range("production_month", start, shift_month(cutoff, horizon))
        )

    last_month = shift_month(cutoff, -1)
    reported_volumes = checkpoint(payout.aggregate_well_month_volumes(reports))
    history = reported_volumes.filter(in_month_range("production_month", end=cutoff))
    # Royalty is also charged on duplicate reports, so fit the trend without deduplicating.
    trends = fit_trends(
        build_rate_series(history.withColumn("boe", payout.volume_boe())), cutoff
    )
    extended_volumes = history.unionByName(
        _forecast_volumes(history, trends, cutoff, horizon)
    )
    actuals = get_rated_months(reported_volumes, last_month).select(
        *WELL_MONTH_KEYS, royalty().alias("actual")
    )
    forecasts = get_rated_months(extended_volumes, cutoff).select(
        *WELL_MONTH_KEYS, round_half_away(royalty(), 2).alias("forecast")
    )
    amounts = actuals.unionByName(forecasts, allowMissingColumns=True)
    return _aggregate_by_operator(
        amounts.join(_get_well_operators(reports, last_month), "well_id"),
        cutoff,
        horizon,
    )

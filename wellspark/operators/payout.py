"""Revenue at par prices, and payout, after which a well pays formula rates instead of the minimum.

Missing measures are treated as 0. Reports are aggregated to one row per well and month before any
running total, so each window partition is bounded by the number of months. The exceptions are
``well_month_total`` and ``earlier_revenue``, which take one row per payer and should only be used
for wells known to have few rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    rank,
    row_number,
    when,
)

from wellspark.functions.numeric import (
    SCALED_UNIT,
    exact_sum,
    zero_if_null,
    round_half_away,
    scale_for_sum,
)
from wellspark.functions.royalty import MINIMUM_RATE, SCHEDULES, RateSchedule
from wellspark.functions.units import boe
from wellspark.operators.cleaning import WELL_MONTH_KEYS, normalize_reports
from wellspark.operators.royalty_rates import (
    HEAVY_LIQUIDS_SQL,
    compute_cost_allowance,
    equivalent_volumes,
)
from wellspark.sources.schemas import NGL_COMPONENTS
from wellspark.sources.workspace import checkpoint

# The royalty framework applies to wells spudded on or after this date.
FRAMEWORK_START = datetime.date(2017, 1, 1)

# Maps each royalty volume column to the source measures that are summed into it.
ROYALTY_VOLUMES = {
    "gas_e3m3": ("GasProduction",),
    "oil_m3": ("OilProduction",),
    "cond_m3": ("CondensateProduction",),
    "energy_gj": ("Energy",),
} | {f"{component}_m3": measures for component, measures in NGL_COMPONENTS.items()}

# SQL expression for the volume sold at each product's par price. Gas energy includes ethane.
SALES_VOLUMES = {
    "oil": HEAVY_LIQUIDS_SQL,
    "gas": "energy_gj",
    "propane": "propane_m3",
    "butane": "butane_m3",
}

PAYER_KEYS = ("facility_id", "operator_baid")
RATE_COLUMNS = tuple(f"{product}_rate" for product in SCHEDULES)


def _aggregate_reports(reports: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    measures = [
        measure
        for source_measures in ROYALTY_VOLUMES.values()
        for measure in source_measures
    ]
    aggregates = (
        exact_sum(source_measures).alias(name)
        for name, source_measures in ROYALTY_VOLUMES.items()
    )
    return normalize_reports(reports, measures).groupBy(*group_keys).agg(*aggregates)


def aggregate_well_month_volumes(reports: DataFrame) -> DataFrame:
    """Sum royalty volumes per well and month."""
    return _aggregate_reports(reports, WELL_MONTH_KEYS).filter("well_id IS NOT NULL")


def aggregate_payer_volumes(reports: DataFrame) -> DataFrame:
    """Sum royalty volumes per well, month and payer, and checkpoint the result for reuse.

    Reports without a well are kept under a null ``well_id``, although they owe no royalty.
    """
    return checkpoint(_aggregate_reports(reports, [*WELL_MONTH_KEYS, *PAYER_KEYS]))


def sum_volumes(
    volumes: DataFrame, group_keys: Sequence[str] = WELL_MONTH_KEYS
) -> DataFrame:
    """Roll up royalty volumes to the coarser grain given by ``group_keys``."""
    return volumes.groupBy(*group_keys).agg(
        *(exact_sum(name).alias(name) for name in ROYALTY_VOLUMES)
    )


def volume_boe() -> Column:
    """Convert a row's royalty volumes to BOE."""
    return boe(expr("oil_m3 + cond_m3"), col("gas_e3m3"))


def product_revenues(**price_overrides: Column) -> dict[str, Column]:
    """Return each product's revenue from a row's volumes, at its par price unless overridden."""
    return {
        product: expr(volume_sql)
        * price_overrides.get(product, col(SCHEDULES[product].price))
        for product, volume_sql in SALES_VOLUMES.items()
    }


def revenue(**price_overrides: Column) -> Column:
    """Return total revenue across all products; null if any of the month's prices is missing."""
    return reduce(add, product_revenues(**price_overrides).values())


def _by_month() -> WindowSpec:
    return Window.partitionBy("well_id").orderBy("production_month")


def _sum_or_null(amount: Column, window: WindowSpec) -> Column:
    """Sum ``amount`` over the window, returning null if any value in the frame is null."""
    has_no_nulls = count(amount).over(window) == count("*").over(window)
    return when(has_no_nulls, coalesce(F.sum(amount).over(window), lit(0.0)))


def reaches_allowance(amount: Column) -> Column:
    """Return whether ``amount`` is at least the row's ``allowance``, both rounded to cents."""
    return round_half_away(amount, 2) >= round_half_away("allowance", 2)


def cumulative_revenue(priced: DataFrame) -> DataFrame:
    """Add ``revenue`` and each well's ``cumulative_revenue`` to priced well-months."""
    cumulative_window = _by_month().rowsBetween(Window.unboundedPreceding, 0)
    with_revenue = priced.withColumn("revenue", revenue())
    return with_revenue.withColumn(
        "cumulative_revenue", _sum_or_null(col("revenue"), cumulative_window)
    )


def get_covered_wells(well_costs: DataFrame) -> DataFrame:
    """Return wells under the framework with a known allowance, and their ``opening_revenue``."""
    return (
        compute_cost_allowance(well_costs.filter(col("spud_date") >= FRAMEWORK_START))
        .filter("allowance IS NOT NULL")
        .select(
            "well_id",
            "allowance",
            zero_if_null("opening_revenue").alias("opening_revenue"),
        )
    )


def prior_revenue(monthly_revenue: Column) -> Column:
    """Return opening revenue plus all prior months' revenue. Expects one row per well and month."""
    prior_months_window = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    return col("opening_revenue") + _sum_or_null(monthly_revenue, prior_months_window)


def well_month_total(volume_col: str) -> Column:
    """Return the ``exact_sum`` of a volume column over all payers of the row's well and month."""
    return (
        F.sum(scale_for_sum(volume_col)).over(_by_month().rangeBetween(0, 0))
        / SCALED_UNIT
    )


def earlier_revenue(priced: DataFrame) -> DataFrame:
    """Add each well's ``earlier_revenue`` to priced well-months that are repeated per payer.

    To avoid double counting, only the first row of each month contributes to the running total.
    Its result is then propagated to the month's other rows.
    """
    well_window = _by_month()
    is_first_in_month = col("counted")
    deduplicated_revenue = when(is_first_in_month, revenue()).otherwise(0.0)
    prior_total = _sum_or_null(
        deduplicated_revenue, well_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        priced.withColumn(
            "counted", row_number().over(well_window) == rank().over(well_window)
        )
        .withColumn("earlier_revenue", when(is_first_in_month, prior_total))
        .withColumn(
            "earlier_revenue",
            F.max("earlier_revenue").over(well_window.rangeBetween(0, 0)),
        )
        .drop("counted")
    )


def effective_rates(
    schedules: Mapping[str, RateSchedule] = SCHEDULES,
) -> dict[str, Column]:
    """Return the four royalty rates. Requires ``paid_out``, par prices and equivalent volumes."""
    paid_out = col("paid_out")
    return {
        f"{product}_rate": when(paid_out, schedule.rate()).when(~paid_out, MINIMUM_RATE)
        for product, schedule in schedules.items()
    }


def add_effective_royalty_rates(
    priced: DataFrame,
    well_costs: DataFrame,
    schedules: Mapping[str, RateSchedule] = SCHEDULES,
) -> DataFrame:
    """Add ``prior_revenue``, ``paid_out`` and the four royalty rates to priced well-months.

    A well has paid out once its revenue before the current month reaches its allowance, so the
    minimum rate still applies in the month the allowance is reached. These columns are all null for
    a well that is not covered, and after any month with null revenue.
    """
    return (
        equivalent_volumes(priced)
        .withColumn("revenue", revenue())
        .join(get_covered_wells(well_costs), "well_id", "left")
        .withColumn("prior_revenue", prior_revenue(col("revenue")))
        .withColumn("paid_out", reaches_allowance(col("prior_revenue")))
        .withColumns(effective_rates(schedules))
    )


def compute_payout_status(priced: DataFrame, well_costs: DataFrame) -> DataFrame:
    """Compute each covered well's payout status, payout month and remaining allowance."""
    total_revenue = expr("opening_revenue + cumulative_revenue")
    month = col("production_month")
    wells = (
        cumulative_revenue(priced)
        .join(get_covered_wells(well_costs), "well_id")
        .groupBy("well_id", "allowance", "opening_revenue")
        .agg(
            max_by(total_revenue, when(total_revenue.isNotNull(), month)).alias(
                "last_known"
            ),
            F.min(when(reaches_allowance(total_revenue), month)).alias("first_reached"),
            bool_or(total_revenue.isNull()).alias("has_unpriced_month"),
        )
    )
    status = (
        when(reaches_allowance(col("opening_revenue")), "paid_before")
        .when(isnotnull("first_reached"), "paid_out")
        .when(col("has_unpriced_month"), "unknown")
        .otherwise("recovering")
    )
    revenue_to_date = coalesce("last_known", "opening_revenue")
    return wells.select(
        "well_id",
        "allowance",
        revenue_to_date.alias("revenue_to_date"),
        greatest(col("allowance") - revenue_to_date, lit(0.0)).alias(
            "remaining_allowance"
        ),
        status.alias("status"),
        when(status == "paid_out", col("first_reached")).alias("payout_month"),
    )

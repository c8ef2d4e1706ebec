"""Formula royalty rates per well report, and the cost allowance that determines when they apply."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    lit,
    try_divide,
    when,
)

from wellspark.functions.numeric import round_for_comparison, finite_or_null
from wellspark.functions.royalty import (
    SCHEDULES,
    RateSchedule,
    register_royalty_functions,
)

PAR_PRICE_COLUMNS = tuple(schedule.price for schedule in SCHEDULES.values())
QUANTITY_COLUMNS = ("oil_equiv_m3e", "gas_equiv_e3m3e")
COST_INPUT_COLUMNS = (
    "acci",
    "tvd_max",
    "tvd_avg",
    "tll",
    "tmd",
    "tppe",
    "opening_revenue",
)

# Published cost allowance coefficients in CAD, before applying the cost index. Lengths are in
# metres and proppant is in tonnes.
COST_PER_METRE_DEPTH = 1170
BASE_DEPTH_METRES = 249
SURCHARGE_PER_METRE_DEPTH = 3120
SURCHARGE_DEPTH_METRES = 2000
COST_PER_METRE_LATERAL = 800
COST_PER_TONNE_METRE = 0.6

# Published lateral cost discount for multi-leg wells, based on their length-to-depth ratio.
MULTI_LEG_RATIO = 10
MULTI_LEG_INTERCEPT = 1.39
MULTI_LEG_SLOPE = 0.04
MULTI_LEG_FLOOR = 0.24


@dataclass(frozen=True)
class EquivalenceFactors:
    """Conversion factors from one m3 of each liquid to oil-equivalent m3 and gas-equivalent e3m3.

    Heavy liquids are oil, condensate and pentane. The default gas factors for light liquids are
    negligible; override them to follow a different interpretation of the regulation.
    """

    propane_as_oil: float = 0.6817
    butane_as_oil: float = 0.7908
    heavy_as_gas: float = 5.6146
    ethane_as_gas: float = 0.001
    propane_as_gas: float = 0.003829
    butane_as_gas: float = 0.004441


HEAVY_LIQUIDS_SQL = "oil_m3 + cond_m3 + pentane_m3"


def oil_equivalent(
    months: DataFrame, factors: EquivalenceFactors = EquivalenceFactors()
) -> DataFrame:
    """Add ``oil_equiv_m3e``, the quantity that adjusts the oil, propane and butane rates."""
    return months.withColumn(
        "oil_equiv_m3e",
        expr(HEAVY_LIQUIDS_SQL)
        + col("propane_m3") * factors.propane_as_oil
        + col("butane_m3") * factors.butane_as_oil,
    )


def gas_equivalent(
    months: DataFrame, factors: EquivalenceFactors = EquivalenceFactors()
) -> DataFrame:
    """Add ``gas_equiv_e3m3e``, the quantity that adjusts the gas rate."""
    return months.withColumn(
        "gas_equiv_e3m3e",
        col("gas_e3m3")
        + col("ethane_m3") * factors.ethane_as_gas
        + expr(HEAVY_LIQUIDS_SQL) * factors.heavy_as_gas
        + col("propane_m3") * factors.propane_as_gas
        + col("butane_m3") * factors.butane_as_gas,
    )


def equivalent_volumes(
    months: DataFrame, factors: EquivalenceFactors = EquivalenceFactors()
) -> DataFrame:
    """Add oil- and gas-equivalent volumes. Each is null if any of its input volumes is null."""
    return months.transform(oil_equivalent, factors).transform(gas_equivalent, factors)


def attach_par_prices(months: DataFrame, par_prices: DataFrame) -> DataFrame:
    """Left join the four par prices by month. Missing or non-finite prices are null."""
    prices = par_prices.select(
        "production_month", *(finite_or_null(p).alias(p) for p in PAR_PRICE_COLUMNS)
    )
    return months.join(prices, "production_month", "left")


def compute_royalty_rates(
    priced_months: DataFrame, schedule: RateSchedule
) -> DataFrame:
    """Return one product's price, quantity and formula rate per row, regardless of payout status."""
    return priced_months.select(
        "well_id",
        "production_month",
        col(schedule.price).alias("par_price"),
        col(schedule.maturity.quantity).alias("quantity"),
        schedule.rate().alias("royalty_rate"),
    )


def summarize_monthly_rates(
    priced_months: DataFrame, schedules: Mapping[str, RateSchedule] = SCHEDULES
) -> DataFrame:
    """Summarize formula rates by month and product, using the registered SQL functions."""
    register_royalty_functions(priced_months.sparkSession, schedules)

    def summarize_product(product: str) -> Column:
        schedule = schedules[product]
        rate_sql = (
            f"{product}_royalty_rate({schedule.price}, {schedule.maturity.quantity})"
        )
        return expr(f"""struct(
                '{product}' AS product,
                count({rate_sql}) AS rated_rows,
                count(*) - count({rate_sql}) AS unrated_rows,
                min({rate_sql}) AS min_rate,
                avg({rate_sql}) AS avg_rate,
                max({rate_sql}) AS max_rate
            )""")

    monthly_stats = priced_months.groupBy("production_month").agg(
        array(*map(summarize_product, schedules)).alias("all")
    )
    return monthly_stats.select("production_month", inline("all"))


def compute_cost_allowance(well_costs: DataFrame) -> DataFrame:
    """Return one row per well with its multi-leg ``y_factor`` and its ``allowance`` in CAD.

    The allowance is the revenue the well may earn at the minimum royalty rate. It is null if any
    of its inputs is null.
    """
    wells = (
        well_costs.select(
            "well_id",
            "spud_date",
            *(finite_or_null(c).alias(c) for c in COST_INPUT_COLUMNS),
        )
    ).dropDuplicates(["well_id"])
    ratio = try_divide("tmd", "tvd_avg")
    multi_leg_factor = greatest(
        MULTI_LEG_INTERCEPT - MULTI_LEG_SLOPE * ratio, lit(MULTI_LEG_FLOOR)
    )
    y_factor = when(round_for_comparison(ratio) < MULTI_LEG_RATIO, 1.0).when(
        ratio.isNotNull(), multi_leg_factor
    )

    depth = col("tvd_max")
    vertical_cost = (depth - BASE_DEPTH_METRES) * COST_PER_METRE_DEPTH
    depth_surcharge = (
        greatest(depth - SURCHARGE_DEPTH_METRES, lit(0.0)) * SURCHARGE_PER_METRE_DEPTH
    )
    lateral_cost = expr("y_factor * tll") * COST_PER_METRE_LATERAL
    fracturing_cost = expr("tvd_avg * tppe") * COST_PER_TONNE_METRE
    allowance = col("acci") * (
        vertical_cost + depth_surcharge + lateral_cost + fracturing_cost
    )
    return wells.withColumn("y_factor", y_factor).withColumn("allowance", allowance)

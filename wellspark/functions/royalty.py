"""Royalty rate schedules of Alberta's Modernized Royalty Framework.

A rate is a price component plus a discount for low output, clamped between a floor and a cap. Each
schedule renders as one SQL expression, so DataFrame jobs and SQL callers share the same formula.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

MINIMUM_RATE = 5.0


class PriceTier(NamedTuple):
    """A tier for prices above ``lower``: the royalty share starts at ``base`` and rises by ``slope``."""

    lower: float
    slope: float
    base: float


class MaturityAdjustment(NamedTuple):
    """Reduces the share by ``slope`` per unit that the monthly ``quantity`` is below ``threshold``."""

    quantity: str
    threshold: float
    slope: float


@dataclass(frozen=True)
class RateSchedule:
    """The rate formula for one product. ``price`` is its column name in the par price table."""

    price: str
    flat_rate: float
    tiers: tuple[PriceTier, ...]
    maturity: MaturityAdjustment
    maximum_rate: float

    def sql(self, price: str, quantity: str) -> str:
        """Build the SQL expression for the rate in percent; null unless both operands are finite."""
        when_clauses = " ".join(
            f"WHEN {price} > {lower}D THEN (({price} - {lower}D) * {slope}D + {base}D) * 100"
            for lower, slope, base in sorted(self.tiers, reverse=True)
        )
        price_component = f"CASE {when_clauses} ELSE {self.flat_rate}D END"
        shortfall = f"least({quantity} - {self.maturity.threshold}D, 0D)"
        rate = f"{price_component} + {shortfall} * {self.maturity.slope}D * 100"
        is_finite = f"abs({price}) < double('inf') AND abs({quantity}) < double('inf')"
        return f"IF({is_finite}, least(greatest({rate}, {MINIMUM_RATE}D), {self.maximum_rate}D), NULL)"

    def rate(self) -> Column:
        """Return the rate computed from this schedule's price and quantity columns."""
        return expr(self.sql(self.price, self.maturity.quantity))


OIL_MATURITY = MaturityAdjustment("oil_equiv_m3e", threshold=194.0, slope=0.00135)
GAS_MATURITY = MaturityAdjustment("gas_equiv_e3m3e", threshold=345.5, slope=0.0004937)

# The published schedules. Gas prices are in CAD per GJ, all others in CAD per m3. The oil schedule
# also covers condensate and pentane, and the gas schedule covers ethane.
SCHEDULES = {
    "oil": RateSchedule(
        price="oil_cad_m3",
        flat_rate=10.0,
        tiers=(
            PriceTier(251.70, 0.00071, 0.10),
            PriceTier(409.02, 0.00039, 0.21170),
            PriceTier(723.64, 0.00020, 0.33440),
        ),
        maturity=OIL_MATURITY,
        maximum_rate=40.0,
    ),
    "gas": RateSchedule(
        price="gas_cad_gj",
        flat_rate=5.0,
        tiers=(
            PriceTier(2.40, 0.06, 0.05),
            PriceTier(3.00, 0.0425, 0.086),
            PriceTier(6.75, 0.0225, 0.24538),
        ),
        maturity=GAS_MATURITY,
        maximum_rate=36.0,
    ),
    "propane": RateSchedule(
        price="propane_cad_m3",
        flat_rate=10.0,
        tiers=(
            PriceTier(88.10, 0.00202, 0.10),
            PriceTier(143.16, 0.00111, 0.21122),
            PriceTier(253.28, 0.00059, 0.33347),
        ),
        maturity=OIL_MATURITY,
        maximum_rate=36.0,
    ),
    "butane": RateSchedule(
        price="butane_cad_m3",
        flat_rate=10.0,
        tiers=(
            PriceTier(176.19, 0.00101, 0.10),
            PriceTier(286.31, 0.00055, 0.21122),
            PriceTier(506.55, 0.00031, 0.33235),
        ),
        maturity=OIL_MATURITY,
        maximum_rate=36.0,
    ),
}


def register_royalty_functions(
    spark: SparkSession, schedules: Mapping[str, RateSchedule] = SCHEDULES
) -> None:
    """Define ``<product>_royalty_rate(price, quantity)`` for SQL in this session.

    They are SQL functions, which Spark inlines into the calling query. Registering again replaces
    them.
    """
    for product, schedule in schedules.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {product}_royalty_rate"
            "(price DOUBLE, quantity DOUBLE) RETURNS DOUBLE "
            f"RETURN {schedule.sql('price', 'quantity')}"
        )

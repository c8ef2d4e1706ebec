"""Conversions from the metric units of the reports: m3 for liquids, e3m3 for gas.

Two sets of conversion factors are intentionally kept separate. Well scores, netbacks and decline
curves use the constants below; the field-unit reports use ``FieldUnits``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from wellspark.functions.numeric import net_add

# Barrels of oil equivalent (BOE) per reported unit, and the month length used for daily rates.
BOE_PER_M3 = 6.293
BOE_PER_E3M3 = 5.886
DAYS_PER_MONTH = 30.4


@dataclass(frozen=True)
class FieldUnits:
    """Conversion factors for reports in barrels and thousand cubic feet (MCF).

    The default gas factor gives about a fifth of the BOE of the usual 6 MCF per barrel. Pass
    ``boe_per_e3m3=BOE_PER_E3M3`` for figures comparable with the well scores.
    """

    bbl_per_m3: float = 6.2898
    mcf_per_e3m3: float = 35.3147
    days_per_month: float = 30.44
    boe_per_e3m3: float = 6.2898 / 5.6146


def boe(liquids_m3: Column, gas_e3m3: Column) -> Column:
    """Return the total of liquids (oil or condensate) and raw gas in barrels of oil equivalent."""
    return net_add(liquids_m3 * BOE_PER_M3, gas_e3m3 * BOE_PER_E3M3)

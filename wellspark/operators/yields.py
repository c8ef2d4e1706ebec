"""Natural gas liquids (NGL) yields: drift detection by facility and gas plant rankings.

Yield is m3 of ethane, propane, butane and pentane per e3m3 of raw gas, computed as a ratio of sums
over reports with positive gas production. Null measures are treated as 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wellspark.functions.months import month_number
from wellspark.functions.numeric import (
    exact_add,
    exact_sum,
    safe_divide,
    round_half_away,
    scale_for_sum,
)
from wellspark.operators.cleaning import normalize_reports
from wellspark.operators.emissions import FACILITY_MONTH_KEYS
from wellspark.operators.ranking import (
    descending_rank_of,
    with_descending_ranks,
    with_rank_stats,
)
from wellspark.sources.schemas import NGL_COMPONENTS, NGL_MEASURES
from wellspark.sources.workspace import checkpoint

# Maps each gas processing volume to the measures it sums.
RECOVERY_VOLUMES = {"gas_e3m3": ("GasProduction",), "ngl_m3": NGL_MEASURES}
PROCESSED_VOLUMES = RECOVERY_VOLUMES | {
    "spec_m3": tuple(spec for _, spec in NGL_COMPONENTS.values()),
    "residue_e3m3": ("ResidueGasVolume",),
}

# Maps each liquid component to its measures. The order determines the cumulative yield.
COMPONENT_VOLUMES = NGL_COMPONENTS | {"condensate": ("CondensateProduction",)}

UNDERPERFORMING_QUANTILE = 0.25


@dataclass(frozen=True)
class DriftRules:
    """Baseline window length in calendar months, minimum months of data and alert threshold."""

    baseline_months: int = 6
    min_baseline_months: int = 3
    alert_above: float = 0.25


def _aggregate_gas_volumes(
    reports: DataFrame, volumes: Mapping[str, Sequence[str]], *group_keys: str
) -> DataFrame:
    measures = sorted({measure for columns in volumes.values() for measure in columns})
    return (
        normalize_reports(reports, measures)
        .filter("facility_id IS NOT NULL AND GasProduction > 0")
        .groupBy(*group_keys)
        .agg(*(exact_sum(columns).alias(name) for name, columns in volumes.items()))
    )


def compute_monthly_recovery(reports: DataFrame) -> DataFrame:
    """Sum raw gas and recovered NGL volumes by facility and month."""
    return _aggregate_gas_volumes(reports, RECOVERY_VOLUMES, *FACILITY_MONTH_KEYS)


def add_recovery(parts: DataFrame) -> DataFrame:
    """Merge ``compute_monthly_recovery`` outputs from several batches of reports."""
    sums = (exact_sum(name).alias(name) for name in RECOVERY_VOLUMES)
    return parts.groupBy(*FACILITY_MONTH_KEYS).agg(*sums)


def detect_yield_drift(
    recovery: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Compare each ``compute_monthly_recovery`` row with the facility's trailing baseline yield."""
    baseline_window = (
        Window.partitionBy("facility_id")
        .orderBy("month")
        .rangeBetween(-rules.baseline_months, -1)
    )
    month_count = count("*").over(baseline_window)
    ngl_sum, gas_sum = (
        F.sum(scale_for_sum(name)).over(baseline_window)
        for name in ("ngl_m3", "gas_e3m3")
    )
    drift = round_half_away(safe_divide("ngl_yield", "baseline_yield") - 1, 3)
    return (
        recovery.withColumn("month", month_number("production_month"))
        .select(
            "facility_id",
            "production_month",
            try_divide("ngl_m3", "gas_e3m3").alias("ngl_yield"),
            month_count.alias("baseline_months"),
            when(month_count >= rules.min_baseline_months, ngl_sum / gas_sum).alias(
                "baseline_yield"
            ),
        )
        .withColumn("drift", drift)
        .withColumn("alert", (F.abs("drift") > rules.alert_above).eqNullSafe(True))
    )


def _aggregate_by_plant(
    reports: DataFrame, routes: DataFrame, volumes: Mapping[str, Sequence[str]]
) -> DataFrame:
    return (
        _aggregate_gas_volumes(reports, volumes, "facility_id")
        .join(routes.filter("plant_id IS NOT NULL"), "facility_id")
        .groupBy("plant_id")
        .agg(*(exact_sum(name).alias(name) for name in volumes))
    )


def rank_plants_by_recovery(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Rank plants by the NGL yield of the gas routed to them and flag the bottom quartile."""
    plants = checkpoint(
        _aggregate_by_plant(reports, routes, PROCESSED_VOLUMES).select(
            "plant_id",
            "gas_e3m3",
            "ngl_m3",
            round_half_away(try_divide("ngl_m3", "gas_e3m3"), 4).alias("ngl_yield"),
            safe_divide("spec_m3", "ngl_m3").alias("spec_share"),
            try_divide("residue_e3m3", "gas_e3m3").alias("shrinkage"),
        )
    )
    is_underperforming = (
        col("place.smaller") < col("place.total") * UNDERPERFORMING_QUANTILE
    )
    return with_rank_stats(plants, {"place": "ngl_yield"}).select(
        *plants.columns,
        descending_rank_of("place").alias("standing"),
        is_underperforming.alias("under_performer"),
    )


def compute_plant_component_yields(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the yield, cumulative yield and rank among plants for each plant and component."""
    components = list(COMPONENT_VOLUMES)
    spec_volumes = {
        f"{name}_spec": (spec,) for name, (_, spec) in NGL_COMPONENTS.items()
    }
    volumes = {"gas_e3m3": ("GasProduction",)} | COMPONENT_VOLUMES | spec_volumes

    def build_component_struct(position: int, name: str) -> Column:
        spec = col(f"{name}_spec") if name in NGL_COMPONENTS else lit(None)
        return struct(
            lit(name).alias("component"),
            lit(position).alias("position"),
            "gas_e3m3",
            col(name).alias("volume_m3"),
            safe_divide(spec, name).alias("spec_share"),
            try_divide(name, "gas_e3m3").alias("component_yield"),
            try_divide(exact_add(*components[:position]), "gas_e3m3").alias(
                "running_yield"
            ),
        )

    component_structs = array(
        *(
            build_component_struct(position, name)
            for position, name in enumerate(components, 1)
        )
    )
    yields = checkpoint(
        _aggregate_by_plant(reports, routes, volumes).select(
            "plant_id", inline(component_structs)
        )
    )
    rounded_yields = yields.withColumn(
        "compared", round_half_away("component_yield", 6)
    )
    return with_descending_ranks(
        rounded_yields, {"standing": "compared"}, ["component"]
    ).drop("compared")

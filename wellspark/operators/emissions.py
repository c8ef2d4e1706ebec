"""Flared, vented and fuel gas: monthly volumes, intensities, trends and rankings.

Intensity is emitted gas per unit of produced gas. Operator-level metrics attribute a facility's
entire history to its current operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    regr_slope,
    try_divide,
    when,
)

from wellspark.functions.months import month_number
from wellspark.functions.numeric import (
    exact_add,
    exact_sum,
    net_sum,
    safe_divide,
    ratio_of_sums,
    round_half_away,
)
from wellspark.operators.production import normalize_report_lines
from wellspark.operators.ranking import with_descending_ranks, get_top_n_per_group
from wellspark.sources.workspace import checkpoint

# Maps each volume column of the monthly table to the activity ID it aggregates.
ACTIVITY_VOLUMES = {
    "production_volume": "PROD",
    "flare_volume": "FLARE",
    "vent_volume": "VENT",
    "fuel_volume": "FUEL",
}
FACILITY_MONTH_KEYS = ("facility_id", "production_month")
INTENSITY_DECIMALS = 6


def _with_total_emissions(volumes: DataFrame) -> DataFrame:
    total_emissions = exact_add("flare_volume", "vent_volume", "fuel_volume")
    return volumes.withColumn("total_emissions_volume", total_emissions)


def _rounded_intensity(emissions_col: str, production_col: str) -> Column:
    return round_half_away(
        ratio_of_sums(emissions_col, production_col), INTENSITY_DECIMALS
    )


def build_facility_emissions(volumetrics: DataFrame) -> DataFrame:
    """Aggregate produced, flared, vented and fuel gas per facility and month, in e3m3."""
    volumes = (
        normalize_report_lines(volumetrics)
        .filter("facility_id IS NOT NULL AND product_family = 'gas'")
        .filter(col("activity_id").isin(*ACTIVITY_VOLUMES.values()))
        .groupBy(*FACILITY_MONTH_KEYS)
        .agg(
            *(
                exact_sum("volume", f"activity_id = '{activity}'", default=0).alias(
                    name
                )
                for name, activity in ACTIVITY_VOLUMES.items()
            )
        )
    )
    return _with_total_emissions(volumes)


def add_facility_emissions(parts: DataFrame) -> DataFrame:
    """Merge partial monthly emissions aggregates into one row per facility and month."""
    sums = (exact_sum(name).alias(name) for name in ACTIVITY_VOLUMES)
    return _with_total_emissions(parts.groupBy(*FACILITY_MONTH_KEYS).agg(*sums))


def emissions_intensity(emissions: DataFrame) -> DataFrame:
    """Compute each facility's mean monthly intensity over its producing months."""
    intensity = safe_divide("total_emissions_volume", "production_volume")
    return emissions.groupBy("facility_id").agg(
        count(intensity).alias("producing_months"),
        avg(intensity).alias("emissions_intensity"),
    )


def aggregate_emissions_by_facility(
    emissions: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Join facility attributes to lifetime volume totals and the intensities derived from them."""
    totals = emissions.groupBy("facility_id").agg(
        exact_sum("production_volume").alias("total_prod"),
        exact_sum("flare_volume").alias("total_flare"),
        exact_sum("vent_volume").alias("total_vent"),
        exact_sum("total_emissions_volume").alias("total_emissions"),
    )
    intensities = {
        f"{metric}_intensity": safe_divide(f"total_{metric}", "total_prod")
        for metric in ("flare", "vent", "emissions")
    }
    return facilities.join(totals, "facility_id").withColumns(intensities)


def flare_intensity(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return total flared gas, total produced gas and their ratio for each facility."""
    return aggregate_emissions_by_facility(emissions, facilities).select(
        "facility_id",
        "facility_name",
        "operator_name",
        "total_flare",
        "total_prod",
        "flare_intensity",
    )


def compute_operator_intensities(facility_totals: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_emissions_by_facility`` to one row per operator."""
    return (
        facility_totals.filter("operator_baid IS NOT NULL")
        .groupBy("operator_baid")
        .agg(
            count("*").alias("facility_count"),
            exact_sum("total_prod").alias("total_prod"),
            _rounded_intensity("total_flare", "total_prod").alias("flare_intensity"),
            _rounded_intensity("total_vent", "total_prod").alias("vent_intensity"),
            _rounded_intensity("total_emissions", "total_prod").alias(
                "emissions_intensity"
            ),
        )
    )


def build_operator_scorecard(
    facility_totals: DataFrame, operators: DataFrame
) -> DataFrame:
    """Return operator names and intensities with flare and vent ranks, where 1 is the worst."""
    names = operators.select("operator_baid", "operator_name")
    joined = checkpoint(
        names.join(
            compute_operator_intensities(facility_totals), "operator_baid", "right"
        )
    )
    return with_descending_ranks(
        joined, {"flare_rank": "flare_intensity", "vent_rank": "vent_intensity"}
    )


def compute_operator_emissions_trend(
    emissions: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Compute each operator's monthly flare and vent intensity and the month-over-month change."""
    operator_lookup = facilities.select("facility_id", "operator_baid").filter(
        "operator_baid IS NOT NULL"
    )
    monthly = (
        emissions.join(operator_lookup, "facility_id")
        .groupBy("operator_baid", "production_month")
        .agg(
            _rounded_intensity("flare_volume", "production_volume").alias(
                "flare_intensity"
            ),
            _rounded_intensity("vent_volume", "production_volume").alias(
                "vent_intensity"
            ),
        )
    )
    operator_window = Window.partitionBy("operator_baid").orderBy(
        month_number("production_month")
    )

    def monthly_change(intensity_col: str) -> Column:
        previous = F.max(intensity_col).over(operator_window.rangeBetween(-1, -1))
        return round_half_away(col(intensity_col) - previous, INTENSITY_DECIMALS)

    return monthly.withColumns(
        {
            "flare_change": monthly_change("flare_intensity"),
            "vent_change": monthly_change("vent_intensity"),
        }
    )


def find_worst_flaring_facilities(
    emissions: DataFrame, facilities: DataFrame, n: int = 5
) -> DataFrame:
    """Return each operator's top ``n`` flaring facilities by intensity, with their coordinates."""
    flaring = (
        aggregate_emissions_by_facility(emissions, facilities)
        .filter("flare_intensity > 0 AND operator_baid IS NOT NULL")
        .withColumn(
            "flare_intensity", round_half_away("flare_intensity", INTENSITY_DECIMALS)
        )
    )
    sort_order = [desc("flare_intensity"), "facility_id"]
    return get_top_n_per_group(flaring, sort_order, n, ["operator_baid"]).select(
        "operator_baid",
        "position",
        "facility_id",
        "facility_name",
        "total_flare",
        "flare_intensity",
        "latitude",
        "longitude",
    )


def tag_facility_emission_trends(
    emissions: DataFrame, min_points: int = 6, slope_tolerance: float = 0.01
) -> DataFrame:
    """Tag each facility by the regression slope of its monthly intensity, relative to the mean."""
    intensity = safe_divide("total_emissions_volume", "production_volume")
    trends = emissions.groupBy("facility_id").agg(
        count(intensity).alias("points"),
        try_divide(net_sum(intensity), count(intensity)).alias("mean"),
        regr_slope(intensity, month_number("production_month")).alias("slope"),
    )
    relative_slope = coalesce(
        round_half_away(safe_divide("slope", "mean"), 4), lit(0.0)
    )
    slope = col("relative_slope")
    tag = (
        when(slope.isNull(), "unknown")
        .when(slope < -slope_tolerance, "improving")
        .when(slope > slope_tolerance, "worsening")
        .otherwise("stable")
    )
    slope_or_null = when(col("points") >= min_points, relative_slope).alias(
        "relative_slope"
    )
    return trends.select("facility_id", "points", slope_or_null).withColumn("tag", tag)


def build_worst_flare_month_map(
    emissions: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Compare each facility's flaring in the month of peak overall intensity to the first month."""
    volumes = checkpoint(
        emissions.select(*FACILITY_MONTH_KEYS, "flare_volume", "production_volume")
    )
    comparison_months = (
        volumes.groupBy("production_month")
        .agg(ratio_of_sums("flare_volume", "production_volume").alias("intensity"))
        .filter("intensity IS NOT NULL")
        .selectExpr(
            "min(production_month) AS baseline_month",
            "min_by(production_month, struct(-intensity, production_month)) AS worst_month",
        )
        .selectExpr(
            "*",
            "explode(array_distinct(array(baseline_month, worst_month))) AS production_month",
        )
    )
    flaring = (
        volumes.join(broadcast(comparison_months), "production_month")
        .groupBy("facility_id", "baseline_month", "worst_month")
        .agg(
            *(
                exact_sum(
                    "flare_volume", f"production_month = {period}_month", default=0
                ).alias(f"{period}_flare")
                for period in ("baseline", "worst")
            )
        )
        .withColumn(
            "flare_increase", round_half_away(expr("worst_flare - baseline_flare"), 3)
        )
    )
    return facilities.select("facility_id", "latitude", "longitude").join(
        flaring, "facility_id", "right"
    )

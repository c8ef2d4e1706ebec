"""Type curves: expected production of a new well over its first two years, by formation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile,
    try_divide,
    when,
)

from wellspark.functions.numeric import round_half_away
from wellspark.functions.units import DAYS_PER_MONTH
from wellspark.operators.forecasting import hyperbolic_time
from wellspark.operators.joins import broadcast_if_small
from wellspark.operators.ranking import compute_exact_percentiles, with_descending_ranks
from wellspark.sources.workspace import checkpoint

CURVE_MONTHS = 24
BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
CURVE_POINT_KEYS = ["formation", "month_index"]

# Production has three stages: start (the partial first month), flush (through this month) and tail.
LAST_FLUSH_MONTH = 6

# Rows per stage at which a formation's slope, and its level and band, are used without shrinkage.
SLOPE_SHRINKAGE_ROWS = 200
BAND_SHRINKAGE_ROWS = 20

# Round log rates before computing quantiles to bound the number of distinct values in memory.
LOG_RATE_DECIMALS = 3


def new_well_months(series: DataFrame, formations: DataFrame) -> DataFrame:
    """Return the first two years of production for wells with a known start and formation.

    The result is checkpointed because every consumer reads it twice.
    """
    early_production = series.filter(
        col("is_new_well") & (col("month_index") < CURVE_MONTHS)
    )
    with_formation = early_production.join(formations, "well_id")
    return checkpoint(
        with_formation.select("well_id", *CURVE_POINT_KEYS, "boe_per_day")
    )


def build_formation_type_curves(early_production: DataFrame) -> DataFrame:
    """Compute the well count, mean rate and exact rate percentiles by formation and month index."""
    curves = compute_exact_percentiles(
        early_production, "boe_per_day", BAND_QUANTILES, CURVE_POINT_KEYS
    )
    return curves.withColumnsRenamed(
        {"value_count": "well_count", "mean_value": "mean_rate"}
    )


def compare_wells_to_type_curve(early_production: DataFrame) -> DataFrame:
    """Rank new wells within each formation by their ratio of actual to P50 BOE in the same months."""
    medians = broadcast_if_small(
        build_formation_type_curves(early_production).select(*CURVE_POINT_KEYS, "p50")
    )
    wells = checkpoint(
        early_production.join(medians, CURVE_POINT_KEYS)
        .groupBy("well_id", "formation")
        .agg(
            count("*").alias("months"),
            (F.sum("boe_per_day") * DAYS_PER_MONTH).alias("actual_boe"),
            (F.sum("p50") * DAYS_PER_MONTH).alias("expected_boe"),
        )
        .withColumn(
            "performance", round_half_away(try_divide("actual_boe", "expected_boe"), 3)
        )
    )
    return with_descending_ranks(wells, {"standing": "performance"}, ["formation"])


def _with_stage(months: DataFrame) -> DataFrame:
    month = col("month_index")
    stage = (
        when(month == 0, "start")
        .when(month <= LAST_FLUSH_MONTH, "flush")
        .otherwise("tail")
    )
    return months.withColumns({"stage": stage, "clock": hyperbolic_time(month)})


def _shrink_to_peer_mean(
    estimate: Column, peer_window: WindowSpec, full_weight_rows: int
) -> Column:
    """Shrink an estimate based on few ``rows`` towards the row-weighted mean of its peer group."""
    estimate = coalesce(estimate, lit(0.0))
    row_count = coalesce("rows", lit(0))
    peer_mean = F.sum(estimate * row_count).over(peer_window) / greatest(
        F.sum(row_count).over(peer_window), lit(1)
    )
    weight = least(row_count / full_weight_rows, lit(1.0))
    return weight * estimate + (1 - weight) * F.round(peer_mean, 9)


def _estimate_formation_slopes(points: DataFrame) -> DataFrame:
    """Estimate each formation's slope from its median flush to median tail log rate, capped at 0."""
    is_tail = col("stage") == "tail"
    is_flush = col("stage") == "flush"

    def median_delta(value: Column) -> Column:
        return F.median(when(is_tail, value)) - F.median(when(is_flush, value))

    formations = points.groupBy("formation").agg(
        expr("count_if(stage = 'start') AS training_wells"),
        least(count_if(is_flush), count_if(is_tail)).alias("rows"),
        (
            median_delta(round_half_away("log_rate", LOG_RATE_DECIMALS))
            / median_delta(col("clock"))
        ).alias("slope"),
    )
    slope = _shrink_to_peer_mean(
        col("slope"), Window.partitionBy(), SLOPE_SHRINKAGE_ROWS
    )
    return formations.withColumn("slope", least(slope, lit(0.0))).drop("rows")


def _enforce_monotonic_decline(log_median: Column) -> Column:
    """Remove any increase at the flush-to-tail boundary by clamping both stages to its midpoint."""
    is_boundary = col("month_index").isin(LAST_FLUSH_MONTH, LAST_FLUSH_MONTH + 1)
    midpoint = avg(when(is_boundary, log_median)).over(Window.partitionBy("formation"))
    return (
        when(col("stage") == "flush", greatest(log_median, midpoint))
        .when(col("stage") == "tail", least(log_median, midpoint))
        .otherwise(log_median)
    )


def forecast_new_wells(early_production: DataFrame) -> DataFrame:
    """Forecast a 24-month median decline curve with an 80% prediction interval for each formation.

    The curve is hyperbolic. Each stage's offset and interval come from the quantiles of its
    residuals. Estimates for stages with few rows are shrunk towards other stages and formations.
    """
    points = _with_stage(early_production).withColumn("log_rate", log("boe_per_day"))
    slopes = broadcast_if_small(_estimate_formation_slopes(points))
    residual = round_half_away(expr("log_rate - slope * clock"), LOG_RATE_DECIMALS)
    stage_quantiles = (
        points.join(slopes, "formation")
        .groupBy("formation", "stage")
        .agg(
            count("*").alias("rows"),
            percentile(residual, list(BAND_QUANTILES.values())).alias("band"),
        )
    )
    low, median, high = (col("band")[index] for index in range(len(BAND_QUANTILES)))
    formation_window = Window.partitionBy("formation")
    stage_window = Window.partitionBy("stage")
    intercept = _shrink_to_peer_mean(median, formation_window, BAND_SHRINKAGE_ROWS)
    return (
        slopes.selectExpr(
            "*", f"explode(sequence(0, {CURVE_MONTHS - 1})) AS month_index"
        )
        .transform(_with_stage)
        .join(stage_quantiles, ["formation", "stage"], "left")
        .withColumns(
            {
                "log_median": expr("slope * clock") + intercept,
                "below": _shrink_to_peer_mean(
                    median - low, stage_window, BAND_SHRINKAGE_ROWS
                ),
                "above": _shrink_to_peer_mean(
                    high - median, stage_window, BAND_SHRINKAGE_ROWS
                ),
            }
        )
        .withColumn("log_median", _enforce_monotonic_decline(col("log_median")))
        .selectExpr(
            *CURVE_POINT_KEYS,
            "training_wells",
            "exp(log_median - below) AS low_rate",
            "exp(log_median) AS forecast_rate",
            "exp(log_median + above) AS high_rate",
        )
    )

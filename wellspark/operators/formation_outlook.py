"""Forecasts of each formation's total production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from wellspark.functions.months import month_number, month_ordinal, format_month
from wellspark.functions.numeric import exact_sum, round_half_away
from wellspark.sources.workspace import checkpoint

# Exponential decay factors applied to earlier months' weights for each fully reported month. The
# production level estimate uses a fast decay and the growth estimate uses a slow one.
LEVEL_DECAY = 0.25
GROWTH_DECAY = 0.9

# Damping factor applied to the growth rate for each month forecast.
DAMPING = 0.9

# The prior is this many pseudo-observations with zero mean growth and this monthly standard
# deviation. It regularises short histories and prevents zero-width prediction intervals.
PRIOR_MONTHS = 2.0
PRIOR_SPREAD = 0.05

# Most apparent growth is noise, so drift is shrunk: by half at this many standard errors from zero.
OUTLIER_THRESHOLD_SIGMAS = 3.0

# The normal quantile for a two-sided 80% prediction interval.
INTERVAL_Z_SCORE = 1.2816


def aggregate_formation_months(monthly: DataFrame, formations: DataFrame) -> DataFrame:
    """Count reporting ``wells``, including idle ones, and sum ``boe`` per formation and month."""
    return (
        monthly.join(formations, "well_id")
        .withColumn("boe", round_half_away(greatest("boe", lit(0.0)), 6))
        .groupBy("formation", "production_month")
        .agg(count("*").alias("wells"), exact_sum("boe").alias("boe"))
    )


def _build_monthly_histories(totals: DataFrame, origin: str | None) -> DataFrame:
    """Build each formation's ``boe`` series from its first month to ``origin``, zero-filling gaps.

    A month's ``coverage`` is its reporting well count across all formations, divided by the highest
    monthly count. Its ``age`` is the number of later months, each weighted by the square root of
    its coverage. The unpartitioned windows only process one row per formation or per month.
    """
    monthly = totals.withColumn("month", month_number("production_month"))
    origin_month = F.max("last").over(Window.partitionBy())
    if origin is not None:
        origin_month = lit(month_ordinal(origin))
        monthly = monthly.filter(col("month") <= origin_month)
    monthly = checkpoint(monthly)
    later_months_window = Window.orderBy(desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    monthly_coverage = (
        monthly.groupBy("month")
        .agg(F.sum("wells").alias("wells"))
        .selectExpr("month", "wells / max(wells) OVER () AS coverage")
        .withColumn("age", F.sum(sqrt("coverage")).over(later_months_window))
    )
    return (
        monthly.groupBy("formation")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .withColumn("origin", origin_month)
        .select(
            "formation", "origin", explode(sequence("first", "origin")).alias("month")
        )
        .join(
            monthly.select("formation", "month", "boe"), ["formation", "month"], "left"
        )
        .join(monthly_coverage, "month", "left")
        .fillna({"boe": 0.0, "coverage": 0.0, "age": 0.0})
    )


def _fit_random_walks(histories: DataFrame) -> DataFrame:
    """Estimate each formation's ``level`` at month ``centre`` and its growth drift and spread."""
    formation_window = Window.partitionBy("formation").orderBy("month")
    boe, coverage = col("boe"), col("coverage")
    prev_boe, prev_coverage = (
        lag(c, default=0.0).over(formation_window) for c in (boe, coverage)
    )
    min_coverage = least(coverage, prev_coverage)
    max_coverage = greatest(coverage, prev_coverage)
    weighted = histories.withColumns(
        {
            # Approximates the log difference, but is still defined when production drops to zero.
            "growth": try_divide(2 * (boe - prev_boe), boe + prev_boe),
            "for_level": coverage**2 * F.pow(LEVEL_DECAY, "age"),
            "for_size": coverage**2 * F.pow(GROWTH_DECAY, "age"),
            # Downweight changes between months of unequal coverage, which say little about growth.
            "for_growth": try_divide(min_coverage * min_coverage, max_coverage) ** 2
            * F.pow(GROWTH_DECAY, "age"),
        }
    ).fillna({"growth": 0.0, "for_growth": 0.0})

    def weighted_mean(value_col: str, weight_col: str) -> Column:
        return expr(
            f"coalesce(try_divide(sum({weight_col} * {value_col}), sum({weight_col})), 0D)"
        )

    total_weight = F.sum("for_growth") + PRIOR_MONTHS
    drift = expr("sum(for_growth * growth)") / total_weight
    sum_of_squares = (
        expr("sum(for_growth * growth * growth)") + PRIOR_MONTHS * PRIOR_SPREAD**2
    )
    return weighted.groupBy("formation", "origin").agg(
        count("*").alias("history_months"),
        weighted_mean("boe", "for_level").alias("level"),
        weighted_mean("month", "for_level").alias("centre"),
        weighted_mean("boe", "for_size").alias("usual_size"),
        total_weight.alias("points"),
        drift.alias("drift"),
        sqrt(sum_of_squares / total_weight - drift * drift).alias("spread"),
    )


def forecast_formation_production(
    totals: DataFrame, horizon: int, origin: str | None = None
) -> DataFrame:
    """Forecast each formation's monthly BOE with an 80% prediction interval.

    The forecast starts after ``origin``, which defaults to the latest reported month. Log totals
    are modelled as a random walk with damped drift. Totals already net new drilling against
    decline, so both are extrapolated. Months are weighted by recency and reporting coverage, so a
    few isolated reports have little effect while a sustained decline is tracked. The interval
    widens with the horizon, and its upper bound allows for reversion to the long-run mean.
    """
    months_ahead = explode(lit(list(range(1, horizon + 1))).cast("array<int>"))
    models = _fit_random_walks(_build_monthly_histories(totals, origin)).withColumn(
        "months_ahead", months_ahead
    )
    forecast_month = expr("origin + months_ahead")
    steps = forecast_month - col("centre")
    damped_steps = DAMPING * (1 - F.pow(DAMPING, steps)) / (1 - DAMPING)
    t_squared = expr("points * pow(drift / spread, 2)")
    shrunk_drift = col("drift") * t_squared / (t_squared + OUTLIER_THRESHOLD_SIGMAS**2)
    forecast = col("level") * exp(shrunk_drift * damped_steps)
    log_margin = (
        INTERVAL_Z_SCORE
        * col("spread")
        * sqrt(steps + damped_steps * damped_steps / col("points"))
    )
    shortfall = greatest(expr("usual_size - level"), lit(1.0))
    return models.select(
        "formation",
        format_month(forecast_month).alias("production_month"),
        "months_ahead",
        "history_months",
        (forecast / exp(log_margin)).alias("low_boe"),
        forecast.alias("forecast_boe"),
        (forecast * exp(log_margin) + shortfall * PRIOR_SPREAD * sqrt(steps)).alias(
            "high_boe"
        ),
    )

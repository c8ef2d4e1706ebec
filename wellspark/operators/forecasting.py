"""Per-well production rate forecasts.

``cutoff`` is the first month to forecast. Data from that month onward is excluded from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    max_by,
    when,
)

from wellspark.functions.months import (
    in_month_range,
    month_number,
    month_ordinal,
    shift_month,
)
from wellspark.functions.numeric import finite_or_null
from wellspark.operators.cleaning import WELL_MONTH_KEYS
from wellspark.operators.decline import MIN_POINTS
from wellspark.sources.workspace import checkpoint

# Well age, in months, at which the decline rate is half its initial value.
DECLINE_TIME_SCALE_MONTHS = 10

# Exponential decay factor applied to a point's weight for each month before the cutoff.
RECENCY_DECAY = 0.85

# A well's first month is usually partial, so it is downweighted to matter only when there is no
# other data.
FIRST_MONTH_WEIGHT = 1e-3

# Log-rate residual at which a point's weight is halved in the next reweighting iteration.
OUTLIER_SCALE = 0.15
REFIT_ITERATIONS = 2

# Shrinkage strength: the spread (weighted sum of squared deviations in hyperbolic time) at which a
# well's own slope and its cohort's slope are weighted equally.
COHORT_WEIGHT = 0.01


def hyperbolic_time(month_index: Column) -> Column:
    """Transform well age to a time scale on which hyperbolic decline is linear in log rate."""
    return log1p(month_index / DECLINE_TIME_SCALE_MONTHS)


def explode_forecast_months(cutoff: str, horizon: int) -> Column:
    """Return a generator column that produces one row per forecast month."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    return explode(lit([shift_month(cutoff, offset) for offset in range(horizon)]))


def _weighted_moments(over_clause: str = "") -> dict[str, Column]:
    """Return the means and centred sums of squares and products of ``(x, y)``, weighted by ``w``."""
    w, x, y, xx, xy = (
        f"sum({term}) {over_clause}" for term in ("w", "w*x", "w*y", "w*x*x", "w*x*y")
    )
    return {
        "mean_x": expr(f"{x} / {w}"),
        "mean_y": expr(f"{y} / {w}"),
        "spread": expr(f"{xx} - pow({x}, 2) / {w}"),
        "covariance": expr(f"{xy} - {x} * {y} / {w}"),
    }


def fit_trends(series: DataFrame, cutoff: str) -> DataFrame:
    """Fit a hyperbolic trend for every well that produced in the month before the cutoff.

    Recent months get the most weight, and iteratively reweighted least squares downweights outliers
    such as downtime. Slopes from short histories are shrunk toward the slope of the well's cohort:
    either all new wells or all older wells.
    """
    age = month_ordinal(cutoff) - 1 - month_number("production_month")
    month_weight = when(col("month_index") == 0, FIRST_MONTH_WEIGHT).otherwise(1.0)
    points = (
        series.filter(in_month_range("production_month", end=cutoff))
        .filter(finite_or_null("boe_per_day").isNotNull())
        .withColumn("age", age)
        .withColumn("idle_months", F.min("age").over(Window.partitionBy("well_id")))
        .filter("idle_months = 0")
        .withColumn("base_weight", F.pow(RECENCY_DECAY, "age") * month_weight)
        .withColumns(
            {"x": hyperbolic_time(col("month_index")), "y": log("boe_per_day")}
        )
        .withColumn("w", col("base_weight"))
    )
    scaled_residual = (
        expr("y - mean_y - covariance / (spread + 1e-9) * (x - mean_x)") / OUTLIER_SCALE
    )
    for _ in range(REFIT_ITERATIONS):
        points = points.withColumns(_weighted_moments("OVER (PARTITION BY well_id)"))
        points = points.withColumn(
            "w", col("base_weight") / (1 + scaled_residual * scaled_residual)
        )
    well_stats = checkpoint(
        points.groupBy("well_id", "is_new_well").agg(
            count("*").alias("points"),
            F.max("month_index").alias("last_index"),
            max_by("boe_per_day", "month_index").alias("last_boe_per_day"),
            *(moment.alias(name) for name, moment in _weighted_moments().items()),
        )
    )
    cohort_slopes = well_stats.groupBy("is_new_well").agg(
        expr(
            f"round(sum(covariance) / (sum(spread) + {COHORT_WEIGHT}D), 6) AS cohort_slope"
        )
    )
    slope_expr = (
        f"(covariance + {COHORT_WEIGHT}D * cohort_slope) / (spread + {COHORT_WEIGHT}D)"
    )
    return well_stats.join(broadcast(cohort_slopes), "is_new_well").withColumn(
        "slope", expr(f"least({slope_expr}, 0D)")
    )


def project_trends(trends: DataFrame, cutoff: str, horizon: int) -> DataFrame:
    """Expand each trend to one row per forecast month and add ``forecast_boe_per_day``."""
    months_ahead = month_number("production_month") - (month_ordinal(cutoff) - 1)
    forecast_time = hyperbolic_time(col("last_index") + months_ahead)
    rate = exp(col("mean_y") + col("slope") * (forecast_time - col("mean_x")))
    forecast_months = trends.withColumn(
        "production_month", explode_forecast_months(cutoff, horizon)
    )
    return forecast_months.withColumn("forecast_boe_per_day", rate)


def forecast_well_production(series: DataFrame, cutoff: str, horizon: int) -> DataFrame:
    """Return the forecast, last observed and actual rates of producing wells.

    Only wells with at least ``MIN_POINTS`` producing months before the cutoff are included.
    """
    series = checkpoint(series.drop("running_boe"))
    trends = fit_trends(series, cutoff).filter(col("points") >= MIN_POINTS)
    actuals = series.filter(
        in_month_range("production_month", start=cutoff)
    ).selectExpr(*WELL_MONTH_KEYS, "boe_per_day AS actual_boe_per_day")
    return (
        project_trends(trends, cutoff, horizon)
        .select(*WELL_MONTH_KEYS, "forecast_boe_per_day", "last_boe_per_day")
        .join(actuals, list(WELL_MONTH_KEYS), "left")
    )

"""Per-well rate histories, decline curve fitting and remaining reserve estimates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wellspark.functions import arps
from wellspark.functions.digests import row_digest
from wellspark.functions.months import month_number, month_ordinal
from wellspark.functions.numeric import exact_sum, first_match, round_half_away
from wellspark.functions.units import DAYS_PER_MONTH, boe
from wellspark.operators.cleaning import normalize_well_reports
from wellspark.sources.schemas import (
    HYDROCARBON_MEASURES,
    LIQUID_MEASURES,
    SOURCE_SCHEMAS,
)

# First month in the dataset. Wells already reporting by then have an unknown, earlier drill date.
HISTORY_START = "2024-01"

# Minimum number of producing months required to fit a curve.
MIN_POINTS = 6


@dataclass(frozen=True)
class ReserveRules:
    """Thresholds that determine a well's economic life and idle status.

    A well becomes uneconomic at ``economic_limit`` BOE per day. Fitted curves can flatten
    indefinitely but real wells do not, so ``terminal_decline`` sets the minimum annual decline in
    projections. A well is idle if it has not produced in the last ``idle_months`` months.
    """

    economic_limit: float = 1.0
    terminal_decline: float = 0.08
    idle_months: int = 3

    def __post_init__(self) -> None:
        if (
            self.economic_limit <= 0
            or not 0 < self.terminal_decline < 1
            or self.idle_months < 1
        ):
            raise ValueError(
                "The limit and months must be positive, and the decline within (0, 1)"
            )


def compute_monthly_boe(reports: DataFrame) -> DataFrame:
    """Compute ``boe`` per well and reported month.

    Exact duplicates are dropped because a report filed twice would appear as a production spike.
    Distinct reports for the same month are summed.
    """
    digest = row_digest(SOURCE_SCHEMAS["ngl_volumes"].names)
    deduped = reports.select(
        "WellID", "ProductionMonth", *HYDROCARBON_MEASURES, *digest
    ).distinct()
    return (
        normalize_well_reports(deduped, HYDROCARBON_MEASURES)
        .groupBy("well_id", "production_month")
        .agg(
            boe(
                exact_sum(LIQUID_MEASURES), exact_sum("GasProduction", default=0)
            ).alias("boe")
        )
    )


def build_boe_series(
    reports: DataFrame, history_start: str = HISTORY_START
) -> DataFrame:
    """Aggregate well reports to monthly BOE and apply ``build_rate_series``."""
    return build_rate_series(compute_monthly_boe(reports), history_start)


def build_rate_series(
    monthly_boe: DataFrame, history_start: str = HISTORY_START
) -> DataFrame:
    """Return each well's daily rate per producing month, indexed from its first producing month."""
    running_window = (
        Window.partitionBy("well_id")
        .orderBy("production_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    month = month_number("production_month")
    return (
        monthly_boe.withColumn(
            "is_new_well",
            F.min("production_month").over(running_window) > history_start,
        )
        .filter("boe > 0")
        .select(
            "well_id",
            "production_month",
            (month - F.min(month).over(running_window)).alias("month_index"),
            (col("boe") / DAYS_PER_MONTH).alias("boe_per_day"),
            F.sum("boe").over(running_window).alias("running_boe"),
            "is_new_well",
        )
    )


def collect_rate_histories(
    series: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Collect each well's ``months``, ``rates`` and ``log_rates`` arrays, plus its ``last_month``.

    Wells with fewer than ``min_points`` points are dropped.
    """
    point = struct("month_index", "boe_per_day", log("boe_per_day").alias("log_rate"))
    return (
        series.groupBy("well_id")
        .agg(
            sort_array(collect_list(point)).alias("points"),
            F.max("production_month").alias("last_month"),
        )
        .filter(size("points") >= min_points)
        .selectExpr(
            "well_id",
            "points.month_index AS months",
            "points.boe_per_day AS rates",
            "points.log_rate AS log_rates",
            "last_month",
        )
    )


def fit_exponential_decline(
    series: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Fit a least-squares line to each well's log rates and project the rate 12 months ahead."""
    log_rate = log("boe_per_day")
    well_window = Window.partitionBy("well_id")
    with_coefficients = series.withColumns(
        {
            "intercept": regr_intercept(log_rate, "month_index").over(well_window),
            "slope": regr_slope(log_rate, "month_index").over(well_window),
        }
    )
    residual = log_rate - expr("intercept + slope * month_index")
    return (
        with_coefficients.groupBy("well_id", "intercept", "slope")
        .agg(
            count("*").alias("points"),
            exp("intercept").alias("initial_rate"),
            round_half_away(-col("slope"), 6).alias("monthly_decline"),
            round_half_away(sqrt(avg(residual * residual)), 6).alias("rmse_log"),
            expr(
                "exp(intercept + slope * (max(month_index) + 12)) AS rate_in_12_months"
            ),
        )
        .filter(col("points") >= min_points)
        .drop("intercept", "slope")
    )


def arps_decline_fit(series: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Fit the Arps curve ``qi / (1 + b * di * t) ** (1 / b)`` per well, minimizing log-rate error.

    ``t`` is the month index. ``last_index`` is the last index included in the fit, and
    ``last_month`` is the corresponding production month.
    """
    histories = collect_rate_histories(series, min_points).selectExpr(
        "well_id",
        "months",
        "log_rates",
        "element_at(months, -1) AS last_index",
        "last_month",
    )
    return histories.mapInArrow(arps.fit_batches, arps.FIT_SCHEMA)


def _exprel(x: Column) -> Column:
    """Return ``(e^x - 1) / x``, or its limit of 1 at 0, so one formula covers all Arps exponents."""
    return coalesce(try_divide(expm1(x), x), lit(1.0))


def _log_rate_decline(months: Column) -> Column:
    """Return the cumulative drop in a fitted curve's log rate at the given month index."""
    exponential_drop = col("di") * months
    return coalesce(
        try_divide(log1p(col("b") * exponential_drop), "b"), exponential_drop
    )


def fitted_trend() -> Column:
    """Return a fitted curve's relative rate change over the 12 months ending at ``last_index``.

    Wells with less than a year of history use the curve's first 12 months.
    """
    start = greatest(col("last_index") - 12, lit(0))
    return round_half_away(
        expm1(_log_rate_decline(start) - _log_rate_decline(start + 12)), 3
    )


def estimate_remaining_reserves(
    fits: DataFrame, as_of: str | None = None, rules: ReserveRules = ReserveRules()
) -> DataFrame:
    """Estimate each fitted well's remaining months and BOE from ``as_of`` to the economic limit.

    All wells are valued as of the same month, which defaults to the latest production month in
    ``fits``. Each well follows its curve until the decline slows to the terminal rate, then
    declines exponentially at that rate. ``status`` is ``producing``, or ``idle`` or ``uneconomic``
    for wells with no remaining reserves.
    """
    latest_month = fits.agg(F.max("last_month")).first()[0]
    as_of = as_of or latest_month or HISTORY_START
    if latest_month and as_of < latest_month:
        raise ValueError(
            f"Curves fitted up to {latest_month} cannot be valued as of {as_of}"
        )
    months_idle = month_ordinal(as_of) - month_number("last_month")
    is_idle = months_idle >= rules.idle_months
    as_of_index = col("last_index") + months_idle
    min_decline = -math.log1p(-rules.terminal_decline) / 12
    rate, decline, total_drop, arps_drop, b = map(
        col, ("current_rate", "monthly_decline", "fall", "curved_fall", "b")
    )
    fitted_rate = col("qi") * exp(-_log_rate_decline(as_of_index))
    fitted_decline = col("di") / (1 + b * col("di") * as_of_index)
    # "fall" is the total drop in log rate to the economic limit. "curved_fall" is the portion on
    # the Arps curve, before terminal decline begins.
    projected = (
        fits.withColumn("current_rate", when(is_idle, 0.0).otherwise(fitted_rate))
        .withColumn("monthly_decline", greatest(fitted_decline, lit(min_decline)))
        .withColumn("fall", log(greatest(rate / rules.economic_limit, lit(1.0))))
        .withColumn(
            "curved_fall", least(total_drop, try_divide(log(decline / min_decline), b))
        )
    )
    remaining_months = (
        arps_drop * _exprel(b * arps_drop) / decline
        + (total_drop - arps_drop) / min_decline
    )
    months_at_current_rate = (
        arps_drop * _exprel((b - 1) * arps_drop) / decline
        + (exp(-arps_drop) - exp(-total_drop)) / min_decline
    )
    return projected.select(
        "well_id",
        lit(as_of).alias("as_of_month"),
        first_match(
            [(is_idle, "idle"), (total_drop == 0, "uneconomic")], "producing"
        ).alias("status"),
        "current_rate",
        "monthly_decline",
        remaining_months.alias("remaining_months"),
        (rate * months_at_current_rate * DAYS_PER_MONTH).alias("remaining_boe"),
    )

"""Decline curve analysis jobs: rate series, curve fits, type curves, forecasts and analog wells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.functions.months import shift_month
from wellspark.operators import (
    analogs,
    decline,
    forecasting,
    formation_outlook,
    royalty_outlook,
    scoring,
    type_curves,
)
from wellspark.operators.decline import ReserveRules
from wellspark.operators.production import filter_months
from wellspark.operators.scoring import ScoringRules
from wellspark.operators.screening import ScreenCriteria
from wellspark.operators.wells import get_well_formations
from wellspark.plans.royalties import ROYALTY_TABLES
from wellspark.plans.scoring import compute_score_components, load_scoring_inputs
from wellspark.plans.screening import shortlist
from wellspark.session import run_concurrently
from wellspark.sources.catalog import TargetSchema
from wellspark.sources.reader import load_table, load_tables
from wellspark.sources.workspace import checkpoint

FITS_TABLE = "arps_decline_fit"


def _load_series_and_formations(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    reports, formation_codes = load_tables(
        spark, source, "ngl_volumes", "formation_codes"
    )
    return decline.build_boe_series(reports), get_well_formations(
        reports, formation_codes
    )


def _publish_fits(spark: SparkSession, source: str, schema: str | None) -> DataFrame:
    fits = decline.arps_decline_fit(well_boe_series(spark, source))
    return TargetSchema(spark, schema).publish(FITS_TABLE, fits)


def _load_new_well_months(spark: SparkSession, source: str) -> DataFrame:
    return type_curves.new_well_months(*_load_series_and_formations(spark, source))


def _load_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    return analogs.fingerprints(*_load_series_and_formations(spark, source))


def well_boe_series(spark: SparkSession, source: str) -> DataFrame:
    """Return each well's monthly BOE rate, indexed from its first producing month."""
    return decline.build_boe_series(load_table(spark, source, "ngl_volumes"))


def exponential_decline_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit an exponential decline (initial rate and constant monthly decline) to each well."""
    return decline.fit_exponential_decline(well_boe_series(spark, source))


def arps_decline_fit(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Fit an Arps curve to each well and publish the parameters as ``arps_decline_fit``.

    The published table also has ``last_index`` and ``last_month``, which anchor each curve to a
    calendar month.
    """
    return _publish_fits(spark, source, schema).drop("last_index", "last_month")


def decline_aware_scores(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    rules: ScoringRules = ScoringRules(),
    published: bool = False,
) -> DataFrame:
    """Return each deal score alongside a variant that takes decline from the well's Arps fit.

    The fits are computed and published first. If ``published`` is set, the last published fits
    are read from the source instead.
    """

    def get_fits() -> DataFrame:
        if published:
            return load_table(spark, source, FITS_TABLE)
        return _publish_fits(spark, source, schema)

    inputs = load_scoring_inputs(spark, source)
    scores, fits = run_concurrently(
        spark, lambda: compute_score_components(inputs, rules), get_fits
    )
    return scoring.compute_decline_aware_scores(scores, fits, rules)


def remaining_reserves(
    spark: SparkSession,
    source: str,
    as_of: str | None = None,
    rules: ReserveRules = ReserveRules(),
    published: bool = False,
) -> DataFrame:
    """Estimate each fitted well's remaining months and BOE from ``as_of`` to its economic limit.

    Curves are fitted to the reports up to and including ``as_of``. If ``published`` is set, they
    are read from the source instead.
    """
    if published:
        return decline.estimate_remaining_reserves(
            load_table(spark, source, FITS_TABLE), as_of, rules
        )
    reports = load_table(spark, source, "ngl_volumes")
    training_reports = filter_months(
        reports, end=shift_month(as_of, 1) if as_of else None
    )
    fits = checkpoint(
        decline.arps_decline_fit(decline.build_boe_series(training_reports))
    )
    return decline.estimate_remaining_reserves(fits, as_of, rules)


def formation_type_curves(spark: SparkSession, source: str) -> DataFrame:
    """Build a type curve per formation from the first 24 months of its new wells' rates."""
    return type_curves.build_formation_type_curves(_load_new_well_months(spark, source))


def wells_versus_type_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compare each new well's production to its formation's median type curve."""
    return type_curves.compare_wells_to_type_curve(_load_new_well_months(spark, source))


def new_well_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast production for a new well in each formation, with an 80% prediction interval."""
    return type_curves.forecast_new_wells(_load_new_well_months(spark, source))


def well_production_forecast(
    spark: SparkSession, source: str, cutoff: str = "2025-07", horizon: int = 6
) -> DataFrame:
    """Forecast each producing well's rate from ``cutoff`` onward, alongside the actuals."""
    return forecasting.forecast_well_production(
        well_boe_series(spark, source), cutoff, horizon
    )


def formation_production_forecast(
    spark: SparkSession, source: str, cutoff: str | None = None, horizon: int = 24
) -> DataFrame:
    """Forecast total monthly BOE per formation, with an 80% prediction interval.

    The forecast starts at ``cutoff``, and reports from that month onward are held out. Without a
    cutoff, it starts after the latest reported month.
    """
    reports, formation_codes = load_tables(
        spark, source, "ngl_volumes", "formation_codes"
    )
    training_reports = filter_months(reports, end=cutoff)
    monthly_totals = formation_outlook.aggregate_formation_months(
        decline.compute_monthly_boe(training_reports),
        get_well_formations(training_reports, formation_codes),
    )
    origin = shift_month(cutoff, -1) if cutoff else None
    return formation_outlook.forecast_formation_production(
        monthly_totals, horizon, origin
    )


def royalty_forecast(
    spark: SparkSession, source: str, cutoff: str = "2025-07", horizon: int = 6
) -> DataFrame:
    """Forecast each operator's royalty from ``cutoff`` onward, alongside the actuals."""
    tables = load_tables(spark, source, *ROYALTY_TABLES)
    return royalty_outlook.forecast_royalties(*tables, cutoff, horizon)


def comparable_wells(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Find each well's approximate nearest neighbors by early production within its formation."""
    return analogs.find_approx_analogs(_load_fingerprints(spark, source), k)


def shortlist_analogs(
    spark: SparkSession,
    source: str,
    criteria: ScreenCriteria = ScreenCriteria(),
    k: int = 10,
    published: bool = False,
) -> DataFrame:
    """Find each shortlisted well's nearest analogs, with their producing life and performance."""
    target_wells, fingerprints = run_concurrently(
        spark,
        lambda: shortlist(spark, source, criteria, published),
        lambda: _load_fingerprints(spark, source),
    )
    return analogs.find_exact_analogs(target_wells, fingerprints, k)

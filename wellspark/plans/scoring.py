"""Scoring jobs: build the scored table and break down its scores."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import metrics, scoring
from wellspark.operators.emissions import build_facility_emissions, emissions_intensity
from wellspark.operators.facilities import (
    get_facility_versions,
    build_geocoded_facilities,
)
from wellspark.operators.metrics import Economics, MetricWindows
from wellspark.operators.scoring import (
    RANKED_METRICS,
    WEIGHT_SCENARIOS,
    ScoringRules,
    ScoreWeights,
)
from wellspark.session import run_concurrently
from wellspark.sources.catalog import TargetSchema
from wellspark.sources.reader import load_table, load_tables
from wellspark.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

SCORED_TABLE = "gold_deal_screener"
REPORT_TABLES = ("volumetrics", "ngl_volumes")
SCORING_TABLES = (*REPORT_TABLES, "field_codes", "formation_codes", "region_boxes")


class HistorySummary(NamedTuple):
    """Pre-aggregated scoring inputs for a set of complete months. Empty by default."""

    wells: DataFrame | None = None
    facilities: DataFrame | None = None
    emissions: DataFrame | None = None


def load_scoring_inputs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Load the report and lookup tables used for scoring, keyed by table name."""
    return dict(zip(SCORING_TABLES, load_tables(spark, source, *SCORING_TABLES)))


def summarize_history(
    reports: Mapping[str, DataFrame], rules: ScoringRules
) -> HistorySummary:
    """Pre-aggregate complete months of reports for reuse across scoring runs with the same rules."""
    volumetrics = reports["volumetrics"]
    summaries = run_concurrently(
        volumetrics.sparkSession,
        lambda: checkpoint(
            scoring.preaggregate_profiles(reports["ngl_volumes"], rules.windows)
        ),
        lambda: checkpoint(get_facility_versions(volumetrics)),
        lambda: checkpoint(build_facility_emissions(volumetrics)),
    )
    return HistorySummary(*summaries)


def _build_wells_and_facilities(
    inputs: Mapping[str, DataFrame],
    rules: ScoringRules,
    history: HistorySummary = HistorySummary(),
) -> tuple[DataFrame, DataFrame]:
    code_lookups = inputs["field_codes"], inputs["formation_codes"]
    return (
        scoring.build_well_profiles(
            inputs["ngl_volumes"], *code_lookups, rules.windows, history.wells
        ),
        build_geocoded_facilities(
            inputs["volumetrics"], inputs["region_boxes"], history.facilities
        ),
    )


def _build_candidate_wells(
    inputs: Mapping[str, DataFrame],
    rules: ScoringRules,
    history: HistorySummary = HistorySummary(),
) -> DataFrame:
    return scoring.select_candidate_wells(
        *_build_wells_and_facilities(inputs, rules, history), rules
    )


def compute_score_components(
    inputs: Mapping[str, DataFrame],
    rules: ScoringRules,
    history: HistorySummary = HistorySummary(),
) -> DataFrame:
    """Compute the deal score, ranks and seller motivation for each eligible well in ``inputs``."""
    return scoring.deal_score(_build_candidate_wells(inputs, rules, history), rules)


def _intensity(
    inputs: Mapping[str, DataFrame], history: HistorySummary = HistorySummary()
) -> DataFrame:
    monthly_emissions = build_facility_emissions(inputs["volumetrics"])
    if history.emissions is not None:
        monthly_emissions = monthly_emissions.unionByName(history.emissions)
    return emissions_intensity(monthly_emissions)


def score_reports(
    inputs: Mapping[str, DataFrame],
    rules: ScoringRules,
    history: HistorySummary = HistorySummary(),
) -> DataFrame:
    """Build the full scored table from ``inputs``, computing scores and emissions concurrently.

    Months in ``history`` are included too, and must be excluded from ``inputs`` to avoid double
    counting.
    """
    scores, intensity = run_concurrently(
        inputs["volumetrics"].sparkSession,
        lambda: compute_score_components(inputs, rules, history),
        lambda: checkpoint(_intensity(inputs, history)),
    )
    return scoring.build_scored_table(scores, intensity)


def _publish(scored: DataFrame, schema: str | None) -> DataFrame:
    target = TargetSchema(scored.sparkSession, schema)
    stored = target.publish(SCORED_TABLE, scored)
    logger.info(
        "Published %s.%s with %d wells", target.name, SCORED_TABLE, stored.count()
    )
    return stored


def eligible_wells(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return the wells eligible for scoring, with all of the score's input columns."""
    return _build_candidate_wells(load_scoring_inputs(spark, source), rules)


def eligibility_funnel(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Summarize the wells and production excluded from scoring, by operator and reason."""
    wells, facilities = _build_wells_and_facilities(
        load_scoring_inputs(spark, source), rules
    )
    return scoring.build_eligibility_funnel(wells, facilities, rules)


def scored_wells(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """Compute the scored table for downstream jobs from the reports, without publishing it.

    If ``published`` is set, read the last published table from the source instead. It may be stale.
    """
    if published:
        return load_table(spark, source, SCORED_TABLE)
    inputs = load_scoring_inputs(spark, source)
    return scoring.build_scored_table(
        compute_score_components(inputs, ScoringRules()), _intensity(inputs)
    )


def deal_screener(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Score every eligible well as an acquisition target and publish ``gold_deal_screener``."""
    return _publish(score_reports(load_scoring_inputs(spark, source), rules), schema)


def score_stored_tables(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Publish ``gold_deal_screener`` from ready-made well, facility and emissions tables."""
    tables = load_tables(
        spark, source, "wells", "facilities", "ngl_volumes", "facility_emissions"
    )
    return _publish(scoring.deal_screener(*tables, rules), schema)


def recent_averages(
    spark: SparkSession, source: str, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute mean monthly volumes for wells in the recent window, scanning only those months."""
    return metrics.compute_recent_averages(
        load_table(spark, source, "ngl_volumes"), windows
    )


def early_averages(
    spark: SparkSession, source: str, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute mean monthly volumes for wells in the early window, scanning only those months."""
    return metrics.compute_early_averages(
        load_table(spark, source, "ngl_volumes"), windows
    )


def well_window_averages(
    spark: SparkSession, source: str, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Compute each well's mean monthly volumes in the recent and early windows."""
    return metrics.compute_window_averages(
        load_table(spark, source, "ngl_volumes"), windows
    )


def well_metrics(
    spark: SparkSession,
    source: str,
    windows: MetricWindows = MetricWindows(),
    economics: Economics = Economics(),
) -> DataFrame:
    """Compute rate, liquids cut, water cut, trend and netback for all wells, eligible or not."""
    wells = metrics.compute_totals_and_averages(
        load_table(spark, source, "ngl_volumes"), windows
    )
    return metrics.add_well_metrics(wells, economics).select(
        "well_id",
        "cum_boe",
        "recent_boe_monthly",
        "recent_boe_per_day",
        "liquids_cut",
        "water_cut",
        "production_trend_pct",
        "netback_cad_per_boe",
    )


def deal_score_breakdown(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each deal score with its components: the three ranks and seller motivation."""
    return compute_score_components(load_scoring_inputs(spark, source), rules).select(
        "well_id", *RANKED_METRICS, "declining", "seller_motivation", "deal_score"
    )


def approx_deal_scores(
    spark: SparkSession, source: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Compute deal scores from approximate percentile ranks, each within 0.005 of the exact rank."""
    return scoring.add_approx_deal_score(
        eligible_wells(spark, source, rules), rules
    ).select("well_id", *RANKED_METRICS, "seller_motivation", "approx_score")


def score_weight_sensitivity(
    spark: SparkSession,
    source: str,
    weightings: Mapping[str, ScoreWeights] = WEIGHT_SCENARIOS,
) -> DataFrame:
    """Compare each well's score and rank across weight scenarios, using the first as the baseline."""
    return scoring.compute_weight_sensitivity(
        deal_score_breakdown(spark, source), weightings
    )

"""Score wells as acquisition targets.

The score (0 to 100) is a weighted sum of a well's percent ranks among all eligible wells by liquids
cut, production rate and netback, and its operator's estimated motivation to sell.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wellspark.functions.numeric import (
    ExactMean,
    exact_sum,
    finite_or_null,
    first_match,
    round_half_away,
)
from wellspark.operators import metrics
from wellspark.operators.companies import operator_size_bucket, count_wells_by_operator
from wellspark.operators.decline import fitted_trend
from wellspark.operators.emissions import emissions_intensity
from wellspark.operators.joins import broadcast_if_small, splittable
from wellspark.operators.metrics import Economics, MetricWindows
from wellspark.operators.ranking import (
    approx_percent_ranks,
    percent_ranks,
    with_descending_ranks,
)
from wellspark.operators.wells import (
    FLUID_TOTALS,
    classify_formations,
    summarize_wells,
    preaggregate_well_reports,
)
from wellspark.session import run_concurrently
from wellspark.sources.schemas import NUMBER, PREBUILT_SCHEMAS
from wellspark.sources.workspace import checkpoint, materialize

SCORED_COLUMNS = """
    well_id facility_id facility_name operator_baid operator_name field_display_name pool_name
    area_name formation first_production_month last_production_month active_months
    latitude longitude region facility_type
    total_oil_m3 total_gas_e3m3 total_condensate_m3 total_water_m3 cum_boe
    recent_oil_m3 recent_gas_e3m3 recent_cond_m3 recent_water_m3 recent_boe_monthly
    recent_boe_per_day liquids_cut water_cut production_trend_pct emissions_intensity
    operator_well_count operator_size_bucket netback_cad_per_boe deal_score
""".split()
SCORING_ADDED_COLUMNS = ("emissions_intensity", "deal_score")

# Maps each rank column in the score to the rounded metric it is computed from.
RANKED_METRICS = {
    "liquids_rank": "liquids_cut",
    "scale_rank": "recent_boe_per_day",
    "netback_rank": "netback_cad_per_boe",
}

# Seller motivation for a (steady, declining) well, keyed by exclusive upper bound on operator size.
MOTIVATION_BY_SIZE = {30: (0.65, 1.00), 100: (0.35, 0.55)}
DEFAULT_MOTIVATION = (0.05, 0.20)

# A well is declining if its production trend is below this fraction.
DECLINE_THRESHOLD = -0.1


@dataclass(frozen=True)
class ScoreWeights:
    """Maximum points for each score component."""

    liquids: float = 35.0
    motivation: float = 25.0
    scale: float = 20.0
    netback: float = 20.0

    def score(self, netback_rank: str = "netback_rank") -> Column:
        """Return the weighted sum of the three ranks and seller motivation, to one decimal."""
        weighted_sum = (
            col("liquids_rank") * self.liquids
            + col("seller_motivation") * self.motivation
            + col("scale_rank") * self.scale
            + col(netback_rank) * self.netback
        )
        return round_half_away(weighted_sum, 1)


# Default weight scenarios for the sensitivity report.
WEIGHT_SCENARIOS = {
    "base": ScoreWeights(),
    "equal": ScoreWeights(25, 25, 25, 25),
    "seller": ScoreWeights(20, 50, 15, 15),
    "scale": ScoreWeights(20, 15, 50, 15),
}


@dataclass(frozen=True)
class ScoringRules:
    """Configurable scoring parameters."""

    windows: MetricWindows = MetricWindows()
    economics: Economics = Economics()
    weights: ScoreWeights = ScoreWeights()
    min_recent_reports: int = 3
    declining_below: float = DECLINE_THRESHOLD


def _window_aggregate_specs(
    windows: MetricWindows,
) -> tuple[list[ExactMean], dict[str, str]]:
    return windows.recent_means + windows.early_means, {
        "recent_months": windows.is_recent
    }


def preaggregate_profiles(
    reports: DataFrame, windows: MetricWindows = MetricWindows()
) -> DataFrame:
    """Pre-aggregate reports to a few rows per well, for use as ``prior_aggregates`` in profiles."""
    return preaggregate_well_reports(
        reports, FLUID_TOTALS, *_window_aggregate_specs(windows)
    )


def build_well_profiles(
    reports: DataFrame,
    field_codes: DataFrame,
    formation_codes: DataFrame,
    windows: MetricWindows = MetricWindows(),
    prior_aggregates: DataFrame | None = None,
) -> DataFrame:
    """Compute each well's attributes, formation, fluid totals and window means in a single pass."""
    wells = summarize_wells(
        reports,
        field_codes,
        FLUID_TOTALS,
        *_window_aggregate_specs(windows),
        prior_aggregates,
    )
    return classify_formations(wells.drop("reported_months"), formation_codes)


def attach_recent(wells: DataFrame, recent: DataFrame) -> DataFrame:
    """Left join the recent-window means, which are null for wells that no longer report."""
    return wells.join(recent, "well_id", "left")


def attach_early(wells: DataFrame, early: DataFrame) -> DataFrame:
    """Left join the early-window means, which are null for wells that started later."""
    return wells.join(early, "well_id", "left")


def attach_facility(wells: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join facility locations, dropping wells whose facility is unknown."""
    return wells.join(locations, "facility_id")


def attach_emissions(wells: DataFrame, intensity: DataFrame) -> DataFrame:
    """Left join the facility-level ``emissions_intensity`` onto each well."""
    facility_intensity = splittable(
        intensity.select("facility_id", "emissions_intensity"), "facility_id"
    )
    return wells.join(facility_intensity, "facility_id", "left")


def attach_operator_size(wells: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the operator's well count and size bucket."""
    return operator_size_bucket(
        wells.join(broadcast_if_small(counts), "operator_baid", "left")
    )


def _eligibility_conditions(min_recent_reports: int) -> dict[str, Column]:
    """Return the conditions a well must meet to be scored, keyed by failure reason."""
    return {
        "no_formation": isnotnull("formation"),
        "no_location": isnotnull("latitude") & isnotnull("longitude"),
        "few_recent_reports": col("recent_months") >= min_recent_reports,
        "not_producing": col("recent_boe") > 0,
    }


def eligible_wells(wells: DataFrame, min_recent_reports: int = 3) -> DataFrame:
    """Filter to producing wells with a formation, coordinates and enough recent reports."""
    return wells.filter(
        reduce(and_, _eligibility_conditions(min_recent_reports).values())
    )


def build_eligibility_funnel(
    profiles: DataFrame, facilities: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Total wells and daily BOE by operator and ``outcome``: scored, or the first failed check."""
    conditions = _eligibility_conditions(rules.min_recent_reports).items()
    outcome = first_match(
        ((~condition.eqNullSafe(True), reason) for reason, condition in conditions),
        "scored",
    )
    locations = splittable(
        facilities.select("facility_id", "latitude", "longitude"), "facility_id"
    )
    return (
        metrics.add_well_metrics(profiles, rules.economics)
        .join(locations, "facility_id", "left")
        .groupBy("operator_baid", outcome.alias("outcome"))
        .agg(
            count("*").alias("wells"),
            exact_sum("recent_boe_per_day").alias("boe_per_day"),
        )
    )


def seller_motivation(
    wells: DataFrame,
    declining_below: float = DECLINE_THRESHOLD,
    trend: str = "production_trend_pct",
) -> DataFrame:
    """Add ``declining`` and ``seller_motivation``, highest for small operators' declining wells."""
    is_declining = (col(trend) < declining_below).eqNullSafe(True)

    def select_by_trend(steady_value: float, declining_value: float) -> Column:
        return when(is_declining, declining_value).otherwise(steady_value)

    well_count = col("operator_well_count")
    cases = (
        (well_count < limit, select_by_trend(*values))
        for limit, values in MOTIVATION_BY_SIZE.items()
    )
    motivation = first_match(cases, select_by_trend(*DEFAULT_MOTIVATION))
    return wells.withColumns(
        {"declining": is_declining, "seller_motivation": motivation}
    )


def select_candidate_wells(
    profiles: DataFrame, facilities: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return eligible wells with their metrics, location and operator size.

    Operator size includes ineligible wells, so the profiles are read more than once. They are
    materialized as Parquet so that the counts and ranks each benefit from column pruning.
    """
    locations = facilities.select(
        "facility_id", "latitude", "longitude", "region", "facility_type"
    )
    wells, location_lookup = run_concurrently(
        profiles.sparkSession,
        lambda: materialize(
            metrics.add_well_metrics(profiles, rules.economics), "wells"
        ),
        lambda: broadcast_if_small(locations),
    )
    return (
        wells.transform(attach_facility, location_lookup)
        .transform(eligible_wells, rules.min_recent_reports)
        .transform(attach_operator_size, count_wells_by_operator(wells))
        .select(*(name for name in SCORED_COLUMNS if name not in SCORING_ADDED_COLUMNS))
    )


def deal_score(
    candidates: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add ``deal_score`` and its components: three exact percent ranks and seller motivation."""
    return (
        percent_ranks(candidates, RANKED_METRICS)
        .transform(seller_motivation, rules.declining_below)
        .withColumn("deal_score", rules.weights.score())
    )


def add_approx_deal_score(
    candidates: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add ``approx_score`` and its components, using approximate percent ranks."""
    return (
        approx_percent_ranks(candidates, RANKED_METRICS)
        .transform(seller_motivation, rules.declining_below)
        .withColumn("approx_score", rules.weights.score())
    )


def build_scored_table(scores: DataFrame, intensity: DataFrame) -> DataFrame:
    """Join facility emissions onto the scored wells and select the published columns.

    Emissions do not affect the score, so they are joined last. This lets Spark prune the join
    for reports that do not use them.
    """
    return attach_emissions(scores, intensity).select(*SCORED_COLUMNS)


def _sanitize_precomputed_table(df: DataFrame, table_name: str) -> DataFrame:
    """Drop columns that are not in the table's schema and replace non-finite numbers with null."""
    fields = (
        field for field in PREBUILT_SCHEMAS[table_name] if field.name in df.columns
    )
    return df.select(
        *(
            finite_or_null(f.name).alias(f.name) if f.dataType == NUMBER else f.name
            for f in fields
        )
    )


def deal_screener(
    wells: DataFrame,
    facilities: DataFrame,
    reports: DataFrame,
    emissions: DataFrame,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Build the scored table from precomputed well, facility and emissions tables.

    Only well reports in the recent and early windows are read. Non-finite numbers in the
    precomputed tables are treated as null; no other values are cleaned.
    """
    wells = _sanitize_precomputed_table(wells, "wells")
    facilities = _sanitize_precomputed_table(facilities, "facilities")
    emissions = _sanitize_precomputed_table(emissions, "facility_emissions")
    recent = metrics.compute_recent_averages(reports, rules.windows)
    early = metrics.compute_early_averages(reports, rules.windows)
    profiles = wells.transform(attach_recent, recent).transform(attach_early, early)
    scores = deal_score(select_candidate_wells(profiles, facilities, rules), rules)
    return build_scored_table(scores, emissions_intensity(emissions))


def compute_decline_aware_scores(
    scores: DataFrame, fits: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each well's ``deal_score`` alongside a score based on its fitted Arps decline trend.

    Wells without a fit fall back to the window-based trend and are flagged with ``uses_proxy``.
    """
    fit_columns = ("qi", "di", "b", "last_index")
    trend = coalesce(fitted_trend(), "production_trend_pct")
    return (
        scores.join(fits.select("well_id", *fit_columns), "well_id", "left")
        .withColumns({"uses_proxy": isnull("qi"), "fitted_trend": trend})
        .transform(seller_motivation, rules.declining_below, "fitted_trend")
        .select(
            "well_id",
            *fit_columns,
            "uses_proxy",
            "production_trend_pct",
            "fitted_trend",
            "seller_motivation",
            "deal_score",
            rules.weights.score().alias("decline_score"),
        )
    )


def compute_weight_sensitivity(
    components: DataFrame, scenarios: Mapping[str, ScoreWeights]
) -> DataFrame:
    """Compute each well's score and rank per weight scenario, and its rank gain over the first.

    ``components`` must contain the rank and motivation columns added by ``deal_score``.
    """
    indices = range(len(scenarios))
    score_columns = (
        w.score().alias(f"score_{i}") for i, w in enumerate(scenarios.values())
    )
    scored = checkpoint(components.select("well_id", *score_columns))
    ranked = with_descending_ranks(
        scored, {f"standing_{i}": f"score_{i}" for i in indices}
    )
    scenario_structs = (
        struct(
            lit(name).alias("weighting"),
            "well_id",
            expr(f"score_{i} AS score"),
            expr(f"standing_{i} AS standing"),
            expr(f"standing_0 - standing_{i} AS standing_gain"),
        )
        for i, name in enumerate(scenarios)
    )
    return ranked.select(inline(array(*scenario_structs)))


def diff_scores(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two versions of the scored table and classify each well's score change."""
    change_kind_sql = """CASE
        WHEN old_score IS NULL THEN 'entered'
        WHEN new_score IS NULL THEN 'left'
        WHEN score_change > 0 THEN 'up'
        WHEN score_change < 0 THEN 'down'
        ELSE 'same'
    END"""
    return (
        previous.selectExpr("well_id", "deal_score AS old_score")
        .join(
            current.selectExpr("well_id", "deal_score AS new_score"), "well_id", "full"
        )
        .withColumn("score_change", round_half_away(expr("new_score - old_score"), 1))
        .withColumn("change_kind", expr(change_kind_sql))
    )

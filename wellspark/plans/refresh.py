"""Schema refresh jobs: full rebuild and incremental monthly load."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wellspark.functions.numeric import exact_sum
from wellspark.operators import (
    companies,
    dashboard,
    emissions,
    facilities,
    scoring,
    wells,
)
from wellspark.operators.deliveries import changed_months
from wellspark.operators.production import filter_months
from wellspark.operators.quality import compute_table_stats
from wellspark.operators.scoring import ScoringRules
from wellspark.plans.scoring import (
    REPORT_TABLES,
    SCORED_TABLE,
    HistorySummary,
    score_reports,
    load_scoring_inputs,
    summarize_history,
)
from wellspark.session import run_concurrently, default_setting
from wellspark.sources.catalog import TargetSchema

logger = logging.getLogger(__name__)

# Column summed as a control total for each rebuilt table, to quickly check that two runs match.
CHECK_COLUMNS = {
    "facilities": "latitude",
    "operators": "total_oil_m3",
    "wells": "total_gas_e3m3",
    "facility_emissions": "total_emissions_volume",
    SCORED_TABLE: "deal_score",
    "summary_kpis": "wells_screened",
    "top_operators": "well_count",
    "top_formations": "well_count",
    "top_wells": "deal_score",
}

CHANGES_TABLE = "deal_score_changes"

# A task writes up to this many month partitions concurrently and falls back to sorting beyond that.
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_MONTH_WRITERS = 48


def rebuild_from_reports(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Publish the derived tables, scored table and dashboard datasets, and return stats for each.

    Each layer is built from the published upstream layer. If the job is interrupted, rerun it.
    """
    inputs = load_scoring_inputs(spark, source)
    volumetrics = inputs["volumetrics"]
    reports = inputs["ngl_volumes"]
    target = TargetSchema(spark, schema)
    all_wells = wells.build_wells(reports, inputs["field_codes"])
    derived = target.publish_all(
        {
            "facilities": facilities.build_geocoded_facilities(
                volumetrics, inputs["region_boxes"]
            ),
            "operators": companies.build_operators(volumetrics),
            "wells": wells.classify_formations(all_wells, inputs["formation_codes"]),
            "facility_emissions": emissions.build_facility_emissions(volumetrics),
        }
    )
    scored = target.publish(
        SCORED_TABLE,
        scoring.deal_screener(
            derived["wells"],
            derived["facilities"],
            reports,
            derived["facility_emissions"],
            rules,
        ),
    )
    datasets = target.publish_all(
        {
            "summary_kpis": dashboard.summary_kpis(scored),
            "top_operators": dashboard.top_operators(scored),
            "top_formations": dashboard.top_formations(scored),
            "top_wells": dashboard.top_wells(scored),
        }
    )
    return compute_table_stats(
        {**derived, SCORED_TABLE: scored, **datasets},
        lambda name: [exact_sum(CHECK_COLUMNS[name], default=0).alias("check_total")],
    )


def refresh_screener_monthly(
    spark: SparkSession,
    source: str,
    first_new_month: str = "2025-12",
    schema: str | None = None,
    rules: ScoringRules = ScoringRules(),
    allow_withdrawals: bool = False,
) -> DataFrame:
    """Ingest new months and late-arriving reports, rescore, and publish the score changes.

    Every month partition that differs from the source is overwritten, regardless of age. Months
    missing from the source are retained. Baseline scores for the months stored before
    ``first_new_month`` are saved to a separate table, which makes the job idempotent. Unchanged
    months are aggregated once and reused for both the baseline and the updated scores.

    Each month in the source must be complete. A month with fewer rows than are stored raises
    ``ValueError``, unless ``allow_withdrawals`` is set to confirm that reports were withdrawn.
    """
    inputs = load_scoring_inputs(spark, source)
    target = TargetSchema(spark, schema)
    baseline_table = f"deal_scores_before_{first_new_month.replace('-', '_')}"
    # For each table created by this run, the month before which it is known to match the source.
    backfilled_before = {}

    def load_baseline_months(name: str) -> DataFrame:
        stored = target.find(f"{name}_by_month")
        if stored is None:
            backfill = filter_months(inputs[name], end=first_new_month)
            stored = target.publish(
                f"{name}_by_month", backfill, "ProductionMonth", rebalance=False
            )
            backfilled_before[name] = first_new_month
        return filter_months(stored, end=first_new_month)

    @cache
    def get_row_count_deltas(name: str) -> dict[str, int]:
        """Return the change in row count for each month that the source adds or overwrites."""
        stored = target.read(f"{name}_by_month")
        source_and_stored = (
            filter_months(df, backfilled_before.get(name))
            for df in (inputs[name], stored)
        )
        return dict(changed_months(*source_and_stored).collect())

    def upsert_months(name: str) -> DataFrame:
        table = f"{name}_by_month"
        stored = target.find(table)
        if stored is None:
            return target.publish(
                table, inputs[name], "ProductionMonth", rebalance=False
            )
        changed = get_row_count_deltas(name)
        shrunk = sorted(month for month, row_delta in changed.items() if row_delta < 0)
        if shrunk and not allow_withdrawals:
            raise ValueError(
                f"The source has fewer {name} rows than are stored for {shrunk}"
            )
        if not changed:
            return stored
        logger.info("Storing %s for %s", name, ", ".join(sorted(changed)))
        updates = inputs[name].filter(col("ProductionMonth").isin(*changed))
        return target.replace_partitions(table, updates, "ProductionMonth")

    def is_revised(name: str) -> Column:
        """Return a predicate matching rows in baseline months that the source overwrites."""
        revised_months = (
            month
            for month in get_row_count_deltas(name)
            if month and month < first_new_month
        )
        return col("ProductionMonth").isin(*revised_months)

    def is_unchanged(name: str) -> Column:
        """Return a predicate matching rows in baseline months that the source leaves unchanged."""
        month = col("ProductionMonth")
        return month.isNotNull() & (month < first_new_month) & ~is_revised(name)

    def load_report_tables(load_fn: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        with default_setting(spark, MAX_FILE_WRITERS_SETTING, MAX_MONTH_WRITERS):
            stored = run_concurrently(
                spark, *(partial(load_fn, name) for name in REPORT_TABLES)
            )
        return dict(zip(REPORT_TABLES, stored))

    def publish_scores(
        load_fn: Callable[[str], DataFrame], history: HistorySummary
    ) -> DataFrame:
        scored = score_reports(inputs | load_report_tables(load_fn), rules, history)
        return target.publish(SCORED_TABLE, scored)

    baseline_scores = target.find(baseline_table)
    if baseline_scores is None:
        unchanged_reports = load_report_tables(
            lambda name: load_baseline_months(name).filter(is_unchanged(name))
        )
        history = summarize_history(unchanged_reports, rules)
        scores = publish_scores(
            lambda name: load_baseline_months(name).filter(is_revised(name)), history
        )
        baseline_scores = target.publish(
            baseline_table, scores.select("well_id", "deal_score")
        )
        updated_scores = publish_scores(
            lambda name: upsert_months(name).filter(~is_unchanged(name)), history
        )
    else:
        updated_scores = publish_scores(upsert_months, HistorySummary())
    return target.publish(
        CHANGES_TABLE, scoring.diff_scores(baseline_scores, updated_scores)
    )

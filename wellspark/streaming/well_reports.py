"""Incrementally update the cleaned reports, yield alerts and wells tables from well reports.

Reports can arrive out of order and arbitrarily late, so there is no watermark. State is kept in
the output tables rather than in the streaming state store, where it would grow without bound.
Each batch writes only its changes; ``compact`` then rewrites a table as a single snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    lit,
    struct,
)

from wellspark.functions.months import month_number, shift_month
from wellspark.functions.numeric import exact_sum
from wellspark.operators import wells, yields
from wellspark.operators.cleaning import clean_measures
from wellspark.operators.emissions import FACILITY_MONTH_KEYS
from wellspark.operators.yields import DriftRules
from wellspark.sources.schemas import NGL_MEASURES
from wellspark.sources.workspace import checkpoint
from wellspark.streaming.arrivals import run_available_now
from wellspark.streaming.merged_table import MergedTable, get_batch_months

ALERT_INPUT_COLUMNS = (
    "ProductionMonth",
    "ReportingFacilityID",
    "GasProduction",
    *NGL_MEASURES,
)
ALERT_COLUMNS = (
    "facility_id",
    "production_month",
    "ngl_yield",
    "baseline_yield",
    "drift",
)


def ingest_well_reports(stream: DataFrame, target: str) -> DataFrame:
    """Clean the measures of new reports, append them exactly once and return the updated table."""
    cleaned_df = clean_measures(stream)
    writer = cleaned_df.writeStream.format("parquet").partitionBy("ProductionMonth")
    run_available_now(
        stream.sparkSession, writer.option("path", f"{target}/data"), target
    )
    stored_df = stream.sparkSession.read.schema(cleaned_df.schema).parquet(
        f"{target}/data"
    )
    return stored_df.select(*cleaned_df.columns)


def summarize_ingestion(cleaned_df: DataFrame) -> DataFrame:
    """Return monthly row, well and malformed row counts, with gas, oil and condensate totals."""
    return cleaned_df.groupBy(col("ProductionMonth").alias("production_month")).agg(
        count("*").alias("row_count"),
        count_distinct("WellID").alias("well_count"),
        count_if(col("malformed_count") > 0).alias("malformed_rows"),
        exact_sum("GasProduction").alias("gas_e3m3"),
        exact_sum("OilProduction").alias("oil_m3"),
        exact_sum("CondensateProduction").alias("cond_m3"),
    )


def _evaluate_yield_drift(
    recovery_df: DataFrame, rules: DriftRules, batch_id: int
) -> DataFrame:
    drift_df = yields.detect_yield_drift(recovery_df, rules).select(
        *ALERT_COLUMNS, "alert"
    )
    return drift_df.withColumn("batch", lit(batch_id).cast("long"))


def _get_active_alerts(verdicts: DataFrame) -> DataFrame:
    """Return the facility-months whose latest evaluation raised an alert."""
    latest = F.max(
        struct("batch", *verdicts.drop(*FACILITY_MONTH_KEYS, "batch").columns)
    )
    latest_df = verdicts.groupBy(*FACILITY_MONTH_KEYS).agg(latest.alias("latest"))
    return latest_df.select(*FACILITY_MONTH_KEYS, "latest.*").filter("alert")


def _reevaluate_affected_months(
    recovery_df: DataFrame, updates_df: DataFrame, rules: DriftRules, batch_id: int
) -> DataFrame:
    """Re-evaluate each updated facility-month and the later months whose baseline includes it.

    A batch may cover every facility and Spark underestimates its size, so it is never broadcast.
    Both sort-merge joins reuse the shuffle by facility that the baselines already require.
    """
    month = month_number("production_month")
    changed_df = (
        updates_df.groupBy("facility_id")
        .agg(collect_set(month).alias("months"))
        .hint("merge")
    )
    is_affected = exists(
        "months", lambda m: month.between(m, m + rules.baseline_months)
    )
    drift_df = _evaluate_yield_drift(
        recovery_df.join(changed_df, "facility_id", "left_semi"), rules, batch_id
    )
    return drift_df.join(changed_df, "facility_id").filter(is_affected).drop("months")


def maintain_yield_alerts(
    stream: DataFrame,
    target: str,
    rules: DriftRules = DriftRules(),
    compact: bool = False,
) -> DataFrame:
    """Raise, update and clear yield alerts after each batch, and return the active alerts."""
    template_df = yields.compute_monthly_recovery(stream)
    recovery_table = MergedTable(f"{target}/recovery", template_df, yields.add_recovery)
    alerts_table = MergedTable(
        target, _evaluate_yield_drift(template_df, rules, 0), _get_active_alerts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(yields.compute_monthly_recovery(batch_df))
        if months := get_batch_months(updates_df):
            recovery_table.apply(batch_id, updates_df)
            start_month = shift_month(months[0], -rules.baseline_months)
            end_month = shift_month(months[-1], rules.baseline_months)
            recovery_df = recovery_table.read().filter(
                col("production_month").between(start_month, end_month)
            )
            alerts_table.apply(
                batch_id,
                _reevaluate_affected_months(recovery_df, updates_df, rules, batch_id),
            )

    # Column pruning does not propagate out of foreachBatch, so select the columns here.
    writer = stream.select(*ALERT_INPUT_COLUMNS).writeStream.foreachBatch(process_batch)
    run_available_now(stream.sparkSession, writer, target)
    if compact:
        recovery_table.compact()
        alerts_table.compact()
    return alerts_table.read().select(*ALERT_COLUMNS)


def merge_well_delivery(
    reports_df: DataFrame,
    delivery: str,
    field_codes_df: DataFrame,
    target: str,
    compact: bool = False,
) -> DataFrame:
    """Merge a named delivery of reports into the wells table and return the updated table.

    Earlier reports are not reprocessed, and a delivery name that was already merged is skipped.
    """
    updates_df = wells.summarize_wells(reports_df, field_codes_df)
    table = MergedTable(
        target, updates_df, lambda df: wells.merge_summaries(df, field_codes_df)
    )
    table.apply(delivery, updates_df)
    if compact:
        table.compact()
    return table.read().select(*wells.WELL_COLUMNS)

"""Incrementally update the monthly emissions and amended lines tables from facility reports.

Each batch writes only its own totals or lines. With ``compact``, the table is rewritten as a
single snapshot after the stream has caught up, which speeds up later reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import isnotnull

from wellspark.operators.amendments import (
    LINE_KEY,
    deduplicate_daily_submissions,
    get_latest_submissions,
    extract_submissions,
)
from wellspark.operators.emissions import (
    add_facility_emissions,
    build_facility_emissions,
)
from wellspark.operators.partitioning import repartition_by_keys
from wellspark.sources.workspace import checkpoint
from wellspark.streaming.arrivals import run_available_now
from wellspark.streaming.merged_table import (
    MergedTable,
    get_batch_months,
    observe_batch,
)

EMISSION_INPUT_COLUMNS = (
    "ProductionMonth",
    "ReportingFacilityID",
    "ActivityID",
    "ProductID",
    "Volume",
)


def maintain_facility_emissions(
    stream: DataFrame, target: str, compact: bool = False
) -> DataFrame:
    """Add each batch's gas volumes to the facility-month totals and return the updated table."""
    table = MergedTable(
        target, build_facility_emissions(stream), add_facility_emissions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        emissions_df = checkpoint(build_facility_emissions(batch_df))
        if get_batch_months(emissions_df):
            table.apply(batch_id, emissions_df)

    # Column pruning does not propagate out of foreachBatch, so select the columns here.
    writer = stream.select(*EMISSION_INPUT_COLUMNS).writeStream.foreachBatch(
        process_batch
    )
    run_available_now(stream.sparkSession, writer, target)
    if compact:
        table.compact()
    return table.read()


def _deduplicate_lines(df: DataFrame, row_count: int | None) -> DataFrame:
    return get_latest_submissions(repartition_by_keys(df, LINE_KEY, row_count))


def upsert_report_lines(
    stream: DataFrame, target: str, compact: bool = False
) -> DataFrame:
    """Upsert the latest submission of each report line and return the updated table.

    Lines without a facility ID have no key and are written unchanged to ``<target>/quarantine``.
    """
    lines_df = extract_submissions(stream)
    table = MergedTable(
        target,
        get_latest_submissions(lines_df),
        lambda df: _deduplicate_lines(df, table.stored_rows()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_key = isnotnull("facility_id")
        observation = Observation()
        batch_df = checkpoint(observe_batch(batch_df, observation, has_key))
        quarantine_df = batch_df.filter("facility_id IS NULL").select("unkeyed.*")
        quarantine_df.write.parquet(
            f"{target}/quarantine/batch={batch_id}", mode="overwrite"
        )
        if get_batch_months(observation):
            valid_df = repartition_by_keys(
                batch_df.filter(has_key), LINE_KEY, observation.get["rows"]
            )
            table.apply(
                batch_id,
                get_latest_submissions(deduplicate_daily_submissions(valid_df)),
            )

    run_available_now(
        stream.sparkSession, lines_df.writeStream.foreachBatch(process_batch), target
    )
    if compact:
        table.compact()
    return table.read()

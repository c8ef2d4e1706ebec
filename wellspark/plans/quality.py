"""Data quality jobs: validate the reports and quarantine invalid rows for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import cleaning, quality
from wellspark.session import run_concurrently
from wellspark.sources.catalog import TargetSchema
from wellspark.sources.reader import load_table, load_tables
from wellspark.sources.schemas import WELL_MEASURES, SourceError
from wellspark.sources.workspace import checkpoint

WELL_QUARANTINE_TABLE = "ngl_volumes_quarantine"
FACILITY_QUARANTINE_TABLE = "volumetrics_quarantine"


def clean_measures(
    spark: SparkSession, source: str, schema: str | None = None, strict: bool = False
) -> DataFrame:
    """Return all well reports with numeric measures, copying malformed ones to a quarantine table.

    If ``strict`` is set and any report is malformed, raise ``SourceError`` after writing the
    quarantine table.
    """
    reports = load_table(spark, source, "ngl_volumes")
    target = TargetSchema(spark, schema)
    quarantine = target.publish(
        WELL_QUARANTINE_TABLE, cleaning.find_malformed_reports(reports)
    )
    if strict and not quarantine.isEmpty():
        raise SourceError(
            f"Malformed measures in ngl_volumes: see {target.name}.{WELL_QUARANTINE_TABLE}"
        )
    return cleaning.clean_measures(reports).select(
        "WellID",
        "ReportingFacilityID",
        "ProductionMonth",
        *WELL_MEASURES,
        "malformed_count",
    )


def validate_volumetrics(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Count validation failures in the facility reports by month and quarantine the invalid rows."""
    volumetrics = load_table(spark, source, "volumetrics")
    target = TargetSchema(spark, schema)
    failure_counts, _ = run_concurrently(
        spark,
        lambda: checkpoint(quality.count_faults(volumetrics)),
        lambda: target.publish(
            FACILITY_QUARANTINE_TABLE, quality.find_faulty_lines(volumetrics)
        ),
    )
    return failure_counts


def key_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and orphaned foreign keys that an inner join would drop."""
    lookup_names = ("field_codes", "formation_codes", "well_costs", "par_prices")
    tables = load_tables(spark, source, "volumetrics", "ngl_volumes", *lookup_names)
    return quality.audit_referential_integrity(*tables)


def monthly_measure_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each well measure's counts and distribution by month to help detect bad loads."""
    return quality.profile_measures_by_month(load_table(spark, source, "ngl_volumes"))

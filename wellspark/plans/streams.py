"""Incremental jobs that process new report files.

``source`` is the landing directory, and ``target`` is the directory that holds the output table
and its checkpoint. Schedule each job with the same two directories on every run.
A file that cannot be processed fails the job; fix it in place and rerun.
Batches are stored separately and merged on read, so run with ``compact`` periodically.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from wellspark.sources.reader import load_table
from wellspark.sources.schemas import check_schema
from wellspark.streaming import facility_reports, well_reports
from wellspark.streaming.arrivals import resolve_stream_schema, read_file_stream


def _stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None
) -> DataFrame:
    return read_file_stream(
        spark, folder, resolve_stream_schema(spark, folder, table), files_per_batch
    )


def stream_ingest_well_reports(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append new well report files to the cleaned table and return its monthly summary."""
    stream = _stream(spark, source, "ngl_volumes", files_per_batch)
    return well_reports.summarize_ingestion(
        well_reports.ingest_well_reports(stream, target)
    )


def stream_yield_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Update the NGL yield alerts table from new well report files."""
    stream = _stream(spark, source, "ngl_volumes", files_per_batch)
    return well_reports.maintain_yield_alerts(stream, target, compact=compact)


def stream_facility_emissions(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Update the monthly emissions table from new facility report files."""
    stream = _stream(spark, source, "volumetrics", files_per_batch)
    return facility_reports.maintain_facility_emissions(stream, target, compact)


def upsert_amended_volumes(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert lines from new facility report files, so that amendments replace earlier lines."""
    stream = _stream(spark, source, "volumetrics", files_per_batch)
    return facility_reports.upsert_report_lines(stream, target, compact)


def incremental_wells_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    delivery: str,
    lookups: str,
    compact: bool = False,
) -> DataFrame:
    """Merge the well reports in ``<source>/<delivery>`` into the wells table.

    ``lookups`` is the directory or catalog schema that contains ``field_codes``.
    """
    delivery = posixpath.normpath(delivery).strip("/")
    reports_df = spark.read.parquet(f"{source}/{delivery}")
    check_schema("ngl_volumes", reports_df.schema)
    field_codes_df = load_table(spark, lookups, "field_codes")
    return well_reports.merge_well_delivery(
        reports_df, delivery, field_codes_df, target, compact
    )

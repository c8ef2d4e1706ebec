"""Jobs that ingest the source tables and derive the facility, well and operator tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellspark.operators import companies, facilities, wells
from wellspark.operators.quality import compute_table_stats
from wellspark.sources.catalog import TargetSchema
from wellspark.sources.reader import load_table, load_tables
from wellspark.sources.schemas import SOURCE_TABLES


def _collect_table_stats(
    tables: Mapping[str, DataFrame], input_files: Mapping[str, Sequence[str]]
) -> DataFrame:
    def build_stat_columns(name: str) -> list[Column]:
        return [
            lit(len(tables[name].columns)).alias("column_count"),
            lit(len(input_files[name])).cast("long").alias("file_count"),
        ]

    return compute_table_stats(tables, build_stat_columns)


def table_counts(
    spark: SparkSession, source: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Return the row, column and data file counts of each table, reading it in place."""
    source_dfs = dict(zip(tables, load_tables(spark, source, *tables)))
    return _collect_table_stats(
        source_dfs, {name: df.inputFiles() for name, df in source_dfs.items()}
    )


def ingest_tables(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Copy the sources unchanged into a catalog schema and return row, column and file counts.

    All sources are validated before any table is replaced.
    """
    source_dfs = dict(zip(tables, load_tables(spark, source, *tables)))
    input_files = {name: df.inputFiles() for name, df in source_dfs.items()}
    target = TargetSchema(spark, schema)
    for name in tables:
        target.check_not_read(name, input_files[name])
    return _collect_table_stats(target.publish_all(source_dfs), input_files)


def build_facilities(spark: SparkSession, source: str) -> DataFrame:
    """Return each facility with its latest name, type, operator and grid location."""
    return facilities.build_facilities(load_table(spark, source, "volumetrics"))


def geocode_facilities(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate latitude and longitude of each facility."""
    geocoded_df = facilities.geocode_facilities(build_facilities(spark, source))
    return geocoded_df.select("facility_id", "latitude", "longitude")


def assign_regions(spark: SparkSession, source: str) -> DataFrame:
    """Return each facility's coordinates and the region that contains them."""
    tables = load_tables(spark, source, "volumetrics", "region_boxes")
    geocoded_df = facilities.build_geocoded_facilities(*tables)
    return geocoded_df.select("facility_id", "latitude", "longitude", "region")


def build_wells(spark: SparkSession, source: str) -> DataFrame:
    """Return each well with its latest attributes, lifetime totals and reporting period."""
    return wells.build_wells(*load_tables(spark, source, "ngl_volumes", "field_codes"))


def classify_formations(spark: SparkSession, source: str) -> DataFrame:
    """Return each well's current pool and the formation that the pool code maps to."""
    reports_df, formation_codes_df = load_tables(
        spark, source, "ngl_volumes", "formation_codes"
    )
    attributes_df = wells.get_well_attributes(reports_df, through="pool_name")
    classified_df = wells.classify_formations(attributes_df, formation_codes_df)
    return classified_df.select("well_id", "pool_name", "formation")


def well_operator_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each well's operators and their effective periods, which reveal past sales."""
    return wells.build_operator_history(load_table(spark, source, "ngl_volumes"))


def build_operators(spark: SparkSession, source: str) -> DataFrame:
    """Return each operator with its latest name, facilities and production."""
    return companies.build_operators(load_table(spark, source, "volumetrics"))


def operator_well_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the well count and size bucket of each operator."""
    attributes_df = wells.get_well_attributes(
        load_table(spark, source, "ngl_volumes"), "operator_baid"
    )
    return companies.operator_size_bucket(
        companies.count_wells_by_operator(attributes_df)
    )

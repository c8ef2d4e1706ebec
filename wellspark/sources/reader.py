"""Load tables from a Parquet directory or a catalog schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellspark.session import run_concurrently
from wellspark.sources import files
from wellspark.sources.catalog import is_schema_name
from wellspark.sources.schemas import SourceError, check_schema
from wellspark.sources.versions import current_version_path


def _is_schema(spark: SparkSession, source: str) -> bool:
    return is_schema_name(str(source)) and spark.catalog.databaseExists(str(source))


def _resolve_table_path(spark: SparkSession, source: str, name: str) -> str | None:
    path = f"{source}/{name}.parquet"
    return (
        path
        if files.exists(spark, path)
        else current_version_path(spark, f"{source}/{name}")
    )


def find_table(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    """Return the table as stored, or None if it does not exist in the source.

    ``source`` is either a catalog schema name or a directory that contains each table as a file or
    subdirectory named ``<name>.parquet`` or ``<name>``. For published tables, the latest complete
    version is read.
    """
    if _is_schema(spark, source):
        qualified_name = f"{source}.{name}"
        return (
            spark.table(qualified_name)
            if spark.catalog.tableExists(qualified_name)
            else None
        )
    path = _resolve_table_path(spark, source, name)
    return spark.read.parquet(path) if path else None


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Load a table, raising ``SourceError`` if it is missing or fails schema validation."""
    df = find_table(spark, source, name)
    if df is None:
        raise SourceError(f"Table {name} was not found in {source}")
    check_schema(name, df.schema)
    return df


def load_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Load several tables, listing their files concurrently, and return them in the given order."""
    return run_concurrently(
        spark, *(partial(load_table, spark, source, name) for name in names)
    )

"""Table versioning: each version is a subdirectory that becomes visible once marked complete.

Writing a version never overwrites or deletes data, so a failed write does not affect readers, and
a query that started on an older version can finish on it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter, SparkSession

from wellspark.sources import files

VERSION_PATTERN = re.compile(r"v\d{6}")
COMPLETE_MARKER = "_COMPLETE"


def _list_versions(spark: SparkSession, table_path: str) -> list[str]:
    return list(filter(VERSION_PATTERN.fullmatch, files.list_names(spark, table_path)))


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    """Return the path of the latest complete version, falling back to ``table_path`` itself.

    Return None if the path does not exist or contains only incomplete versions.
    """
    versions = _list_versions(spark, table_path)
    for version in reversed(versions):
        if files.exists(spark, f"{table_path}/{version}/{COMPLETE_MARKER}"):
            return f"{table_path}/{version}"
    only_incomplete = versions and versions == files.list_names(spark, table_path)
    return (
        table_path if files.exists(spark, table_path) and not only_incomplete else None
    )


def write_version(spark: SparkSession, table_path: str, writer: DataFrameWriter) -> str:
    """Write the table's next version, mark it complete and return its path."""
    latest_version = max(_list_versions(spark, table_path), default="v0")
    version_path = f"{table_path}/v{int(latest_version[1:]) + 1:06}"
    writer.parquet(version_path)
    files.touch(spark, f"{version_path}/{COMPLETE_MARKER}")
    return version_path

"""Publish results as Parquet tables in a catalog schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellspark.session import run_concurrently
from wellspark.sources import files
from wellspark.sources.versions import (
    VERSION_PATTERN,
    current_version_path,
    write_version,
)
from wellspark.sources.workspace import new_temp_path

# Entries allowed in a table directory: versions, markers, checksums, data files and partitions.
TABLE_ENTRY_PATTERN = re.compile(rf"{VERSION_PATTERN.pattern}|[._]|part-|\w+=")


def is_schema_name(text: str) -> bool:
    """Whether text has the form ``schema`` or ``catalog.schema``."""
    return re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", text, re.ASCII) is not None


def _quote_path(path: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", path) + "'"


def _normalize_uri(uri: str) -> str:
    parts = urlparse(uri)
    return parts.netloc + unquote(parts.path)


class TargetSchema:
    """A catalog schema that jobs write to, created if it does not exist.

    If no name is given, a new schema is created in the shared directory for temporary output.
    """

    def __init__(self, spark: SparkSession, name: str | None = None) -> None:
        self.spark = spark
        self.name = name or f"wellspark_{uuid.uuid4().hex}"
        if not is_schema_name(self.name):
            raise ValueError(
                f"Expected a name like schema or catalog.schema, got {name!r}"
            )
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.name}"
        if not name:
            statement += f" LOCATION {_quote_path(new_temp_path(spark, 'tables'))}"
        spark.sql(statement)
        metadata = dict(spark.sql(f"DESCRIBE SCHEMA {self.name}").collect())
        self.location = metadata["Location"]

    def find(self, table: str) -> DataFrame | None:
        """Return the table, or None if it has not been published.

        Without a metastore, catalog entries are lost when the application ends. A table with a
        complete version is re-registered, so that later runs do not treat it as missing.
        """
        version_path = current_version_path(self.spark, self._folder(table))
        entries = files.list_names(self.spark, version_path) if version_path else []
        if all(entry[0] in "._" for entry in entries):
            return None
        if not self.spark.catalog.tableExists(f"{self.name}.{table}"):
            partition_by = next(
                (entry.split("=")[0] for entry in entries if "=" in entry), None
            )
            self._point_at(
                table,
                version_path,
                self.spark.read.parquet(version_path).schema,
                partition_by,
            )
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """Read a table from this schema."""
        return self.spark.table(f"{self.name}.{table}")

    def check_not_read(self, table: str, input_paths: Iterable[str]) -> None:
        """Raise ``ValueError`` if any input path is inside the table's own directory."""
        folder = _normalize_uri(self._folder(table)) + "/"
        if any(_normalize_uri(path).startswith(folder) for path in input_paths):
            raise ValueError(
                f"Table {table} would be read from and written to {folder}"
            )

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write ``df`` as the new version of a table and return the published table.

        Readers see the previous version, by name and by path, until the new one is complete.
        Without ``rebalance`` there is no shuffle: each task writes to every partition it has rows for.
        """
        name = f"{self.name}.{table}"
        folder = self._folder(table)
        if not all(
            map(TABLE_ENTRY_PATTERN.match, files.list_names(self.spark, folder))
        ):
            raise ValueError(f"{folder} holds files that are not part of a table")
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a view or a managed table that no job has published"
            )
        if partition_by:
            output_df = df.hint("rebalance", partition_by) if rebalance else df
            writer = output_df.write.partitionBy(partition_by)
        else:
            writer = df.write
        self._point_at(
            table, write_version(self.spark, folder, writer), df.schema, partition_by
        )
        return self.read(table)

    def publish_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        actions = (
            partial(self.publish, name, df, partition_by) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *actions)))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if self.find(table) is None:
            return self.publish(table, df, partition_by)
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        version_path = current_version_path(self.spark, self._folder(table))
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            version_path, "overwrite"
        )
        self.spark.catalog.recoverPartitions(f"{self.name}.{table}")
        return self.read(table)

    def _point_at(
        self,
        table: str,
        version_path: str,
        schema: StructType,
        partition_by: str | None,
    ) -> None:
        """Register a version in the catalog; atomic only if unpartitioned with an unchanged schema."""
        name = f"{self.name}.{table}"
        location = f"LOCATION {_quote_path(version_path)}"
        if self.spark.catalog.tableExists(name):
            schema_unchanged = (
                self.read(table).schema.simpleString() == schema.simpleString()
            )
            if schema_unchanged and not partition_by:
                self.spark.sql(f"ALTER TABLE {name} SET {location}")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        definition = f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} {location}"
        self.spark.sql(f"CREATE TABLE {name} {definition}")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _folder(self, table: str) -> str:
        return f"{self.location}/{table}"

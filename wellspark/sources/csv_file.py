"""Read and write small, ordered reports as single spreadsheet-compatible CSV files."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from wellspark.sources import files
from wellspark.sources.workspace import new_temp_path

# RFC 4180 quoting: quotes are escaped by doubling, and backslashes are literal.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_file(report_df: DataFrame, path: str, order_by: str = "position") -> None:
    """Write a top-N report to a single file, sorted by ``order_by`` and omitting that column.

    The file is staged in the shared directory, so a failed query leaves any previous export
    intact. Nulls and empty strings are both written as empty fields.
    """
    if re.match("[._]|.*:", posixpath.basename(path)):
        raise ValueError(
            f"Spark cannot read a file name with a colon or a leading . or _: {path}"
        )
    spark = report_df.sparkSession
    staging_path = new_temp_path(spark, "csv")
    sorted_df = report_df.repartition(1).sortWithinPartitions(order_by).drop(order_by)
    sorted_df.write.options(**CSV_OPTIONS, emptyValue="", maxRecordsPerFile=0).csv(
        staging_path
    )
    (part_file,) = (
        name
        for name in files.list_names(spark, staging_path)
        if name.startswith("part-")
    )
    files.copy_file(spark, f"{staging_path}/{part_file}", path)


def read_csv_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by ``write_csv_file``, adding a 1-based ``position`` column."""
    # Escape special characters, because Spark treats the path as a glob pattern.
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    # Files are not splittable in multiLine mode, so the row IDs follow the record order.
    df = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        escaped_path, schema
    )
    return df.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )

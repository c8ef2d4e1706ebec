"""Read a landing directory of report files with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wellspark.sources import files
from wellspark.sources.schemas import SOURCE_SCHEMAS, check_schema


def resolve_stream_schema(spark: SparkSession, folder: str, table: str) -> StructType:
    """Return a source table's declared columns, validated against and typed from an input file.

    All files in the directory are expected to have the same schema.
    """
    declared_schema = SOURCE_SCHEMAS[table]
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    if files_df.isEmpty():
        return declared_schema
    actual_schema = spark.read.parquet(folder, recursiveFileLookup=True).schema
    check_schema(table, actual_schema)
    return StructType([actual_schema[name] for name in declared_schema.names])


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, target: str
) -> None:
    """Process all files added since the last run into ``target``, then stop.

    The checkpoint is stored alongside the data. A non-empty target without one raises
    ``ValueError``, because there is no way to tell which files were already processed.
    """
    checkpoint_path = f"{target}/progress"
    if files.list_names(spark, target) and not files.exists(spark, checkpoint_path):
        raise ValueError(
            f"{target} is not empty, but has no record of progress to resume from"
        )
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

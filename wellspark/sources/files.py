"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from __future__ import annotations

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

CHECKSUM_FILESYSTEM_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to ``target``. Fails if ``target`` is a directory."""
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    # The local file system would write a checksum file that goes stale once the copy is edited.
    if is_instance_of(
        spark.sparkContext._gateway, target_fs, CHECKSUM_FILESYSTEM_CLASS
    ):
        target_fs = target_fs.getRawFileSystem()
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path),
        target_fs.getConf(),
    )

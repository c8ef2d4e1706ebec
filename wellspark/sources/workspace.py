"""Checkpoints and intermediate data in shared storage that survives executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that would not be shared
    between machines, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and f"{posixpath.normpath(urlparse(configured_dir).path)}/"
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellspark-"))
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable size statistics and column pruning."""
    path = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

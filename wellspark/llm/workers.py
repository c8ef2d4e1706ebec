"""Helpers for running Python functions over size-limited Arrow batches on the executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Iterator, Tuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wellspark.llm.arrays import slice_by_size
from wellspark.sources import files
from wellspark.sources.workspace import new_temp_path

# Intermediate arrays use tens of bytes per byte of text, so limit batches to this size.
SLICE_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not have it installed."""
    with _ship_lock:
        # A package loaded from an archive has already been distributed via --py-files.
        if spark.sparkContext in _shipped_contexts or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in PACKAGE_DIR.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(PACKAGE_DIR.parent))
        zip_path = f"{new_temp_path(spark, 'code')}.zip"
        files.write_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already configured.

    Executors hold several off-heap copies of each batch and never release that memory.
    """
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: int | str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches so that each holds about ``slice_bytes`` of the given binary column."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        sizes = pc.binary_length(combined[column]).to_numpy()
        output_batches = [
            combined[chunk] for chunk in slice_by_size(sizes, slice_bytes)
        ]
        yield from output_batches[:-1]
        pending = output_batches[-1:]
    yield from pending


def make_batched_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
    repeatable: bool = False,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per argument.

    The first argument must be non-null binary, and each call receives about ``slice_bytes`` of it.
    A ``repeatable`` UDF is deterministic: the optimizer may reuse it across plan branches, but also
    duplicates it into every filter on its result. Otherwise the UDF is marked nondeterministic, so
    it is evaluated only where it appears in the query.
    """
    prepare_workers(spark)

    def to_record_batch(args: pa.Array | tuple[pa.Array, ...]) -> pa.RecordBatch:
        columns = args if isinstance(args, tuple) else (args,)
        return pa.record_batch({str(i): column for i, column in enumerate(columns)})

    def evaluate(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(map(to_record_batch, batches), 0, slice_bytes):
            yield pa.array(func(*batch.columns), return_type)

    udf = arrow_udf(evaluate, from_arrow_type(return_type))
    return udf if repeatable else udf.asNondeterministic()

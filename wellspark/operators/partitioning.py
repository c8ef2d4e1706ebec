"""Shuffle partition sizing by row count, for aggregations on high-cardinality keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.wellspark.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by high-cardinality keys so that grouping by them uses bounded memory per task.

    By default, Spark partially aggregates a whole input split before the shuffle, however many rows
    it expands to, and then uses a fixed number of shuffle partitions. Here the partition count
    scales with the row count instead.

    Omitting ``row_count`` triggers a count, so checkpoint ``df`` first if it is costly to compute.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / rows_per_task
    )
    if num_partitions < 2:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )

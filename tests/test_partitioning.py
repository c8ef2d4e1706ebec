"""Tests that the partition count of high-cardinality aggregations scales with the row count."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import line, values, write_parquet
from wellspark.operators.partitioning import ROWS_PER_TASK_SETTING
from wellspark.plans import streams
from wellspark.sources import files

ROWS_PER_TASK = 100


@pytest.mark.parametrize("keys", [1000, 3000])
def test_upsert_partition_size_stays_bounded_as_table_grows(
    spark, tmp_path, configure, keys
):
    configure({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})
    rows = [line(f"F{key}") for key in range(keys)]
    duplicates = [line("F0", volume=volume) for volume in (None, 2.0, 2.0, 0.5)]
    write_parquet(tmp_path / "inbox" / "a", "volumetrics", rows + duplicates)

    result = streams.upsert_amended_volumes(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out")
    )

    assert values(result, "volume") == [1] * (keys - 1) + [2]
    part_files = (tmp_path / "out" / "data").rglob("*.parquet")
    assert (
        max(pq.read_metadata(path).num_rows for path in part_files) < 2 * ROWS_PER_TASK
    )
    assert (
        max(values(result.groupBy(spark_partition_id()).count(), "count"))
        < 2 * ROWS_PER_TASK
    )


def test_upsert_does_not_trigger_count_or_collect_actions(spark, tmp_path, monkeypatch):
    def fail_on_action(df):
        raise AssertionError(f"An extra pass over {df.columns}")

    for name, volume in (("a", 1.0), ("b", 2.0)):
        write_parquet(
            tmp_path / "inbox" / name,
            "volumetrics",
            [line("F", volume=volume), line(name)],
        )
    paths = (str(tmp_path / "inbox"), str(tmp_path / "out"))

    with monkeypatch.context() as patch:
        for action in ("count", "collect"):
            patch.setattr(type(spark.range(0)), action, fail_on_action)
        result = streams.upsert_amended_volumes(
            spark, *paths, files_per_batch=1, compact=True
        )

    assert values(result, "facility_id", "volume") == [("F", 2), ("a", 1), ("b", 1)]


def test_upsert_counts_rows_when_marker_files_omit_row_count(
    spark, tmp_path, configure, monkeypatch
):
    def upsert_batch(name, keys):
        write_parquet(
            tmp_path / "inbox" / name, "volumetrics", (line(f"F{key}") for key in keys)
        )
        return streams.upsert_amended_volumes(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )

    def touch_without_row_count(spark, path):
        original_touch(spark, re.sub(r"_\d+\.batch-", ".batch-", path))

    configure({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})
    original_touch = files.touch
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", touch_without_row_count)
        upsert_batch("a", range(1000))
    result = upsert_batch("b", [999, 1000])

    partition_sizes = values(result.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 1001 and max(partition_sizes) < 2 * ROWS_PER_TASK

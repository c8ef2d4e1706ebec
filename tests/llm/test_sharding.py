"""Tests for sharding with weighted rendezvous hashing."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, row_counts, documents
from wellspark.llm import queries
from wellspark.llm.sharding import assign_shards, assign_rendezvous_shard, write_shards


def reference_shard(key: int | None, weights: list[float]) -> int:
    state = xxhash.xxh64_intdigest(struct.pack("<q", 0), 42)
    state = state if key is None else xxhash.xxh64_intdigest(str(key).encode(), state)
    state = xxhash.xxh64_intdigest(struct.pack("<Q", state), 42)

    def score_shard(shard: int) -> float:
        uniform_hash = xxhash.xxh64_intdigest(struct.pack("<i", shard), state) / 2**64
        return -math.log(uniform_hash) / weights[shard]

    return min(range(len(weights)), key=score_shard)


def assert_contiguous_slots(assignments) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 0, 2.5, 0.5, 4]
    shards = spark.range(80_000).select(
        assign_rendezvous_shard("id", weights).alias("shard")
    )
    counts = dict(shards.groupBy("shard").count().collect())
    assert [counts.get(shard, 0) / 10_000 for shard in range(5)] == pytest.approx(
        weights, rel=0.04
    )


@pytest.mark.parametrize(
    "changed, shard, moved_share",
    [([1, 1, 1, 1, 1], 4, 1 / 5), ([1, 3, 1, 1], 1, 1 / 4), ([1, 1, 0, 1], 2, 1 / 4)],
)
def test_rebalancing_moves_minimal_records(spark, changed, shard, moved_share):
    before = assign_rendezvous_shard("id", [1] * 4)
    after = assign_rendezvous_shard("id", changed)
    moves = (
        spark.range(40_000).select(before.alias("a"), after.alias("b")).filter("a <> b")
    )
    moves = row_counts(moves, "a", "b")
    assert all(shard in move for move in moves)
    assert moves.total() / 40_000 == pytest.approx(moved_share, rel=0.04)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, math.nan], [math.inf]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        assign_rendezvous_shard("id", weights)


def test_edge_case_rows_and_hot_key_get_contiguous_slots(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, *((5, str(i)) for i in range(300))]
    weights = [2, 1, 1]
    docs = documents(spark, rows).selectExpr("*", "'old' AS shard", "'old' AS slot")
    sharded_df = assign_shards(docs, weights)
    assert sharded_df.columns == docs.columns
    result = sharded_df.collect()
    expected = Counter((key, text, reference_shard(key, weights)) for key, text in rows)
    assert Counter((row.doc_id, row.text, row.shard) for row in result) == expected
    assert_contiguous_slots([(row.shard, row.slot) for row in result])
    assert assign_shards(documents(spark, []), weights).collect() == []


def test_writes_shard_records_in_slot_order(spark, as_if_large, sample_rows, tmp_path):
    docs = documents(spark, sample_rows)
    write_shards(docs, str(tmp_path / "shards"), [1, 2])
    written = [
        (int(file.parent.name[-1]), key)
        for file in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
        for key in pq.read_table(file)["doc_id"].to_pylist()
    ]
    expected_df = (
        assign_shards(docs, [1, 2]).orderBy("shard", "slot").select("shard", "doc_id")
    )
    assert written == list(map(tuple, expected_df.collect()))


def test_report_matches_reference_for_every_document(spark, small_source, sample_rows):
    rows = queries.shard_assignments(spark, small_source).collect()
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    assert sorted((*row[:5], row.grown_shard) for row in rows) == [
        (key, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        + (reference_shard(key, [1] * 24), reference_shard(key, [1] * 25))
        for key, text in sorted(sample_rows)
    ]

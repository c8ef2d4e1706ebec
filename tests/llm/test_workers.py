"""Tests for rebatching a partition's Arrow batches by size in Python workers."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wellspark.llm.workers import rebatch_by_size

TEXT_SCHEMA = pa.schema({"text": pa.binary()})


def collect_resliced_batches(
    batches: list[list[bytes]], max_bytes: int
) -> list[list[bytes]]:
    input_batches = (pa.record_batch([texts], schema=TEXT_SCHEMA) for texts in batches)
    return [
        batch["text"].to_pylist()
        for batch in rebatch_by_size(input_batches, "text", max_bytes)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.binary(max_size=12), max_size=6), max_size=6),
    st.integers(1, 30),
)
def test_rebatching_preserves_rows_and_respects_size_limit_regardless_of_input_batching(
    batches, max_bytes
):
    texts = sum(batches, [])
    output_batches = collect_resliced_batches(batches, max_bytes)
    assert sum(output_batches, []) == texts
    assert all(
        len(batch) == 1 or sum(map(len, batch)) <= max_bytes for batch in output_batches
    )
    assert output_batches == collect_resliced_batches([texts], max_bytes)

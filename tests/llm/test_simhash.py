"""Tests for SimHash fingerprinting and near-duplicate clustering."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    components,
    documents,
    generate_text,
)
from wellspark.llm import queries
from wellspark.llm.simhash import (
    find_candidate_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)


@cache
def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows) -> list[tuple]:
    """Return each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (
            rows[i][0],
            fingerprints[i],
            min({rows[j][0] for j in component} - {None}, default=None),
        )
        for i, component in components(range(len(rows)), edges).items()
    ]


def make_near_duplicate_chain(count: int) -> list[tuple[int, str]]:
    """Generate texts that each differ from the previous by one word, so clusters form transitively."""
    rng = random.Random(0)
    words = generate_text(0, 120).split()
    rows = []
    for doc_id in range(count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@given(st.text("aAbÉé \t\n\x0b\x1c\x85\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(0, 512), (2, 512), (2, 8), (3, 40)]
)
def test_finds_all_pairs_within_distance_in_skewed_buckets(
    spark, as_if_large, max_distance, bucket_limit
):
    rng = random.Random(2)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(3))]
    fingerprints = {
        centre ^ low_bits for centre in centres[:2] for low_bits in range(100)
    }
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        fingerprints.add(((rng.choice(centres) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert (
        set(
            row_counts(
                find_candidate_pairs(fingerprints_df, max_distance, bucket_limit),
                "a",
                "b",
            )
        )
        == expected
    )


def test_clusters_match_brute_force_for_edge_case_rows_and_chains(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicate_chain(80)]
    expected = brute_force_clusters(rows)
    assert (
        len({simhash for _, simhash, _ in expected})
        > len({component_id for _, _, component_id in expected}) + 20
    )
    clustered_rows = group_near_duplicates(documents(spark, rows)).collect()
    actual = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    )
    assert Counter(actual) == Counter(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    duplicates = [
        (1002, ""),
        (1003, " \t\n"),
        (None, None),
        (1004, generate_text(3, 40)),
        (1006, generate_text(3, 40)),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) - Counter(duplicates)
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_source, sample_rows):
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in brute_force_clusters(sample_rows)
    ]
    report = queries.simhash_duplicates(spark, small_source)
    assert row_counts(report, *report.columns) == Counter(expected)

"""Tests for suffix arrays and benchmark decontamination against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    get_executed_plan,
    generate_text,
    table,
)
from wellspark import cli
from wellspark.llm import queries, sql
from wellspark.llm.decontamination import drop_contaminated, find_overlap
from wellspark.llm.suffix_array import BARRIER, END, SuffixArray


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_matches(rows, items, ngram_size: int = 10) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(map(str, matched_ids - {None}))),
            )
        )
    return result


def by_document(overlap) -> Counter:
    return Counter(
        (*row[:3], tuple(row.item_ids)) for row in overlap.by_document().collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([BARRIER, 1, 1, 1, 2, 2, 3]), max_size=60),
    st.lists(st.sampled_from([END, 1, 1, 1, 2, 2, 4]), max_size=20),
    st.integers(1, 4),
)
def test_suffix_array_finds_exactly_the_maximal_matches(text, query, min_length):
    text, query, expected = [*text, BARRIER], [*query, END], []
    for query_pos in range(len(query)):
        for text_pos in range(len(text)):
            length = next(
                n
                for n, (a, b) in enumerate(zip(query[query_pos:], text[text_pos:]))
                if a != b
            )
            if length >= min_length and query[query_pos - 1] != text[text_pos - 1]:
                expected.append((query_pos, text_pos, length))
    suffix_array = SuffixArray(np.array(text))
    actual = suffix_array.maximal_matches(
        np.array(query), np.full(len(query), min_length)
    )
    assert sorted(actual) == expected


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (300, 150)])
def test_overlap_matches_brute_force_across_shard_sizes(
    spark, as_if_large, shard_bytes, block_bytes
):
    rng = random.Random(3)

    def random_text(max_words: int) -> str:
        words = ["a ", "A_", "b, ", "é\n", "É ", "7-"]
        return "".join(rng.choices(words, k=rng.randint(3, max_words)))

    rows = [(n, random_text(60)) for n in range(120)]
    items = [(n, random_text(14)) for n in range(14)]
    input_dfs = documents(spark, rows), benchmark(spark, items)
    overlap = find_overlap(*input_dfs, 5, shard_bytes, block_bytes)
    assert by_document(overlap) == Counter(brute_force_matches(rows, items, 5))


def test_reports_position_of_longest_match_per_item(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [
        (1, " ".join(words[:12])),
        (2, "x y " + " ".join(words[5:25])),
        (3, " ".join(words[:9])),
    ]
    overlap = find_overlap(
        documents(spark, rows), benchmark(spark, [(7, " ".join(words))])
    )
    assert [row.asDict() for row in overlap.by_item().collect()] == [
        {
            "item_id": "7",
            "n_documents": 2,
            "length": 20,
            "doc_id": 2,
            "doc_word": 2,
            "item_word": 5,
        }
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (3, "one"),
        (10, generate_text(3, 4)),
        (9, generate_text(3, 2)),
    ]
    items += [(None, generate_text(1, 3)), (3, generate_text(5, 3)), (4, "la " * 60)]
    rows = [*EDGE_CASE_ROWS, (5, "la " * 5000)]
    docs = documents(spark, rows).checkpoint()
    expected = brute_force_matches(rows, items)
    assert by_document(find_overlap(docs, benchmark(spark, items))) == Counter(expected)

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert (
        clean_df.columns == docs.columns
        and "hashpartitioning" not in get_executed_plan(clean_df)
    )
    clean_rows = (row for row, (_, _, n_hit, _) in zip(rows, expected) if not n_hit)
    assert row_counts(clean_df, "doc_id", "text") == Counter(clean_rows)


def test_handles_empty_documents_or_benchmark_table(spark):
    rows = [(1, "some words")]
    overlap = find_overlap(documents(spark, rows), benchmark(spark, []))
    assert by_document(overlap) == {(1, 2, 0, ()): 1}
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, rows)).collect() == []
    )


def test_report_matches_brute_force(spark, medium_source):
    rows, items = (
        [
            row[:2]
            for row in spark.read.parquet(f"{medium_source}/{name}.parquet").collect()
        ]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_matches(rows, items)
    ]
    report_df = queries.benchmark_contamination(spark, medium_source)
    assert any(row[-1] for row in expected) and row_counts(
        report_df, *report_df.columns
    ) == Counter(expected)


def test_cli_report_matches_reference_sql(spark, small_source, tmp_path):
    output_path = str(tmp_path / "report")
    cli.main(
        ["benchmark_contamination", small_source, "--output", output_path],
        cli.discover_jobs(queries),
    )
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_source}/{name}.parquet").create_view(name)
        expected = conn.sql(sql.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(spark.read.parquet(output_path), expected)

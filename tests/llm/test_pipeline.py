"""Tests for the corpus pipeline. The password used here is a dummy value."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, row_counts, documents, generate_text
from wellspark.llm.queries import toxicity_model
from wellspark.llm.secret_scan import scan
from wellspark.sources.workspace import materialize


def test_each_stage_affects_only_its_target_rows(spark, medium_source, byte_tokenizer):
    lexicon = toxicity_model(spark, medium_source).lexicon
    benchmark_text = (
        spark.read.parquet(f"{medium_source}/benchmark.parquet").first().text
    )
    toxic_row = (
        1,
        generate_text(11, 5) + " ".join(sorted(lexicon, key=lexicon.get)[-4:]),
    )
    near_duplicate_row = (2000, generate_text(6, 20_000) + "and more")
    contaminated_row = (3, f"{generate_text(12, 5)}{benchmark_text}")
    secret_row = (4, f"{generate_text(13, 5)}password=made-up-value")
    duplicate_rows = [
        (1002, ""),
        (1003, " \t\n"),
        (None, None),
        (1004, generate_text(3, 40)),
        (1006, generate_text(3, 40)),
    ]
    expected_changes = [
        ([toxic_row], []),
        ([near_duplicate_row, *duplicate_rows], []),
        ([contaminated_row], []),
        ([secret_row], [(4, f"{generate_text(13, 5)}password=[REDACTED]")]),
    ]

    expected = Counter(
        [*EDGE_CASE_ROWS, toxic_row, near_duplicate_row, contaminated_row, secret_row]
    )
    docs = documents(spark, expected.elements())
    input_df = docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), (removed, added) in zip(
        cleaning_stages, expected_changes, strict=True
    ):
        docs = materialize(stage(spark, docs, medium_source))
        expected = expected - Counter(removed) + Counter(added)
        assert (
            docs.dtypes == input_df.dtypes
            and row_counts(docs, "doc_id", "text") == expected
        )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    def reference_token_ids(text: str | None) -> bytes:
        return np.array(byte_tokenizer.encode(text or "").ids, "<u4").tobytes()

    actual = row_counts(encode(spark, docs, medium_source), "doc_id", "token_ids")
    assert actual == Counter(
        (doc_id, reference_token_ids(text)) for doc_id, text in expected.elements()
    )


def test_every_stage_accepts_an_empty_table(spark, small_source):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_source).collect() == []


def test_end_to_end_output_has_no_duplicates_or_secrets(
    spark, small_source, sample_rows
):
    rows = corpus_pipeline.run(spark, small_source).collect()
    assert 0.7 * len(sample_rows) < len(rows) < len(sample_rows)
    assert len({row.text for row in rows}) == len(rows)
    assert not any(scan(row.text) for row in rows)

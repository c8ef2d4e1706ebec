"""Tests that word caching and chunk reuse give exactly the reference tokenizer's token IDs."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    get_executed_plan,
    generate_text,
)
from wellspark.llm import bpe, queries
from wellspark.llm.bpe import Codec
from wellspark.llm.chunk_reuse import (
    chunk_bounds,
    decode_documents,
    encode_documents,
    splice_token_ids,
)
from wellspark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"the The re in a 's 'll ' . , .. ! 1 20 é ß Σ İ 漢 😀 <|endoftext|> <|end oftext|> < »".split(),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
    ),
    *("　", "́"),
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)
chunked_text = st.lists(
    st.tuples(edge_case_text.filter(bool), st.booleans()), max_size=5
)


@cache
def tokenizer_and_codec(variant: str) -> tuple[Tokenizer, Codec]:
    name = WORD_TOKENIZER if variant == "words" else BYTE_TOKENIZER
    config = json.loads(Path(get_tokenizer_path(name)).read_text())
    if variant == "indents":
        # Whitespace merges, as found in source code vocabularies, expose incorrect split points.
        for pair in (["Ġ", "Ġ"], ["Ċ", "Ġ"], ["Ġ", "Ċ"]):
            config["model"]["merges"].insert(0, pair)
            config["model"]["vocab"]["".join(pair)] = len(config["model"]["vocab"])
    elif variant == "prefixed":
        config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    return Tokenizer.from_str(config_json), Codec(config_json)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def split_into_chunks(text: str, chunk_bytes: int) -> list[bytes]:
    data = text.encode()
    return [data[start:end] for start, end in pairwise(chunk_bounds(data, chunk_bytes))]


@pytest.mark.parametrize("variant", ["bytes", "words", "indents", "prefixed"])
@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_text, max_size=6))
def test_per_word_encoding_matches_reference(variant, texts):
    tokenizer, codec = tokenizer_and_codec(variant)
    actual = codec.encode(pa.array(texts, pa.binary())).to_pylist()
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("variant", ["bytes", "indents"])
@settings(max_examples=400, deadline=None)
@given(st.lists(chunked_text, max_size=3))
def test_splicing_matches_reference_at_any_chunk_boundary(variant, chunked_texts):
    tokenizer, codec = tokenizer_and_codec(variant)
    texts, cached_chunks = [], []
    for chunks in chunked_texts:
        texts.append("")
        cached_chunks.append([])
        for chunk, is_shared in chunks:
            if is_shared:
                cached_chunks[-1].append(
                    (len(texts[-1].encode()), reference_token_ids(tokenizer, chunk))
                )
            texts[-1] += chunk
    actual = splice_token_ids(
        codec, pa.array(texts, pa.binary()), cached_chunks
    ).to_pylist()
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_cached_token_ids_are_reused_without_reencoding():
    tokenizer, codec = tokenizer_and_codec("bytes")
    cached_chunks = [(6, reference_token_ids(tokenizer, "ld black cat sat the"))]
    [ids] = splice_token_ids(
        codec, pa.array([b"One bold black dog sat there"]), [cached_chunks]
    ).to_pylist()
    assert ids == reference_token_ids(tokenizer, "One bold black cat sat there")


def test_word_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 40)
    tokenizer, codec = tokenizer_and_codec("words")
    for text in (generate_text(seed, 50) for seed in range(3)):
        [ids] = codec.encode(pa.array([text], pa.binary())).to_pylist()
        assert ids == reference_token_ids(tokenizer, text)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 50_256) | st.just(50_256), max_size=12
    )
)
def test_decoding_matches_reference_including_invalid_utf8(ids):
    tokenizer, codec = tokenizer_and_codec("bytes")
    packed_ids = pa.array([np.array(ids, "<u4").tobytes()])
    assert codec.decode(packed_ids) == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(0, 1000)
    chunks = split_into_chunks(passage, 256)
    shifted_chunks = split_into_chunks(
        f"{generate_text(1, 3)}{passage}{generate_text(2, 3)}", 256
    )
    assert "".join(chunk.decode() for chunk in chunks) == passage
    assert 150 < len(passage) / len(chunks) < 400
    assert len(set(chunks) - set(shifted_chunks)) <= 4


def test_edge_cases_and_shared_passages_round_trip(spark, as_if_large, byte_tokenizer):
    shared_rows = [
        (doc_id, generate_text(doc_id, 2)[:-3] + generate_text(0, 30) + "'s")
        for doc_id in range(1, 60)
    ]
    rows = [*EDGE_CASE_ROWS, *shared_rows]
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer_path, chunk_bytes=64
    )
    expected = Counter(
        (doc_id, len(ids) // 4, ids, text or "")
        for doc_id, text in rows
        for ids in [reference_token_ids(byte_tokenizer, text)]
    )
    assert (
        row_counts(
            decode_documents(encoded_df, tokenizer_path), *encoded_df.columns, "decoded"
        )
        == expected
    )
    assert encode_documents(documents(spark, []), tokenizer_path).collect() == []


def test_texts_are_shuffled_once(spark, as_if_large, small_source):
    plan = get_executed_plan(queries.bpe_round_trip(spark, small_source))
    assert plan.count("documents.parquet") == 1 and "ReusedExchange" in plan


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER))


def test_report_matches_reference(spark, small_source, sample_rows, byte_tokenizer):
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, small_source).collect())
    ) == [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(sample_rows)
        for ids in [reference_token_ids(byte_tokenizer, text)]
    ]

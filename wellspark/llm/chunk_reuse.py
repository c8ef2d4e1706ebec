"""Byte-level BPE that encodes repeated passages only once across a corpus.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only,
so a passage is split the same way wherever it appears. Repeated chunks are encoded once and joined
back to their documents. A chunk may start or end mid-word, so words are re-encoded from each
boundary inward until the new token ids match the cached ones.

Only digests are shuffled to find repeated chunks. The texts are shuffled once, compressed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from wellspark.llm.arrays import flatten, sizes_to_offsets, unflatten
from wellspark.llm.bpe import TOKEN_ID_DTYPE, Codec, broadcast_tokenizer, load_codec
from wellspark.llm.documents import keyed
from wellspark.llm.workers import SLICE_BYTES, make_batched_udf
from wellspark.sources.workspace import materialize

CHUNK_BYTES = 1024

# Non-null document join key. A null-safe join would reshuffle rows already grouped by the key.
TEXT_KEY = ["doc_id", "unnamed", "text_hash"]

# Gear hash: for each byte, shift the rolling hash left by one bit and add the byte's table entry.
HASH_BITS = 16
GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)

# Use smaller slices for compressed texts, since they expand when decompressed.
COMPRESSED_SLICE_BYTES = SLICE_BYTES // 2

CHUNKS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()})
)
ENCODED_CHUNKS_TYPE = pa.list_(pa.struct({"digest": pa.binary(), "ids": pa.binary()}))
ENCODED_TEXT_TYPE = pa.struct({"token_ids": pa.binary(), "decoded": pa.string()})


def chunk_bounds(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Return chunk offsets about ``chunk_bytes`` apart, aligned to UTF-8 character boundaries."""
    data = np.frombuffer(text, np.uint8)
    hashes, width = GEAR_TABLE[data], 1
    while width < HASH_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    min_size = max(chunk_bytes // 4, 1)
    bounds = [0]
    for pos in np.flatnonzero(
        hashes < 2**HASH_BITS // max(chunk_bytes - min_size, 2)
    ).tolist():
        is_continuation_byte = text[pos] & 0xC0 == 0x80
        if (
            bounds[-1] + min_size <= pos <= len(text) - min_size
            and not is_continuation_byte
        ):
            bounds.append(pos)
    return [*bounds, len(text)] if text else bounds


@dataclass
class _ReusedChunk:
    """A chunk's cached token ids, their byte offsets, and the word range they can be reused for."""

    ids: bytes
    token_offsets: np.ndarray
    first_word: int
    end_word: int

    def between(self, start: int, end: int) -> bytes | None:
        """Return the token ids for a byte range, or None if a token straddles either end."""
        low, high = self.token_offsets.searchsorted((start, end))
        if self.token_offsets[low] != start or self.token_offsets[high] != end:
            return None
        return self.ids[low * TOKEN_ID_DTYPE.itemsize : high * TOKEN_ID_DTYPE.itemsize]


def _repair_chunk_boundaries(
    codec: Codec, words: pa.Array, word_offsets: np.ndarray, chunks: list[_ReusedChunk]
) -> None:
    """Shrink each chunk in place until its re-encoded boundary words match its cached ids."""
    while chunks := [chunk for chunk in chunks if chunk.first_word < chunk.end_word]:
        boundary_words = [
            word for chunk in chunks for word in (chunk.first_word, chunk.end_word - 1)
        ]
        expected_ids = dict(
            zip(
                boundary_words,
                codec.encode_words(words.take(boundary_words)).to_pylist(),
            )
        )
        mismatched = []
        for chunk in chunks:
            first_differs, last_differs = (
                chunk.between(word_offsets[word], word_offsets[word + 1])
                != expected_ids[word]
                for word in (chunk.first_word, chunk.end_word - 1)
            )
            chunk.first_word += first_differs
            chunk.end_word -= last_differs
            if first_differs or last_differs:
                mismatched.append(chunk)
        chunks = mismatched


def splice_token_ids(
    codec: Codec, texts: pa.Array, cached_chunks: Iterable[Iterable[tuple[int, bytes]]]
) -> pa.Array:
    """Return each text's exact token ids, reusing its separately encoded ``(start, ids)`` chunks."""
    data, offsets = flatten(texts)
    word_offsets = codec.cuts(data, offsets)
    words = unflatten(data, word_offsets)
    chunks = []
    for offset, text_chunks in zip(offsets, cached_chunks):
        for start, ids in text_chunks:
            bounds = (
                offset
                + start
                + sizes_to_offsets(
                    codec.token_sizes[np.frombuffer(ids, TOKEN_ID_DTYPE)]
                )
            )
            first = word_offsets.searchsorted(bounds[0])
            end = word_offsets.searchsorted(bounds[-1], "right") - 1
            chunks.append(_ReusedChunk(ids, bounds, int(first), int(end)))
    _repair_chunk_boundaries(codec, words, word_offsets, chunks)

    needs_encoding = np.ones(len(words), bool)
    reused_ids = {}
    for chunk in chunks:
        if chunk.first_word < chunk.end_word:
            needs_encoding[chunk.first_word : chunk.end_word] = False
            reused_ids[chunk.first_word] = chunk.between(
                word_offsets[chunk.first_word], word_offsets[chunk.end_word]
            )
    positions = np.concatenate(
        (np.flatnonzero(needs_encoding), np.fromiter(reused_ids, np.int64))
    )
    segments = pa.concat_arrays(
        [
            codec.encode_words(words.filter(needs_encoding)),
            pa.array(reused_ids.values(), pa.large_binary()),
        ]
    )
    order = np.argsort(positions, kind="stable")
    ids, segment_offsets = flatten(segments.take(order))
    return unflatten(
        ids,
        segment_offsets[
            positions[order].searchsorted(word_offsets.searchsorted(offsets))
        ],
    )


def _add_text_key(docs: DataFrame) -> DataFrame:
    non_null_id = coalesce("doc_id", lit(0).cast(docs.schema["doc_id"].dataType))
    return keyed(docs).withColumns({"unnamed": isnull("doc_id"), "doc_id": non_null_id})


def _compress(values: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor().compress, values.to_pylist()))


def _broadcast_byte_level_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    tokenizer = broadcast_tokenizer(spark, path)
    if not load_codec(tokenizer.value).is_byte_level:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that keeps its input unchanged"
        )
    return tokenizer


def find_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return one row per chunk with ``TEXT_KEY``, a 128-bit ``digest``, ``start`` and ``end``."""

    def split_into_chunks(texts: pa.Array) -> list[list[tuple]]:
        return [
            [
                (xxhash.xxh3_128_digest(text[start:end]), start, end)
                for start, end in pairwise(chunk_bounds(text, chunk_bytes))
            ]
            for text in texts.to_pylist()
        ]

    chunks_col = make_batched_udf(docs.sparkSession, split_into_chunks, CHUNKS_TYPE)(
        "text"
    ).alias("chunks")
    return (
        _add_text_key(docs)
        .select(*TEXT_KEY, chunks_col)
        .select(*TEXT_KEY, inline("chunks"))
    )


def _encode_repeated_chunks(
    compressed_docs: DataFrame, chunks: DataFrame, tokenizer: Broadcast[str]
) -> DataFrame:
    """Encode one occurrence of each repeated chunk; return its ``digest`` and compressed ``ids``."""

    def encode_chunks(texts: pa.Array, owned_chunks: pa.Array) -> pa.Array:
        decompressed = map(zstandard.ZstdDecompressor().decompress, texts.to_pylist())
        chunk_texts = [
            text[chunk["start"] : chunk["end"]]
            for text, text_chunks in zip(decompressed, owned_chunks.to_pylist())
            for chunk in text_chunks
        ]
        ids = _compress(
            load_codec(tokenizer.value).encode(pa.array(chunk_texts, pa.large_binary()))
        )
        rows = list(zip(owned_chunks.flatten().field("digest").to_pylist(), ids))
        return [
            rows[low:high]
            for low, high in pairwise(sizes_to_offsets(owned_chunks.value_lengths()))
        ]

    chunk_owners = (
        chunks.groupBy("digest")
        .agg(
            count("*").alias("uses"),
            F.min(struct(*TEXT_KEY, "start", "end")).alias("at"),
        )
        .filter("uses > 1")
        .select("digest", "at.*")
        .groupBy(*TEXT_KEY)
        .agg(collect_list(struct("digest", "start", "end")).alias("owned"))
    )
    encode_udf = make_batched_udf(
        compressed_docs.sparkSession,
        encode_chunks,
        ENCODED_CHUNKS_TYPE,
        COMPRESSED_SLICE_BYTES,
    )
    return (
        compressed_docs.join(chunk_owners, TEXT_KEY)
        .dropDuplicates(TEXT_KEY)
        .select(encode_udf("text", "owned").alias("chunks"))
        .select(inline("chunks"))
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``.

    Token ids match the tokenizer library's output exactly and are stored as little-endian unsigned
    32-bit integers. With ``decode``, a ``decoded`` text column is computed in the same pass. Null
    and empty texts have no tokens. Null ids, duplicate ids and duplicate rows are preserved, other
    columns are dropped, and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer = _broadcast_byte_level_tokenizer(spark, tokenizer_path)

    def encode_texts(texts: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer.value)
        decompress = zstandard.ZstdDecompressor().decompress
        cached_chunks = (
            [(chunk["start"], decompress(chunk["ids"])) for chunk in text_chunks or ()]
            for text_chunks in shared_chunks.to_pylist()
        )
        ids = splice_token_ids(
            codec,
            pa.array(map(decompress, texts.to_pylist()), pa.large_binary()),
            cached_chunks,
        )
        decoded = pa.array(
            codec.decode(ids) if decode else [None] * len(ids), pa.string()
        )
        return pa.StructArray.from_arrays(
            [ids.cast(pa.binary()), decoded], fields=ENCODED_TEXT_TYPE
        )

    # Both joins reuse one shuffle of compressed_docs, provided they select the same columns from it.
    compress_udf = make_batched_udf(spark, _compress, pa.binary(), repeatable=True)
    compressed_docs = _add_text_key(docs).withColumn("text", compress_udf("text"))
    chunks = materialize(find_chunks(docs, chunk_bytes), "chunks")
    shared_chunks = (
        chunks.join(
            _encode_repeated_chunks(compressed_docs, chunks, tokenizer), "digest"
        )
        .groupBy(*TEXT_KEY)
        .agg(collect_set(struct("start", "ids")).alias("shared"))
    )
    encoded_col = make_batched_udf(
        spark, encode_texts, ENCODED_TEXT_TYPE, COMPRESSED_SLICE_BYTES
    )("text", "shared")
    return (
        compressed_docs.join(shared_chunks, TEXT_KEY, "left")
        .select(
            expr("IF(unnamed, NULL, doc_id) AS doc_id"), encoded_col.alias("encoded")
        )
        .selectExpr(
            "doc_id",
            f"length(encoded.token_ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
            "encoded.token_ids",
            *(["encoded.decoded"] if decode else []),
        )
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens. Null ids give empty text."""
    tokenizer = _broadcast_byte_level_tokenizer(
        encoded_docs.sparkSession, tokenizer_path
    )

    def decode(ids: pa.Array) -> list[str]:
        return load_codec(tokenizer.value).decode(ids)

    decode_udf = make_batched_udf(encoded_docs.sparkSession, decode, pa.string())
    return encoded_docs.withColumn(
        "decoded", decode_udf(coalesce("token_ids", lit(b"")))
    )

"""A wrapper around a ``tokenizers`` tokenizer that caches token ids per word.

Token ids are passed around as bytes: packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wellspark.llm.arrays import flatten, slice_by_size, unflatten

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker's word cache is an Arrow table, which takes about 25 MB when full.
WORD_IDS_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
REMEMBERED_WORDS = 650_000
MAX_CACHED_WORD_LENGTH = 32
MAX_CACHE_CHUNKS = 256

# Limit the batch size, since the tokenizer's output uses several hundred bytes per token.
TOKENIZER_BATCH_BYTES = 1 << 15

# Encodes to a single token that cannot occur in any word without a "^".
WORD_SEPARATOR = b" ^"

# The pre-tokenizer pattern of tokenizers that keep only words and drop the whitespace between them.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pre-tokenizer and normalizer steps that are known never to look across a word boundary.
BYTE_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
BYTE_MAPPER = {"type": "ByteLevel", "add_prefix_space": False}
WORD_SPLITTER = {
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_LETTER = _byte_mask(string.ascii_letters.encode())
IS_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _supports_word_splitting(definition: dict) -> bool:
    """Check for one of the two tokenizer configurations for which ``Codec.cuts`` is proven correct."""
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")

    def matches_pre_tokenizers(*expected_steps: dict) -> bool:
        matches = (
            step.items() >= expected.items()
            for step, expected in zip(pre_tokenizers, expected_steps)
        )
        return len(pre_tokenizers) == len(expected_steps) and all(matches)

    context_sensitive_flags = ("lstrip", "rstrip", "single_word", "normalized")
    if any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in context_sensitive_flags
    ):
        return False
    if matches_pre_tokenizers(WORD_SPLITTER, BYTE_MAPPER):
        return all(step in WORD_NORMALIZERS for step in normalizers)
    return matches_pre_tokenizers(BYTE_SPLITTER) and not normalizers


class Codec:
    """Produces the same ids as the wrapped tokenizer, without adding special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._remembered = WORD_IDS_SCHEMA.empty_table()

        config = json.loads(definition)
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        ambiguous_bytes = UNICODE_SPACE_LEAD_BYTES + bytes(
            token[0] for token in self._added.values()
        )
        self._starts_word = (np.arange(256) > 0x20) & ~_byte_mask(ambiguous_bytes)
        self._may_cut = _supports_word_splitting(config) and not any(
            set(token) & set(b" \n.,") for token in self._added.values()
        )
        separator_ids = np.frombuffer(
            self._library_ids([WORD_SEPARATOR])[0], TOKEN_ID_DTYPE
        )
        self._divider_id = (
            separator_ids[0] if self._may_cut and len(separator_ids) == 1 else None
        )
        word_start_bytes = re.escape(bytes(np.flatnonzero(self._starts_word).tolist()))
        self._spaced_word = re.compile(
            b" (?=[%b])[^%b]+" % (word_start_bytes, re.escape(WORD_SEPARATOR.strip()))
        )
        self.vocabulary_size = self._library.get_vocab_size()
        self.is_byte_level = (
            config["normalizer"] is None
            and (config["pre_tokenizer"] or {}).items() >= BYTE_MAPPER.items()
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split flattened texts into words that can be encoded independently.

        The tokenizer always splits at these boundaries: before a space that precedes a word, after
        a single newline, and between a letter and a full stop or comma. Texts are left unsplit for
        unsupported tokenizer configurations.
        """
        is_boundary = np.zeros(len(data) + 2, bool)
        if self._may_cut:
            interior = data[2:-1]
            positions = np.flatnonzero(interior == ord(" ")) + 2
            is_boundary[positions[self._starts_word[data[positions + 1]]]] = True
            positions = np.flatnonzero(interior == ord("\n")) + 3
            is_boundary[
                positions[
                    IS_VISIBLE[data[positions - 2]] & self._starts_word[data[positions]]
                ]
            ] = True
            positions = (
                np.flatnonzero((interior == ord(".")) | (interior == ord(","))) + 2
            )
            is_boundary[positions[IS_LETTER[data[positions - 1]]]] = True
            # Discard splits next to a text boundary, where the rules read bytes of the adjacent text.
            is_boundary[offsets - 1] = is_boundary[offsets + 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each byte string, calling the tokenizer only on cache misses."""
        dict_array = words.dictionary_encode()
        # Look up the cached words in this batch, rather than the reverse, to keep the hash table small.
        match_indices = pc.index_in(self._remembered["word"], dict_array.dictionary)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        cached_ids = self._remembered["ids"].filter(match_indices.is_valid())
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(dict_array.dictionary.take(misses))]
        )
        return ids.take(np.argsort(np.concatenate((hits, misses)))).take(
            dict_array.indices
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode distinct uncached words and add the short ones to the cache."""
        word_array = words.to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(words).to_numpy()
        ids_by_word = {}
        for batch_slice in slice_by_size(sizes, TOKENIZER_BATCH_BYTES):
            ids_by_word.update(self._ask_library(word_array[batch_slice].tolist()))
        ids = pa.array(map(ids_by_word.get, word_array), pa.large_binary())

        new_entries = pa.table([words, ids], schema=WORD_IDS_SCHEMA).filter(
            sizes <= MAX_CACHED_WORD_LENGTH
        )
        cache = pa.concat_tables([self._remembered, new_entries])
        if len(cache) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            cache = cache[: REMEMBERED_WORDS * 3 // 4]
        is_fragmented = cache["word"].num_chunks > MAX_CACHE_CHUNKS
        self._remembered = cache.combine_chunks() if is_fragmented else cache
        return ids

    def _library_ids(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._library.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def _ask_library(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode distinct words with the wrapped tokenizer.

        Per-input overhead costs about as much as encoding a word, so space-prefixed words are
        concatenated into a single input, with a separator after each.
        """
        ids_by_word = {}
        if self._divider_id is not None:
            prefixed_words = list(filter(self._spaced_word.fullmatch, words))
            [ids] = self._library_ids([WORD_SEPARATOR.join([*prefixed_words, b""])])
            word_ends = np.flatnonzero(
                np.frombuffer(ids, TOKEN_ID_DTYPE) == self._divider_id
            ).tolist()
            id_size = TOKEN_ID_DTYPE.itemsize
            word_ids = (
                ids[id_size * (prev_end + 1) : id_size * end]
                for prev_end, end in pairwise([-1, *word_ends])
            )
            ids_by_word.update(zip(prefixed_words, word_ids, strict=True))
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._library_ids(remaining_words)))
        return ids_by_word

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text."""
        data, offsets = flatten(texts)
        boundaries = self.cuts(data, offsets)
        ids, word_offsets = flatten(self.encode_words(unflatten(data, boundaries)))
        return unflatten(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token id.

        Byte-level vocabularies map visible Latin-1 bytes to themselves, and the remaining bytes, in
        order, to code points starting at 256.
        """
        invisible_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        code_point_to_byte = dict(enumerate(invisible_bytes, 256))
        tokens = [
            self._added.get(token_id)
            or (self._library.id_to_token(token_id) or "")
            .translate(code_point_to_byte)
            .encode("latin-1")
            for token_id in range(self.vocabulary_size)
        ]
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The length in bytes of each token in a byte-level vocabulary, indexed by token id."""
        return np.diff(flatten(self._token_bytes)[1])

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each sequence of byte-level token ids, replacing invalid UTF-8 with U+FFFD."""
        data, offsets = flatten(ids)
        text_bytes, token_offsets = flatten(
            self._token_bytes.take(data.view(TOKEN_ID_DTYPE))
        )
        texts = unflatten(text_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. Its size is bounded by the vocabulary."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def load_codec(definition: str) -> Codec:
    """Return the per-process codec for a tokenizer, so its word cache is reused across tasks."""
    return Codec(definition)

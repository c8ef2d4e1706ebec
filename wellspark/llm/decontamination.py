"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard and searches
it for every suffix of every benchmark item. The search never shuffles document text. The benchmark
is broadcast in size-bounded blocks, with one pass over the documents per block.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wellspark.llm.arrays import sizes_to_offsets
from wellspark.llm.documents import DOCUMENT_KEY, join_findings, keyed, text_bytes
from wellspark.llm.suffix_array import BARRIER, END, SuffixArray
from wellspark.llm.workers import make_batched_udf
from wellspark.operators.joins import broadcast_if_small, join_null_safe
from wellspark.sources.workspace import materialize

NGRAM_SIZE = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20

# Translation table that lowercases ASCII letters and replaces non-word bytes with spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

MATCH_TYPE = pa.struct(
    {
        "item_id": pa.string(),
        "item_word": pa.int32(),
        "doc_word": pa.int32(),
        "length": pa.int32(),
    }
)
SEARCH_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


class _BenchmarkBlock:
    """A block of benchmark items, encoded as a single query sequence of word ids."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        self._numbers: dict[bytes, int] = {}
        query, sizes = [], []
        for _, text in items:
            words = _split_words(bytes(text))
            query += [
                self._numbers.setdefault(word, len(self._numbers) + 1) for word in words
            ]
            query.append(END)
            sizes.append(len(words) + 1)
        self._query = np.array(query, np.int32)
        self._offsets = sizes_to_offsets(sizes)
        self._shortest = np.repeat([min(size - 1, window) for size in sizes], sizes)

    def search(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return the word count and matches for each text in a shard.

        Words outside the block's vocabulary cannot match, so they are encoded as ``BARRIER``.
        """
        word_ids, sizes = [], []
        for text in texts.to_pylist():
            words = _split_words(text)
            word_ids += map(self._numbers.get, words, repeat(BARRIER))
            word_ids.append(BARRIER)
            sizes.append(len(words) + 1)
        suffix_array = SuffixArray(np.array(word_ids, np.int32))
        offsets = sizes_to_offsets(sizes)
        matches: list[list[tuple]] = [[] for _ in sizes]
        for query_pos, shard_pos, length in suffix_array.maximal_matches(
            self._query, self._shortest
        ):
            item = self._offsets.searchsorted(query_pos, "right") - 1
            row = offsets.searchsorted(shard_pos, "right") - 1
            span = (query_pos - self._offsets[item], shard_pos - offsets[row], length)
            matches[row].append((self._item_ids[item], *span))
        return [(size - 1, text_matches) for size, text_matches in zip(sizes, matches)]


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield hash-partitioned blocks of at most ``block_bytes``, excluding each one's longest item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    item_size = F.length("text") + coalesce(F.length("item_id"), lit(0))
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            break
        num_blocks = max(
            num_blocks + 1, min(num_blocks * max_size // block_bytes, 2 * num_blocks)
        )
    for i in range(num_blocks):
        yield _BenchmarkBlock(items.filter(block_id == i).collect(), window)


@dataclass(frozen=True)
class OverlapResult:
    """The result of a benchmark overlap search.

    ``documents`` has the document key and ``n_words`` for every input row. ``matches`` has one row
    per maximal exact match: the document key, ``item_id`` as a string, the zero-based word offsets
    in the item and document (``item_word`` and ``doc_word``) and the ``length`` in words.
    """

    documents: DataFrame
    matches: DataFrame

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words) and sorted ``item_ids`` per row."""
        n_hit_sql = """aggregate(
            sort_array(collect_set(struct(doc_word AS first, doc_word + length AS end))),
            named_struct('words', 0L, 'reach', 0),
            (done, span) -> named_struct(
                'words', done.words + greatest(span.end - greatest(span.first, done.reach), 0),
                'reach', greatest(span.end, done.reach)
            )
        ).words AS n_hit"""
        hits = self.matches.groupBy(*DOCUMENT_KEY).agg(
            expr(n_hit_sql), sort_array(collect_set("item_id")).alias("item_ids")
        )
        return join_null_safe(self.documents, hits, DOCUMENT_KEY, "left").selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) n_hit",
            "coalesce(item_ids, array()) item_ids",
        )

    def by_item(self) -> DataFrame:
        """Return each leaked item's longest match and matching document count (``n_documents``)."""
        match_columns = ("length", "doc_id", "doc_word", "item_word")
        leaked_items = self.matches.groupBy("item_id").agg(
            count_distinct(struct(*DOCUMENT_KEY)).alias("n_documents"),
            F.max(struct(*match_columns)).alias("longest"),
        )
        return leaked_items.select("item_id", "n_documents", "longest.*")


def _search_block(
    docs: DataFrame, block: _BenchmarkBlock, shard_bytes: int
) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    def search(texts: pa.Array) -> list[tuple]:
        return broadcast_block.value.search(texts)

    result_col = make_batched_udf(
        docs.sparkSession, search, SEARCH_RESULT_TYPE, shard_bytes
    )("text").alias("found")
    results = (
        keyed(docs).select(*DOCUMENT_KEY, result_col).select(*DOCUMENT_KEY, "found.*")
    )
    materialized = materialize(results, "matches")
    broadcast_block.destroy()
    return materialized


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> OverlapResult:
    """Find benchmark matches of at least ``window`` consecutive words, or of a whole shorter item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts in either input
    have no words and never match. Items with the same id count as one. An item with a null id
    still counts toward matched words, but is omitted from the per-document ``item_ids``. Every
    document row is reported, including those with duplicate or null ids. Other columns are
    ignored, and either input may be empty.
    """
    if min(window, shard_bytes, block_bytes) < 1:
        raise ValueError("window, shard_bytes and block_bytes must be positive")
    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    block_results = [_search_block(docs, block, shard_bytes) for block in blocks]
    matches = reduce(DataFrame.union, block_results).select(
        *DOCUMENT_KEY, inline("matches")
    )
    return OverlapResult(block_results[0].drop("matches"), matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Drop documents with any ``find_overlap`` match, preserving the input schema."""
    contaminated_keys = (
        find_overlap(docs, benchmark, window).matches.select(*DOCUMENT_KEY).distinct()
    )
    return join_findings(docs, broadcast_if_small(contaminated_keys), "left_anti")

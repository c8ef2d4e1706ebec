"""Passage-level deduplication by hashing sliding windows of sentences.

Only digests and positions are shuffled to find duplicates. The text is shuffled once, to remove
the duplicate spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    rank,
    shiftright,
    struct,
    when,
)

from wellspark.llm.arrays import sizes_to_offsets
from wellspark.llm.documents import DOCUMENT_KEY, join_findings, keyed, text_bytes
from wellspark.llm.workers import prepare_workers, rebatch_by_size, make_batched_udf

# A sentence ends at a newline, or at terminal punctuation plus any closing quotes and whitespace.
SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*\s)\s*""")
WORD_WITH_WHITESPACE = re.compile(r"\s*\S+\s*")

# Sentences adjacent to a duplicate often share a prefix or suffix by chance, so a sentence is kept
# intact if the fragment to be removed is smaller than this (a word or two).
STRAY_BYTES = 16

# Size limit of the per-task cache of recent span digests used to detect duplicates (about 50 MB).
MAX_CACHED_SPANS = 500_000

# Digests are truncated to 96 bits: the collision probability for a trillion spans is below 1e-5.
SPAN_SCHEMA = "digest_1 long, digest_2 int, first int, end int, seen boolean"
CLEANED_TEXT_TYPE = pa.struct({"text": pa.string(), "removed_sentences": pa.int32()})


@dataclass(frozen=True)
class SpanRule:
    """Thresholds at which a repeated span counts as a duplicate rather than a coincidence.

    Any span of ``sentences`` whole sentences qualifies, however short, as does any span of
    ``long_bytes`` bytes. Sentences longer than ``max_words`` words are split into clauses, so that
    a passage is still detected if it has little punctuation or was pasted into the middle of a
    sentence. A clause can be a single word, so clauses count as sentences only in a span of at
    least ``min_bytes`` bytes or ``min_words`` words.

    At most ``max_words`` words at each end of a passage share a clause with the surrounding text.
    With the defaults, a 50-word duplicate therefore has at least 26 words in three or more whole
    clauses, and is always detected.
    """

    sentences: int = 3
    min_bytes: int = 120
    long_bytes: int = 180
    max_words: int = 12
    min_words: int = 26

    def __post_init__(self) -> None:
        if (
            min(
                self.sentences,
                self.min_bytes,
                self.long_bytes,
                self.max_words,
                self.min_words,
            )
            < 1
        ):
            raise ValueError("A span needs at least one sentence, word and byte")

    def spans(
        self,
        byte_offsets: np.ndarray,
        word_offsets: np.ndarray,
        sentence_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the clause bounds of the shortest qualifying spans from and up to each clause.

        These spans cover any longer one, so hashing them finds every sentence of a longer
        duplicate. ``byte_offsets`` and ``word_offsets`` count the bytes and words before each
        clause, and ``sentence_offsets`` counts the clauses before each sentence.
        """
        num_clauses = len(byte_offsets) - 1
        clause_starts = np.arange(num_clauses)
        clause_ends = np.arange(num_clauses) + 1

        def find_ends(size: int, offsets: np.ndarray = byte_offsets) -> np.ndarray:
            return offsets.searchsorted(offsets[:-1] + size)

        def find_starts(size: int, offsets: np.ndarray = byte_offsets) -> np.ndarray:
            return offsets.searchsorted(offsets[1:] - size, "right") - 1

        forward_ends = np.minimum(
            find_ends(self.min_bytes), find_ends(self.min_words, word_offsets)
        )
        backward_starts = np.maximum(
            find_starts(self.min_bytes), find_starts(self.min_words, word_offsets)
        )
        forward_ends = np.maximum(clause_starts + self.sentences, forward_ends)
        backward_starts = np.minimum(clause_ends - self.sentences, backward_starts)
        window_starts = sentence_offsets[: -self.sentences]
        window_ends = sentence_offsets[self.sentences :]
        is_short = window_ends < forward_ends[window_starts]
        starts = np.concatenate(
            (
                clause_starts,
                np.maximum(backward_starts, find_starts(self.long_bytes)),
                window_starts[is_short],
            )
        )
        ends = np.concatenate(
            (
                np.minimum(forward_ends, find_ends(self.long_bytes)),
                clause_ends,
                window_ends[is_short],
            )
        )
        in_bounds = (starts >= 0) & (ends <= num_clauses)
        return np.divmod(
            np.unique(starts[in_bounds] * len(byte_offsets) + ends[in_bounds]),
            len(byte_offsets),
        )


def _split_clauses(sentence: str, max_words: int) -> list[str]:
    """Split before the minimum-hash word of each ``max_words``-word window after the first word.

    Split points depend only on nearby words, so a passage is split the same way in any sentence
    that contains it (winnowing; Schleimer, Wilkerson and Aiken, 2003).
    """
    if (
        len(sentence) <= 2 * max_words
        or len(words := sentence.lower().split()) <= max_words
    ):
        return [sentence]
    hashes = list(map(zlib.crc32, map(str.encode, words)))
    split_points = [0]
    for i in range(max_words, len(words)):
        if split_points[-1] <= i - max_words:
            split_points.append(
                min(range(i - max_words + 1, i + 1), key=hashes.__getitem__)
            )
        elif hashes[i] < hashes[split_points[-1]]:
            split_points.append(i)
    raw_words = WORD_WITH_WHITESPACE.findall(sentence)
    return [
        "".join(raw_words[start:end])
        for start, end in pairwise([*split_points, len(words)])
    ]


def _split_sentence_clauses(text: str, max_words: int) -> list[list[str]]:
    """Split a text into sentences, and each sentence into clauses."""
    indent = len(text) - len(text.lstrip())
    bounds = [
        0,
        *(match.end() for match in SENTENCE_END.finditer(text, indent)),
        len(text),
    ]
    sentences = (text[start:end] for start, end in pairwise(bounds) if start < end)
    return [_split_clauses(sentence, max_words) for sentence in sentences]


def split_sentences(text: str, max_words: int = SpanRule.max_words) -> list[str]:
    """Split a text into sentences (clauses for long ones) that concatenate back to the original."""
    return list(chain.from_iterable(_split_sentence_clauses(text, max_words)))


def _hash_spans(
    text: bytes, rule: SpanRule
) -> tuple[list[bytes], list[int], list[int]]:
    """Return each span's digest, start clause and end clause, normalizing case and whitespace."""
    sentences = _split_sentence_clauses(text.decode(errors="replace"), rule.max_words)
    clauses = [clause.lower().split() for clause in chain.from_iterable(sentences)]
    normalized = [f"{' '.join(clause)}\n".encode() for clause in clauses]
    joined = b"".join(normalized)
    byte_offsets = sizes_to_offsets(list(map(len, normalized)))
    word_offsets, sentence_offsets = (
        sizes_to_offsets(list(map(len, parts))) for parts in (clauses, sentences)
    )
    starts, ends = rule.spans(byte_offsets, word_offsets, sentence_offsets)
    byte_ranges = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
    digests = [xxhash.xxh3_128_digest(joined[start:end]) for start, end in byte_ranges]
    return digests, starts.tolist(), ends.tolist()


def _hash_partition_spans(
    rule: SpanRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashed spans of a sorted partition, flagging task-local duplicates as ``seen``."""
    digest_cache: set[bytes] = set()
    previous_document = None
    for batch in rebatch_by_size(batches, "text"):
        if len(digest_cache) > MAX_CACHED_SPANS:
            digest_cache.clear()
        row_indices = []
        digests = []
        starts = []
        ends = []
        seen = []
        for row_index, document in enumerate(batch.to_pylist()):
            # Skip duplicate rows: they are the same document, not a later occurrence of its text.
            if document != previous_document:
                span_columns = _hash_spans(document["text"], rule)
                for column, values in zip((digests, starts, ends), span_columns):
                    column += values
                row_indices += [row_index] * len(span_columns[0])
            previous_document = document
        for digest in digests:
            seen.append(digest in digest_cache)
            digest_cache.add(digest)
        digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        keys = batch.select(DOCUMENT_KEY).take(pa.array(row_indices, pa.int32()))
        yield pa.record_batch(
            {
                **dict(zip(DOCUMENT_KEY, keys.columns)),
                "digest_1": digest_halves[:, 0],
                "digest_2": digest_halves[:, 1].astype(np.int32),
                "first": pa.array(starts, pa.int32()),
                "end": pa.array(ends, pa.int32()),
                "seen": pa.array(seen, pa.bool_()),
            }
        )


def _repartition_by_digest(spans: DataFrame) -> DataFrame:
    """Repartition spans by digest. ``seen`` spans use a hash of their location to avoid skew.

    Each column takes 8 bytes in a shuffle, so ``first`` is packed into the unused half of
    ``digest_2``.
    """
    location_hash = F.hash(*DOCUMENT_KEY, "first")
    packed = spans.select(
        *DOCUMENT_KEY,
        when(col("seen"), location_hash).otherwise(col("digest_1")).alias("digest_1"),
        expr(
            "shiftleft(bigint(first), 32) | IF(seen, 0, digest_2 & 4294967295) AS halves"
        ),
        expr("end - first AS clauses"),
        "seen",
    )
    first = shiftright("halves", 32).cast("int")
    return packed.repartition("digest_1").withColumns(
        {
            "digest_2": expr("halves & 4294967295"),
            "first": first,
            "end": first + col("clauses"),
        }
    )


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the document key, ``first`` and ``end`` of every span except first occurrences.

    Each task detects duplicates among its own documents, and those are partitioned by location.
    Only a task's first occurrence of a span is shuffled by digest, so common spans do not cause
    skew.
    """
    prepare_workers(docs.sparkSession)
    sort_keys = (asc_nulls_last("doc_id"), "text_hash")
    sorted_docs = keyed(docs).sortWithinPartitions(*sort_keys)
    schema = f"{sorted_docs.drop('text').schema.toNullable().toDDL()}, {SPAN_SCHEMA}"
    spans = _repartition_by_digest(
        sorted_docs.mapInArrow(partial(_hash_partition_spans, rule), schema)
    )
    digest_window = Window.partitionBy("digest_1", "digest_2", "seen").orderBy(
        *sort_keys, "first"
    )
    ranked = spans.withColumn("sighting", rank().over(digest_window))
    return ranked.filter("seen OR sighting > 1").select(*DOCUMENT_KEY, "first", "end")


def _remove_spans(
    rule: SpanRule, texts: pa.Array, spans: pa.Array
) -> list[tuple[str | None, int]]:
    flat_spans = spans.flatten()
    row_offsets = sizes_to_offsets(spans.value_lengths().fill_null(0))
    starts = flat_spans.field("first").to_numpy()
    ends = flat_spans.field("end").to_numpy()
    results = []
    for text, (low, high) in zip(texts.to_pylist(), pairwise(row_offsets)):
        if low == high:
            results.append((None, 0))
            continue
        sentences = _split_sentence_clauses(
            text.decode(errors="replace"), rule.max_words
        )
        sentence_offsets = sizes_to_offsets(list(map(len, sentences)))
        start_counts, end_counts = (
            np.bincount(bounds[low:high], minlength=sentence_offsets[-1] + 1)
            for bounds in (starts, ends)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        is_intact = np.logical_and.reduceat(keep_mask, sentence_offsets[:-1])
        for i in np.flatnonzero(
            np.logical_or.reduceat(keep_mask, sentence_offsets[:-1]) & ~is_intact
        ):
            clause_slice = slice(sentence_offsets[i], sentence_offsets[i + 1])
            removed_text = "".join(compress(sentences[i], ~keep_mask[clause_slice]))
            if len(" ".join(removed_text.split()).encode()) < STRAY_BYTES:
                keep_mask[clause_slice] = is_intact[i] = True
        cleaned_text = "".join(compress(chain.from_iterable(sentences), keep_mask))
        results.append((cleaned_text, len(sentences) - int(is_intact.sum())))
    return results


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentences in duplicate spans from ``text`` and add a ``removed_sentences`` count.

    A span is a duplicate if it occurs earlier in the same text or in a document with a smaller id.
    Null ids sort last, and ties are broken by text hash. Comparison ignores case and whitespace,
    but the remaining text is preserved verbatim. A sentence that partially overlaps a duplicate
    loses the overlap and counts as removed, unless the overlap is smaller than ``STRAY_BYTES``.

    All rows are preserved, even if their text becomes empty. Null and empty texts are unchanged,
    and rows with the same id and text get the same result. Other columns pass through, except that
    an existing ``removed_sentences`` is overwritten. Empty input yields empty output.
    """
    duplicate_spans = (
        find_repeated_spans(docs, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("first", "end")).alias("spans"))
    )
    spans = col("findings.spans")
    text_to_clean = when(spans.isNotNull(), text_bytes("docs.text")).otherwise(lit(b""))
    deduplicated = join_findings(docs, duplicate_spans, "left").select(
        struct("docs.*").alias("document"),
        make_batched_udf(
            docs.sparkSession, partial(_remove_spans, rule), CLEANED_TEXT_TYPE
        )(text_to_clean, spans).alias("cut"),
    )
    cleaned_document = (
        col("document")
        .withField("text", coalesce("cut.text", "document.text"))
        .withField("removed_sentences", col("cut.removed_sentences"))
    )
    return deduplicated.select(cleaned_document.alias("document")).select("document.*")

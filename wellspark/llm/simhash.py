"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks, so joining on the
remaining blocks finds every such pair (Manku, Jain and Das Sarma, 2007). Near-duplicates skew the
bucket sizes, so oversized buckets are split recursively on their varying bits until all buckets
are within the size limit. Splitting does not lose any pairs. Each task emits only enough of its
pairs to preserve the connected components.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    struct,
)

from wellspark.llm.documents import DOCUMENT_KEY, join_findings, keyed
from wellspark.llm.forests import sparsify_edges
from wellspark.llm.workers import make_batched_udf
from wellspark.operators.graph import connected_components
from wellspark.operators.joins import broadcast_if_small, splittable
from wellspark.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MAX_BUCKET_SIZE = 512

# A bucket contains all fingerprints where ``fingerprint & mask == key``.
BUCKET_KEYS = ["mask", "key"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed integer, by bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the document key and SimHash ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts.to_pylist()]

    fingerprint_col = make_batched_udf(
        docs.sparkSession, fingerprint_batch, pa.int64()
    )("text")
    return keyed(docs).select(*DOCUMENT_KEY, fingerprint_col.alias("fingerprint"))


def _build_initial_masks(max_distance: int) -> list[int]:
    """Build a mask for each pair of ``max_distance + 2`` blocks, giving wider keys than single blocks."""
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    return (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _explode_buckets(members_df: DataFrame) -> DataFrame:
    """Explode ``masks`` into one row per fingerprint and mask, and add the bucket ``key``."""
    exploded_df = members_df.select("fingerprint", explode("masks").alias("mask"))
    return exploded_df.withColumn("key", expr("fingerprint & mask"))


def _find_oversized_buckets(
    members_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return the buckets larger than ``bucket_limit``, with the ``masks`` that split each one."""
    num_blocks = max_distance + 1
    varying_bits_sql = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    masks_sql = f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
        filter({varying_bits_sql}, (bit, nth) -> nth % {num_blocks} = block),
        ~varying,
        (wider, bit) -> wider | shiftleft(1L, bit)
    )) AS masks"""
    varying_mask = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    bucket_stats_df = members_df.groupBy(*BUCKET_KEYS).agg(
        count("*").alias("size"), varying_mask
    )
    return bucket_stats_df.filter(col("size") > bucket_limit).selectExpr(
        *BUCKET_KEYS, masks_sql
    )


def find_candidate_pairs(
    distinct_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct fingerprints within Hamming distance ``max_distance``.

    A pair may appear more than once. Each fingerprint is compared with at most ``bucket_limit``
    others per bucket.
    """
    # A bucket can only be split if more than max_distance bits vary in it; this bound ensures that.
    if not 0 <= max_distance <= FINGERPRINT_BITS - 2 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of bucket_limit"
        )
    initial_masks = lit(_build_initial_masks(max_distance)).cast("array<long>")
    members_df = _explode_buckets(
        distinct_df.select("fingerprint", initial_masks.alias("masks"))
    )
    small_bucket_dfs = []
    while True:
        oversized_df = materialize(
            _find_oversized_buckets(members_df, max_distance, bucket_limit), "buckets"
        )
        if oversized_df.isEmpty():
            break
        small_bucket_dfs.append(members_df.join(oversized_df, BUCKET_KEYS, "left_anti"))
        members_df = materialize(
            _explode_buckets(members_df.join(oversized_df, BUCKET_KEYS)).distinct(),
            "members",
        )
    bucketed_df = reduce(DataFrame.unionByName, small_bucket_dfs, members_df)
    return (
        bucketed_df.withColumnRenamed("fingerprint", "a")
        .join(bucketed_df.withColumnRenamed("fingerprint", "b"), BUCKET_KEYS)
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``leads`` flag.

    Groups are the connected components of documents whose fingerprints differ in at most
    ``max_distance`` bits. The document with the smallest id is the group's leader: it has ``leads``
    set and its id is the ``component_id``. Null ids sort last, and ties are broken by text hash.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. All rows are
    preserved, and rows with the same id and text get the same result. Other columns are dropped.
    Empty input returns an empty DataFrame.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    edges_df = sparsify_edges(
        find_candidate_pairs(distinct_df, max_distance, bucket_limit)
    )
    components_df = connected_components(edges_df)
    grouped_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    grouped_df = materialize(
        grouped_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders_df = grouped_df.groupBy("component").agg(F.min("leader").alias("leader"))
    with_leader_df = grouped_df.drop("leader").join(
        splittable(leaders_df, "component"), "component"
    )
    return fingerprints_df.join(with_leader_df, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, preserving all columns.

    If multiple rows share the leader's id and text, an arbitrary one is kept.
    """
    duplicate_keys_df = broadcast_if_small(
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, "leads")
        .agg(count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    deduped_leaders_df = (
        join_findings(docs, duplicate_keys_df.filter("leads"), "inner")
        .groupBy("findings.doc_id", "findings.text_hash")
        .agg(first(struct("docs.*")).alias("document"))
        .select("document.*")
    )
    return join_findings(docs, duplicate_keys_df, "left_anti").union(deduped_leaders_df)

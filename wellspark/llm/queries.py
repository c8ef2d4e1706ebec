"""Jobs that run each operator on a source's tables and return per-row results.

Outputs that would be as large as the corpus, such as token ids, are summarized as counts and
digests so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wellspark.llm import (
    chat,
    chunk_reuse,
    decontamination,
    embedding_dedup,
    secret_scan,
    sentence_dedup,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from wellspark.llm.chat import ChatTemplate
from wellspark.llm.documents import text_bytes
from wellspark.llm.sentence_dedup import SpanRule
from wellspark.sources.reader import load_table, load_tables
from wellspark.sources.workspace import materialize, new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# A stored record consists of its text and a 64-bit id.
RECORD_ID_BYTES = 8


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of regex kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    regex_kinds = secret_scan.REGEX_KINDS
    docs = load_table(spark, source, "documents")
    return secret_scan.find_secrets(docs, with_names=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def rendered_chats(
    spark: SparkSession, source: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations as training text, dropping any that is a prefix of another."""
    turns = load_table(spark, source, "conversations")
    return chat.render_conversations(chat.collapse_snapshots(turns), template)


def shard_assignments(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    records = load_table(spark, source, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = sharding.assign_shards(materialize(records), [1] * shards)
    return assignments.withColumn(
        "grown_shard", sharding.assign_rendezvous_shard("doc_id", [1] * (shards + 1))
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write documents to token files, read them back, and return each one's offset and checksum."""
    folder = folder or new_temp_path(spark, "tokens")
    docs = load_table(spark, source, "documents")
    token_files.write_token_files(
        docs, folder, tokenizer or get_tokenizer_path(WORD_TOKENIZER), end_id
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def deduplicated_sentences(
    spark: SparkSession, source: str, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return each document's text with duplicate sentence spans removed."""
    docs = load_table(spark, source, "documents").select("doc_id", "text")
    return sentence_dedup.remove_repeated_sentences(docs, rule)


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = load_table(spark, source, "documents")
    path = tokenizer or get_tokenizer_path(BYTE_TOKENIZER)
    return chunk_reuse.encode_documents(docs, path, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    embeddings = load_table(spark, source, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings, threshold)


def simhash_duplicates(
    spark: SparkSession, source: str, max_distance: int = simhash.MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = load_table(spark, source, "documents")
    return simhash.group_near_duplicates(docs, max_distance=max_distance).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the source's documents, excluding held-out labels."""
    docs, labels = load_tables(spark, source, "documents", "labels")
    return toxicity.train_model(docs, labels.filter(~held_out()))


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out."""
    docs = load_table(spark, source, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, source)).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def benchmark_contamination(
    spark: SparkSession, source: str, window: int = decontamination.NGRAM_SIZE
) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of the item ids."""
    tables = load_tables(spark, source, "documents", "benchmark")
    report = decontamination.find_overlap(*tables, window).by_document()
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )

"""Corpus preprocessing pipeline: three filters, secret redaction and tokenization.

Each stage takes a Spark session, the previous stage's output and the source table directory. Its
output is materialized as Parquet in shared storage and read back for the next stage, so losing an
executor never requires recomputing more than part of one stage.

Every stage except the last preserves its input columns, including extra ones. All stages accept
null IDs, duplicate IDs and empty tables, and treat null text as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from wellspark.llm import chunk_reuse, decontamination, secret_scan, simhash, toxicity
from wellspark.llm.queries import BYTE_TOKENIZER, get_tokenizer_path, toxicity_model
from wellspark.sources.reader import load_table
from wellspark.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the source labels. Empty texts are kept."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` to match. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(
        docs.select(struct("*").alias("document"), "text")
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_n_chars = expr(
            "IF(text <=> document.text, document.n_chars, length(text))"
        )
        document = document.withField("n_chars", updated_n_chars)
    return redacted_df.select(document.alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and decoded ``text``."""
    encoded_df = chunk_reuse.encode_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), decode=True
    )
    return encoded_df.withColumnRenamed("decoded", "text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final materialized output."""
    docs = load_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs

"""Document keys, so that results can be shuffled without the text and joined back later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def keyed(docs: DataFrame) -> DataFrame:
    """Return only the ``DOCUMENT_KEY`` columns and ``text`` as bytes."""
    text = text_bytes()
    return docs.select("doc_id", xxhash64(text).alias("text_hash"), text.alias("text"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on the document key (null-safe), aliasing the inputs as ``docs`` and ``findings``."""
    same_id = col("docs.doc_id").eqNullSafe(col("findings.doc_id"))
    same_text = xxhash64(text_bytes("docs.text")) == col("findings.text_hash")
    return docs.alias("docs").join(findings.alias("findings"), same_id & same_text, how)

"""Row hashing for detecting duplicates in wide tables without shuffling every column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit digest of the given columns as two 64-bit hash columns.

    The probability of any collision among a trillion distinct rows is about one in 10^15. Spark's
    hash skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return [
        expr(f"xxhash64({salt}, {hash_inputs}) AS digest_{salt}") for salt in (1, 2)
    ]

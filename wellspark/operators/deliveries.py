"""Month-level change detection between newly delivered and stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wellspark.functions.digests import row_digest


def changed_months(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each new or changed ``ProductionMonth`` in the delivery, with its net ``added_rows``.

    Months are compared by row count and the sum of their row digests, so the comparison is
    order-independent and shuffles only partial aggregates.
    """

    def select_signed_digests(reports: DataFrame, sign: int) -> DataFrame:
        digests = row_digest(sorted(stored.columns))
        return reports.select("ProductionMonth", lit(sign).alias("sign"), *digests)

    mismatch_conditions = (
        f"sum(sign * CAST(digest_{i} AS DECIMAL(20))) <> 0" for i in (1, 2)
    )
    return (
        select_signed_digests(delivered, 1)
        .union(select_signed_digests(stored, -1))
        .groupBy("ProductionMonth")
        .agg(
            F.sum("sign").alias("added_rows"),
            expr("max(sign) = 1").alias("is_delivered"),
            expr(" OR ".join(mismatch_conditions)).alias("differs"),
        )
        .filter("is_delivered AND (differs OR added_rows <> 0)")
        .select("ProductionMonth", "added_rows")
    )

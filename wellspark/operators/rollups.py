"""Multi-level aggregation using named grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping_id

from wellspark.functions.numeric import first_match


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by each named grouping set. Keys outside a row's grouping set are null.

    ``level`` distinguishes subtotals from groups whose key is actually null. Spark copies every
    input row once per grouping set, so pre-aggregate the input to the finest grain.
    """
    keys = list(
        dict.fromkeys(
            key for grouping_set in grouping_sets.values() for key in grouping_set
        )
    )

    def get_grouping_id(grouping_set: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )

    level_name = first_match(
        (col("level") == get_grouping_id(by), name)
        for name, by in grouping_sets.items()
    )
    totals = df.groupingSets(list(map(list, grouping_sets.values())), *keys).agg(
        grouping_id().alias("level"), *aggregates
    )
    return totals.select(level_name.alias("level"), *totals.drop("level").columns)

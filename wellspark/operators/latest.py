"""Latest attribute values for entities whose attributes are repeated on every monthly report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from wellspark.functions.months import month_number


def get_attribute_versions(
    reports: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Return each non-null key's distinct attribute versions and their ``last_month`` reported."""
    alias_exprs = (f"{column} AS {name}" for name, column in attributes.items())
    return (
        reports.filter(isnotnull(key))
        .selectExpr(key, "ProductionMonth", *alias_exprs)
        .groupBy(key, *attributes)
        .agg(F.max(month_number("ProductionMonth")).alias("last_month"))
    )


def get_latest_attributes(
    reports: DataFrame,
    key: str,
    attributes: Mapping[str, str],
    last_attribute: str | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-null key, with all attributes from one report in its latest month.

    ``attributes`` maps output names to source columns. Ties are broken by the greatest values,
    compared in the order given. Later attributes therefore never affect earlier ones, so a caller
    can set ``last_attribute`` to skip reading the columns after it.

    Most reports repeat the same attributes, so a hash aggregate deduplicates them first and only
    the few distinct versions are sorted. ``history`` is the output of ``get_attribute_versions``
    for any additional reports.
    """
    names = list(attributes)
    if last_attribute is not None:
        names = names[: names.index(last_attribute) + 1]
    versions = get_attribute_versions(
        reports, key, {name: attributes[name] for name in names}
    )
    if history is not None:
        versions = versions.union(history.select(*versions.columns))
    return (
        versions.groupBy(key)
        .agg(F.max(struct("last_month", *names)).alias("latest"))
        .select(key, *(f"latest.{name}" for name in names))
    )

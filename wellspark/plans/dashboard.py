"""Jobs that build the dashboard and map datasets.

Each job recomputes scores from the reports, or reads the source's stored scored table if
``published`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import dashboard
from wellspark.plans.scoring import scored_wells


def summary_kpis(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """Return the number of wells and operators screened and the mean score."""
    return dashboard.summary_kpis(scored_wells(spark, source, published))


def top_deals(
    spark: SparkSession, source: str, n: int = 10, published: bool = False
) -> DataFrame:
    """Return the top ``n`` acquisition targets."""
    return dashboard.top_deals(scored_wells(spark, source, published), n)


def top_wells(
    spark: SparkSession, source: str, n: int = 30, published: bool = False
) -> DataFrame:
    """Return the top ``n`` wells, with liquids cut and trend as whole percentages."""
    return dashboard.top_wells(scored_wells(spark, source, published), n)


def top_operators(
    spark: SparkSession, source: str, n: int = 15, published: bool = False
) -> DataFrame:
    """Return the ``n`` small operators with the highest-scoring wells."""
    return dashboard.top_operators(scored_wells(spark, source, published), n=n)


def top_formations(
    spark: SparkSession, source: str, n: int = 12, published: bool = False
) -> DataFrame:
    """Return the ``n`` formations with the highest-scoring wells."""
    return dashboard.top_formations(scored_wells(spark, source, published), n)


def operator_scores_by_play(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """Rank operators by mean score within each region and within each formation."""
    return dashboard.rank_operators_by_play(scored_wells(spark, source, published))


def facet_values(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """List the available values for the formation, region and operator size filters."""
    return dashboard.list_facet_values(scored_wells(spark, source, published))


def map_features(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """Build a map marker for each scored well, with position, radius, colour and labels."""
    return dashboard.build_map_features(scored_wells(spark, source, published))

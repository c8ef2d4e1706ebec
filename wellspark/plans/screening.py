"""Buyer screening jobs on the scored table: shortlists, exports, pricing and asset packages.

Each job recomputes scores from the reports, or reads the scored table from the source if
``published`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import market, packages, screening
from wellspark.operators.market import BuyerLimits
from wellspark.operators.screening import ScreenCriteria, PaybackTerms
from wellspark.plans.scoring import scored_wells
from wellspark.sources.csv_file import read_csv_file, write_csv_file
from wellspark.sources.reader import load_table
from wellspark.sources.workspace import new_temp_path

EXPORT_SCHEMA = """
    score double, operator string, size string, formation string, region string,
    `BOE/day` double, liquids double, trend double, netback double
"""


def serving_view(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """Return all scored wells, projected to the columns that a screening client displays."""
    return screening.build_serving_view(scored_wells(spark, source, published))


def screen(
    spark: SparkSession,
    source: str,
    criteria: ScreenCriteria = ScreenCriteria(),
    published: bool = False,
) -> DataFrame:
    """Return all wells that match the buyer's criteria, with no ranking or row limit."""
    return screening.screen_wells(serving_view(spark, source, published), criteria)


def shortlist(
    spark: SparkSession,
    source: str,
    criteria: ScreenCriteria = ScreenCriteria(),
    published: bool = False,
) -> DataFrame:
    """Return the top-scoring wells that match the buyer's criteria."""
    return screening.shortlist(scored_wells(spark, source, published), criteria)


def shortlist_kpis(
    spark: SparkSession,
    source: str,
    criteria: ScreenCriteria = ScreenCriteria(),
    published: bool = False,
) -> DataFrame:
    """Compute the shortlist's well and operator counts, mean score, total rate and centroid."""
    return screening.compute_shortlist_kpis(
        shortlist(spark, source, criteria, published)
    )


def shortlist_centroid(
    spark: SparkSession,
    source: str,
    criteria: ScreenCriteria = ScreenCriteria(),
    published: bool = False,
) -> DataFrame:
    """Compute the centroid of the shortlisted wells, used to center the map."""
    return screening.compute_shortlist_centroid(
        shortlist(spark, source, criteria, published)
    )


def export_shortlist(
    spark: SparkSession,
    source: str,
    path: str | None = None,
    criteria: ScreenCriteria = ScreenCriteria(),
    published: bool = False,
) -> DataFrame:
    """Write the shortlist to a single CSV file, overwriting any existing one, and read it back.

    If ``path`` is omitted, the file is written to a temporary path in the shared workspace.
    """
    path = path or f"{new_temp_path(spark, 'export')}/shortlist.csv"
    wells = shortlist(spark, source, criteria, published)
    write_csv_file(screening.format_shortlist(wells), path)
    return read_csv_file(spark, path, EXPORT_SCHEMA).withColumnRenamed(
        "BOE/day", "boe_per_day"
    )


def screen_pages(
    spark: SparkSession,
    source: str,
    criteria: ScreenCriteria = ScreenCriteria(),
    page_size: int = 100,
    published: bool = False,
) -> DataFrame:
    """Number and paginate all wells that match the criteria."""
    return screening.paginate_screen(
        scored_wells(spark, source, published), criteria, page_size
    )


def saved_screen_shortlists(
    spark: SparkSession, source: str, published: bool = False
) -> DataFrame:
    """Build the shortlists for all saved screens in a single run."""
    saved_screens = load_table(spark, source, "saved_screens")
    return screening.apply_saved_screens(
        scored_wells(spark, source, published), saved_screens
    )


def payback_screen(
    spark: SparkSession,
    source: str,
    terms: PaybackTerms = PaybackTerms(),
    published: bool = False,
) -> DataFrame:
    """Compute each scored well's price, cash flow and payback period, and flag bid candidates."""
    return screening.screen_by_payback(scored_wells(spark, source, published), terms)


def market_price_screen(
    spark: SparkSession,
    source: str,
    limits: BuyerLimits = BuyerLimits(),
    published: bool = False,
) -> DataFrame:
    """Return wells within the buyer's limits at the latest market prices, shortest payback first."""
    prices = load_table(spark, source, "market_prices")
    return market.screen_at_market_prices(
        scored_wells(spark, source, published), prices, limits
    )


def asset_packages(
    spark: SparkSession,
    source: str,
    radius_km: float = 10.0,
    min_wells: int = 8,
    published: bool = False,
) -> DataFrame:
    """Cluster each seller's scored wells by proximity into asset packages."""
    return packages.cluster_asset_packages(
        scored_wells(spark, source, published), radius_km, min_wells
    )

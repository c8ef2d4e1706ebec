"""Filter scored wells by a buyer's criteria. Screening never changes a score."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
)

from wellspark.functions.numeric import (
    round_for_comparison,
    exact_mean,
    exact_sum,
    zero_if_null,
    safe_divide,
)
from wellspark.operators.fluids import GAS_WELL_RATIO
from wellspark.operators.ranking import get_top_n_per_group, get_top_n, with_row_number
from wellspark.operators.scoring import DECLINE_THRESHOLD

# Facet value that disables the filter.
FACET_WILDCARD = "All"

# Maps each facet to the scored table column it filters by equality.
FACET_COLUMNS = {
    "formation": "formation",
    "region": "region",
    "size_bucket": "operator_size_bucket",
}

SERVING_COLUMNS = """
    well_id facility_id facility_name operator_baid operator_name formation field_display_name
    pool_name region operator_size_bucket latitude longitude cum_boe recent_boe_per_day liquids_cut
    water_cut production_trend_pct netback_cad_per_boe emissions_intensity operator_well_count
    deal_score
""".split()

# Maps each exported shortlist column to its display heading.
DISPLAY_HEADINGS = {
    "deal_score": "Score",
    "operator_name": "Operator",
    "operator_size_bucket": "Size",
    "formation": "Formation",
    "region": "Region",
    "recent_boe_per_day": "BOE/day",
    "liquids_cut": "Liquids",
    "production_trend_pct": "Trend",
    "netback_cad_per_boe": "Netback",
}


@dataclass(frozen=True)
class ScreenCriteria:
    """Screening criteria: three exact-match facets, three inclusive minimums and a row limit."""

    formation: str = FACET_WILDCARD
    region: str = FACET_WILDCARD
    size_bucket: str = FACET_WILDCARD
    min_score: float = 50.0
    min_liquids_pct: float = 0.0
    min_boe: float = 0.0
    top_n: int = 100


@dataclass(frozen=True)
class PaybackTerms:
    """Acquisition price in CAD and the thresholds a well must meet to be a target."""

    price_per_flowing_boe: float = 50_000.0
    max_years: float = 3.0
    operator_wells_below: int = 50
    gas_oil_ratio_below: float = GAS_WELL_RATIO
    trend_below: float = DECLINE_THRESHOLD


def score_sort_order() -> list[Column]:
    """Return the sort order for all well rankings: score descending, then ``well_id`` ascending."""
    return [desc("deal_score"), asc("well_id")]


def _meets_minimums(
    min_score: Column, min_liquids_pct: Column, min_rate: Column
) -> Column:
    return (
        (col("deal_score") >= min_score)
        & (round_for_comparison(zero_if_null("liquids_cut") * 100) >= min_liquids_pct)
        & (zero_if_null("recent_boe_per_day") >= min_rate)
    )


def build_serving_view(scored: DataFrame) -> DataFrame:
    """Select the columns shown by screening clients and drop wells without coordinates."""
    return scored.select(*SERVING_COLUMNS).dropna(subset=["latitude", "longitude"])


def screen_wells(
    scored: DataFrame, criteria: ScreenCriteria = ScreenCriteria()
) -> DataFrame:
    """Filter wells by the criteria. A null liquids cut or rate counts as 0; a null score fails."""
    minimums = (criteria.min_score, criteria.min_liquids_pct, criteria.min_boe)
    filtered = scored.filter(_meets_minimums(*map(lit, minimums)))
    for facet, column in FACET_COLUMNS.items():
        facet_value = getattr(criteria, facet)
        if facet_value != FACET_WILDCARD:
            filtered = filtered.filter(col(column) == facet_value)
    return filtered


def shortlist(
    scored: DataFrame, criteria: ScreenCriteria = ScreenCriteria()
) -> DataFrame:
    """Return the ``top_n`` highest-scoring wells matching the criteria, with their ``position``."""
    return get_top_n(
        screen_wells(build_serving_view(scored), criteria),
        score_sort_order(),
        criteria.top_n,
    )


def format_shortlist(wells: DataFrame) -> DataFrame:
    """Select ``position`` and the export columns, renamed to their display headings."""
    return wells.select("position", *DISPLAY_HEADINGS).toDF(
        "position", *DISPLAY_HEADINGS.values()
    )


def _centroid_aggregates() -> list[Column]:
    return [avg(axis).alias(f"center_{axis}") for axis in ("latitude", "longitude")]


def compute_shortlist_centroid(wells: DataFrame) -> DataFrame:
    """Compute a shortlist's map centre as the unweighted mean of its wells' coordinates."""
    return wells.agg(*_centroid_aggregates())


def compute_shortlist_kpis(wells: DataFrame) -> DataFrame:
    """Aggregate a shortlist into a single row with its KPIs and centroid."""
    return wells.agg(
        count("*").alias("wells"),
        count_distinct("operator_baid").alias("operators"),
        exact_mean("deal_score").alias("avg_deal_score"),
        exact_sum("recent_boe_per_day").alias("total_boe_per_day"),
        *_centroid_aggregates(),
    )


def paginate_screen(
    scored: DataFrame, criteria: ScreenCriteria = ScreenCriteria(), page_size: int = 100
) -> DataFrame:
    """Return all matching wells with their position, page and row on page, ignoring ``top_n``."""
    if page_size < 1:
        raise ValueError("A page must hold at least one well")
    filtered = screen_wells(scored, criteria).select("well_id", "deal_score")
    return with_row_number(filtered, score_sort_order()).selectExpr(
        "well_id",
        "deal_score",
        "position",
        f"(position - 1) div {page_size:d} + 1 AS page",
        f"int((position - 1) % {page_size:d} + 1) AS row_on_page",
        "total_rows",
    )


def apply_saved_screens(scored: DataFrame, saved_screens: DataFrame) -> DataFrame:
    """Return the shortlist for each saved screen. Null settings fall back to their defaults.

    Each well is exploded into its own value and the 'All' wildcard for each of the three facets,
    so that wells can be matched to screens with an equi-join.
    """
    screens = saved_screens.select("screen_id", *asdict(ScreenCriteria())).fillna(
        asdict(ScreenCriteria())
    )
    max_top_n = screens.agg(F.max("top_n")).first()[0] or 0
    join_keys = {facet: f"chosen_{facet}" for facet in FACET_COLUMNS}
    wells = scored
    for facet, column in FACET_COLUMNS.items():
        matching_values = array_distinct(array(lit(FACET_WILDCARD), column))
        wells = wells.withColumn(join_keys[facet], explode(matching_values))
    output_columns = ["well_id", "operator_name", "deal_score", "recent_boe_per_day"]
    matches = (
        wells.join(screens.withColumnsRenamed(join_keys), list(join_keys.values()))
        .filter(
            _meets_minimums(col("min_score"), col("min_liquids_pct"), col("min_boe"))
        )
        .select("screen_id", "top_n", *output_columns)
    )
    return (
        get_top_n_per_group(matches, score_sort_order(), max_top_n, ["screen_id"])
        .filter("position <= top_n")
        .select("screen_id", "position", *output_columns)
    )


def with_payback(scored: DataFrame, terms: PaybackTerms = PaybackTerms()) -> DataFrame:
    """Add acquisition cost, annual cash flow, payback period, gas-oil ratio and ``is_target``."""
    rate = col("recent_boe_per_day")
    cost = rate * terms.price_per_flowing_boe
    cash_flow = rate * 365 * col("netback_cad_per_boe")
    payback_years = safe_divide(cost, cash_flow)
    gas_oil_ratio = safe_divide(zero_if_null("recent_gas_e3m3"), "recent_oil_m3")
    is_target = (
        (round_for_comparison(gas_oil_ratio) < terms.gas_oil_ratio_below)
        & (col("production_trend_pct") < terms.trend_below)
        & (col("operator_well_count") < terms.operator_wells_below)
        & (round_for_comparison(payback_years) <= terms.max_years)
    )
    return scored.withColumns(
        {
            "acquisition_cost": cost,
            "annual_cash_flow": cash_flow,
            "payback_years": payback_years,
            "gas_oil_ratio": gas_oil_ratio,
            "is_target": is_target.eqNullSafe(True),
        }
    )


def screen_by_payback(
    scored: DataFrame, terms: PaybackTerms = PaybackTerms()
) -> DataFrame:
    """Price every well and flag small operators' declining oil wells within the payback limit."""
    priced = with_payback(scored, terms)
    return priced.select("well_id", "formation", *priced.drop(*scored.columns).columns)

"""Dashboard and map datasets, all derived from the scored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    nanvl,
    rint,
    row_number,
    sqrt,
)

from wellspark.functions.numeric import (
    clamp,
    exact_mean,
    exact_sum,
    first_match,
    zero_if_null,
    round_half_away,
)
from wellspark.operators.ranking import get_top_n, with_row_number
from wellspark.operators.screening import FACET_COLUMNS, score_sort_order

# RGBA marker colours, keyed by the minimum score of each band.
SCORE_COLOURS = {
    85: (22, 163, 74, 220),
    70: (132, 204, 22, 210),
    55: (234, 179, 8, 200),
    40: (249, 115, 22, 190),
    float("-inf"): (239, 68, 68, 180),
}
UNSCORED_COLOUR = (156, 163, 175, 140)
RGBA_CHANNELS = ("red", "green", "blue", "alpha")

# Marker radius in metres: the scale times the square root of the rate, clamped to the bounds.
RADIUS_SCALE = 300.0
RADIUS_BOUNDS = (800.0, 9000.0)


def _mean_score() -> Column:
    return round_half_away(exact_mean("deal_score"), 1)


def summary_kpis(scored: DataFrame) -> DataFrame:
    """Return one row with the screened well count, distinct operator ID count and mean score."""
    return scored.agg(
        count("*").alias("wells_screened"),
        count_distinct("operator_baid").alias("operators_screened"),
        _mean_score().alias("avg_deal_score"),
    )


def top_deals(scored: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` wells by score, with liquids cut and trend as fractions."""
    deals = scored.select(
        "well_id",
        "deal_score",
        "operator_name",
        "formation",
        "region",
        "operator_size_bucket",
        "recent_boe_per_day",
        "liquids_cut",
        "production_trend_pct",
        "netback_cad_per_boe",
    )
    return get_top_n(deals, score_sort_order(), n)


def top_wells(scored: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` wells by score, with liquids cut and trend as whole percentages."""
    wells = scored.select(
        "well_id",
        "deal_score",
        "operator_name",
        "operator_size_bucket",
        "formation",
        "region",
        "recent_boe_per_day",
        round_half_away(col("liquids_cut") * 100, 0).alias("liquids_pct"),
        round_half_away(col("production_trend_pct") * 100, 0).alias("trend_pct"),
        "netback_cad_per_boe",
    )
    return get_top_n(wells, score_sort_order(), n)


def top_operators(
    scored: DataFrame,
    well_count_limit: int = 100,
    min_scored_wells: int = 3,
    n: int = 15,
) -> DataFrame:
    """Return the top ``n`` small operators by mean score, grouped by name rather than by ID."""
    operators = (
        scored.filter(col("operator_well_count") < well_count_limit)
        .groupBy("operator_name")
        .agg(
            _mean_score().alias("avg_score"),
            count("*").alias("well_count"),
            round_half_away(exact_sum("recent_boe_per_day"), 0).alias(
                "total_boe_per_day"
            ),
        )
        .filter(col("well_count") >= min_scored_wells)
    )
    return get_top_n(operators, [desc("avg_score"), asc_nulls_last("operator_name")], n)


def top_formations(scored: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` formations by mean score, with their unweighted mean netback."""
    formations = (
        scored.filter("formation IS NOT NULL")
        .groupBy("formation")
        .agg(
            _mean_score().alias("avg_score"),
            count("*").alias("well_count"),
            round_half_away(exact_mean("netback_cad_per_boe"), 1).alias("avg_netback"),
        )
    )
    return get_top_n(formations, [desc("avg_score"), "formation"], n)


def rank_operators_by_play(scored: DataFrame) -> DataFrame:
    """Rank operators by mean score within each region and each formation."""
    operator_keys = ["operator_baid", "operator_size_bucket"]
    scores = (
        scored.unpivot(
            [*operator_keys, "deal_score"], ["region", "formation"], "play_kind", "play"
        )
        .dropna(subset=["operator_baid", "play"])
        .groupBy("play_kind", "play", *operator_keys)
        .agg(count("*").alias("well_count"), _mean_score().alias("avg_score"))
    )
    sort_order = [desc("avg_score"), "operator_baid"]
    return with_row_number(scores, sort_order, ["play_kind", "play"]).drop("total_rows")


def list_facet_values(scored: DataFrame) -> DataFrame:
    """List the distinct values of each screening filter, numbered in sort order.

    The lookup tables bound the cardinality of each facet.
    """
    position = row_number().over(Window.partitionBy("facet").orderBy("facet_value"))
    values = scored.unpivot([], list(FACET_COLUMNS.values()), "facet", "facet_value")
    return values.dropna().distinct().withColumn("position", position)


def add_score_colours(scored: DataFrame) -> DataFrame:
    """Add the RGBA channel columns for each row's score band."""

    def to_array(colour: tuple[int, ...]) -> Column:
        return expr(f"array{colour}")

    # Spark orders NaN above every number, so replace it with null before comparing.
    score = nanvl("deal_score", lit(None))
    bands = (
        (score >= min_score, to_array(colour))
        for min_score, colour in SCORE_COLOURS.items()
    )
    rgba = first_match(bands, to_array(UNSCORED_COLOUR))
    return scored.withColumns(
        {channel: rgba[index] for index, channel in enumerate(RGBA_CHANNELS)}
    )


def build_map_features(scored: DataFrame) -> DataFrame:
    """Build each well's map marker: coordinates, radius, colour and labels.

    Integer labels are rounded half to even.
    """

    def round_to_long(value: Column) -> Column:
        return rint(value).try_cast("long")

    rate = zero_if_null("recent_boe_per_day")
    radius = clamp(sqrt(greatest(rate, lit(0.0))) * RADIUS_SCALE, *RADIUS_BOUNDS)
    return add_score_colours(scored).select(
        "well_id",
        "latitude",
        "longitude",
        radius.alias("radius"),
        *RGBA_CHANNELS,
        round_to_long(zero_if_null("liquids_cut") * 100).alias("liquids_pct_label"),
        round_to_long(zero_if_null("production_trend_pct") * 100).alias(
            "trend_pct_label"
        ),
        round_to_long(rate).alias("recent_boe_label"),
        col("deal_score").alias("deal_score_label"),
        zero_if_null("netback_cad_per_boe").alias("netback_label"),
    )

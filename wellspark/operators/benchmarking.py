"""Operator benchmarks: peer rankings within each size bucket and active well counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from wellspark.functions.numeric import (
    net_sum,
    safe_divide,
    ratio_of_sums,
    round_half_away,
)
from wellspark.operators.cleaning import normalize_well_reports
from wellspark.operators.payout import volume_boe
from wellspark.operators.ranking import percent_rank_of, with_rank_stats
from wellspark.operators.rollups import aggregate_grouping_sets
from wellspark.operators.royalty_owed import sum_royalty_owed
from wellspark.sources.schemas import HYDROCARBON_MEASURES, NGL_COMPONENTS
from wellspark.sources.workspace import checkpoint

ACTIVITY_GROUPING_SETS = {
    "operator_month": ("operator_baid", "production_month"),
    "operator": ("operator_baid",),
    "month": ("production_month",),
    "total": (),
}

# Each sketch retains 2^14 hashes. Distinct counts are exact up to that many wells and have a
# standard error of 0.8% above it.
HLL_PRECISION_BITS = 14


def compute_production_metrics(volumes: DataFrame, year: int) -> DataFrame:
    """Compute each operator's year-over-year BOE ``growth`` and its ``ngl_yield``.

    ``volumes`` is the output of ``aggregate_payer_volumes``.
    """

    def sum_annual_boe(calendar_year: int) -> Column:
        return net_sum(
            expr(f"IF(production_month LIKE '{calendar_year:04d}-%', boe, 0D)")
        )

    ngl_columns = [f"{component}_m3" for component in NGL_COMPONENTS]
    return (
        volumes.withColumn("boe", volume_boe())
        .groupBy("operator_baid")
        .agg(
            (safe_divide(sum_annual_boe(year), sum_annual_boe(year - 1)) - 1).alias(
                "growth"
            ),
            ratio_of_sums(ngl_columns, "gas_e3m3").alias("ngl_yield"),
        )
    )


def royalty_shares(owed: DataFrame) -> DataFrame:
    """Compute royalty as a fraction of each operator's gross revenue."""
    share = safe_divide("royalty", "gross_revenue").alias("royalty_share")
    return sum_royalty_owed(owed, "operator_baid").select("operator_baid", share)


def benchmark_against_peers(
    sized_operators: DataFrame, *metric_tables: DataFrame
) -> DataFrame:
    """Return one row per operator and metric, with its percent rank within the size bucket.

    Every column of a metric table other than ``operator_baid`` is treated as a metric.
    """
    id_columns = ["operator_baid", "operator_size_bucket"]
    wide_df = reduce(
        lambda acc, table: acc.join(table, "operator_baid", "left"),
        metric_tables,
        sized_operators.select(*id_columns),
    )
    long_df = (
        checkpoint(wide_df)
        .unpivot(id_columns, None, "metric", "metric_value")
        .withColumn("metric_value", round_half_away("metric_value", 4))
    )
    ranked = with_rank_stats(
        long_df, {"place": "metric_value"}, ["operator_size_bucket", "metric"]
    )
    return ranked.select(
        *long_df.columns,
        col("place.total").alias("peer_count"),
        percent_rank_of("place").alias("peer_rank"),
    )


def approx_count_active_wells(reports: DataFrame) -> DataFrame:
    """Count reports and approximate distinct producing wells for each activity grouping set.

    The operator, month and total rollups merge the operator-month sketches to avoid rescanning the
    reports. Theta sketches are used because row order and duplicates do not affect their estimate.
    """
    is_producing = " OR ".join(f"{measure} > 0" for measure in HYDROCARBON_MEASURES)
    sketches = (
        normalize_well_reports(reports, HYDROCARBON_MEASURES)
        .filter(f"operator_baid IS NOT NULL AND ({is_producing})")
        .groupBy("operator_baid", "production_month")
        .agg(
            count("*").alias("report_rows"),
            # Hash the ID first because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("well_id"), HLL_PRECISION_BITS).alias("wells"),
        )
    )
    aggregations = [
        F.sum("report_rows").alias("report_rows"),
        theta_sketch_estimate(theta_union_agg("wells", HLL_PRECISION_BITS)).alias(
            "approx_wells"
        ),
    ]
    return aggregate_grouping_sets(sketches, ACTIVITY_GROUPING_SETS, aggregations)

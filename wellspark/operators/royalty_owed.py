"""Royalty amounts by payer, with statements, price sensitivity and royalty-aware scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from wellspark.functions.numeric import (
    round_for_comparison,
    net_sum,
    safe_divide,
    round_half_away,
)
from wellspark.operators import payout
from wellspark.operators.cleaning import WELL_MONTH_KEYS
from wellspark.operators.joins import broadcast_if_small
from wellspark.operators.metrics import Economics
from wellspark.operators.ranking import percent_ranks
from wellspark.operators.rollups import aggregate_grouping_sets
from wellspark.operators.royalty_rates import (
    QUANTITY_COLUMNS,
    attach_par_prices,
    equivalent_volumes,
)
from wellspark.operators.scoring import RANKED_METRICS, ScoringRules, seller_motivation
from wellspark.sources.workspace import checkpoint

# Fallback rate, in percent, for wells whose payout status cannot be determined.
ASSUMED_ROYALTY_RATE = 15.0

# Skew threshold, equal to centuries of monthly reports. Wells with more rows use the join path.
CROWDED_WELL_ROWS = 4000

STATEMENT_GROUPING_SETS = {
    "facility_month": ("operator_baid", "facility_id", "production_month"),
    "operator_month": ("operator_baid", "production_month"),
    "operator": ("operator_baid",),
    "month": ("production_month",),
    "total": (),
}


def royalty() -> Column:
    """Return the royalty on a row's volumes at its par prices and effective rates."""
    charges = (
        revenue * coalesce(f"{product}_rate", lit(ASSUMED_ROYALTY_RATE))
        for product, revenue in payout.product_revenues().items()
    )
    return reduce(add, charges) / 100


def _amount_columns() -> list[Column]:
    return [
        payout.volume_boe().alias("boe"),
        payout.revenue().alias("gross_revenue"),
        royalty().alias("royalty"),
    ]


def _get_covered_well_months(
    volumes: DataFrame, par_prices: DataFrame, well_costs: DataFrame
) -> DataFrame:
    """Return monthly totals for payout-eligible wells, with prices, quantities and allowance."""
    well_months = equivalent_volumes(
        attach_par_prices(payout.sum_volumes(volumes), par_prices)
    )
    return well_months.join(payout.get_covered_wells(well_costs), "well_id")


def _compute_payer_royalties(parts: DataFrame, *carried: str) -> DataFrame:
    """Compute the royalty on each payer's share of a well-month at the whole well-month's rates."""
    rate_basis_sql = "CASE WHEN paid_out THEN 'formula' WHEN NOT paid_out THEN 'minimum' ELSE 'assumed' END"
    return (
        parts.filter("well_id IS NOT NULL")
        .withColumns(payout.effective_rates())
        .select(
            *carried,
            *WELL_MONTH_KEYS,
            *payout.PAYER_KEYS,
            expr(f"{rate_basis_sql} AS rate_basis"),
            *_amount_columns(),
        )
    )


def _owed_by_window(
    volumes: DataFrame, par_prices: DataFrame, well_costs: DataFrame
) -> DataFrame:
    """Compute royalty owed using windows over payer rows for payout, in one shuffle and one sort."""
    payer_columns = {name: f"payer_{name}" for name in payout.ROYALTY_VOLUMES}
    paid_out = payout.reaches_allowance(expr("opening_revenue + earlier_revenue"))
    return _compute_payer_royalties(
        # Repartition first to avoid shuffling derived columns.
        volumes.repartition("well_id")
        .withColumnsRenamed(payer_columns)
        .withColumns(
            {
                name: payout.well_month_total(payer_col)
                for name, payer_col in payer_columns.items()
            }
        )
        .transform(attach_par_prices, par_prices)
        .transform(equivalent_volumes)
        .transform(payout.earlier_revenue)
        .join(payout.get_covered_wells(well_costs), "well_id", "left")
        .withColumn("paid_out", when(isnotnull("production_month"), paid_out))
        .withColumns(
            {name: col(payer_col) for name, payer_col in payer_columns.items()}
        )
    )


def _compute_owed_by_join(
    volumes: DataFrame, par_prices: DataFrame, well_costs: DataFrame
) -> DataFrame:
    """Compute royalty owed by joining back well-month payout; scales to any number of payers."""
    paid_out = payout.reaches_allowance(col("prior_revenue"))
    payout_status = (
        _get_covered_well_months(volumes, par_prices, well_costs)
        .withColumn("prior_revenue", payout.prior_revenue(payout.revenue()))
        .select(*WELL_MONTH_KEYS, *QUANTITY_COLUMNS, paid_out.alias("paid_out"))
    )
    return _compute_payer_royalties(
        attach_par_prices(
            volumes.join(payout_status, list(WELL_MONTH_KEYS), "left"), par_prices
        )
    )


def royalty_owed(
    volumes: DataFrame,
    par_prices: DataFrame,
    well_costs: DataFrame,
    by_well: bool = False,
) -> DataFrame:
    """Compute BOE, gross revenue and royalty for each well's ``aggregate_payer_volumes`` rows.

    Payout is computed per well-month and joined back, because a placeholder ID can have too many
    payers for one window partition. With ``by_well``, only these skewed wells use the join, and
    all others need a single shuffle. Both modes return the same rows in a different order, which
    can change the last digit of an unrounded total.
    """
    if not by_well:
        return _compute_owed_by_join(volumes, par_prices, well_costs)
    well_volumes = volumes.filter("well_id IS NOT NULL")
    row_counts = well_volumes.groupBy("well_id").count()
    skewed_wells = broadcast_if_small(
        row_counts.filter(col("count") > CROWDED_WELL_ROWS).select("well_id")
    )
    regular_owed = _owed_by_window(
        well_volumes.join(skewed_wells, "well_id", "left_anti"), par_prices, well_costs
    )
    skewed_owed = _compute_owed_by_join(
        well_volumes.join(skewed_wells, "well_id", "left_semi"), par_prices, well_costs
    )
    return regular_owed.unionByName(skewed_owed)


def _total_aggregates() -> list[Column]:
    return [net_sum(name).alias(name) for name in ("boe", "gross_revenue", "royalty")]


def _netback(economics: Economics) -> Column:
    return safe_divide(expr("gross_revenue - royalty"), "boe") - economics.opex_per_boe


def sum_royalty_owed(owed: DataFrame, *by: str) -> DataFrame:
    """Sum BOE, gross revenue and royalty per group, excluding months without prices."""
    return (
        owed.filter("gross_revenue IS NOT NULL").groupBy(*by).agg(*_total_aggregates())
    )


def build_royalty_statement(
    owed: DataFrame, economics: Economics = Economics()
) -> DataFrame:
    """Compute totals and netback at five levels, from facility-month up to the grand total."""
    facility_month_totals = sum_royalty_owed(
        owed, *STATEMENT_GROUPING_SETS["facility_month"]
    )
    statement = aggregate_grouping_sets(
        facility_month_totals, STATEMENT_GROUPING_SETS, _total_aggregates()
    )
    return statement.withColumn("netback_cad_per_boe", _netback(economics))


def compute_price_sensitivity(
    volumes: DataFrame,
    par_prices: DataFrame,
    well_costs: DataFrame,
    changes_pct: Sequence[int],
) -> DataFrame:
    """Compute each operator's revenue and royalty for each percentage change in oil prices.

    Payout months and price tiers are recomputed at the adjusted price. Scenarios are stored in an
    array column and only exploded into rows for the final aggregation.
    """

    def adjust_oil_price(change_pct: int | Column) -> Column:
        return round_for_comparison(col("oil_cad_m3") * (100 + change_pct) / 100)

    changes = sorted(set(changes_pct))
    prior_revenues = array(
        *(
            payout.prior_revenue(payout.revenue(oil=adjust_oil_price(c)))
            for c in changes
        )
    )
    paid_out_flags = transform(prior_revenues, payout.reaches_allowance).alias(
        "outcomes"
    )
    well_months = _get_covered_well_months(volumes, par_prices, well_costs)
    well_totals = (
        volumes.join(
            well_months.select(*WELL_MONTH_KEYS, *QUANTITY_COLUMNS, paid_out_flags),
            list(WELL_MONTH_KEYS),
            "left",
        )
        .transform(attach_par_prices, par_prices)
        .select("*", posexplode(lit(changes)).alias("scenario", "oil_change_pct"))
        .withColumn("paid_out", expr("outcomes[scenario]"))
        .withColumn("oil_cad_m3", adjust_oil_price(col("oil_change_pct")))
        .transform(_compute_payer_royalties, "oil_change_pct")
        .filter("gross_revenue IS NOT NULL")
        .groupBy("oil_change_pct", "operator_baid", "well_id")
        .agg(
            *_total_aggregates(), expr("bool_or(rate_basis = 'formula') AS on_formula")
        )
    )
    return well_totals.groupBy("oil_change_pct", "operator_baid").agg(
        expr("sum(gross_revenue) AS gross_revenue"),
        expr("sum(royalty) AS royalty"),
        expr("sum(gross_revenue - royalty) AS net_revenue"),
        expr("count_if(on_formula) AS formula_wells"),
    )


def compute_royalty_aware_scores(
    candidates: DataFrame, rated_months: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each well's deal score and a variant using recent netback at par prices and actual rates.

    ``rated_months`` comes from ``add_effective_royalty_rates``. Wells without priced recent
    production fall back to their proxy netback.
    """
    recent_months = rated_months.filter(
        col("production_month") >= rules.windows.recent_from
    )
    actual_netbacks = sum_royalty_owed(
        recent_months.select("well_id", *_amount_columns()), "well_id"
    ).select(
        "well_id", round_half_away(_netback(rules.economics), 1).alias("real_netback")
    )
    wells = (
        seller_motivation(candidates, rules.declining_below)
        .join(actual_netbacks, "well_id", "left")
        .selectExpr(
            "well_id",
            "seller_motivation",
            *RANKED_METRICS.values(),
            "coalesce(real_netback, netback_cad_per_boe) AS royalty_netback",
            "real_netback IS NULL AS uses_proxy",
        )
    )
    rank_columns = RANKED_METRICS | {"royalty_rank": "royalty_netback"}
    return percent_ranks(checkpoint(wells), rank_columns).select(
        "well_id",
        "netback_cad_per_boe",
        "royalty_netback",
        "uses_proxy",
        rules.weights.score().alias("deal_score"),
        rules.weights.score(netback_rank="royalty_rank").alias("royalty_score"),
    )

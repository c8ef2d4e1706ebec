"""Data quality reports: row validation, referential integrity and monthly measure profiles."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    when,
)

from wellspark.functions.codes import ACTIVITY_NAMES
from wellspark.functions.digests import row_digest
from wellspark.functions.land_grid import is_on_grid
from wellspark.functions.months import hours_in_month
from wellspark.functions.numeric import ColumnOrName, finite_or_null
from wellspark.operators.cleaning import parse_measures
from wellspark.operators.facilities import FACILITY_ATTRIBUTES
from wellspark.operators.partitioning import repartition_by_keys
from wellspark.operators.wells import pool_prefix, get_well_attributes
from wellspark.sources.schemas import SOURCE_SCHEMAS, WELL_MEASURES

PROFILE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Accuracy for percentile_approx: the relative rank error is at most 1 / PROFILE_ACCURACY.
PROFILE_ACCURACY = 1000


def _fault_conditions() -> dict[str, Column]:
    """Map each fault name to a predicate that is true for facility report lines with that fault."""
    hours = finite_or_null("Hours")
    return {
        "missing_key": expr(
            "(ReportingFacilityID <> '' AND OperatorBAID <> '') IS NOT TRUE"
        ),
        "unknown_activity": ~col("ActivityID").isin(*ACTIVITY_NAMES).eqNullSafe(True),
        "bad_volume": ~(finite_or_null("Volume") >= 0).eqNullSafe(True),
        "bad_hours": hours.between(0, hours_in_month("ProductionMonth")).eqNullSafe(
            False
        ),
        "bad_location": ~is_on_grid(FACILITY_ATTRIBUTES),
    }


def find_faulty_lines(volumetrics: DataFrame) -> DataFrame:
    """Return the lines that fail validation, adding a ``faults`` array of the failed checks."""
    checks = _fault_conditions()
    fault_names = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return volumetrics.filter(greatest(*checks.values())).withColumn(
        "faults", fault_names
    )


def count_faults(volumetrics: DataFrame) -> DataFrame:
    """Count total lines, lines with each fault, lines with any fault and exact duplicates by month."""
    checks = _fault_conditions()
    flagged_lines = volumetrics.select(
        "ProductionMonth",
        *row_digest(SOURCE_SCHEMAS["volumetrics"].names),
        *(failed.alias(name) for name, failed in checks.items()),
    )
    distinct_lines = (
        repartition_by_keys(flagged_lines, ["digest_1"])
        .groupBy(*flagged_lines.columns)
        .agg(count("*").alias("copies"))
        .withColumn("faulty_rows", greatest(*checks))
    )
    return distinct_lines.groupBy(col("ProductionMonth").alias("production_month")).agg(
        F.sum("copies").alias("total_rows"),
        *(
            expr(f"sum(IF({name}, copies, 0)) AS {name}")
            for name in [*checks, "faulty_rows"]
        ),
        expr("sum(copies - 1) AS surplus_copies"),
    )


def count_orphan_keys(
    children: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and orphan foreign keys, returning one row per relationship in ``parents``.

    ``children`` has a ``relationship`` and a ``key`` per reference, and each parent is one column
    of valid keys. Uses a union and aggregation instead of a join, so hot keys are combined map-side.
    """
    relationships = explode(lit(list(parents)))
    key_dfs = [
        children.selectExpr("relationship", "key", "1 AS uses", "false AS known"),
        children.sparkSession.range(0, 1, 1, 1).select(
            relationships, lit(None), lit(0), lit(True)
        ),
        *(
            keys.select(lit(name), "*", lit(0), lit(True))
            for name, keys in parents.items()
        ),
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("relationship", "key")
        .agg(
            expr("sum(uses) AS uses"),
            expr("key IS NOT NULL AND NOT max(known) AS orphan"),
        )
        .groupBy("relationship")
        .agg(
            expr("sum(uses) AS child_rows"),
            expr("sum(IF(key IS NULL, uses, 0)) AS null_keys"),
            expr("sum(IF(orphan, uses, 0)) AS orphan_rows"),
            expr("count_if(orphan) AS orphan_keys"),
        )
    )


def audit_referential_integrity(
    volumetrics: DataFrame,
    reports: DataFrame,
    field_codes: DataFrame,
    formation_codes: DataFrame,
    well_costs: DataFrame,
    par_prices: DataFrame,
) -> DataFrame:
    """Run ``count_orphan_keys`` on the six foreign keys that the jobs join on."""

    def unpivot_foreign_keys(table: DataFrame, **keys: ColumnOrName) -> DataFrame:
        keys_df = table.select(*keys.values()).toDF(*keys)
        return keys_df.unpivot([], list(keys), "relationship", "key")

    well_keys = unpivot_foreign_keys(
        get_well_attributes(reports, through="pool_name"),
        well_facility="facility_id",
        well_field="field_name",
        well_formation=pool_prefix(),
        well_cost="well_id",
    )
    report_keys = unpivot_foreign_keys(reports, report_price="ProductionMonth")
    transfer_keys = unpivot_foreign_keys(
        volumetrics.filter("ActivityID IN ('DISP', 'REC')"), transfer_party="FromToID"
    )
    facility_ids = volumetrics.select("ReportingFacilityID").distinct()
    parents = {
        "well_facility": facility_ids,
        "well_field": field_codes.select("field_code"),
        "well_formation": formation_codes.select("pool_prefix"),
        "well_cost": well_costs.select("well_id"),
        "report_price": par_prices.select("production_month"),
        "transfer_party": facility_ids,
    }
    return count_orphan_keys(well_keys.union(report_keys).union(transfer_keys), parents)


def profile_measures_by_month(reports: DataFrame) -> DataFrame:
    """Compute exact counts, min, mean, max and approximate quantiles per month and measure.

    All measures are aggregated in one pass and only the monthly result is unpivoted, which avoids
    exploding or shuffling the report rows.
    """
    percentages_sql = ", ".join(map(str, PROFILE_QUANTILES.values()))

    def profile_measure(name: str) -> Column:
        finite_value = f"IF(abs({name}) < double('inf'), {name}, NULL)"
        return expr(f"""struct(
                '{name}' AS measure_name,
                count({finite_value}) AS value_count,
                count(*) - count({name}) AS blank_count,
                count({name}) - count({finite_value}) AS malformed_count,
                min({finite_value}) AS min_value,
                avg({finite_value}) AS mean_value,
                max({finite_value}) AS max_value,
                percentile_approx({finite_value}, array({percentages_sql}), {PROFILE_ACCURACY}) AS quantiles
            )""")

    return (
        parse_measures(reports)
        .groupBy(col("ProductionMonth").alias("production_month"))
        .agg(array(*map(profile_measure, WELL_MEASURES)).alias("profiles"))
        .select("production_month", inline("profiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(PROFILE_QUANTILES)
            ),
        )
    )


def compute_table_stats(
    tables: Mapping[str, DataFrame], get_aggregates: Callable[[str], Sequence[Column]]
) -> DataFrame:
    """Return one row per table with its name, ``row_count`` and ``get_aggregates(name)`` columns."""
    stats_dfs = (
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            *get_aggregates(name),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, stats_dfs)

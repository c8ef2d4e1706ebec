"""Build the well table: latest attributes, lifetime totals, formation and operator history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    lag,
    lead,
    length,
    struct,
    substring,
)

from wellspark.functions.months import month_number, format_month
from wellspark.functions.numeric import ExactMean, exact_sum
from wellspark.operators.cleaning import normalize_well_reports
from wellspark.operators.latest import get_latest_attributes
from wellspark.sources.schemas import NGL_COMPONENTS

# Maps each attribute to its source report column. The order breaks ties within a month.
WELL_ATTRIBUTES = {
    "facility_id": "ReportingFacilityID",
    "facility_name": "ReportingFacilityName",
    "operator_baid": "OperatorBAID",
    "operator_name": "OperatorName",
    "field_name": "Field",
    "pool_name": "Pool",
    "area_name": "Area",
}

# Maps each lifetime total to the measure it sums.
FLUID_TOTALS = {
    "total_gas_e3m3": "GasProduction",
    "total_oil_m3": "OilProduction",
    "total_condensate_m3": "CondensateProduction",
    "total_water_m3": "WaterProduction",
}
WELL_TOTALS = FLUID_TOTALS | {
    f"total_{component}_{state}_m3": measure
    for component, measures in NGL_COMPONENTS.items()
    for state, measure in zip(("mix", "spec"), measures)
}

WELL_COLUMNS = (
    "well_id",
    *WELL_ATTRIBUTES,
    "field_display_name",
    *WELL_TOTALS,
    "first_production_month",
    "last_production_month",
    "active_months",
)

POOL_PREFIX_LENGTH = 4

# Months per block. A set of months is stored as one 64-bit bitmask per block.
BLOCK_MONTHS = 64


def _merge_month_bitmasks(masks_column: str) -> Column:
    """Merge an array of month bitmasks into one mask per block using bitwise OR."""
    return expr(
        f"""transform(array_distinct({masks_column}.block), block -> named_struct(
        'block', block,
        'bits', aggregate({masks_column}, 0L, (bits, mask) -> bits | IF(mask.block = block, mask.bits, 0L))
    ))"""
    )


def _merge_partial_aggregates(
    partials: DataFrame,
    field_codes: DataFrame,
    totals: Iterable[str],
    extra_aggs: Iterable[Column] = (),
) -> DataFrame:
    """Merge partial aggregates into one summary row per well."""
    field_names = field_codes.selectExpr(
        "field_code AS field_name", "field_display_name"
    )
    active_months_sql = "aggregate(reported_months, 0L, (months, mask) -> months + bit_count(mask.bits))"
    return (
        partials.groupBy("well_id")
        .agg(
            F.max(struct("last_production_month", *WELL_ATTRIBUTES)).alias("latest"),
            F.min("first_production_month").alias("first_production_month"),
            flatten(collect_set("reported_months")).alias("reported_months"),
            *(exact_sum(name).alias(name) for name in totals),
            *extra_aggs,
        )
        .withColumn("reported_months", _merge_month_bitmasks("reported_months"))
        .selectExpr(
            "* EXCEPT (latest)", "latest.*", f"{active_months_sql} AS active_months"
        )
        .join(field_names, "field_name", "left")
    )


def get_well_attributes(reports: DataFrame, through: str | None = None) -> DataFrame:
    """Return each well's latest attributes, optionally only up to and including ``through``."""
    renamed = reports.withColumnRenamed("WellID", "well_id")
    return get_latest_attributes(renamed, "well_id", WELL_ATTRIBUTES, through)


def preaggregate_well_reports(
    reports: DataFrame,
    totals: Mapping[str, str],
    means: Sequence[ExactMean],
    counts: Mapping[str, str],
) -> DataFrame:
    """Pre-aggregate reports by well, attributes and month block for ``summarize_wells``."""
    return (
        normalize_well_reports(reports, list(totals.values()))
        .withColumnsRenamed({column: name for name, column in WELL_ATTRIBUTES.items()})
        .withColumn("month", month_number("production_month"))
        .groupBy(
            "well_id",
            *WELL_ATTRIBUTES,
            expr(f"month div {BLOCK_MONTHS}").alias("block"),
        )
        .agg(
            format_month(F.min("month")).alias("first_production_month"),
            format_month(F.max("month")).alias("last_production_month"),
            expr(f"bit_or(shiftleft(1L, month % {BLOCK_MONTHS})) AS bits"),
            *(exact_sum(measure).alias(name) for name, measure in totals.items()),
            *(partial_agg for mean in means for partial_agg in mean.parts()),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in counts.items()
            ),
        )
        .withColumn("reported_months", array(struct("block", "bits")))
    )


def summarize_wells(
    reports: DataFrame,
    field_codes: DataFrame,
    totals: Mapping[str, str] = WELL_TOTALS,
    means: Sequence[ExactMean] = (),
    counts: Mapping[str, str] | None = None,
    prior_aggregates: DataFrame | None = None,
) -> DataFrame:
    """Build the well table, including the ``reported_months`` set needed to merge summaries.

    ``means`` (of measures in ``totals``) and conditional ``counts`` (``{name: condition}``) are
    computed in the same pass over the reports. Attributes rarely change between reports, so a hash
    aggregate collapses them first and only a few rows per well are sorted.
    ``prior_aggregates`` is the ``preaggregate_well_reports`` output for additional reports.
    """
    counts = counts or {}
    partials = preaggregate_well_reports(reports, totals, means, counts)
    if prior_aggregates is not None:
        partials = partials.unionByName(prior_aggregates)
    extra_aggs = [
        *(mean.of_parts() for mean in means),
        *(F.sum(name).alias(name) for name in counts),
    ]
    return _merge_partial_aggregates(partials, field_codes, totals, extra_aggs)


def merge_summaries(summaries: DataFrame, field_codes: DataFrame) -> DataFrame:
    """Merge ``summarize_wells`` outputs from several batches of reports into one row per well."""
    return _merge_partial_aggregates(summaries, field_codes, WELL_TOTALS)


def build_wells(reports: DataFrame, field_codes: DataFrame) -> DataFrame:
    """Return one row per well: latest attributes, field name, lifetime totals and reporting span."""
    return summarize_wells(reports, field_codes).select(*WELL_COLUMNS)


def pool_prefix() -> Column:
    """Return the prefix of ``pool_name`` that identifies the formation."""
    return substring("pool_name", 1, POOL_PREFIX_LENGTH)


def classify_formations(wells: DataFrame, formation_codes: DataFrame) -> DataFrame:
    """Add ``formation``; null if the pool code is missing, too short or not in the lookup table."""
    valid_codes = formation_codes.filter(length("pool_prefix") == POOL_PREFIX_LENGTH)
    return wells.join(
        valid_codes.select("pool_prefix", "formation"),
        pool_prefix() == col("pool_prefix"),
        "left",
    ).drop("pool_prefix")


def get_well_formations(reports: DataFrame, formation_codes: DataFrame) -> DataFrame:
    """Return ``well_id`` and ``formation`` for wells with a known formation."""
    classified = classify_formations(
        get_well_attributes(reports, "pool_name"), formation_codes
    )
    return classified.filter("formation IS NOT NULL").select("well_id", "formation")


def build_operator_history(reports: DataFrame) -> DataFrame:
    """Return one row per well and run of successive reported months under the same operator.

    Reports are deduplicated to one row per well and month first, which bounds each window
    partition by the number of calendar months.
    """
    monthly_operators = (
        normalize_well_reports(reports)
        .filter("operator_baid IS NOT NULL")
        .groupBy("well_id", "production_month")
        .agg(F.max("operator_baid").alias("operator_baid"))
    )
    month_window = Window.partitionBy("well_id").orderBy("production_month")
    run_window = Window.partitionBy("well_id").orderBy("run")
    return (
        monthly_operators.withColumn(
            "sold", lag("operator_baid").over(month_window) != col("operator_baid")
        )
        .withColumn("run", count_if("sold").over(month_window))
        .groupBy("well_id", "run", "operator_baid")
        .agg(
            F.min("production_month").alias("from_month"),
            F.max("production_month").alias("to_month"),
            count("*").alias("months_reported"),
        )
        .select(
            "well_id",
            "from_month",
            "to_month",
            "operator_baid",
            lag("operator_baid").over(run_window).alias("previous_operator_baid"),
            "months_reported",
            lead("run").over(run_window).isNull().alias("is_current"),
        )
    )

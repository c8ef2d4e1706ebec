"""Profiles and size buckets for operating companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, size, struct

from wellspark.functions.numeric import exact_sum, first_match
from wellspark.operators.production import normalize_report_lines

# Maps each size bucket to the exclusive upper bound on its well count.
SIZE_BUCKETS = {"Micro (<30)": 30, "Small (30-99)": 100, "Mid (100-499)": 500}
LARGEST_BUCKET = "Large (500+)"

FAMILY_TOTALS = {
    "total_gas_e3m3": "gas",
    "total_oil_m3": "oil",
    "total_condensate_m3": "condensate",
    "total_water_m3": "water",
}


def build_operators(volumetrics: DataFrame) -> DataFrame:
    """Build the operator table, with one row per operator ID.

    Each row has the latest name, facility count, active months and production by product family.
    """
    facility_months = (
        normalize_report_lines(volumetrics)
        .filter("operator_baid IS NOT NULL")
        .groupBy("operator_baid", "OperatorName", "facility_id", "production_month")
        .agg(
            *(
                exact_sum(
                    "volume", f"activity_id = 'PROD' AND product_family = '{family}'"
                ).alias(column)
                for column, family in FAMILY_TOTALS.items()
            )
        )
    )
    return facility_months.groupBy("operator_baid").agg(
        F.max(struct("production_month", "OperatorName"))["OperatorName"].alias(
            "operator_name"
        ),
        count_distinct("facility_id").alias("facility_count"),
        size(collect_set("production_month")).cast("long").alias("active_months"),
        *(exact_sum(column, default=0).alias(column) for column in FAMILY_TOTALS),
    )


def operator_size_bucket(df: DataFrame) -> DataFrame:
    """Add the size bucket for ``operator_well_count``. Null counts go in the largest bucket."""
    well_count = col("operator_well_count")
    cases = ((well_count < limit, bucket) for bucket, limit in SIZE_BUCKETS.items())
    return df.withColumn("operator_size_bucket", first_match(cases, LARGEST_BUCKET))


def count_wells_by_operator(wells: DataFrame) -> DataFrame:
    """Count wells by current operator, including non-producing wells."""
    operated_wells = wells.filter("operator_baid IS NOT NULL")
    return operated_wells.groupBy("operator_baid").agg(
        count("*").alias("operator_well_count")
    )

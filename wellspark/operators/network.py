"""Facility network analysis: transfer reconciliation, gas balances and routing to gas plants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from wellspark.functions.numeric import (
    exact_sum,
    zero_if_null,
    safe_divide,
    round_half_away,
)
from wellspark.operators.graph import find_nearest_targets
from wellspark.operators.production import normalize_report_lines
from wellspark.sources.workspace import checkpoint

# Activity codes for gas entering a facility, and for gas leaving it or being consumed.
INFLOW_ACTIVITIES = ("PROD", "REC")
OUTFLOW_ACTIVITIES = ("DISP", "FUEL", "FLARE", "VENT", "INJ")


def extract_transfers(volumetrics: DataFrame) -> DataFrame:
    """Return DISP and REC lines that have both parties, adding ``sender_id``, ``receiver_id``."""
    transfer_lines = normalize_report_lines(volumetrics).filter(
        "activity_id IN ('DISP', 'REC') AND facility_id IS NOT NULL AND from_to_id IS NOT NULL"
    )
    return transfer_lines.withColumns(
        {
            "sender_id": expr("IF(activity_id = 'DISP', facility_id, from_to_id)"),
            "receiver_id": expr("IF(activity_id = 'DISP', from_to_id, facility_id)"),
            "volume": zero_if_null("volume"),
        }
    )


def reconcile_transfers(volumetrics: DataFrame) -> DataFrame:
    """Compare the volumes reported by each sender and receiver, per month and product family.

    Both sides are summed in one aggregation, so a trunk line with most of the rows causes no skew.
    """

    def sum_activity_volume(activity: str) -> Column:
        return round_half_away(exact_sum("volume", f"activity_id = '{activity}'"), 1)

    status_sql = """CASE
        WHEN received_volume IS NULL THEN 'sent_only'
        WHEN sent_volume IS NULL THEN 'received_only'
        WHEN sent_volume = received_volume THEN 'matched'
        ELSE 'mismatched'
    END"""
    return (
        extract_transfers(volumetrics)
        .groupBy("production_month", "sender_id", "receiver_id", "product_family")
        .agg(
            sum_activity_volume("DISP").alias("sent_volume"),
            sum_activity_volume("REC").alias("received_volume"),
        )
        .withColumn("status", expr(status_sql))
    )


def compute_facility_gas_balance(
    volumetrics: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compute each facility's monthly gas inflow and outflow, and whether they are in tolerance.

    ``unaccounted_share`` is inflow minus outflow, divided by the larger of their absolute values.
    A positive share indicates missing gas, which may be unreported venting or flaring.
    """
    inflow = col("inflow_e3m3")
    outflow = col("outflow_e3m3")
    unaccounted_share = safe_divide(
        inflow - outflow, greatest(F.abs(inflow), F.abs(outflow))
    )
    return (
        normalize_report_lines(volumetrics)
        .filter("facility_id IS NOT NULL AND product_family = 'gas'")
        .filter(col("activity_id").isin(*INFLOW_ACTIVITIES, *OUTFLOW_ACTIVITIES))
        .groupBy("facility_id", "production_month")
        .agg(
            exact_sum("volume", f"activity_id IN {INFLOW_ACTIVITIES}", default=0).alias(
                "inflow_e3m3"
            ),
            exact_sum(
                "volume", f"activity_id IN {OUTFLOW_ACTIVITIES}", default=0
            ).alias("outflow_e3m3"),
        )
        .withColumn(
            "unaccounted_share",
            coalesce(round_half_away(unaccounted_share, 4), lit(0.0)),
        )
        .withColumn("balanced", F.abs("unaccounted_share") <= tolerance)
    )


def find_nearest_gas_plants(volumetrics: DataFrame, facilities: DataFrame) -> DataFrame:
    """Find each facility's nearest downstream gas plant; null if none is reachable."""
    facility_types = checkpoint(facilities.select("facility_id", "facility_type_code"))
    gas_dispositions = extract_transfers(volumetrics).filter(
        "activity_id = 'DISP' AND product_family = 'gas'"
    )
    routes = find_nearest_targets(
        gas_dispositions.select("sender_id", "receiver_id").distinct(),
        facility_types.filter("facility_type_code = 'GP'").select("facility_id"),
    )
    return facility_types.select("facility_id").join(
        routes.toDF("facility_id", "plant_id", "hops"), "facility_id", "left"
    )

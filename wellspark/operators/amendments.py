"""Deduplication of amended facility report lines, where later submissions supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, replace, struct, when

from wellspark.operators.production import normalize_report_lines

LINE_KEY = (
    "production_month",
    "facility_id",
    "activity_id",
    "product_id",
    "from_to_id",
)

# Non-key columns, in order of precedence for choosing between submissions of the same line.
PRECEDENCE_COLUMNS = ("submitted_on", "volume", "operator_baid")

# Matches only YYYY-MM-DD or YYYY/MM/DD, and rejects year 0000.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"


def parse_submission_date(col_name: str = "SubmissionDate") -> Column:
    """Parse the submission date, returning null for invalid dates or unsupported formats."""
    iso_date = replace(col_name, lit("/"), lit("-"))
    return when(col(col_name).rlike(DATE_PATTERN), iso_date.try_cast("date"))


def extract_submissions(volumetrics: DataFrame) -> DataFrame:
    """Select the key and precedence columns, plus the raw row as ``unkeyed`` if it has no facility."""
    unkeyed_row = when(isnull("ReportingFacilityID"), struct(*volumetrics.columns))
    return (
        normalize_report_lines(volumetrics.withColumn("unkeyed", unkeyed_row))
        .withColumn("submitted_on", parse_submission_date())
        .select(*LINE_KEY, *PRECEDENCE_COLUMNS, "unkeyed")
    )


def deduplicate_daily_submissions(submissions: DataFrame) -> DataFrame:
    """Keep the submission with the highest volume for each line, operator and submission date.

    This is a hash aggregate, so memory per group stays constant regardless of the duplicate count.
    """
    group_cols = (name for name in PRECEDENCE_COLUMNS if name != "volume")
    return submissions.groupBy(*LINE_KEY, *group_cols).agg(
        F.max("volume").alias("volume")
    )


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest submission for each key, regardless of row order or duplicate rows."""
    keyed_df = submissions.filter("facility_id IS NOT NULL")
    latest_df = keyed_df.groupBy(*LINE_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("latest")
    )
    return latest_df.select(*LINE_KEY, "latest.*")

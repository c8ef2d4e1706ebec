"""Parse the string measures in well reports as numbers.

A measure is *valid* if, after trimming spaces, it is a finite decimal number with an optional sign
and exponent; *blank* if it is null or contains only spaces; and *malformed* otherwise.
Measures that are already numeric pass through, and are malformed only if not finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, raise_error, size, when

from wellspark.functions.numeric import finite_or_null
from wellspark.sources.schemas import WELL_MEASURES

# Spark's cast also accepts hexadecimal, type suffixes and tab padding. This character allowlist
# rejects those several times faster than a regular expression does.
NUMERIC_CHARACTERS = "0.123456789 +-eE"

REPORT_KEY_ALIASES = {
    "WellID": "well_id",
    "ProductionMonth": "production_month",
    "ReportingFacilityID": "facility_id",
    "OperatorBAID": "operator_baid",
}
WELL_MONTH_KEYS = ("well_id", "production_month")


def _parse_measure(name: str, dtype: str) -> Column:
    if dtype != "string":
        return expr(f"double(`{name}`)")
    has_valid_chars = f"trim(LEADING '{NUMERIC_CHARACTERS}' FROM `{name}`) = ''"
    cast_expr = f"IF({has_valid_chars}, try_cast(`{name}` AS DOUBLE), NULL)"
    return expr(f"IF(trim(`{name}`) > '', coalesce({cast_expr}, double('nan')), NULL)")


def _is_malformed(parsed: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison detects both.
    return F.abs(parsed) >= float("inf")


def parse_measures(
    reports: DataFrame, measures: Sequence[str] = WELL_MEASURES
) -> DataFrame:
    """Parse each measure as a double: null if blank and non-finite if malformed."""
    dtypes = dict(reports.dtypes)
    return reports.withColumns(
        {name: _parse_measure(name, dtypes[name]) for name in measures}
    )


def parse_measures_or_null(
    reports: DataFrame, measures: Sequence[str] = WELL_MEASURES
) -> DataFrame:
    """Parse each measure as a double, replacing blank and malformed values with null."""
    return parse_measures(reports, measures).withColumns(
        {name: finite_or_null(name) for name in measures}
    )


def clean_measures(
    reports: DataFrame, measures: Sequence[str] = WELL_MEASURES, strict: bool = False
) -> DataFrame:
    """Parse measures like ``parse_measures_or_null`` and add each row's ``malformed_count``.

    With ``strict``, evaluating the result raises on the first row that has a malformed measure.
    """
    malformed = F.filter(array(*measures), _is_malformed)
    cleaned = parse_measures(reports, measures).withColumns(
        {"malformed_count": size(malformed)}
        | {name: finite_or_null(name) for name in measures}
    )
    if not strict:
        return cleaned
    error = raise_error("A well report has a malformed measure")
    return cleaned.filter(when(col("malformed_count") == 0, True).otherwise(error))


def find_malformed_reports(reports: DataFrame) -> DataFrame:
    """The reports with a malformed measure, as filed."""
    dtypes = dict(reports.dtypes)
    max_abs = greatest(
        *(F.abs(_parse_measure(name, dtypes[name])) for name in WELL_MEASURES)
    )
    return reports.filter(_is_malformed(max_abs))


def normalize_reports(reports: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Rename the key columns to their output names and parse only the given measures."""
    renamed = reports.withColumnsRenamed(REPORT_KEY_ALIASES)
    return parse_measures_or_null(renamed, measures) if measures else renamed


def normalize_well_reports(
    reports: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Apply ``normalize_reports`` to the reports with a non-null well ID."""
    return normalize_reports(reports.filter("WellID IS NOT NULL"), measures)

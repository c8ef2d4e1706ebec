"""Helpers for calendar months in the ``YYYY-MM`` format used by the reports."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, floor, lit, lpad


def month_ordinal(month: str) -> int:
    """Convert a ``YYYY-MM`` string to the number of months since January of year 0."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month or ""):
        raise ValueError(f"Expected a month written as YYYY-MM, got {month!r}")
    return int(month[:4]) * 12 + int(month[5:]) - 1


def shift_month(month: str, offset: int) -> str:
    """Add ``offset`` months, which may be negative, clamping the result to four-digit years."""
    year, month_index = divmod(
        min(max(month_ordinal(month) + offset, 0), month_ordinal("9999-12")), 12
    )
    return f"{year:04d}-{month_index + 1:02d}"


def month_number(col_name: str) -> Column:
    """Convert a ``YYYY-MM`` column to month ordinals, as defined by ``month_ordinal``."""
    return expr(
        f"int(substr(`{col_name}`, 1, 4)) * 12 + int(substr(`{col_name}`, 6, 2)) - 1"
    )


def format_month(ordinal: Column) -> Column:
    """Format a month ordinal as ``YYYY-MM``; the inverse of ``month_number``."""
    year = lpad(floor(ordinal / 12).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad((ordinal % 12 + 1).cast("string"), 2, "0"))


def hours_in_month(col_name: str) -> Column:
    """Return the number of hours in the calendar month, assuming 24-hour days."""
    return expr(f"24 * day(last_day(date(`{col_name}` || '-01')))")


def in_month_range(
    col_name: str, start: str | None = None, end: str | None = None
) -> Column:
    """Check that the month is between ``start`` (inclusive) and ``end`` (exclusive).

    Compares the raw strings to allow Parquet predicate pushdown and partition pruning.
    """
    condition = lit(True)
    if start is not None:
        condition &= col(col_name) >= shift_month(start, 0)
    if end is not None:
        condition &= col(col_name) < shift_month(end, 0)
    return condition

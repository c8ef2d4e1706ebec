"""Double-precision arithmetic that matches the results of decimal arithmetic.

Reported volumes are decimal numbers, and rounded results feed ranks and thresholds, so
floating-point error in the last digit could change a well's score. Decimal types would avoid this,
but they are slow and overflow on extreme values. These helpers sum fixed-point millionths instead,
which doubles represent exactly up to about nine billion units, and fall back to ordinary floating
point beyond that.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, signum, try_divide, when

ColumnOrName = Column | str

# A column name, or several names to sum row-wise with nulls treated as 0.
Columns = str | Sequence[str]

# During summation, one millionth is represented by the nearest power of two. This keeps whole
# millionths exact without increasing any magnitude, so scaling cannot overflow.
SCALED_MILLIONTH = 2.0**-20
SCALED_UNIT = 1e6 * SCALED_MILLIONTH

# Tolerances for treating a value just below a rounding tie as a tie: absolute (in units of the
# last retained digit) and relative to the value.
TIE_TOLERANCE = 1e-9
RELATIVE_TIE_TOLERANCE = 2.0**-48

# A sum below this fraction of its terms' total magnitude is treated as cancellation error.
CANCELLATION_TOLERANCE = 1e-13


def _column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def _scale_for_sum_sql(columns: Columns) -> str:
    if not isinstance(columns, str):
        return " + ".join(
            f"coalesce({_scale_for_sum_sql(col_name)}, 0D)" for col_name in columns
        )
    value = f"`{columns}`"
    millionths = f"rint({value} * 1e6D)"
    return f"IF({millionths} / 1e6D = {value}, {millionths} * {SCALED_MILLIONTH}D, {value} * {SCALED_UNIT}D)"


def _filter_sql(where: str | None) -> str:
    return f" FILTER (WHERE {where})" if where else ""


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return expr(
        f"IF(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), NULL)"
    )


def zero_if_null(col_name: str) -> Column:
    """Replace nulls in the column with 0."""
    return expr(f"coalesce(`{col_name}`, 0D)")


def scale_for_sum(columns: Columns) -> Column:
    """Scale values so that sums are exact to six decimal places, for use in ratios of sums."""
    return expr(_scale_for_sum_sql(columns))


def exact_add(*col_names: str) -> Column:
    """Sum several columns row-wise, treating nulls as 0."""
    return expr(f"({_scale_for_sum_sql(col_names)}) / {SCALED_UNIT}D")


def exact_sum(
    columns: Columns, where: str | None = None, default: float | None = None
) -> Column:
    """Aggregate function: return an order-independent sum, or ``default`` if there are no values.

    ``where`` is a SQL predicate that filters the rows to sum.
    """
    sum_sql = f"sum({_scale_for_sum_sql(columns)}){_filter_sql(where)} / {SCALED_UNIT}D"
    return expr(sum_sql if default is None else f"coalesce({sum_sql}, {default}D)")


def exact_mean(col_name: str, where: str | None = None) -> Column:
    """Aggregate function: return the double nearest to the true mean of the non-null values."""
    filter_sql = _filter_sql(where)
    return expr(
        f"try_divide(sum({_scale_for_sum_sql(col_name)}){filter_sql}, count(`{col_name}`){filter_sql} * {SCALED_UNIT}D)"
    )


class ExactMean(NamedTuple):
    """A named ``exact_mean`` that also supports two-stage aggregation."""

    name: str
    column: str
    where: str | None = None

    def of_rows(self) -> Column:
        """Aggregate function: compute the mean in a single stage."""
        return exact_mean(self.column, self.where).alias(self.name)

    def parts(self) -> list[Column]:
        """Return the partial aggregates (sum and count) for the first of two stages."""
        filter_sql = _filter_sql(self.where)
        return [
            expr(
                f"sum({_scale_for_sum_sql(self.column)}){filter_sql} AS {self.name}_sum"
            ),
            expr(f"count(`{self.column}`){filter_sql} AS {self.name}_count"),
        ]

    def of_parts(self) -> Column:
        """Aggregate function: merge the partial aggregates from ``parts`` into the final mean."""
        total = F.sum(f"{self.name}_sum")
        count = F.sum(f"{self.name}_count")
        return try_divide(total, count * SCALED_UNIT).alias(self.name)


def _zero_if_cancelled(total: Column, magnitude: Column) -> Column:
    return when(F.abs(total) < magnitude * CANCELLATION_TOLERANCE, 0.0).otherwise(total)


def net_add(*terms: Column) -> Column:
    """Sum computed terms row-wise, returning exactly 0 if they cancel out."""
    return _zero_if_cancelled(reduce(add, terms), reduce(add, map(F.abs, terms)))


def net_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum computed values, returning exactly 0 if they cancel out."""
    return _zero_if_cancelled(F.sum(value), F.sum(F.abs(value)))


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round half away from zero, treating values within floating-point error of a tie as ties."""
    scale = 10.0**places
    scaled = _column(value) * (scale * (1 + RELATIVE_TIE_TOLERANCE))
    # Adding zero normalizes -0.0 to 0.0.
    return rint(scaled + signum(scaled) * TIE_TOLERANCE) / scale + 0.0


def round_for_comparison(value: Column) -> Column:
    """Round a product or quotient of decimals to ten places for comparison with a threshold."""
    return rint(value * 1e10) / 1e10


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or null if the divisor is not positive."""
    divisor = _column(divisor)
    return _column(numerator) / when(divisor > 0, divisor)


def ratio_of_sums(numerator: Columns, divisor: Columns) -> Column:
    """Aggregate function: divide two sums, returning null if the divisor's sum is not positive."""
    return safe_divide(F.sum(scale_for_sum(numerator)), F.sum(scale_for_sum(divisor)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching condition."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )

"""Exact ranks, row numbers, percentiles and top-N queries that avoid single-task group sorts.

A SQL window sorts each window partition in a single task, and a global ranking of wells has only
one partition. These operators instead split the sort order into buckets, rank within each bucket,
and offset the ranks by the row count of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wellspark.functions.numeric import ColumnOrName
from wellspark.operators.joins import broadcast_if_small, join_null_safe
from wellspark.sources.workspace import checkpoint

# Values are bucketed on a logarithmic scale, each bucket about 3% wide. The full range of doubles
# yields fewer than 50,000 buckets.
BUCKETS_PER_LOG_UNIT = 32

# Up to this limit, each task keeps its top N rows in memory and a single task merges them.
MAX_TOP_N = 10_000

# Up to this many rows per group, Spark applies a window's limit before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Approximate ranks come from a binary search of this many steps through a column's quantiles.
SKETCH_LEVELS = 9
SKETCH_ACCURACY = 2000


def _add_bucket_offsets(bucket_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the row offset ``_before`` and group size ``_total`` from ``_rows`` per ``_slice``."""
    group_window = Window.partitionBy(*by).orderBy("_slice")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_counts.withColumns(
        {
            "_before": F.sum("_rows").over(group_window) - col("_rows"),
            "_total": F.sum("_rows").over(unbounded_window),
        }
    )


def _compute_rank_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``place`` struct for each distinct ``_value``. Ties are combined map-side."""
    counts = (
        values.groupBy(*by, "_value")
        .agg(count("_value").alias("_ties"))
        .withColumn("_slice", floor(asinh("_value") * BUCKETS_PER_LOG_UNIT))
    )
    offsets = _add_bucket_offsets(
        counts.groupBy(*by, "_slice").agg(F.sum("_ties").alias("_rows")), by
    )
    bucket_window = Window.partitionBy(*by, "_slice").orderBy("_value")
    running_counts = counts.withColumn("_through", F.sum("_ties").over(bucket_window))
    return join_null_safe(running_counts, offsets, [*by, "_slice"]).selectExpr(
        *by,
        "_value",
        """named_struct(
            'smaller', IF(_value IS NULL, NULL, _before + _through - _ties),
            'larger', IF(_value IS NULL, NULL, _total - _before - _through),
            'total', _total
        ) AS place""",
    )


def with_rank_stats(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a struct of rank statistics for each ``{new name: numeric column}``.

    Its fields count the rows in the group with a ``smaller`` value, a ``larger`` value, and any
    non-null value (``total``). The first two are null when the row's own value is null.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    values = df.unpivot(list(by), sorted(set(columns.values())), "_column", "_value")
    rank_stats = broadcast_if_small(_compute_rank_stats(values, [*by, "_column"]))
    for name, column in columns.items():
        column_stats = rank_stats.filter(col("_column") == column).drop("_column")
        column_stats = column_stats.withColumnsRenamed(
            {"_value": column, "place": name}
        )
        df = join_null_safe(df, column_stats, [*by, column], "left")
    return df


def percent_rank_of(place: str) -> Column:
    """Return the fraction of other rows with a smaller value, or 0 for a single-row group."""
    return expr(f"`{place}`.smaller / greatest(`{place}`.total - 1, 1)")


def descending_rank_of(place: str) -> Column:
    """Return the rank, with 1 for the highest value. Ties share a rank and leave a gap after it."""
    return expr(f"`{place}`.larger + 1")


def percent_ranks(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the ascending percent rank of each ``{new name: column}``. Nulls are not ranked."""
    ranks = {name: percent_rank_of(name) for name in columns}
    return with_rank_stats(df, columns, by).withColumns(ranks)


def with_descending_ranks(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the descending rank of each ``{new name: column}``. Nulls are not ranked."""
    return with_rank_stats(df, columns, by).withColumns(
        {name: descending_rank_of(name) for name in columns}
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group (``position``) and its size (``total_rows``).

    The buckets are range partitions, so they stay balanced even when group sizes are skewed.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    bucket_counts = sorted_df.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    offsets = broadcast_if_small(_add_bucket_offsets(bucket_counts, by))
    return join_null_safe(sorted_df, offsets, [*by, "_slice"]).select(
        *df.columns,
        expr("_before + _row - _first + 1 AS position"),
        expr("_total AS total_rows"),
    )


def compute_exact_percentiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute ``value_count``, ``mean_value`` and each interpolated ``{name: quantile}`` per group.

    Results match the ``percentile`` aggregate, which holds a whole group in memory. Any other
    columns of ``df`` act as tiebreakers, so that a very common value is spread over many tasks.
    """
    ranked = with_row_number(
        df.dropna(subset=value_col), [value_col, *df.drop(*by, value_col).columns], by
    )
    index = col("position") - 1

    def interpolate_percentile(quantile: float) -> Column:
        target_index = (col("total_rows") - 1) * quantile
        lower = F.max(when(index <= target_index, col(value_col)))
        upper = F.min(when(index >= target_index, col(value_col)))
        return lower + (upper - lower) * F.max(target_index % 1)

    return ranked.groupBy(*by).agg(
        count("*").alias("value_count"),
        avg(value_col).alias("mean_value"),
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _top_n_by_range_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, by: Sequence[str] = ()
) -> DataFrame:
    top_rows = with_row_number(df, order_by, by).filter(col("position") <= n)
    return top_rows.withColumn("position", col("position").cast("int")).drop(
        "total_rows"
    )


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows, with ``position`` as the first column."""
    if n > MAX_TOP_N:
        return _top_n_by_range_sort(df, order_by, n).select("position", *df.columns)
    top_rows = (
        df.orderBy(*order_by)
        .limit(max(n, 0))
        .coalesce(1)
        .sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``position``.

    For a small ``n``, Spark applies the limit in each task before the shuffle. For a large ``n``, a
    window would shuffle each whole group to one task, so rows are numbered by a range sort instead.
    """
    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        return _top_n_by_range_sort(df, order_by, n, by)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def approx_percent_ranks(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Estimate ``percent_ranks`` from one quantile sketch per column, with no shuffle or join.

    A value's rank is derived from the number of evenly spaced quantiles below it, so estimates are
    monotonic and equal values get equal ranks. The error stays under 0.005. ``df`` is read
    twice.
    """
    num_buckets = 2**SKETCH_LEVELS
    percentages = expr(
        f"array{tuple(step / num_buckets for step in range(1, num_buckets))}"
    )
    strides_sql = ", ".join(str(2**level) for level in reversed(range(SKETCH_LEVELS)))
    sketches = df.select(
        *(
            struct(
                count(column), percentile_approx(column, percentages, SKETCH_ACCURACY)
            )
            for column in columns.values()
        )
    ).first()

    def estimate_rank(
        column: str, value_count: int, quantiles: list[float] | None
    ) -> Column:
        boundaries_sql = ", ".join(
            f"double('{quantile}')" for quantile in quantiles or [0.0]
        )
        bucket_index_sql = f"""aggregate(array({strides_sql}), 0, (found, stride) ->
            IF(get(array({boundaries_sql}), found + stride - 1) < `{column}`, found + stride, found))"""
        rank_sql = f"ceil({bucket_index_sql} * {value_count / num_buckets}D) / {max(value_count - 1, 1)}"
        return expr(f"IF(`{column}` IS NULL, NULL, least({rank_sql}, 1D))")

    return df.withColumns(
        {
            name: estimate_rank(column, *sketch)
            for (name, column), sketch in zip(columns.items(), sketches)
        }
    )

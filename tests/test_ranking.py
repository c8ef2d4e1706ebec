"""Tests comparing the distributed ranking operators with Spark's single-task window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    percent_rank,
    percentile,
    row_number,
    when,
)

from tests.builders import frame, values
from tests.compare import assert_same_rows
from wellspark.operators import ranking

SCHEMA = "id int, team string, x double"


@pytest.fixture(scope="module")
def rows(spark):
    """Return values of mixed magnitude and sign, with many ties, skewed groups and a null group."""
    rng = random.Random(1)

    def random_value():
        sample = round(rng.gauss(0, 1) * 10 ** rng.randint(-1, 6), 2)
        return rng.choice([0.0, sample, rng.choice([sample, -0.0, 51.8, 1e300, None])])

    teams = ["big"] * 8 + ["small", None]
    return frame(
        spark, SCHEMA, [(i, rng.choice(teams), random_value()) for i in range(3000)]
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_match_window_functions(rows, by, as_if_large):
    window = Window.partitionBy(*by, isnull("x"))
    not_null = isnotnull("x")
    assert_same_rows(
        ranking.percent_ranks(rows, {"rank": "x"}, by),
        rows.withColumn(
            "rank", when(not_null, percent_rank().over(window.orderBy("x")))
        ),
    )
    desc_rank = F.rank().over(window.orderBy(desc("x"))).cast("long")
    assert_same_rows(
        ranking.with_descending_ranks(rows, {"rank": "x"}, by),
        rows.withColumn("rank", when(not_null, desc_rank)),
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([], []),
        ([5.0], [0.0]),
        ([2.0, 2.0], [0.0, 0.0]),
        ([1.0, 1.0, 3.0], [0.0, 0.0, 1.0]),
    ],
)
@pytest.mark.parametrize("rank", [ranking.percent_ranks, ranking.approx_percent_ranks])
def test_percent_ranks_handle_empty_and_small_inputs(spark, rank, numbers, expected):
    assert (
        values(rank(frame(spark, "x double", zip(numbers)), {"rank": "x"}), "rank")
        == expected
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function_across_partitions(rows, by, as_if_large):
    order = [desc("x"), "id"]
    window = Window.partitionBy(*by)
    expected = rows.withColumns(
        {
            "position": row_number().over(window.orderBy(*order)).cast("long"),
            "total_rows": count("*").over(window),
        }
    )
    assert_same_rows(ranking.with_row_number(rows, order, by), expected)


def test_exact_percentiles_match_builtin_aggregate(rows, as_if_large):
    quantiles = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "greatest": 1.0}
    filtered_df = rows.filter("x IS NULL OR x < 1e100")
    expected = filtered_df.groupBy("team").agg(
        count("x").alias("value_count"),
        avg("x").alias("mean_value"),
        *(
            percentile("x", quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
    assert_same_rows(
        ranking.compute_exact_percentiles(filtered_df, "x", quantiles, ["team"]),
        expected,
    )


@pytest.mark.parametrize("n", [0, 3, 2000, 10**9])
def test_top_n_matches_window_function_for_small_and_large_n(rows, n):
    order = [desc("x"), "id"]
    position = row_number().over(Window.partitionBy("team").orderBy(*order))
    expected = rows.withColumn("position", position).filter(col("position") <= n)
    assert_same_rows(ranking.get_top_n_per_group(rows, order, n, ["team"]), expected)

    overall = rows.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )
    assert_same_rows(
        ranking.get_top_n(rows, order, n), overall.filter(col("position") <= n)
    )


@pytest.mark.parametrize("size", [7, 600, 200_000])
def test_approx_percent_ranks_are_monotonic_and_within_tolerance(spark, size):
    df = spark.range(size).selectExpr(
        "IF(id % 3 = 0, 9D, round(exp(randn(1) * 3), 2)) AS x"
    )
    ranked_df = ranking.percent_ranks(
        ranking.approx_percent_ranks(df, {"guess": "x"}), {"exact": "x"}
    )
    ranks = values(ranked_df.distinct(), "x", "guess", "exact")

    approx_ranks = [approx for _, approx, _ in ranks]
    assert len({x for x, _, _ in ranks}) == len(ranks)
    assert (
        approx_ranks == sorted(approx_ranks)
        and approx_ranks[0] == 0
        and approx_ranks[-1] <= 1
    )
    assert max(abs(approx - exact) for _, approx, exact in ranks) < 0.005

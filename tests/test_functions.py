"""Tests for column helpers against decimal arithmetic and known calendar values."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.builders import collect_by_key, frame, values
from wellspark.functions import codes, months, numeric
from wellspark.functions.digests import row_digest


@pytest.mark.parametrize("places", [0, 1, 3, 6])
def test_rounded_quotient_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    divisors = [
        Decimal(text) for text in ("0.2", "0.8", "1.6", "3", "30.4", "200", "12800")
    ]
    amounts = [Decimal(rng.randint(-9999, 9999)) / 10 for _ in range(4000)]
    pairs = [(amount, rng.choice(divisors)) for amount in amounts]
    df = frame(spark, "a double, b double", [(float(a), float(b)) for a, b in pairs])

    rounded = df.select(numeric.round_half_away(expr("a / b"), places)).collect()

    quantum = Decimal(1).scaleb(-places)
    assert [row[0] for row in rounded] == [
        float((a / b).quantize(quantum, ROUND_HALF_UP)) for a, b in pairs
    ]


def test_rounding_preserves_nulls_and_large_values_and_avoids_negative_zero(spark):
    df = frame(spark, "x double", [(None,), (-0.01,), (1e300,)])
    null, zero, large = (
        row[0] for row in df.select(numeric.round_half_away("x", 1)).collect()
    )
    assert null is None
    assert math.copysign(1, zero) == 1
    assert large == pytest.approx(1e300)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.decimals(-100_000, 100_000, places=3), min_size=1, max_size=40))
def test_exact_sum_and_mean_match_decimal_arithmetic(spark, amounts):
    df = frame(spark, "x double", [(float(amount),) for amount in amounts])
    total, mean = df.agg(numeric.exact_sum("x"), numeric.exact_mean("x")).first()
    assert total == float(sum(amounts))
    assert mean == float(sum(amounts) / len(amounts))


def test_offsetting_volumes_sum_to_exactly_zero(spark):
    df = frame(spark, "a double, b double, c double", [(0.1, 0.2, -0.3)])
    row = df.select(
        numeric.exact_add("a", "b", "c"), numeric.net_add(*map(col, "abc"))
    ).first()
    assert tuple(row) == (0.0, 0.0)
    assert df.agg(numeric.exact_sum(["a", "b", "c"])).first()[0] == 0.0


@pytest.mark.parametrize("size", [1e-12, 1e305])
def test_exact_sum_preserves_very_small_and_very_large_values(spark, size):
    df = frame(spark, "x double", [(size,), (2 * size,), (None,)])
    assert df.agg(numeric.exact_sum("x")).first()[0] == pytest.approx(
        3 * size, abs=0, rel=1e-12
    )


def test_numeric_guards_return_null_for_invalid_values(spark):
    df = frame(spark, "x double", zip([None, math.nan, math.inf, -math.inf, -2.0, 0.0]))
    finite_df = df.select(numeric.finite_or_null("x").alias("x"))
    assert values(finite_df, "x") == [None, None, None, None, -2.0, 0.0]
    assert set(
        values(finite_df.select(numeric.safe_divide(lit(1), "x").alias("y")), "y")
    ) == {None}
    clamped = finite_df.select(numeric.clamp(col("x"), -1.0, 1.0).alias("y"))
    assert values(clamped, "y")[3:] == [None, -1.0, 0.0]


def test_month_conversions_round_trip_and_hours_match_calendar(spark):
    df = frame(spark, "month string", [("2023-12",), ("2024-02",), ("2025-02",)])
    ordinal_col = months.month_number("month")
    result = df.select(
        "month",
        ordinal_col,
        months.format_month(ordinal_col),
        months.hours_in_month("month"),
    )
    for (month, ordinal, text, hours), days in zip(result.collect(), (31, 29, 28)):
        assert (ordinal, text, hours) == (months.month_ordinal(month), month, 24 * days)
    assert months.shift_month("2025-01", -1) == "2024-12"


@pytest.mark.parametrize("text", ["2025-7", "2025-13", "2025-07-01", "2025-07' OR '1"])
def test_month_ordinal_rejects_malformed_month(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        months.month_ordinal(text)


def test_product_family_uses_first_match_and_is_case_sensitive(spark):
    expected = {
        "CRDOIL": "oil",
        "GASOIL": "oil",
        "GASCOND": "gas",
        " CND ": "condensate",
        "FRESHWATER": "water",
        "gas": "other",
        "": "other",
        None: "other",
    }
    df = frame(spark, "ProductID string", zip(expected))
    result = collect_by_key(df.withColumn("family", codes.product_family()))
    assert {code: row.family for code, row in result.items()} == expected


def test_row_digest_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    digests = frame(spark, "x string, y string", rows * 2).select(
        *row_digest(["x", "y"])
    )
    assert digests.distinct().count() == len(rows)

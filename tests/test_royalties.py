"""Tests for royalty rates, cost allowances, payout and amounts owed, using hand-computed cases."""

import datetime
import math
import re

import pytest

from tests.builders import (
    collect_by_key,
    frame,
    report,
    reports,
    table,
    values,
    write_source,
)
from tests.compare import assert_same_rows
from wellspark.functions.royalty import SCHEDULES, register_royalty_functions
from wellspark.operators import benchmarking, payout, royalty_owed, royalty_rates
from wellspark.plans import peers

# (price, quantity, expected rate in percent) cases for each product.
EXPECTED_RATES = {
    "oil": [
        (200, 194, 10),
        (409.02, 194, 21.16972),
        (409.03, 194, 21.17039),
        (500, 194, 24.71822),
        (500, 100, 12.02822),
        (200, 0, 5),
        (1200, 500, 40),
        (None, 194, None),
        (500, None, None),
        (math.nan, 194, None),
    ],
    "gas": [(2, 400, 5), (3, 400, 8.6), (5, 300, 14.853665), (15, 400, 36)],
    "propane": [(88.10, 194, 10), (200, 194, 27.43124), (260, 194, 33.74348)],
    "butane": [(176.19, 194, 10), (400, 194, 27.37495), (510, 194, 33.34195)],
}


def make_well_costs(well_id, allowance=1170.0, **overrides):
    """Build a cost record for a shallow vertical well, scaling its cost index to ``allowance``."""
    defaults = {
        "tvd_max": 250.0,
        "tvd_avg": 250.0,
        "tmd": 250.0,
        "tll": 0.0,
        "tppe": 0.0,
    }
    well_fields = {
        "well_id": well_id,
        "spud_date": datetime.date(2017, 1, 1),
        "acci": allowance / 1170,
    }
    return defaults | well_fields | overrides


def par_prices_df(spark, *months):
    return table(
        spark, "par_prices", [(f"2025-0{m}", 200.0, 2.0, 80.0, 100.0) for m in months]
    )


def priced_volumes_df(spark, records, months=(1, 2, 3, 4)):
    volumes_df = payout.aggregate_well_month_volumes(reports(spark, *records))
    return royalty_rates.attach_par_prices(volumes_df, par_prices_df(spark, *months))


def make_oil_history(well_id, *volumes):
    return [
        report(well_id, f"2025-0{month}", oil=oil)
        for month, oil in enumerate(volumes, 1)
    ]


@pytest.mark.parametrize("product", EXPECTED_RATES)
def test_column_and_sql_rates_match_expected(spark, product):
    schedule = SCHEDULES[product]
    price_col = schedule.price
    quantity_col = schedule.maturity.quantity
    cases_df = frame(
        spark,
        f"{price_col} double, {quantity_col} double, rate double",
        EXPECTED_RATES[product],
    )
    register_royalty_functions(spark)

    sql_rates_df = cases_df.selectExpr(
        "*", f"{product}_royalty_rate({price_col}, {quantity_col}) AS from_sql"
    )
    for row in sql_rates_df.withColumn("from_column", schedule.rate()).collect():
        assert row.from_column == row.from_sql == pytest.approx(row.rate)


def test_equivalent_volumes(spark):
    columns = (
        "oil_m3 cond_m3 pentane_m3 propane_m3 butane_m3 gas_e3m3 ethane_m3".split()
    )
    schema = ", ".join(f"{name} double" for name in columns)
    volumes_df = frame(
        spark, schema, [(100, 10, 5, 20, 10, 200, 2000), (1, 0, 0, 0, 0, None, 0)]
    )
    actual = values(
        royalty_rates.equivalent_volumes(volumes_df), "oil_equiv_m3e", "gas_equiv_e3m3e"
    )
    assert actual == [(1, None), pytest.approx((136.542, 847.79999))]


def test_cost_allowance_for_shallow_deep_and_multi_leg_wells(spark):
    def make_well(well_id, depth, length, lateral=0.0, proppant=0.0):
        return make_well_costs(
            well_id,
            tvd_max=depth,
            tvd_avg=depth,
            tmd=length,
            tll=lateral,
            tppe=proppant,
        )

    wells = [
        *[make_well("shallow", 1500.0, 2500.0, 1000.0, 500.0)] * 2,
        make_well("deep", 2500.0, 50_000.0, 47_500.0, 1000.0),
        make_well("ratio of ten", 1000.07, 10_000.7),
        make_well("many legs", 1000.0, 40_000.0),
        make_well("no depth", 0.0, 100.0),
        make_well("no lateral", 1000.0, 1000.0, math.nan),
    ]
    actual = collect_by_key(
        royalty_rates.compute_cost_allowance(table(spark, "well_costs", wells))
    )

    expected_factors = [1, 0.59, 0.99, 0.24, None, 1]
    assert [actual[w["well_id"]].y_factor for w in wells[1:]] == pytest.approx(
        expected_factors
    )
    assert actual["shallow"].allowance == pytest.approx(2_713_670)
    assert actual["deep"].allowance == pytest.approx(28_113_670)
    assert actual["no depth"].allowance is actual["no lateral"].allowance is None


def test_cumulative_revenue_is_null_from_first_missing_price(spark):
    priced_df = priced_volumes_df(
        spark, make_oil_history("W", 1, 1, 0, 1) + make_oil_history("W", 1), (1, 2, 4)
    )
    result_df = payout.cumulative_revenue(priced_df)
    totals = values(result_df, "production_month", "revenue", "cumulative_revenue")
    assert [row[1:] for row in totals] == [
        (400, 400),
        (200, 600),
        (None, None),
        (200, None),
    ]


def test_payout_month_uses_minimum_rate_and_correction_reverses_payout(spark):
    records = (
        make_oil_history("W", 200, 200, -201, 200)
        + make_oil_history("old", 9)
        + make_oil_history("bare", 9)
    )
    well_costs = [
        make_well_costs("W", 40_000),
        make_well_costs("old", spud_date=datetime.date(2016, 12, 31)),
    ]
    result_df = payout.add_effective_royalty_rates(
        priced_volumes_df(spark, records), table(spark, "well_costs", well_costs)
    )
    rows = values(
        result_df,
        "well_id",
        "production_month",
        "prior_revenue",
        "paid_out",
        "oil_rate",
    )
    assert [row[2:] for row in rows] == [
        (0, False, 5),
        (40_000, True, 10),
        (80_000, True, 5),
        (39_800, False, 5),
        (None, None, None),
        (None, None, None),
    ]


def test_assigns_each_payout_status(spark):
    records = make_oil_history("paid_before", 1) + make_oil_history("paid_out", 2, 3, 1)
    records += make_oil_history("unknown", 1, 1, 9) + make_oil_history(
        "recovering", 1, 1
    )
    well_costs = [
        make_well_costs(well_id, 1000)
        for well_id in ("paid_out", "unknown", "recovering", "silent")
    ]
    well_costs.append(make_well_costs("paid_before", 1000, opening_revenue=999.995))
    result_df = payout.compute_payout_status(
        priced_volumes_df(spark, records, (1, 2)),
        table(spark, "well_costs", well_costs),
    )
    assert values(
        result_df, "well_id", "status", "payout_month", "revenue_to_date"
    ) == [
        ("paid_before", "paid_before", None, 1199.995),
        ("paid_out", "paid_out", "2025-02", 1000),
        ("recovering", "recovering", None, 400),
        ("unknown", "unknown", None, 400),
    ]


def test_payer_royalties_use_rate_for_total_well_month_volume(spark):
    reports_df = reports(
        spark,
        report("split", oil=100, facility="A", operator="OP"),
        report("split", oil=100, operator="OP"),
        report("uncovered", oil=10),
    )
    well_costs_df = table(
        spark, "well_costs", [make_well_costs("split", opening_revenue=5000.0)]
    )
    volumes_df = payout.aggregate_payer_volumes(reports_df)
    owed_df = royalty_owed.royalty_owed(
        volumes_df, par_prices_df(spark, 1), well_costs_df
    )
    assert values(owed_df, "well_id", "facility_id", "rate_basis", "royalty") == [
        ("split", None, "formula", 2000),
        ("split", "A", "formula", 2000),
        ("uncovered", None, "assumed", 300),
    ]

    statement_df = royalty_owed.build_royalty_statement(owed_df)
    level_totals_df = (
        statement_df.groupBy("level").sum("royalty").toDF("level", "royalty")
    )
    assert values(level_totals_df, "royalty") == [4300] * 5
    by_operator_df = statement_df.filter("level = 'operator'")
    assert values(by_operator_df, "operator_baid", "royalty") == [
        (None, 300),
        ("OP", 4000),
    ]


def test_peer_benchmark_shuffles_royalties_only_by_well_id(
    spark, tmp_path, monkeypatch, capsys
):
    original_royalty_shares = benchmarking.royalty_shares
    captured_dfs = []

    def spy_royalty_shares(owed_df):
        captured_dfs.append(owed_df)
        return original_royalty_shares(owed_df)

    monkeypatch.setattr(benchmarking, "royalty_shares", spy_royalty_shares)
    source = write_source(
        tmp_path,
        ngl_volumes=make_oil_history("W", 200, 200),
        par_prices=par_prices_df(spark, 1, 2).collect(),
        well_costs=[make_well_costs("W", 40_000)],
    )
    peers.operator_peer_benchmark(spark, source)

    (owed_df,) = captured_dfs
    assert sorted(row.royalty for row in owed_df.collect()) == [2000, 4000]
    owed_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", final_plan)
    )
    assert set(shuffle_keys) == {"well_id"}


def test_skewed_wells_bypass_window_with_identical_results(
    spark, monkeypatch, as_if_large
):
    records = [
        report("many", f"2025-0{month}", oil=20.1, facility=facility, operator=operator)
        for month in (1, 2, 3)
        for facility in ("A", "B", None)
        for operator in ("OP", None)
    ]
    records += make_oil_history(
        "repeated", 100, 100, -101, 9, 9
    ) * 2 + make_oil_history(None, 5, 5)
    records += [
        *make_oil_history("undated", 500, 500),
        report("undated", None, oil=1),
        report("blank"),
    ]
    volumes_df = payout.aggregate_payer_volumes(reports(spark, *records))
    well_costs = [
        make_well_costs(well_id, 40_000)
        for well_id in ("many", "repeated", "repeated", "undated")
    ]
    original_owed_by_window = royalty_owed._owed_by_window
    windowed_well_ids = []

    def spy_owed_by_window(df, *lookups):
        windowed_well_ids.append(set(values(df, "well_id")))
        return original_owed_by_window(df, *lookups)

    def compute_owed(skew_threshold, by_well=True):
        monkeypatch.setattr(royalty_owed, "CROWDED_WELL_ROWS", skew_threshold)
        lookups = par_prices_df(spark, 1, 2, 3, 5), table(
            spark, "well_costs", well_costs
        )
        return royalty_owed.royalty_owed(volumes_df, *lookups, by_well).toArrow()

    monkeypatch.setattr(royalty_owed, "_owed_by_window", spy_owed_by_window)
    joined = compute_owed(0, by_well=False)
    mixed = compute_owed(5)
    windowed = compute_owed(18)

    unskewed_well_ids = {"repeated", "undated", "blank"}
    assert windowed_well_ids == [unskewed_well_ids, unskewed_well_ids | {"many"}]
    assert_same_rows(mixed, joined)
    assert_same_rows(windowed, joined)
    rate_bases = windowed["rate_basis"].to_pylist()
    assert [rate_bases.count(basis) for basis in ("minimum", "formula", "assumed")] == [
        14,
        8,
        5,
    ]


def test_royalty_share_is_null_when_revenue_nets_to_zero(spark):
    reports_df = reports(
        spark, *(report(str(oil), oil=oil, operator="OP") for oil in (1.1, 2.2, -3.3))
    )
    empty_costs_df = table(spark, "well_costs", [])
    owed_df = royalty_owed.royalty_owed(
        payout.aggregate_payer_volumes(reports_df),
        par_prices_df(spark, 1),
        empty_costs_df,
    )
    assert values(benchmarking.royalty_shares(owed_df), "royalty_share") == [None]


def test_price_change_affects_payout_and_price_tier(spark):
    volumes_df = payout.aggregate_payer_volumes(
        reports(spark, *make_oil_history("W", 200, 200))
    )
    well_costs_df = table(spark, "well_costs", [make_well_costs("W", 40_000)])
    actual = collect_by_key(
        royalty_owed.compute_price_sensitivity(
            volumes_df, par_prices_df(spark, 1, 2), well_costs_df, [-10, 0, 50]
        )
    )
    assert [actual[change].formula_wells for change in (-10, 0, 50)] == [0, 1, 1]
    assert [actual[change].royalty for change in (-10, 0, 50)] == pytest.approx(
        [36_000 * 0.10, 40_000 * 0.15, 60_000 * (0.05 + 0.134293)]
    )

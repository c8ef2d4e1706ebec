"""Tests for well, facility and plant valuation against hand-calculated results."""

import math

import pytest

from tests.builders import (
    frame,
    line,
    report,
    reports,
    scored,
    table,
    values,
    write_source,
)
from wellspark.operators.market import BuyerLimits, screen_at_market_prices
from wellspark.operators.yields import compute_plant_component_yields
from wellspark.plans.emissions import facility_month_economics

PRICES = [
    ("2025-01", None, 10.0, 1.0, None),
    ("2025-02", None, 100.0, 2.0, None),
    ("2025-03", None, math.nan, 4.0, None),
]


@pytest.fixture
def wells(spark):
    defaults = {
        "recent_oil_m3": 100.0,
        "recent_boe_per_day": 20.0,
        "production_trend_pct": -0.2,
    }
    defaults |= {"operator_well_count": 49, "formation": "Shale"}
    cases = {
        "oil b": {},
        "oil a": {},
        "better score": {"deal_score": 61.0, "formation": "Sand"},
        "some gas": {"recent_gas_e3m3": 10.0, "deal_score": 99.0},
        "slow": {"recent_gas_e3m3": 99.0},
        "gassy": {"recent_gas_e3m3": 100.0},
        "steady": {"production_trend_pct": -0.1},
        "large seller": {"operator_well_count": 50},
        "no seller": {"operator_well_count": None},
        "no rate": {"recent_boe_per_day": 0.0},
    }
    return scored(
        spark,
        *(
            {"well_id": well} | defaults | overrides
            for well, overrides in cases.items()
        ),
    )


def test_screen_ranks_by_netback_at_latest_complete_prices(spark, wells):
    """Oil-only netback is 0.85 * 100 - 12; with 10 e3m3 of gas, 0.85 * (62,930 + 700) / 688.16 - 12."""
    result = screen_at_market_prices(wells, table(spark, "market_prices", PRICES))
    assert values(result, "position", "well_id", "price_month", "market_netback") == [
        (1, "better score", "2025-02", 73.0),
        (2, "oil a", "2025-02", 73.0),
        (3, "oil b", "2025-02", 73.0),
        (4, "some gas", "2025-02", 66.6),
    ]
    financials = result.filter("position = 1").first()[-3:]
    assert financials == pytest.approx((1_000_000, 532_900, 1.876525))


def test_screen_applies_buyer_limits_and_requires_complete_prices(spark, wells):
    limits = BuyerLimits(
        "Shale", max_gor=1.1, max_trend=0.0, max_wells=51, max_years=4.0
    )
    result = screen_at_market_prices(
        wells, table(spark, "market_prices", PRICES), limits
    )
    excluded_ids = set(values(wells, "well_id")) - set(values(result, "well_id"))
    assert excluded_ids == {"better score", "no seller", "no rate"}
    assert screen_at_market_prices(
        wells, table(spark, "market_prices", PRICES[2:])
    ).isEmpty()


def test_facility_month_economics_keeps_rows_with_missing_prices(spark, tmp_path):
    rows = [
        line("F", "PROD", 6.0, "2025-02", "OIL", OperatorBAID="A"),
        line("F", "PROD", 4.0, "2025-02", "CND", OperatorBAID="B"),
        *(
            line("F", *flow, "2025-02", OperatorBAID=None)
            for flow in [("FLARE", 1), ("VENT", 2)]
        ),
        *(
            line("F", *flow, "2025-03")
            for flow in [("PROD", 10), ("FLARE", 1), ("FUEL", 5)]
        ),
        line("F", "DISP", 9.0, "2024-12", OperatorBAID=None),
        line(None, "PROD", 9.0),
    ]
    source = write_source(tmp_path, volumetrics=rows, market_prices=PRICES)
    facility_month_economics(spark, source, "valued")
    result = spark.sql(
        "SELECT * EXCEPT (facility_id) FROM valued.facility_month_economics"
    )
    assert values(result, *result.columns) == [
        ("2024-12", None, 0, 0, 0, 0, 0, 0, None, None, None),
        pytest.approx(("2025-02", "B", 10, 0, 1, 2, 0, 62.93, 6293, 210, 73)),
        pytest.approx(("2025-03", "OP", 0, 10, 1, 0, 5, 58.86, None, 140, None)),
    ]


def test_component_yields_have_running_totals_and_ties_share_a_rank(spark):
    reports_df = reports(
        spark,
        report(
            "W", facility="F", gas=60, EthaneMixVolume=3, EthaneSpecVolume=1, cond=5
        ),
        report(None, facility="P", gas=40, butane=-2, LiteMixVolume=9),
        report("dry", facility="F", gas=0, cond=99),
        report("V", facility="Q", gas=50, EthaneSpecVolume=2),
        report("unrouted", facility="X", gas=50, cond=99),
    )
    routes = frame(
        spark, "facility_id string, plant_id string", zip("FPQX", [*"PPQ", None])
    )
    result = compute_plant_component_yields(reports_df, routes)
    assert values(result.filter("plant_id = 'P'"), "position", *result.columns[3:]) == [
        (1, 100, 4, 0.25, 0.04, 0.04, 1),
        (2, 100, 0, None, 0, 0.04, 1),
        (3, 100, -2, None, -0.02, 0.02, 2),
        (4, 100, 0, None, 0, 0.02, 1),
        (5, 100, 5, None, 0.05, 0.07, 1),
    ]
    assert values(
        result.filter("plant_id <> 'P'"), "position", "component", "standing"
    ) == [
        (1, "ethane", 1),
        (2, "propane", 1),
        (3, "butane", 1),
        (4, "pentane", 1),
        (5, "condensate", 2),
    ]

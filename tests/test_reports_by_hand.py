"""Tests for reports using small synthetic inputs and hand-calculated expected values."""

import math

import pytest

from tests.builders import line, report, scored, values, write_source
from wellspark.operators import dashboard, screening
from wellspark.operators.screening import ScreenCriteria
from wellspark.plans import decline, emissions, midstream, peers, production, royalties

FORMATIONS = [("1111", "Shale"), ("2222", "Sand")]


def collect_rows(df):
    return values(df, *df.columns)


def test_volumetrics_are_enriched_with_latest_names_and_null_keys_do_not_match(
    spark, tmp_path
):
    def make_row(
        facility, volume, month, operator, operator_name, name=None, facility_type=None
    ):
        fields = {"ReportingFacilityName": name, "ReportingFacilityType": facility_type}
        fields |= {"OperatorBAID": operator, "OperatorName": operator_name}
        return line(facility, "PROD", volume, month, **fields)

    rows = [
        make_row("F", 1.0, "2025-01", "A", "Old A", "Old", "BT"),
        *[make_row("F", math.nan, "2025-02", "B", "Bee", "New", "GP")] * 2,
        make_row(None, 3.0, "2025-03", "A", "New A"),
        line("G", "PROD", 4.0, "2025-04", OperatorBAID=None, FacilityTownship=None),
    ]
    boxes = [("Central", 50.0, 55.0, -116.0, -112.0)]
    source = write_source(tmp_path, volumetrics=rows, region_boxes=boxes)
    enriched = production.enrich_volumetrics(spark, source).drop(
        "activity_id", "product_id"
    )
    assert collect_rows(enriched) == [
        ("2025-01", "F", "A", 1.0, "New", "Gas Plant", "Central", "B", "New A", 1),
        *[("2025-02", "F", "B", None, "New", "Gas Plant", "Central", "B", "Bee", 1)]
        * 2,
        ("2025-03", None, "A", 3.0, None, None, None, None, "New A", 1),
        ("2025-04", "G", None, 4.0, None, "Other", None, None, None, None),
    ]


def test_well_reports_are_enriched_with_current_attributes_and_monthly_prices(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        ngl_volumes=[
            report(
                "W",
                "2025-01",
                gas=5,
                operator="A",
                facility="F1",
                Field="01",
                Pool="11110",
            ),
            report(
                "W",
                "2025-02",
                gas="n/a",
                oil=2,
                operator="B",
                facility="F2",
                Field="02",
            ),
            report("V", "2025-03", cond=1, Field="99", Pool="22220"),
            report(None, "2025-01", gas=7, operator="A", Field="01", Pool="11110"),
        ],
        field_codes=[("01", "First"), ("02", "Second")],
        formation_codes=FORMATIONS,
        market_prices=[
            ("2025-01", 70.0, 80.0, 2.0, 1.4),
            ("2025-03", None, None, None, None),
        ],
    )
    assert collect_rows(production.enrich_well_months(spark, source)) == [
        (None, "2025-01", "A", 7.0, None, None, None, None, None, None, None),
        ("V", "2025-03", None, None, None, None, None, "99", None, "Sand", "2025-03"),
        ("W", "2025-01", "A", 5.0, None, "F2", "B", "02", "Second", None, "2025-01"),
        ("W", "2025-02", "B", None, 2.0, "F2", "B", "02", "Second", None, "2025-01"),
    ]
    assert collect_rows(production.attach_prices(spark, source)) == [
        ("V", "2025-03", None, None, 1.0, None, None, None, None, True),
        ("W", "2025-01", 5.0, None, None, 70.0, 80.0, 2.0, 1.4, True),
        ("W", "2025-02", None, 2.0, None, None, None, None, None, False),
    ]


def test_code_labels_require_exact_match_and_only_production_is_aggregated(
    spark, tmp_path
):
    rows = [
        line("A", "PROD", 5.0, product="GASCOND", ReportingFacilityType="BT"),
        line("B", "PROD", -1.5, product="RAWGAS", ReportingFacilityType="GS"),
        line(None, "PROD", None, product="GAS", ReportingFacilityType="GP "),
        line("C", "PROD", math.nan, product="gas", OperatorBAID=None),
        line("D", "prod", 9.0, product="CRDGAS", ReportingFacilityType="IF"),
        line("E", "DISP", 9.0, product="WTR"),
    ]
    source = write_source(tmp_path, volumetrics=rows)
    columns = ["facility_id", "product_family", "activity_name", "facility_type"]
    assert values(production.label_codes(spark, source), *columns) == [
        (None, "gas", "Production", "Other"),
        ("A", "gas", "Production", "Battery"),
        ("B", "gas", "Production", "Gas Gathering System"),
        ("C", "other", "Production", "Other"),
        ("D", "oil", "Other", "Injection Facility"),
        ("E", "water", "Disposition (sent out)", "Other"),
    ]
    assert collect_rows(production.production_by_family(spark, source)) == [
        (None, "2025-01", "other", None, 1, 1, None),
        ("OP", "2025-01", "gas", "e3m3", 3, 2, 3.5),
    ]


@pytest.fixture
def wells(spark):
    columns = (
        "deal_score operator_baid formation region netback_cad_per_boe latitude".split()
    )
    rows = [
        (70.1, "B", "Shale", "North", -0.1, 50.0),
        (70.0, "B", "Shale", None, -0.2, 52.0),
        (70.1, "A", "Sand", "North", 9.0, 54.0),
        (80.0, None, "shale", "South", 5.0, 58.0),
    ]
    defaults = {
        "operator_name": "Same",
        "operator_size_bucket": "Micro",
        "recent_boe_per_day": 0.1,
    }
    return scored(spark, *(defaults | dict(zip(columns, row)) for row in rows))


def test_dashboard_metrics_round_half_up_and_break_ties_by_name(wells):
    assert collect_rows(dashboard.summary_kpis(wells)) == [(4, 2, 72.6)]
    assert collect_rows(dashboard.top_deals(wells, n=2)) == [
        (1, "W0003", 80.0, "Same", "shale", "South", "Micro", 0.1, None, None, 5.0),
        (2, "W0000", 70.1, "Same", "Shale", "North", "Micro", 0.1, None, None, -0.1),
    ]
    expected = [
        (1, "shale", 80.0, 1, 5.0),
        (2, "Sand", 70.1, 1, 9.0),
        (3, "Shale", 70.1, 2, -0.2),
    ]
    assert collect_rows(dashboard.top_formations(wells)) == expected
    assert collect_rows(dashboard.top_formations(wells, n=2)) == expected[:2]


def test_facets_and_play_rankings_exclude_nulls(wells):
    assert collect_rows(dashboard.list_facet_values(wells)) == [
        ("formation", "Sand", 1),
        ("formation", "Shale", 2),
        ("formation", "shale", 3),
        ("operator_size_bucket", "Micro", 1),
        ("region", "North", 1),
        ("region", "South", 2),
    ]
    assert collect_rows(dashboard.rank_operators_by_play(wells)) == [
        ("formation", "Sand", "A", "Micro", 1, 70.1, 1),
        ("formation", "Shale", "B", "Micro", 2, 70.1, 1),
        ("region", "North", "A", "Micro", 1, 70.1, 1),
        ("region", "North", "B", "Micro", 1, 70.1, 2),
    ]


def test_shortlist_kpis_are_computed_after_top_n_limit(wells):
    shortlist_df = screening.shortlist(wells, ScreenCriteria(top_n=2))
    assert collect_rows(screening.compute_shortlist_kpis(shortlist_df)) == [
        (2, 1, 75.05, 0.2, 54.0, -114.0)
    ]
    assert collect_rows(screening.compute_shortlist_centroid(shortlist_df)) == [
        (54.0, -114.0)
    ]


def test_top_flaring_facilities_tie_on_rounded_intensity(spark, tmp_path):
    flare_volumes = {"A": 1.0, "B": 1.000001, "C": 2.0, "quiet": 0.0, "ownerless": 3.0}
    rows = [
        line(name, activity, volume, OperatorBAID=operator, FacilityTownship=None)
        for name, flare in flare_volumes.items()
        for operator in [None if name == "ownerless" else "OP"]
        for activity, volume in (("PROD", 9.0), ("FLARE", flare))
    ]
    source = write_source(tmp_path, volumetrics=rows)
    assert collect_rows(emissions.top_flaring_facilities(spark, source, n=2)) == [
        ("OP", 1, "C", None, 2.0, 0.222222, None, None),
        ("OP", 2, "A", None, 1.0, 0.111111, None, None),
    ]


def test_gas_balance_tolerance_is_relative_to_larger_of_inflow_and_outflow(
    spark, tmp_path
):
    rows = [
        *(
            line("even", *flow)
            for flow in [("PROD", 60.0), ("REC", 40.0), ("DISP", 95.0)]
        ),
        *(
            line("leaky", *flow)
            for flow in [("PROD", 3.0), ("FLARE", 1.0), ("VENT", 1.0)]
        ),
        line("leaky", "DISP", 1.0, product="OIL"),
        line("only out", "FUEL", 2.0),
        line("silent", "PROD", None),
        line(None, "PROD", 5.0),
    ]
    balance = midstream.facility_gas_balance(
        spark, write_source(tmp_path, volumetrics=rows)
    )
    assert collect_rows(balance.drop("production_month")) == [
        ("even", 100.0, 95.0, 0.05, True),
        ("leaky", 3.0, 2.0, 0.3333, False),
        ("only out", 0.0, 2.0, -1.0, False),
        ("silent", 0.0, 0.0, 0.0, True),
    ]


def test_peer_ranks_exclude_operators_with_null_metrics(spark, tmp_path):
    source = write_source(
        tmp_path,
        ngl_volumes=[
            report("a", "2024-01", operator="A", gas=100, butane=10),
            report("a", "2025-01", operator="A", gas=150),
            report("b", "2024-01", operator="B", gas=10),
            report("b", "2025-01", operator="B", gas=15),
            report("c", "2024-01", operator="C", oil=10),
            report("ownerless", "2024-01", oil=99),
        ],
        volumetrics=[
            line("F", *flow, OperatorBAID="A") for flow in [("PROD", 100), ("FLARE", 5)]
        ],
        par_prices=[("2024-01", 500.0, 2.0, 80.0, 100.0)],
    )
    actual = peers.operator_peer_benchmark(spark, source)
    assert values(
        actual, "metric", "operator_baid", "metric_value", "peer_count", "peer_rank"
    ) == [
        ("emissions_intensity", "A", 0.05, 1, 0.0),
        ("emissions_intensity", "B", None, 1, None),
        ("emissions_intensity", "C", None, 1, None),
        ("growth", "A", 0.5, 3, 0.5),
        ("growth", "B", 0.5, 3, 0.5),
        ("growth", "C", -1.0, 3, 0.0),
        ("ngl_yield", "A", 0.04, 2, 1.0),
        ("ngl_yield", "B", 0.0, 2, 0.0),
        ("ngl_yield", "C", None, 2, None),
        ("royalty_share", "A", 0.15, 2, 0.0),
        ("royalty_share", "B", None, 2, None),
        ("royalty_share", "C", 0.15, 2, 0.0),
    ]


def test_real_netbacks_break_ties_between_proxy_netbacks(spark, tmp_path):
    """Oil at 100 and 50 CAD/bbl nets 73 and 30.5, assuming a 15% royalty and 12 CAD/bbl costs."""
    rows = [
        report("dear", "2025-07", oil=10, operator="A", facility="F", Pool="1111"),
        report("cheap", "2025-08", oil=20, operator=None, facility="F", Pool="1111"),
        report("unpriced", "2025-09", oil=30, operator="A", facility="F", Pool="1111"),
    ]
    source = write_source(
        tmp_path,
        ngl_volumes=rows * 3,
        volumetrics=[line("F")],
        formation_codes=FORMATIONS,
        par_prices=[
            ("2025-07", 629.3, 2.0, 80.0, 100.0),
            ("2025-08", 314.65, 2.0, 80.0, 100.0),
        ],
    )
    assert collect_rows(royalties.royalty_aware_scores(spark, source)) == [
        ("cheap", 51.8, 30.5, False, 11.3, 11.3),
        ("dear", 51.8, 73.0, False, 16.3, 36.3),
        ("unpriced", 51.8, 51.8, True, 36.3, 46.3),
    ]


def test_type_curves_interpolate_percentiles_and_wells_are_compared_to_median(
    spark, tmp_path
):
    wells = {
        "a": ("1111", [10, 8]),
        "b": ("1111", [20, 0, 5]),
        "c": ("1111", [20, 4]),
        "twin 1": ("2222", [3]),
        "twin 2": ("2222", [3]),
        "no formation": (None, [99]),
        None: ("1111", [99]),
    }
    rows = [
        report(well, f"2025-{month:02d}", gas=gas, Pool=pool)
        for well, (pool, volumes) in wells.items()
        for month, gas in enumerate(volumes, 1)
    ]
    rows.append(report("old", "2024-01", gas=99, Pool="1111"))
    source = write_source(tmp_path, ngl_volumes=rows, formation_codes=FORMATIONS)

    def approx_boe(*gas_volumes, days=1.0):
        return [pytest.approx(volume * 5.886 / days) for volume in gas_volumes]

    assert collect_rows(decline.formation_type_curves(spark, source)) == [
        ("Sand", 0, 2, *approx_boe(3, 3, 3, 3, days=30.4)),
        ("Shale", 0, 3, *approx_boe(50 / 3, 12, 20, 20, days=30.4)),
        ("Shale", 1, 2, *approx_boe(6, 4.4, 6, 7.6, days=30.4)),
        ("Shale", 2, 1, *approx_boe(5, 5, 5, 5, days=30.4)),
    ]
    assert collect_rows(decline.wells_versus_type_curve(spark, source)) == [
        ("a", "Shale", 2, *approx_boe(18, 26), 0.692, 3),
        ("b", "Shale", 2, *approx_boe(25, 25), 1.0, 1),
        ("c", "Shale", 2, *approx_boe(24, 26), 0.923, 2),
        ("twin 1", "Sand", 1, *approx_boe(3, 3), 1.0, 1),
        ("twin 2", "Sand", 1, *approx_boe(3, 3), 1.0, 1),
    ]

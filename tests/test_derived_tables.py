"""Tests for the derived facility, well and operator tables and row-level production metrics."""

import math

import pytest

from tests.builders import (
    collect_by_key,
    frame,
    line,
    volumetrics_df,
    report,
    reports,
    table,
    values,
)
from wellspark.functions.units import FieldUnits
from wellspark.operators import companies, facilities, fluids, production, wells

GRID_SCHEMA = (
    "township string, range_num string, meridian string, section string, lsd string"
)


def test_facility_attributes_come_from_single_row_of_latest_month(spark):
    volumetrics = volumetrics_df(
        spark,
        line("F", month="2024-12", ReportingFacilityName="Zed", OperatorName="Earlier"),
        line(
            "F",
            ReportingFacilityName=None,
            ReportingFacilityType="IF",
            OperatorName="Unnamed",
        ),
        line("F", ReportingFacilityName="Beta", ReportingFacilityType="GP"),
        line(
            "F",
            ReportingFacilityName="Beta",
            ReportingFacilityType="BT",
            OperatorName="Lesser",
        ),
        line(None),
    )
    (row,) = facilities.build_facilities(volumetrics).collect()
    assert (row.facility_name, row.facility_type, row.operator_name) == (
        "Beta",
        "Gas Plant",
        None,
    )
    assert row.township == "040"


def test_geocoding_uses_serpentine_numbering_from_south_east_corner(spark):
    miles_north_and_west = {
        ("1", "1"): (0.125, 0.125),
        ("6", "4"): (0.125, 5.875),
        ("7", "5"): (1.375, 5.875),
        (" 036 ", "16"): (5.875, 0.125),
    }
    grid = frame(
        spark,
        GRID_SCHEMA,
        [("1", "1", "5", *location) for location in miles_north_and_west],
    )
    result = collect_by_key(facilities.geocode_facilities(grid), "section", "lsd")
    for location, (north, west) in miles_north_and_west.items():
        latitude = 49 + north * 1.609344 / 111.2
        longitude = -114 - west * 1.609344 / (111.32 * math.cos(math.radians(latitude)))
        assert tuple(result[location])[-2:] == pytest.approx(
            (latitude, longitude), rel=1e-14
        )


def test_invalid_grid_component_yields_null_coordinates(spark):
    invalid_ranges = [None, "", "0", "31", "+5", "5.0", "5\t", "٥", "9" * 30]
    grid = frame(
        spark,
        GRID_SCHEMA,
        [("1", range_num, "4", "1", "1") for range_num in invalid_ranges],
    )
    geocoded_df = facilities.geocode_facilities(grid)
    assert values(geocoded_df, "latitude", "longitude") == [(None, None)] * len(
        invalid_ranges
    )


def test_region_boxes_are_half_open_and_overlaps_resolve_alphabetically(spark):
    boxes = [
        ("South", 49.0, 52.0, -115.0, -110.0),
        ("North", 52.0, 55.5, -115.0, -110.0),
        ("Inner", 53.2, 53.4, -math.inf, math.inf),
        ("Absent", None, 60.0, -120.0, -100.0),
        ("Backwards", 60.0, 40.0, -120.0, -100.0),
    ]
    expected = {51.99: "South", 52.0: "North", 53.3: "Inner", 55.5: None, None: None}
    locations_df = frame(
        spark, "latitude double, longitude double", [(y, -112.0) for y in expected]
    )
    result = collect_by_key(
        facilities.assign_regions(locations_df, table(spark, "region_boxes", boxes))
    )
    assert {latitude: row.region for latitude, row in result.items()} == expected


def test_build_wells_sums_all_reports_and_counts_distinct_months(spark):
    reports_df = reports(
        spark,
        report("W", "2024-03", gas=0.1, Field="old", Pool="1111001"),
        report("W", "2025-01", gas=0.1, facility="A", Field="0007", Pool="2222001"),
        report("W", "2025-01", gas=0.1, facility="B", Field="0042", oil="n/a"),
        report(None, gas=5),
    )
    (well,) = wells.build_wells(
        reports_df, table(spark, "field_codes", [("0042", "Lake")])
    ).collect()
    assert (well.facility_id, well.field_display_name, well.pool_name) == (
        "B",
        "Lake",
        None,
    )
    assert (well.total_gas_e3m3, well.total_oil_m3) == (0.3, None)
    assert tuple(well)[-3:] == ("2024-03", "2025-01", 2)


def test_formation_lookup_requires_exact_four_character_prefix(spark):
    expected = {
        "0042001": "Shale",
        "0042": "Shale",
        "42": None,
        " 0042": None,
        None: None,
    }
    codes = table(spark, "formation_codes", [("0042", "Shale"), ("42", "Short")])
    result = wells.classify_formations(
        frame(spark, "pool_name string", zip(expected)), codes
    )
    assert {
        pool: row.formation for pool, row in collect_by_key(result).items()
    } == expected


def test_returning_operator_starts_new_history_interval(spark):
    monthly_operators = [
        ("01", "A"),
        ("04", "A"),
        ("05", "A"),
        ("05", "B"),
        ("06", None),
        ("07", "A"),
    ]
    reports_df = reports(
        spark,
        *(
            report("W", f"2024-{m}", operator=operator)
            for m, operator in monthly_operators
        ),
    )
    history = wells.build_operator_history(reports_df)
    assert values(history, *history.columns[1:]) == [
        ("2024-01", "2024-04", "A", None, 2, False),
        ("2024-05", "2024-05", "B", "A", 1, False),
        ("2024-07", "2024-07", "A", "B", 1, True),
    ]


def test_operator_profile_counts_all_activities_but_sums_only_production(spark):
    volumetrics = volumetrics_df(
        spark,
        line("A", volume=2.0, month="2024-01", OperatorName="Zed"),
        line("A", volume=math.nan, product="OIL", OperatorName="Acme"),
        line("B", "DISP", 9.0),
        line(None, volume=-0.5),
    )
    (row,) = companies.build_operators(volumetrics).collect()
    assert tuple(row) == ("OP", "Acme", 2, 2, 1.5, 0.0, 0.0, 0.0)


def test_size_bucket_boundaries_are_30_100_and_500_wells(spark):
    expected = {
        29: "Micro",
        30: "Small",
        99: "Small",
        100: "Mid",
        499: "Mid",
        500: "Large",
    }
    counts = frame(spark, "operator_well_count bigint", zip([*expected, None]))
    result = collect_by_key(companies.operator_size_bucket(counts))
    assert {n: row[1].split()[0] for n, row in result.items()} == expected | {
        None: "Large"
    }


def test_month_filter_is_start_inclusive_and_end_exclusive(spark):
    volumetrics = volumetrics_df(
        spark, *(line("F", month=f"2025-0{month}") for month in range(1, 5))
    )
    filtered_df = production.filter_months(volumetrics, "2025-02", "2025-04")
    assert values(filtered_df, "ProductionMonth") == ["2025-02", "2025-03"]


def test_converts_units_by_product_family_with_custom_gas_factor(spark):
    volumetrics = volumetrics_df(
        spark, *(line("F", product=code) for code in ("OIL", "GAS", "WTR", "C3"))
    )
    converted_df = production.convert_units(volumetrics, FieldUnits(boe_per_e3m3=5.886))
    assert values(converted_df, "product_family", "bbl", "mcf", "boe") == [
        ("gas", None, 35.3147, 5.886),
        ("oil", 6.2898, None, 6.2898),
        ("other", None, None, None),
        ("water", 6.2898, None, None),
    ]


def test_daily_oil_counts_null_volume_months_and_sorts_null_rates_last(spark):
    volumetrics = volumetrics_df(
        spark,
        line("F", volume=None, product="OIL", OperatorName="Blank"),
        line("F", volume=1000.0, product="OIL", OperatorName="Two months"),
        line(
            "F", volume=None, month="2025-02", product="CRD", OperatorName="Two months"
        ),
        line("F", volume=1000.0, product="OIL"),
        line("F", "DISP", 5000.0, product="OIL"),
    )
    rows = list(
        map(tuple, production.compute_operator_daily_oil(volumetrics).collect())
    )
    assert rows == [(None, 207.0), ("Two months", 103.0), ("Blank", None)]


def test_classifies_wells_by_gas_oil_ratio(spark):
    expected = {
        (1, 2): (0.5, "oil"),
        (2, 2): (1.0, "gas"),
        (2, 0): (None, "gas"),
        (0, 0): (None, None),
        (2, None): (None, None),
    }
    reports_df = reports(
        spark, *(report("W", gas=gas, oil=oil) for gas, oil in expected)
    )
    result = collect_by_key(
        fluids.gas_oil_ratio(fluids.build_well_months(reports_df)), "gas_e3m3", "oil_m3"
    )
    assert {
        key: (row.gas_oil_ratio, row.well_class) for key, row in result.items()
    } == expected


def test_null_component_volume_propagates_to_yield_and_liquid_gas_ratio(spark):
    component_volumes = {
        "PropaneMixVolume": 1,
        "PropaneSpecVolume": 2,
        "ButaneMixVolume": 1,
    }
    well_months = fluids.build_well_months(
        reports(spark, report("W", gas=10, ResidueGasVolume=9, **component_volumes))
    )
    row = fluids.shrinkage(
        fluids.liquid_gas_ratio(fluids.component_yields(well_months))
    ).first()
    assert (row.propane_yield, row.shrinkage) == (0.3, 0.9)
    assert (row.butane_yield, row.liquid_gas_ratio) == (None, None)


def test_null_as_zero_fills_blank_volumes(spark):
    well_months = fluids.build_well_months(
        reports(spark, report("W", butane=2, oil="")), null_as_zero=True
    )
    assert values(well_months, "butane_m3", "oil_m3") == [(2, 0)]

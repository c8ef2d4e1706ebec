"""Tests for emissions and NGL yields against hand-calculated results."""

import pytest

from tests.builders import (
    collect_by_key,
    frame,
    line,
    volumetrics_df,
    report,
    reports,
    values,
)
from wellspark.functions.months import shift_month
from wellspark.operators import emissions, yields
from wellspark.operators.companies import build_operators
from wellspark.operators.facilities import build_facilities, geocode_facilities


def make_flaring_history(facility, *monthly_volumes, **attributes):
    """Build volumetric rows from monthly (flared, produced) gas volumes; None skips a month."""
    return [
        line(
            facility,
            activity,
            float(volume),
            shift_month("2024-11", index),
            **attributes,
        )
        for index, volumes in enumerate(monthly_volumes)
        for activity, volume in zip(("FLARE", "PROD"), volumes or ())
    ]


def tables(spark, *rows):
    volumetrics = volumetrics_df(spark, *rows)
    facilities = geocode_facilities(build_facilities(volumetrics))
    return emissions.build_facility_emissions(volumetrics), facilities


def test_emissions_intensity_is_mean_of_ratios_and_flare_intensity_is_ratio_of_sums(
    spark,
):
    monthly, facilities = tables(
        spark, *make_flaring_history("F", (1, 10), (1, 100), (5, 0))
    )
    assert tuple(emissions.emissions_intensity(monthly).first()) == (
        "F",
        2,
        pytest.approx(0.055),
    )
    assert (
        emissions.flare_intensity(monthly, facilities).first().flare_intensity
        == 7 / 110
    )


def test_intensity_is_null_when_production_nets_to_zero(spark):
    monthly, _ = tables(
        spark, line("F", "VENT"), *(line("F", volume=v) for v in (0.1, 0.2, -0.3))
    )
    assert tuple(emissions.emissions_intensity(monthly).first()) == ("F", 0, None)


def test_scorecard_ranks_highest_flare_intensity_first_and_leaves_idle_operators_unranked(
    spark,
):
    volumes = {
        "worst": (3, 10),
        "tied": (1, 10),
        "level": (2, 20),
        "best": (0, 5),
        "idle": (1, 0),
    }
    rows = [
        row
        for name, gas in volumes.items()
        for row in make_flaring_history(name, gas, OperatorBAID=name)
    ]
    by_facility = emissions.aggregate_emissions_by_facility(*tables(spark, *rows))
    result = collect_by_key(
        emissions.build_operator_scorecard(
            by_facility, build_operators(volumetrics_df(spark, *rows))
        )
    )
    assert [result[name].flare_rank for name in volumes] == [1, 2, 2, 4, None]


def test_flare_change_requires_previous_calendar_month(spark):
    trend = emissions.compute_operator_emissions_trend(
        *tables(spark, *make_flaring_history("F", (1, 10), (3, 10), None, (5, 10)))
    )
    assert values(trend, "production_month", "flare_change") == [
        ("2024-11", None),
        ("2024-12", 0.2),
        ("2025-02", None),
    ]


def test_facilities_are_tagged_by_their_relative_slope(spark):
    monthly, _ = tables(
        spark,
        *make_flaring_history(
            "improving", *((flared, 100) for flared in range(9, 3, -1))
        ),
        *make_flaring_history("worsening", *((flared, 100) for flared in range(4, 10))),
        *make_flaring_history("stable", *[(0, 100)] * 6),
        *make_flaring_history("unknown", *[(1, 100)] * 5, (1, 0)),
    )
    result = collect_by_key(emissions.tag_facility_emission_trends(monthly))
    assert all(row.tag == name for name, row in result.items())
    assert result["improving"].relative_slope == round(-1 / 6.5, 4)


def test_relative_slope_is_zero_when_intensities_sum_to_zero(spark):
    monthly, _ = tables(
        spark,
        *make_flaring_history("F", *((flared, 10) for flared in (1, 2, -3, 0, 0, 0))),
    )
    assert values(
        emissions.tag_facility_emission_trends(monthly), "relative_slope"
    ) == [0]


def test_worst_flare_month_breaks_ties_by_earliest_month(spark):
    rows = make_flaring_history(
        "F", (9, 0), (0, 1), (0.1, 1), (0.3, 3)
    ) + make_flaring_history("late", None, None, (0, 0))
    result = emissions.build_worst_flare_month_map(*tables(spark, *rows))
    assert values(
        result, "facility_id", "baseline_month", "worst_month", "flare_increase"
    ) == [
        ("F", "2024-12", "2025-01", 0.1),
        ("late", "2024-12", "2025-01", 0.0),
    ]
    assert emissions.build_worst_flare_month_map(
        *tables(spark, *make_flaring_history("F", (9, 0)))
    ).isEmpty()


def test_yield_drift_requires_three_of_six_prior_months_and_alerts_above_25_percent(
    spark,
):
    ngl_by_month = {0: 1, 1: 1, 2: 1, 6: 1.25, 7: 0.1, 9: 9}
    report_rows = (
        report(None, shift_month("2024-10", index), facility="F", gas=10, butane=ngl)
        for index, ngl in ngl_by_month.items()
    )
    drift = yields.detect_yield_drift(
        yields.compute_monthly_recovery(reports(spark, *report_rows))
    )
    rows = values(drift, "production_month", "baseline_months", "drift", "alert")
    assert [row[1:] for row in rows[2:]] == [
        (2, None, False),
        (3, 0.25, False),
        (3, -0.908, True),
        (2, None, False),
    ]


def test_bottom_quartile_plants_are_flagged_as_underperformers(spark):
    ngl_by_facility = {"A": 4, "B": 4, "C": 2, "D": 1, "unrouted": 9}
    report_rows = (
        report("W", facility=name, gas=10, butane=ngl)
        for name, ngl in ngl_by_facility.items()
    )
    routes = frame(
        spark,
        "facility_id string, plant_id string",
        zip(ngl_by_facility, [*"ABCD", None]),
    )
    ranking = yields.rank_plants_by_recovery(reports(spark, *report_rows), routes)
    assert values(ranking, "plant_id", "standing", "under_performer") == [
        ("A", 1, False),
        ("B", 1, False),
        ("C", 3, False),
        ("D", 4, True),
    ]

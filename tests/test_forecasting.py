"""Tests for forecasts against holdout months and approximate counts against exact counts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.builders import (
    collect_by_key,
    frame,
    report,
    reports,
    rate_series_df,
    table,
    values,
    write_source,
)
from tests.compare import run_sql
from wellspark.functions.months import shift_month
from wellspark.operators import (
    benchmarking,
    forecasting,
    formation_outlook,
    type_curves,
)
from wellspark.operators.royalty_outlook import forecast_royalties
from wellspark.plans import decline as plans
from wellspark.plans import sql
from wellspark.sources.schemas import SOURCE_TABLES

YOUNG_WELLS_SCHEMA = (
    "well_id string, formation string, month_index int, boe_per_day double"
)
TOTALS_SCHEMA = "formation string, production_month string, wells bigint, boe double"
HOLDOUT_MONTHS = [f"2025-{month:02d}" for month in range(7, 13)]


@pytest.fixture(scope="module")
def other_future(medium_source, tmp_path_factory):
    """Write a source with the same history but altered holdout reports, to detect data leakage."""
    names = (name for name in SOURCE_TABLES if name != "volumetrics")
    tables = {
        name: pq.read_table(f"{medium_source}/{name}.parquet").to_pylist()
        for name in names
    }
    for row in tables["ngl_volumes"]:
        if row["ProductionMonth"] >= "2025-07":
            row.update(
                OilProduction="999", GasProduction="0", OperatorBAID="ZZZZ", Pool=None
            )
    tables["ngl_volumes"].reverse()
    return write_source(tmp_path_factory.mktemp("future"), **tables)


def error_ratio(df, forecast_col, baseline_col, actual_col):
    return (df[forecast_col] - df[actual_col]).abs().sum() / (
        df[baseline_col] - df[actual_col]
    ).abs().sum()


def test_well_forecast_beats_naive_baseline_without_data_leakage(
    spark, medium_source, other_future
):
    result = plans.well_production_forecast(spark, medium_source)
    rows = result.toPandas().set_index(["well_id", "production_month"])
    history = run_sql(medium_source, sql.build_statement("well_boe_series")).to_pandas()
    training_months = (
        history[history.production_month < "2025-07"]
        .groupby("well_id")
        .production_month
    )
    wells = [
        well
        for well, months in training_months
        if len(months) >= 6 and months.max() == "2025-06"
    ]
    rates = history.set_index(["well_id", "production_month"]).boe_per_day

    assert sorted(rows.index) == [
        (well, month) for well in wells for month in HOLDOUT_MONTHS
    ]
    assert np.allclose(
        rows.actual_boe_per_day, rates.reindex(rows.index), equal_nan=True
    )
    assert np.allclose(
        rows.last_boe_per_day, [rates[well, "2025-06"] for well, _ in rows.index]
    )
    assert rows.forecast_boe_per_day.between(0, np.inf, inclusive="neither").all()
    assert (
        error_ratio(rows, *(f"{k}_boe_per_day" for k in ("forecast", "last", "actual")))
        < 0.7
    )

    perturbed = plans.well_production_forecast(spark, other_future)
    assert values(perturbed, *result.columns[:3]) == values(result, *result.columns[:3])


def test_well_forecast_is_robust_to_one_month_of_downtime(spark):
    histories = rate_series_df(
        spark, {"down": [100] * 11 + [20], "stopped": [100] * 11, "young": [1] * 5}
    )
    result = forecasting.forecast_well_production(
        histories, cutoff="2025-02", horizon=2
    )
    assert values(result, "well_id", "production_month", "forecast_boe_per_day") == [
        ("down", "2025-02", pytest.approx(100, rel=0.1)),
        ("down", "2025-03", pytest.approx(100, rel=0.1)),
    ]


def test_royalty_forecast_beats_naive_baseline_without_data_leakage(
    spark, medium_source, other_future
):
    result = plans.royalty_forecast(spark, medium_source)
    rows = (
        result.toPandas().set_index(["operator_baid", "production_month"]).sort_index()
    )
    royalties = run_sql(medium_source, sql.build_statement("royalty_owed")).to_pandas()
    june = royalties[royalties.production_month == "2025-06"].dropna(
        subset="operator_baid"
    )
    well_operators = june.groupby("well_id").operator_baid.max()
    totals = royalties.groupby(
        [royalties.well_id.map(well_operators), "production_month"]
    ).royalty.sum()

    assert list(rows.index) == [
        (o, month) for o in sorted(set(well_operators)) for month in HOLDOUT_MONTHS
    ]
    assert list(rows.well_count) == [
        sum(well_operators == operator) for operator, _ in rows.index
    ]
    assert np.allclose(rows.actual_royalty, totals.reindex(rows.index, fill_value=0))
    assert np.allclose(rows.last_royalty, [totals[o, "2025-06"] for o, _ in rows.index])
    assert rows.forecast_royalty.between(0, np.inf, inclusive="left").all()
    assert error_ratio(rows, "forecast_royalty", "last_royalty", "actual_royalty") < 0.5

    perturbed = plans.royalty_forecast(spark, other_future).toPandas()
    perturbed = perturbed.set_index(["operator_baid", "production_month"]).sort_index()
    assert perturbed.forecast_royalty.equals(rows.forecast_royalty)


def test_royalty_forecast_counts_recurring_duplicate_reports(spark):
    months = [shift_month("2025-01", offset) for offset in range(8)]
    reports_df = reports(
        spark, *(report("W", month, oil=10, operator="OP") for month in months * 2)
    )
    prices = table(
        spark, "par_prices", [(month, 500.0, 2.0, 80.0, 100.0) for month in months]
    )
    result = forecast_royalties(
        reports_df, prices, table(spark, "well_costs", []), "2025-07", horizon=3
    )
    assert values(result, "forecast_royalty", "actual_royalty") == [
        (0, 0),
        *[(1500, 1500)] * 2,
    ]


def test_formation_forecast_is_comparable_to_naive_baseline_and_intervals_cover_actuals(
    spark, medium_source
):
    result = plans.formation_production_forecast(
        spark, medium_source, cutoff="2025-07", horizon=6
    )
    statement = """
        SELECT formation, production_month, 30.4 * sum(boe_per_day) AS actual
        FROM well_boe_series JOIN classify_formations USING (well_id) GROUP BY ALL
    """
    totals = run_sql(medium_source, sql.prepend_definitions(statement)).to_pandas()
    rows = result.toPandas().merge(totals)
    june = totals[totals.production_month == "2025-06"].set_index("formation").actual
    rows["last"] = rows.formation.map(june).fillna(0)

    assert sorted(set(rows.production_month)) == HOLDOUT_MONTHS
    assert rows.actual.between(rows.low_boe, rows.high_boe).mean() > 0.7
    assert (rows.forecast_boe - rows.actual).abs().sum() < 0.25 * rows.actual.sum()
    # The sample totals fluctuate without a trend, so the naive last-month baseline is hard to beat.
    assert error_ratio(rows, "forecast_boe", "last", "actual") < 1.1


def run_formation_forecast(spark, origin=None, **wells):
    """Forecast each formation from monthly well counts starting in 2024-01, at 10 BOE per well."""
    totals = [
        (formation, shift_month("2024-01", month), count, 10.0 * count)
        for formation, counts in wells.items()
        for month, count in enumerate(counts)
        if count
    ]
    history = frame(spark, TOTALS_SCHEMA, totals)
    result = formation_outlook.forecast_formation_production(history, 24, origin)
    rows = collect_by_key(result, "formation", "months_ahead")
    assert len(rows) == 24 * len(wells)
    assert all(
        0 <= row.low_boe <= row.forecast_boe < row.high_boe for row in rows.values()
    )
    return rows


def test_formation_forecast_tracks_downward_level_shift(spark):
    rows = run_formation_forecast(spark, Shale=[100] * 18 + [40] * 6)
    assert (
        rows["Shale", 1].production_month == "2026-01"
        and rows["Shale", 1].history_months == 24
    )
    assert all(
        row.forecast_boe == pytest.approx(400, rel=0.06) for row in rows.values()
    )
    assert all(row.low_boe < 400 < row.high_boe for row in rows.values())


def test_formation_forecast_beats_naive_baseline_on_steady_decline(spark):
    boe = [1000 * 0.95**month for month in range(24)]
    history = [
        ("Shale", shift_month("2024-01", month), 100, boe[month]) for month in range(18)
    ]
    result = formation_outlook.forecast_formation_production(
        frame(spark, TOTALS_SCHEMA, history), horizon=6
    )
    rows = (
        result.orderBy("months_ahead").toPandas().assign(last=boe[17], actual=boe[18:])
    )
    assert error_ratio(rows, "forecast_boe", "last", "actual") < 0.7


def test_formation_forecast_weights_partially_reported_last_month_smoothly(spark):
    below_half, above_half = (
        run_formation_forecast(spark, Shale=[100] * 23 + [last])["Shale", 1]
        for last in (49, 51)
    )
    assert below_half.production_month == above_half.production_month == "2026-01"
    assert below_half.forecast_boe == pytest.approx(above_half.forecast_boe, rel=0.01)
    assert 510 < above_half.forecast_boe < 1000


def test_formation_forecast_is_robust_to_sparsely_reported_months(spark):
    rows = run_formation_forecast(
        spark, Shale=[1] + [100] * 12 + [1, 1, 0, 0, 2], New=[0] * 12 + [5]
    )
    assert rows["Shale", 1].production_month == "2025-07"
    assert rows["Shale", 1].forecast_boe == pytest.approx(1000, rel=0.01)
    assert (
        rows["New", 24].low_boe < rows["New", 1].low_boe < 50 < rows["New", 1].high_boe
    )


def test_inactive_formation_forecast_is_near_zero_unless_origin_precedes_inactivity(
    spark,
):
    wells = {"Shale": [100] * 24, "Stopped": [50] * 6}
    assert run_formation_forecast(spark, **wells)["Stopped", 1].forecast_boe < 0.01
    earlier_forecast = run_formation_forecast(spark, "2024-06", **wells)["Stopped", 1]
    assert (earlier_forecast.production_month, earlier_forecast.forecast_boe) == (
        "2024-07",
        pytest.approx(500),
    )


def assert_valid_curves(curves, young_wells):
    """Assert that curves are complete, within their intervals and non-increasing from month 1.

    Calibration is checked only for month ranges with at least 200 observations.
    """
    assert len(curves) == 24 * young_wells.formation.nunique()
    assert (0 < curves.low_rate).all() and np.isfinite(curves.high_rate).all()
    assert curves.forecast_rate.between(curves.low_rate, curves.high_rate).all()
    ranges_checked = 0
    for formation, curve in curves.sort_values("month_index").groupby("formation"):
        rows = young_wells[young_wells.formation == formation].merge(curve)
        assert set(curve.training_wells) == {rows.well_id.nunique()}
        assert curve.forecast_rate.iloc[1:].is_monotonic_decreasing
        for start, end in ((1, 23), (1, 6), (7, 23)):
            subset = rows[rows.month_index.between(start, end)]
            if len(subset) >= 200:
                ranges_checked += 1
                assert 0.4 <= (subset.boe_per_day < subset.forecast_rate).mean() <= 0.6
                assert (
                    0.7
                    <= subset.boe_per_day.between(
                        subset.low_rate, subset.high_rate
                    ).mean()
                    <= 0.9
                )
    assert ranges_checked


def test_new_well_curves_are_calibrated_on_reported_wells(spark, medium_source):
    young_wells = run_sql(
        medium_source, sql.build_statement("new_well_months")
    ).to_pandas()
    assert_valid_curves(
        plans.new_well_forecast(spark, medium_source).toPandas(), young_wells
    )


def test_new_well_curves_handle_steep_flat_rising_and_sparse_formations(spark):
    rng = np.random.default_rng(4)
    profiles = {"steep": (40, 24, -0.3), "flat": (40, 24, 0), "rising": (2, 24, 0.1)}
    profiles |= {"young": (60, 5, -0.1), "one month": (1, 1, 0)}
    rows = [
        (
            f"{name}{well}",
            name,
            month,
            float(np.exp(4 + slope * month + rng.normal(0, 0.2))),
        )
        for name, (wells, months, slope) in profiles.items()
        for well in range(wells)
        for month in range(months)
    ]
    young_wells = frame(spark, YOUNG_WELLS_SCHEMA, rows)
    curves = type_curves.forecast_new_wells(young_wells)

    assert_valid_curves(curves.toPandas(), young_wells.toPandas())
    repartitioned = type_curves.forecast_new_wells(young_wells.repartition(5))
    assert values(repartitioned, *repartitioned.columns) == values(
        curves, *curves.columns
    )


def test_approx_well_counts_are_within_tolerance_and_ignore_duplicates(spark):
    reports_df = spark.range(240_000).selectExpr(
        "string(id % 120000) AS WellID",
        "IF(id % 120000 < 100, 'small', 'large') AS OperatorBAID",
        "IF(id < 150000, '2025-01', '2025-02') AS ProductionMonth",
        "1D AS GasProduction",
        "0D AS OilProduction",
        "0D AS CondensateProduction",
    )
    keys = ["level", "operator_baid", "production_month"]
    exact = collect_by_key(
        reports_df.cube("OperatorBAID", "ProductionMonth").agg(
            F.count("*"), count_distinct("WellID")
        ),
        "OperatorBAID",
        "ProductionMonth",
    )
    result = benchmarking.approx_count_active_wells(reports_df)

    estimates = collect_by_key(result, *keys[1:])
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row.report_rows == exact[key][2]
        assert row.approx_wells == pytest.approx(exact[key][3], rel=0.03)
    with_duplicates = benchmarking.approx_count_active_wells(
        reports_df.union(reports_df.sample(0.5, 1)).repartition(3)
    )
    assert values(with_duplicates, *keys, "approx_wells") == values(
        result, *keys, "approx_wells"
    )


def test_active_wells_require_non_null_ids_and_production(spark):
    inactive = [
        report("W", operator="A", gas=0),
        report(None, operator="A", gas=1),
        report("W", gas=1),
    ]
    assert benchmarking.approx_count_active_wells(reports(spark, *inactive)).isEmpty()
    result = benchmarking.approx_count_active_wells(
        reports(spark, *inactive, report("", operator="", oil=1))
    )
    assert values(result, "report_rows", "approx_wells") == [(1, 1)] * 4

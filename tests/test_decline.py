"""Tests for production rate series, decline curve fitting and analog well search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import (
    collect_by_key,
    frame,
    report,
    reports,
    scored,
    rate_series_df,
    values,
)
from tests.compare import assert_same_rows, run_sql
from wellspark.operators import analogs, decline, scoring
from wellspark.operators.decline import ReserveRules
from wellspark.plans import decline as plans
from wellspark.plans import sql
from wellspark.plans.scoring import SCORING_TABLES
from wellspark.plans.tables import ingest_tables

FITS_SCHEMA = (
    "well_id string, qi double, di double, b double, last_index int, last_month string"
)
FINGERPRINTS_SCHEMA = "well_id string, formation string, fingerprint array<double>"


def log_curve(t, di, b):
    return -di * t if b == 0 else -np.log1p(b * di * t) / b


def assert_best_fit(fit, months, rates):
    """Assert that the reported RMSE matches the fitted parameters and a grid search cannot beat it."""
    assert (
        fit.points == len(rates) and fit.qi > 0 and 0 <= fit.di <= 1 and 0 <= fit.b <= 2
    )
    residuals = np.log(rates / fit.qi) - log_curve(months, fit.di, fit.b)
    assert math.sqrt(np.mean(residuals**2)) == pytest.approx(fit.rmse_log, abs=1e-9)
    di_grid = np.linspace(0, 1, 400)[:, None] ** 2
    errors = (
        np.log(rates) - log_curve(months, di_grid, b) for b in np.linspace(0, 2, 21)
    )
    assert fit.rmse_log <= min(error.std(axis=1).min() for error in errors) + 1e-3


def test_boe_series_deduplicates_sums_split_months_and_preserves_gaps(spark):
    reports_df = reports(
        spark,
        report("old", "2024-01", gas=0),
        *[report("old", "2024-11", gas=10)] * 2,
        report("old", "2024-11", gas=10, facility="other"),
        report("old", "2024-12", gas=-1),
        report("old", "2025-02", gas=10),
        report("new", "2024-02", oil=1, gas="n/a"),
    )
    result = decline.build_boe_series(reports_df)
    assert values(result, "well_id", "month_index", "is_new_well", "running_boe") == [
        ("new", 0, True, 6.293),
        ("old", 0, False, pytest.approx(117.72)),
        ("old", 3, False, pytest.approx(176.58)),
    ]


def test_exponential_fit_recovers_parameters_with_missing_month(spark):
    declining_rates = [None if t == 3 else 100 * math.exp(-0.05 * t) for t in range(8)]
    series_df = rate_series_df(
        spark, {"falling": declining_rates, "flat": [7.3] * 6, "short": [1] * 5}
    )
    fits = collect_by_key(decline.fit_exponential_decline(series_df))
    assert fits.keys() == {"falling", "flat"}
    assert tuple(fits["falling"])[1:] == pytest.approx(
        (7, 100, 0.05, 0, 100 * math.exp(-0.95))
    )
    assert (fits["flat"].monthly_decline, fits["flat"].rmse_log) == (0, 0)


def test_arps_fits_exact_curves_and_edge_cases(spark):
    months = np.arange(24.0)
    exact = {
        f"di={di} b={b}": 500 * np.exp(log_curve(months, di, b))
        for di in (0.003, 0.1, 0.77, 1)
        for b in (0, 0.004, 0.5, 1.3, 2)
    }
    edge_cases = {
        "flat": np.full(24, 3.0),
        "rising": 1 + months,
        "collapse": np.exp(-3 * months),
        "spike": np.where(months == 0, 1e4, 1.0),
        "erratic": np.exp(np.random.default_rng(1).normal(0, 2, 24)),
    }
    fits = collect_by_key(
        decline.arps_decline_fit(
            rate_series_df(spark, exact | edge_cases | {"short": [1] * 5})
        )
    )

    assert fits.keys() == (exact | edge_cases).keys()
    assert max(fits[well].rmse_log for well in exact) < 1e-3
    for well, rates in (exact | edge_cases).items():
        assert_best_fit(fits[well], months, rates)


def test_persists_arps_fits_for_reported_wells(spark, small_source):
    plans.arps_decline_fit(spark, small_source, "curves")
    fits = collect_by_key(spark.table("curves.arps_decline_fit"))
    points = run_sql(small_source, sql.build_statement("well_boe_series")).to_pandas()
    wells = {well: rows for well, rows in points.groupby("well_id") if len(rows) >= 6}
    assert fits.keys() == wells.keys()
    for well, rows in wells.items():
        assert_best_fit(
            fits[well], rows.month_index.to_numpy(), rows.boe_per_day.to_numpy()
        )


def test_reserves_match_numerical_integration(spark):
    curves = [
        (f"{qi} {di} {b}", qi, di, b, 10, "2025-10")
        for qi in (0.5, 300)
        for di in (0, 0.002, 0.1)
        for b in (0, 1e-7, 0.5, 1, 2)
    ]
    rules = ReserveRules(economic_limit=2, terminal_decline=0.06)
    reserves = collect_by_key(
        decline.estimate_remaining_reserves(
            frame(spark, FITS_SCHEMA, curves), "2025-12", rules
        )
    )

    step = 0.001
    months = np.arange(12 + step / 2, 12 + 1000, step)
    for well, qi, di, b, *_ in curves:
        step_declines = step * np.maximum(
            di / (1 + b * di * months), -math.log(0.94) / 12
        )
        rates = qi * np.exp(
            log_curve(12, di, b) - step_declines.cumsum() + step_declines / 2
        )
        economic_rates = rates[rates > 2]
        assert len(economic_rates) < len(rates)
        assert reserves[well].remaining_months == pytest.approx(
            len(economic_rates) * step, abs=step
        )
        assert reserves[well].remaining_boe == pytest.approx(
            economic_rates.sum() * step * 30.4, rel=1e-5
        )


def test_flat_well_declines_to_economic_limit_and_idle_well_has_no_reserves(spark):
    """With a 50% annual terminal decline, 8 BOE/day falls to 1 BOE/day in three years."""
    rates = {"flat": [8] * 12, "late": [8] * 10, "idle": [8] * 9, "trickle": [0.5] * 12}
    fits = decline.arps_decline_fit(rate_series_df(spark, rates))
    result = decline.estimate_remaining_reserves(
        fits, rules=ReserveRules(terminal_decline=0.5)
    )
    expected_metrics = map(pytest.approx, (8, 36, 7 * 30.4 * 12 / math.log(2)))
    expected_flat = ("2025-01", "producing", *expected_metrics)
    assert values(result, *result.drop("monthly_decline").columns) == [
        ("flat", *expected_flat),
        ("idle", "2025-01", "idle", 0, 0, 0),
        ("late", *expected_flat),
        ("trickle", "2025-01", "uneconomic", pytest.approx(0.5), 0, 0),
    ]
    with pytest.raises(ValueError, match="fitted up to 2025-01"):
        decline.estimate_remaining_reserves(fits, "2024-12")


def test_reserves_from_published_fits_match_reserves_from_source(spark, small_source):
    plans.arps_decline_fit(spark, small_source, "reserves")
    reserves_df = plans.remaining_reserves(spark, "reserves", published=True)
    assert_same_rows(reserves_df, plans.remaining_reserves(spark, small_source))


def test_scores_use_decline_over_last_year_of_fitted_curve(spark):
    fits = [
        ("fading", 9.0, math.log(2) / 12, 0.0, 5, "2025-12"),
        ("levelled", 9.0, 0.5, 1.0, 118, "2025-12"),
        ("young", 9.0, 0.25, 1.0, 7, "2025-12"),
        ("unscored", 9.0, 0.25, 1.0, 7, "2025-12"),
    ]
    trends = {
        "fading": None,
        "levelled": -0.5,
        "young": -0.2,
        "unfitted": -0.3,
        "unknown": None,
    }
    defaults = dict.fromkeys(scoring.RANKED_METRICS.values(), 1.0) | {
        "operator_well_count": 5
    }
    overrides = (
        {"well_id": well, "production_trend_pct": trend}
        for well, trend in trends.items()
    )
    wells = scored(spark, *(defaults | row for row in overrides))
    result = scoring.compute_decline_aware_scores(
        scoring.deal_score(wells), frame(spark, FITS_SCHEMA, fits)
    )
    assert values(result, "well_id", "uses_proxy", *result.columns[-4:]) == [
        ("fading", False, -0.5, 1.0, 16.3, 25.0),
        ("levelled", False, -0.1, 0.65, 25.0, 16.3),
        ("unfitted", True, -0.3, 1.0, 25.0, 25.0),
        ("unknown", True, None, 0.65, 16.3, 16.3),
        ("young", False, -0.75, 1.0, 25.0, 25.0),
    ]


def test_scores_reuse_published_fits_without_refitting(
    spark, small_source, monkeypatch
):
    ingest_tables(spark, small_source, "fitted", SCORING_TABLES)
    expected = plans.decline_aware_scores(spark, "fitted", "fitted")
    monkeypatch.delattr(decline, "arps_decline_fit")
    assert_same_rows(
        plans.decline_aware_scores(spark, "fitted", published=True), expected
    )


def check_neighbours_and_get_recall(neighbours_df, wells):
    """Validate each well's neighbours against brute-force distances and return the recall."""
    neighbours_by_well = defaultdict(dict)
    for row in neighbours_df.collect():
        neighbours_by_well[row.well_id][row.position] = (
            row.distance,
            row.comparable_id,
        )
    hits = []
    for formation in {formation for _, formation, _ in wells}:
        index_by_well = {
            well: index
            for index, well in enumerate(w for w, f, _ in wells if f == formation)
        }
        points = np.array([point for _, f, point in wells if f == formation])
        k = min(10, len(index_by_well) - 1)
        for well, index in index_by_well.items():
            neighbours = neighbours_by_well.pop(well, {})
            matches = [neighbours.pop(position) for position in range(1, k + 1)]
            neighbour_indices = [
                index_by_well[neighbour_id] for _, neighbour_id in matches
            ]
            distances = np.linalg.norm(points - points[index], axis=1)
            assert (
                not neighbours
                and matches == sorted(set(matches))
                and index not in neighbour_indices
            )
            assert np.allclose(
                distances[neighbour_indices],
                [d for d, _ in matches],
                rtol=0,
                atol=5.1e-7,
            )
            hits.extend(distances[neighbour_indices] <= np.partition(distances, k)[k])
    assert not neighbours_by_well
    return np.mean(hits)


def test_approx_analogs_have_high_recall_across_many_blocks(spark):
    rng = np.random.default_rng(2)
    formations = {
        "scattered": rng.normal(3, 1, (8000, 6)),
        "copies": np.vstack([np.ones((1500, 6)), rng.normal(1, 0.1, (200, 6))]),
        "few": rng.normal(0, 1, (4, 6)),
        "alone": np.zeros((1, 6)),
    }
    wells = [
        (f"{f}{n}", f, list(p))
        for f, ps in formations.items()
        for n, p in enumerate(ps)
    ]
    assert (
        check_neighbours_and_get_recall(
            analogs.find_approx_analogs(frame(spark, FINGERPRINTS_SCHEMA, wells)), wells
        )
        > 0.97
    )


def test_approx_analogs_are_exact_for_single_block_formations(spark, medium_source):
    fingerprint_rows = run_sql(
        medium_source, sql.build_statement("well_fingerprints")
    ).to_pylist()
    wells = [
        (row["well_id"], row["formation"], row["fingerprint"])
        for row in fingerprint_rows
    ]
    assert (
        check_neighbours_and_get_recall(
            plans.comparable_wells(spark, medium_source), wells
        )
        == 1
    )


def test_exact_analogs_match_within_formation_and_break_ties_by_id(spark):
    rates = {
        "target": [10] * 6,
        "b": [20] * 6,
        "a": [5] * 6 + [4],
        "c": [90] * 6,
        "d": [10] * 6,
    }
    formations = frame(spark, "well_id string, formation string", zip(rates, "XXXXY"))
    wells = analogs.fingerprints(rate_series_df(spark, rates), formations)
    targets = frame(spark, "well_id string", zip(["target", "young"]))
    result = analogs.find_exact_analogs(targets, wells, k=2)
    distance = round(math.log(2) * math.sqrt(6), 6)
    assert values(result, *result.columns) == [
        ("target", 1, "a", distance, 7, 4.0),
        ("target", 2, "b", distance, 6, 20.0),
    ]

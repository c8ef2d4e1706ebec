"""Tests for well metrics, eligibility and deal scores, using hand-computed cases."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    collect_by_key,
    frame,
    line,
    report,
    reports,
    scored,
    values,
    write_source,
)
from wellspark.operators import metrics, scoring
from wellspark.operators.metrics import Economics, MetricWindows
from wellspark.operators.scoring import RANKED_METRICS, ScoringRules, ScoreWeights
from wellspark.plans import scoring as plans

RECENT, EARLY = "2025-07", "2024-06"


def compute_metrics(spark, *rows, **options):
    return metrics.add_well_metrics(
        metrics.compute_totals_and_averages(reports(spark, *rows)), **options
    )


def test_computes_deal_scores_from_reports(spark):
    wells_df = compute_metrics(
        spark,
        report("A", RECENT, oil=100, cond=0, gas=100, water=50),
        report("A", EARLY, oil=200, cond=0, gas=200),
        report("B", RECENT, oil=0, cond=0, gas=50, water=0),
        report("B", EARLY, oil=0, cond=0, gas=50),
        report("C", RECENT, oil="", cond=0, gas=300, water=10),
        report("C", EARLY, oil="", cond=0, gas=600),
        report("D", RECENT, oil=10, cond=30, gas=10, water=10),
        report("D", EARLY, oil=20, cond=30, gas=20),
    )
    operator_sizes_df = frame(
        spark, "well_id string, operator_well_count bigint", zip("ABC", (14, 60, 600))
    )
    result_df = scoring.deal_score(wells_df.join(operator_sizes_df, "well_id", "left"))

    columns = ["recent_boe_per_day", "liquids_cut", "water_cut", "production_trend_pct"]
    columns += ["netback_cad_per_boe", "seller_motivation", "deal_score"]
    assert values(result_df, "well_id", *columns) == [
        ("A", 40.1, 0.517, 0.333, -0.5, 27.0, 1.0, 75.0),
        ("B", 9.7, 0.0, None, 0.0, 0.6, 0.35, 8.8),
        ("C", 58.1, 0.0, 1.0, None, 0.6, 0.05, 21.3),
        ("D", 10.2, 0.81, 0.2, -0.282, 42.1, 0.2, 66.7),
    ]


def test_metric_windows_are_open_ended_and_count_reports(spark):
    gas_by_month = {
        "2023-12": 1,
        "2024-06": 3,
        "2024-07": 99,
        "2025-06": 99,
        "2025-07": 5,
        "2026-01": 7,
    }
    records = [report("W", month, gas=volume) for month, volume in gas_by_month.items()]
    records += [report("W", RECENT), report("between", "2025-01", gas=1)]
    result_df = metrics.compute_window_averages(reports(spark, *records))
    assert values(
        result_df, "well_id", "recent_months", "recent_gas_e3m3", "early_gas_e3m3"
    ) == [
        ("W", 3, 6.0, 2.0),
        ("between", 0, None, None),
    ]


def test_rejects_overlapping_metric_windows():
    with pytest.raises(ValueError, match="early window"):
        MetricWindows(recent_from="2024-01", early_before="2024-07")


def test_netback_is_constant_for_wells_without_gas(spark):
    wells_df = compute_metrics(
        spark, *(report(f"W{n}", RECENT, oil=n / 10) for n in range(1, 2000))
    )
    assert values(wells_df, "netback_cad_per_boe") == [51.8] * 1999


def test_netback_uses_custom_economics(spark):
    economics = Economics(oil_per_bbl=100, royalty_share=0.2, opex_per_boe=30)
    wells_df = compute_metrics(spark, report("W", RECENT, oil=5), economics=economics)
    assert values(wells_df, "netback_cad_per_boe") == [50.0]


def test_offsetting_corrections_net_to_zero_production(spark):
    records = [
        report("W", RECENT, gas=gas, oil=0.1, cond=-0.1) for gas in (0.1, 0.2, -0.3)
    ]
    (well,) = compute_metrics(spark, *records).collect()
    assert (well.recent_boe, well.liquids_cut, well.water_cut) == (0.0, None, None)


def test_decline_threshold_uses_rounded_trend(spark):
    records = [
        report(well_id, EARLY, oil=10_000) for well_id in ("steady", "declining")
    ]
    records += [
        report("steady", RECENT, oil=8996),
        report("declining", RECENT, oil=8995),
    ]
    wells_df = compute_metrics(spark, *records).withColumn(
        "operator_well_count", lit(1)
    )
    assert values(
        scoring.seller_motivation(wells_df), "well_id", "seller_motivation"
    ) == [
        ("declining", 1.0),
        ("steady", 0.65),
    ]


def test_scores_only_eligible_wells_but_counts_all_in_operator_size(spark, tmp_path):
    def make_reports(well_id, count=3, **overrides):
        defaults = {"gas": 5, "facility": "F", "operator": "OP", "Pool": "0001001"}
        return [report(well_id, RECENT, **defaults | overrides)] * count

    source = write_source(
        tmp_path,
        ngl_volumes=[
            *make_reports("eligible"),
            *make_reports("two reports", count=2),
            *make_reports("no formation", Pool="9999001"),
            *make_reports("no facility", facility="unknown"),
            *make_reports("no place", facility="unplaced"),
            *make_reports("no production", gas=0),
        ],
        volumetrics=[line("F"), line("unplaced", FacilityTownship="")],
        formation_codes=[{"pool_prefix": "0001", "formation": "Shale"}],
    )

    assert values(plans.eligibility_funnel(spark, source), "outcome", "wells") == [
        ("few_recent_reports", 1),
        ("no_formation", 1),
        ("no_location", 2),
        ("not_producing", 1),
        ("scored", 1),
    ]
    (row,) = plans.deal_screener(spark, source, "eligibility").collect()
    assert (row.well_id, row.operator_well_count, row.deal_score) == (
        "eligible",
        6,
        16.3,
    )

    plans.deal_screener(
        spark, source, "eligibility", ScoringRules(min_recent_reports=2)
    )
    stored_df = spark.table("eligibility.gold_deal_screener")
    assert values(stored_df, "well_id") == ["eligible", "two reports"]


def test_weight_sensitivity_uses_first_weighting_as_rank_baseline(spark):
    columns = ", ".join(
        f"{name} double" for name in [*RANKED_METRICS, "seller_motivation"]
    )
    components_df = frame(
        spark, f"well_id string, {columns}", [("A", 1, 0, 0, 0), ("B", 0, 1, 0, 0)]
    )
    result_df = scoring.compute_weight_sensitivity(
        components_df, {"usual": ScoreWeights(), "big's": ScoreWeights(0, 0, 100, 0)}
    )
    assert values(result_df, *result_df.columns) == [
        ("big's", "A", 0.0, 2, -1),
        ("big's", "B", 100.0, 1, 1),
        ("usual", "A", 35.0, 1, 0),
        ("usual", "B", 20.0, 2, 0),
    ]


def test_diff_scores_classifies_change_for_each_well(spark):
    def make_snapshot(**scores):
        return scored(
            spark, *({"well_id": w, "deal_score": s} for w, s in scores.items())
        )

    changes_df = scoring.diff_scores(
        make_snapshot(left=10.0, up=50.1, down=50.3, same=7.0),
        make_snapshot(entered=10.0, up=50.3, down=50.1, same=7.0),
    )
    actual = collect_by_key(changes_df)
    assert (
        all(row.change_kind == well_id for well_id, row in actual.items())
        and len(actual) == 5
    )
    assert (actual["up"].score_change, actual["left"].score_change) == (0.2, None)


def test_approximate_scores_match_exact_within_tolerance(spark, medium_source):
    exact = collect_by_key(plans.deal_score_breakdown(spark, medium_source))
    approximate = collect_by_key(plans.approx_deal_scores(spark, medium_source))
    assert approximate.keys() == exact.keys()
    for well_id, row in approximate.items():
        assert row.seller_motivation == exact[well_id].seller_motivation
        assert all(
            abs(row[rank_col] - exact[well_id][rank_col]) < 0.005
            for rank_col in RANKED_METRICS
        )
        assert abs(row.approx_score - exact[well_id].deal_score) < 0.5

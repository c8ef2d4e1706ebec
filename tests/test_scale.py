"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from wellspark.operators import cleaning, joins, ranking
from wellspark.operators.scoring import RANKED_METRICS
from wellspark.plans import (
    emissions,
    production,
    quality,
    royalties,
    scoring,
    screening,
    tables,
)
from wellspark.session import SETTINGS
from wellspark.sources.reader import load_table

HUGE_METHOD_LIMIT = int(SETTINGS["spark.sql.codegen.hugeMethodLimit"])


def malformed_reports(spark, source):
    return cleaning.find_malformed_reports(load_table(spark, source, "ngl_volumes"))


@pytest.fixture
def plan(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.debug.maxToStringFields": 200,
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "sha(string(id)) AS payload"
    )


@pytest.fixture
def small_skew_counts(configure, as_if_large):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )


@pytest.mark.parametrize(
    "prepare", [partial(joins.splittable, key="key"), joins.broadcast_if_small]
)
def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    prepare, skewed, plan, small_skew_counts
):
    joined_df = skewed.join(prepare(skewed.groupBy("key").count()), "key", "left")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan(joined_df)


def test_percent_ranks_uses_skew_join_for_heavily_tied_values(
    skewed, plan, small_skew_counts
):
    ranked_df = ranking.percent_ranks(
        skewed.withColumn("key", expr("double(key)")), {"rank": "key"}
    )
    assert ranked_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan(ranked_df)


def test_broadcast_size_check_accounts_for_string_length(spark, plan, configure):
    configure(
        {
            joins.BROADCAST_LIMIT_SETTING: 5000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    for length, is_broadcast in ((10, True), (2000, False)):
        names_df = spark.range(10).withColumn("name", lit("x" * length))
        joined_df = spark.range(100).join(joins.broadcast_if_small(names_df), "id")
        assert ("BroadcastHashJoin" in plan(joined_df)) is is_broadcast


def test_predicate_pushdown_and_column_pruning(spark, small_source, plan):
    by_family_plan = plan(
        production.production_by_family(spark, small_source, "2025-01", "2025-04")
    )
    assert "GreaterThanOrEqual(ProductionMonth,2025-01)" in by_family_plan
    assert "EqualTo(ActivityID,PROD)" in by_family_plan

    recent_plan = plan(scoring.recent_averages(spark, small_source))
    assert "GreaterThanOrEqual(ProductionMonth,2025-07)" in recent_plan
    assert re.search(r"ReadSchema: struct<(.*)>", recent_plan).group(1).count(":") == 6


def test_well_reports_are_hash_aggregated_before_any_sort(spark, small_source, plan):
    plan_above_scan = plan(tables.build_wells(spark, small_source)).partition(
        "ngl_volumes"
    )[0]
    assert (
        re.findall(r"\w+Aggregate|Sort|Exchange", plan_above_scan)[-1]
        == "HashAggregate"
    )


def test_ranking_scans_only_required_well_columns(
    spark, small_source, plan, monkeypatch
):
    captured_plans = []

    def spy_broadcast_if_small(ranks_df):
        captured_plans.append(plan(ranks_df))
        return joins.broadcast_if_small(ranks_df)

    monkeypatch.setattr(ranking, "broadcast_if_small", spy_broadcast_if_small)
    scoring.scored_wells(spark, small_source)
    read_schemas = re.findall(r"/wells-.*ReadSchema: struct<(.*)>", captured_plans[0])
    assert {
        name for schema in read_schemas for name in re.findall(r"(\w+):", schema)
    } == {
        *RANKED_METRICS.values(),
        *("facility_id", "operator_baid", "formation", "recent_months", "recent_boe"),
    }


def test_emissions_are_pruned_from_plan_when_not_selected(spark, small_source, plan):
    scored_df = scoring.scored_wells(spark, small_source)
    assert "volumetrics" in plan(scored_df)
    assert "volumetrics" not in plan(scored_df.drop("emissions_intensity"))
    assert "SinglePartition" not in plan(scored_df)


@pytest.mark.parametrize(
    "job",
    [
        tables.assign_regions,
        screening.saved_screen_shortlists,
        royalties.price_sensitivity,
        royalties.royalty_rates_from_sql,
        emissions.worst_flare_month_map,
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(job, spark, small_source, plan):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan(job(spark, small_source))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_source, plan):
    top_flaring_plan = plan(emissions.top_flaring_facilities(spark, small_source))
    assert re.search("WindowGroupLimit.*Partial", top_flaring_plan)


@pytest.mark.parametrize(
    "job",
    [
        tables.build_wells,
        malformed_reports,
        quality.clean_measures,
        quality.monthly_measure_profile,
        production.ngl_yields,
        royalties.gas_royalty_rates,
        royalties.royalty_rates_from_sql,
        royalties.effective_royalty,
    ],
)
def test_measure_parsing_codegen_stays_within_huge_method_limit(
    job, spark, small_source, plan, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(job(spark, small_source), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT

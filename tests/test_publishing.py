"""Tests for source ingestion, table publishing, job reruns and the CLI."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    collect_by_key,
    line,
    report,
    values,
    write_parquet,
    write_source,
)
from tests.compare import assert_same_rows, run_sql
from tests.rough_data import write_dirty_source
from wellspark import cli
from wellspark.plans import dashboard, emissions, refresh, scoring, sql, tables
from wellspark.sources import files
from wellspark.sources.catalog import TargetSchema
from wellspark.sources.reader import load_table
from wellspark.sources.schemas import PREBUILT_SCHEMAS, SOURCE_TABLES, SourceError
from wellspark.sources.workspace import get_shared_folder


def table_names(spark, schema):
    return set(values(spark.sql(f"SHOW TABLES IN {schema}"), "tableName"))


def test_ingest_preserves_all_rows_and_overwrites_on_rerun(spark, small_source):
    tables.ingest_tables(spark, small_source, "raw")
    summary_df = tables.ingest_tables(spark, small_source, "raw")

    for name, row in collect_by_key(summary_df).items():
        original = pq.read_table(f"{small_source}/{name}.parquet")
        assert tuple(row) == (name, original.num_rows, original.num_columns, 1)
        assert_same_rows(load_table(spark, "raw", name), original)
    assert table_names(spark, "raw") == set(SOURCE_TABLES)
    assert_same_rows(tables.table_counts(spark, small_source), summary_df)


def test_ingest_refuses_to_overwrite_its_source(spark, small_source):
    tables.ingest_tables(spark, small_source, "own", ["par_prices"])
    with pytest.raises(ValueError, match="read from and written to"):
        tables.ingest_tables(
            spark, TargetSchema(spark, "own").location, "own", ["par_prices"]
        )
    assert not spark.table("own.par_prices").isEmpty()


def test_ingest_reads_table_directory_and_ignores_marker_files(spark, tmp_path):
    for part in ("a.parquet", "b.parquet"):
        write_parquet(tmp_path / "volumetrics" / part, "volumetrics", [line("F")])
    for marker in ("_SUCCESS", "_started_1", ".hidden"):
        (tmp_path / "volumetrics" / marker).write_text("not Parquet")
    summary_df = tables.ingest_tables(spark, str(tmp_path), tables=["volumetrics"])
    assert tuple(summary_df.first()) == ("volumetrics", 2, 30, 2)


def test_ingest_reports_invalid_source_and_writes_nothing(spark, tmp_path):
    with pytest.raises(SourceError, match="volumetrics was not found"):
        tables.ingest_tables(spark, str(tmp_path), "untouched")

    source = write_source(tmp_path)
    path = tmp_path / "par_prices.parquet"
    prices = pq.read_table(path).drop_columns("gas_cad_gj")
    pq.write_table(prices.set_column(1, "oil_cad_m3", prices["production_month"]), path)
    with pytest.raises(
        SourceError, match="par_prices.*oil_cad_m3 is string.*gas_cad_gj is miss"
    ):
        tables.ingest_tables(spark, source, "untouched")
    assert not spark.catalog.databaseExists("untouched")


@pytest.mark.parametrize("source", ["v1.01", "no.such", "données", "default"])
def test_missing_table_error_includes_relative_path_or_schema(spark, source):
    with pytest.raises(SourceError, match=f"not found in {source}"):
        load_table(spark, source, "well_costs")


def test_schema_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="catalog.schema"):
        TargetSchema(spark, "a LOCATION 'elsewhere'")


def test_publish_overwrites_orphaned_output_but_not_unrelated_files(spark):
    target = TargetSchema(spark, "leftovers")
    spark.range(5).write.parquet(f"{target.location}/numbers")
    assert values(target.publish("numbers", spark.range(2)), "id") == [0, 1]

    files.touch(spark, f"{target.location}/numbers/notes.txt")
    with pytest.raises(ValueError, match="not part of a table"):
        target.publish("numbers", spark.range(3))
    assert target.read("numbers").count() == 2


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_failed_publish_leaves_previous_version_readable(spark, partition_by):
    target = TargetSchema(spark)

    def publish(expr, *extra_exprs):
        df = spark.range(0, 4, 1, 2).selectExpr(
            f"{expr} AS n", "'2025-01' AS month", *extra_exprs
        )
        return target.publish("numbers", df, partition_by)

    def read_by_name_and_path():
        sources = (target.name, target.location)
        return [values(load_table(spark, source, "numbers"), "n") for source in sources]

    failing_expr = "IF(id = 3, raise_error('simulated crash'), -id)"
    with pytest.raises(Exception, match="simulated crash"):
        publish(failing_expr)
    assert target.find("numbers") is None

    publish("id")
    with pytest.raises(Exception, match="simulated crash"):
        publish(failing_expr)
    assert read_by_name_and_path() == [[0, 1, 2, 3]] * 2

    publish("id + 10")
    assert read_by_name_and_path() == [[10, 11, 12, 13]] * 2
    assert values(publish("id", "'new' AS added"), "added") == ["new"] * 4


def test_publish_never_drops_managed_table(spark):
    target = TargetSchema(spark)
    spark.range(2).write.saveAsTable(f"{target.name}.theirs")
    with pytest.raises(ValueError, match="managed table"):
        target.publish("theirs", spark.range(3))
    assert target.read("theirs").count() == 2


@pytest.mark.parametrize("name", PREBUILT_SCHEMAS)
def test_prebuilt_table_validation_reports_missing_or_mistyped_column(
    spark, tmp_path, name
):
    path = tmp_path / f"{name}.parquet"
    column = PREBUILT_SCHEMAS[name].names[-1]
    write_parquet(path, name, [])
    flags = pa.array([], pa.bool_())
    partial = pq.read_table(path).append_column("extra", flags).drop_columns(column)
    for table, error in (
        (partial, "missing"),
        (partial.append_column(column, flags), "boolean"),
    ):
        pq.write_table(table, path)
        with pytest.raises(SourceError, match=f"{name}: column {column} is {error}"):
            load_table(spark, str(tmp_path), name)


def test_prebuilt_tables_are_ingested_and_scored_without_rebuilding(
    spark, small_source, tmp_path
):
    names = [*scoring.REPORT_TABLES, *PREBUILT_SCHEMAS, "field_codes", "market_prices"]
    tables.build_operators(spark, small_source).write.parquet(
        str(tmp_path / "operators")
    )
    for name in set(names) - {"operators"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_source}/{name}.parquet")

    assert tables.ingest_tables(spark, str(tmp_path), "vendor", names).count() == 8
    expected = run_sql(small_source, sql.build_statement("score_stored_tables"))
    assert_same_rows(scoring.score_stored_tables(spark, "vendor", "vendor"), expected)


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in TargetSchema(spark).location
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_rebuild_rerun_after_failure_matches_clean_run(
    spark, small_source, monkeypatch
):
    def failing_dataset(scored):
        return scored.selectExpr(
            "IF(deal_score > 0, raise_error('simulated crash'), 0) AS x"
        )

    with monkeypatch.context() as patch:
        patch.setattr(refresh.dashboard, "top_wells", failing_dataset)
        with pytest.raises(Exception, match="simulated crash"):
            refresh.rebuild_from_reports(spark, small_source, "rebuilt")
    assert "top_wells" not in table_names(spark, "rebuilt")

    summary = refresh.rebuild_from_reports(spark, small_source, "rebuilt")

    gold = run_sql(small_source, sql.build_statement("deal_screener"))
    assert table_names(spark, "rebuilt") == set(refresh.CHECK_COLUMNS)
    assert_same_rows(
        summary, run_sql(small_source, sql.build_statement("rebuild_from_reports"))
    )
    assert_same_rows(spark.table("rebuilt.gold_deal_screener"), gold)
    top_deals = run_sql(small_source, sql.build_statement("top_deals"))
    assert_same_rows(dashboard.top_deals(spark, "rebuilt", published=True), top_deals)

    tables.ingest_tables(spark, small_source, "rebuilt", ["ngl_volumes"])
    assert_same_rows(scoring.score_stored_tables(spark, "rebuilt", "rebuilt"), gold)


def test_scorecard_is_published_in_three_layers(spark, small_source):
    emissions.operator_emissions_scorecard(spark, small_source, "layers")
    scorecard_df = emissions.operator_emissions_scorecard(spark, small_source, "layers")
    layers = {
        "facility_emissions",
        "facility_intensities",
        "operator_emissions_scorecard",
    }
    assert table_names(spark, "layers") == layers
    assert_same_rows(
        scorecard_df,
        run_sql(small_source, sql.build_statement("operator_emissions_scorecard")),
    )


def copy_source_for_months(source, folder, start, end):
    """Copy a source to `folder`, filtering its report tables to months in [start, end)."""
    folder.mkdir()
    month = pc.field("ProductionMonth")
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name in scoring.REPORT_TABLES:
            table = table.filter((month >= start) & (month < end))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def expected_changes(earlier_source, source):
    statement = sql.prepend_definitions(
        "SELECT well_id, deal_score FROM deal_score_breakdown"
    )
    old, new = (
        dict(zip(*run_sql(folder, statement).to_pydict().values()))
        for folder in (earlier_source, source)
    )
    assert old != new
    return [(well, old.get(well), new.get(well)) for well in sorted(old | new)]


def test_monthly_refresh_is_incremental_and_idempotent(spark, small_source, tmp_path):
    def run_refresh(source, month):
        changes = refresh.refresh_screener_monthly(spark, source, month, "monthly")
        return values(changes, "well_id", "old_score", "new_score")

    def drop_catalog_tables():
        """Simulate an application restart, which clears a catalog that has no metastore."""
        for name in table_names(spark, "monthly"):
            spark.sql(f"DROP TABLE monthly.{name}")

    september = copy_source_for_months(
        small_source, tmp_path / "to september", "", "2025-10"
    )
    october = copy_source_for_months(
        small_source, tmp_path / "to october", "", "2025-11"
    )
    increment = copy_source_for_months(
        small_source, tmp_path / "rest", "2025-11", "9999-12"
    )

    assert run_refresh(october, "2025-10") == expected_changes(september, october)
    for _ in range(2):
        drop_catalog_tables()
        assert run_refresh(increment, "2025-11") == expected_changes(
            october, small_source
        )
    raw_df = load_table(spark, small_source, "ngl_volumes")
    assert_same_rows(
        spark.table("monthly.ngl_volumes_by_month").select(*raw_df.columns), raw_df
    )
    gold = run_sql(small_source, sql.build_statement("deal_screener"))
    assert_same_rows(spark.table("monthly.gold_deal_screener"), gold)


def test_refresh_ingests_late_arriving_reports_and_rewrites_only_changed_partitions(
    spark, small_source, tmp_path
):
    def run_refresh(source, month, **options):
        changes = refresh.refresh_screener_monthly(
            spark, source, month, "late", **options
        )
        return values(changes, *changes.columns)

    def list_data_files():
        stored_dfs = (
            spark.table(f"late.{name}_by_month") for name in scoring.REPORT_TABLES
        )
        return {file for df in stored_dfs for file in df.inputFiles()}

    november = copy_source_for_months(
        small_source, tmp_path / "november", "", "2025-12"
    )
    for name, late_month in zip(scoring.REPORT_TABLES, ("2024-03", "2025-09")):
        rows = pq.read_table(f"{november}/{name}.parquet").to_pylist()
        on_time = [
            row
            for n, row in enumerate(rows)
            if row["ProductionMonth"] != late_month or n % 5
        ]
        next(row for row in on_time if row["ProductionMonth"] == "2025-02")[
            "OperatorName"
        ] = "Typo"
        write_parquet(tmp_path / "november" / f"{name}.parquet", name, on_time)
    run_refresh(november, "2025-11")
    files_before = list_data_files()

    changes = run_refresh(small_source, "2025-12")

    gold = run_sql(small_source, sql.build_statement("deal_screener"))
    assert_same_rows(spark.table("late.gold_deal_screener"), gold)
    files_after = list_data_files()
    rewritten = sorted(
        file.split("ProductionMonth=")[1][:7] for file in files_before - files_after
    )
    assert rewritten == ["2024-03", "2025-02", "2025-02", "2025-09"]
    assert (
        run_refresh(small_source, "2025-12") == changes
        and list_data_files() == files_after
    )
    with pytest.raises(ValueError, match="fewer .* rows than are stored"):
        run_refresh(november, "2025-12")
    assert list_data_files() == files_after
    assert run_refresh(november, "2025-12", allow_withdrawals=True) != changes


def test_dashboard_uses_latest_data_unless_published_scores_are_requested(
    spark, small_source, tmp_path
):
    def get_top_scores(df):
        return values(df.orderBy(df.deal_score.desc(), "well_id").limit(10), *columns)

    columns = ("well_id", "deal_score")
    september = copy_source_for_months(
        small_source, tmp_path / "september", "", "2025-10"
    )
    tables.ingest_tables(spark, september, "aging", scoring.SCORING_TABLES)
    old = get_top_scores(scoring.deal_screener(spark, "aging", "aging"))
    tables.ingest_tables(spark, small_source, "aging", scoring.REPORT_TABLES)

    new = get_top_scores(scoring.deal_score_breakdown(spark, "aging"))
    assert values(dashboard.top_deals(spark, "aging"), *columns) == new != old
    assert values(dashboard.top_deals(spark, "aging", published=True), *columns) == old


def test_cli_runs_job_with_options(spark, small_source, tmp_path):
    output = str(tmp_path / "result")
    options = ["--size-bucket", "Micro (<30)", "--min-score", "10", "--top-n", "3"]
    cli.main(["shortlist", small_source, *options, "--output", output])
    assert values(spark.read.parquet(output), "position", "operator_size_bucket") == [
        (position, "Micro (<30)") for position in (1, 2, 3)
    ]


def test_cli_exits_with_error_on_missing_source(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["build_wells", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "ngl_volumes was not found" in capsys.readouterr().err


def test_initial_refresh_backfills_history_without_shuffle_or_change_detection(
    spark, tmp_path, monkeypatch
):
    changed_months = refresh.changed_months
    compared_months = set()

    def changed_months_spy(*dfs):
        compared_months.update(
            month for df in dfs for month in values(df, "ProductionMonth")
        )
        return changed_months(*dfs)

    monkeypatch.setattr(refresh, "changed_months", changed_months_spy)
    for name in scoring.SCORING_TABLES[2:]:
        write_parquet(tmp_path / f"{name}.parquet", name, [])
    months = ("2025-11", "2025-12")
    for key in "AB":
        write_parquet(
            tmp_path / "ngl_volumes" / key,
            "ngl_volumes",
            (report(key, m) for m in months),
        )
        rows = (line(key, month=month) for month in months)
        write_parquet(tmp_path / "volumetrics" / key, "volumetrics", rows)

    refresh.refresh_screener_monthly(spark, str(tmp_path), "2025-12", "first_refresh")

    stored_df = spark.table("first_refresh.volumetrics_by_month")
    assert values(stored_df, "ProductionMonth") == sorted(months * 2)
    assert compared_months == {"2025-12"}
    assert sum("=2025-11/" in file for file in stored_df.inputFiles()) == 2
    assert spark.conf.get(refresh.MAX_FILE_WRITERS_SETTING, None) is None


def test_refresh_aggregates_unchanged_months_once(spark, tmp_path, monkeypatch):
    def write_batch(name, oil_by_month):
        well = {"facility": "F", "Pool": "1111"}
        return write_source(
            tmp_path / name,
            ngl_volumes=[
                report("W", m, oil=oil, **well) for m, oil in oil_by_month.items()
            ]
            * 2,
            volumetrics=[
                line("F", volume=oil, month=m) for m, oil in oil_by_month.items()
            ],
            formation_codes=[("1111", "Cardium")],
        )

    def score_reports_spy(inputs, *args):
        months_read.append(
            [set(values(inputs[n], "ProductionMonth")) for n in scoring.REPORT_TABLES]
        )
        return scoring.score_reports(inputs, *args)

    months_read = []
    monkeypatch.setattr(refresh, "score_reports", score_reports_spy)
    first = write_batch("first", {"2025-09": 1.0, "2025-10": 2.0, "2025-11": 4.0})
    refresh.refresh_screener_monthly(spark, first, "2025-11", "summed_once")
    assert months_read == [[set()] * 2, [{"2025-11"}] * 2]

    second = write_batch(
        "second", {"2025-08": 8.0, "2025-10": 16.0, "2025-11": 4.0, "2025-12": 32.0}
    )
    changes = refresh.refresh_screener_monthly(spark, second, "2025-12", "summed_once")
    assert months_read[2:] == [
        [{"2025-10"}] * 2,
        [{"2025-08", "2025-10", "2025-12"}] * 2,
    ]
    assert values(changes, "change_kind") == ["same"]
    gold = spark.table("summed_once.gold_deal_screener")
    assert values(gold, "total_oil_m3", "active_months") == [
        (2 * (8 + 1 + 16 + 4 + 32), 5)
    ]


@pytest.mark.parametrize("first_new_month", ["2025-11", "2000-01"])
def test_both_refresh_versions_match_full_recompute_on_dirty_data(
    spark, small_source, tmp_path, first_new_month
):
    source = write_dirty_source(small_source, tmp_path / "rough")
    earlier = copy_source_for_months(source, tmp_path / "earlier", "", first_new_month)
    target = TargetSchema(spark)

    refresh.refresh_screener_monthly(spark, source, first_new_month, target.name)

    for version, folder in (("v000001", earlier), ("v000002", source)):
        published = spark.read.parquet(
            f"{target.location}/{scoring.SCORED_TABLE}/{version}"
        )
        assert_same_rows(
            published, run_sql(folder, sql.build_statement("deal_screener"))
        )

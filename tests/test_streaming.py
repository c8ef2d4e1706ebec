"""Tests for streaming target tables under late-arriving files, restarts and mid-batch crashes."""

import datetime
import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    collect_by_key,
    frame,
    line,
    volumetrics_df,
    report,
    reports,
    values,
    write_parquet,
)
from tests.compare import assert_same_rows, run_sql
from wellspark.functions.months import shift_month
from wellspark.operators import amendments
from wellspark.operators.cleaning import clean_measures
from wellspark.plans import sql, streams
from wellspark.sources import files
from wellspark.sources.reader import load_table
from wellspark.sources.schemas import SourceError
from wellspark.streaming.merged_table import MergedTable


class IncrementalSource:
    """Writes a sample table to an input directory in three parts, each spanning every month."""

    def __init__(self, source, table_name, tmp_path):
        self.rows = pq.read_table(f"{source}/{table_name}.parquet")
        self.inbox = tmp_path / "inbox"
        self.folders = (str(self.inbox), str(tmp_path / "target"))

    def send(self, *parts):
        for part in parts:
            (self.inbox / f"part {part}").mkdir(parents=True)
            rows = self.rows.take(list(range(part, len(self.rows), 3)))
            pq.write_table(rows, self.inbox / f"part {part}" / "reports.parquet")


@pytest.fixture
def crash_before(monkeypatch):
    """Return a function that makes the next marker file write in the named directory fail once."""
    original_touch = files.touch

    def inject_failure(dir_name):
        def fail_once(spark, path):
            if f"/{dir_name}/" not in path:
                return original_touch(spark, path)
            monkeypatch.setattr(files, "touch", original_touch)
            raise OSError("simulated crash")

        monkeypatch.setattr(files, "touch", fail_once)

    return inject_failure


def make_counter_table(spark, path):
    """Return a table that sums its batches by key, and a single-row batch with a count of 1."""
    batch_df = frame(spark, "key string, n bigint", [("only", 1)])
    table = MergedTable(
        str(path), batch_df, lambda df: df.groupBy("key").sum().toDF("key", "n")
    )
    return table, batch_df


@pytest.mark.parametrize("step", ["writing", "noting"])
def test_batch_is_applied_exactly_once_after_crash(spark, tmp_path, crash_before, step):
    table, batch_df = make_counter_table(spark, tmp_path)
    failing_df = batch_df.union(
        batch_df.selectExpr("key", "IF(n > 0, raise_error('simulated crash'), n)")
    )
    if step == "noting":
        crash_before("applied")
    with pytest.raises(Exception, match="simulated crash"):
        table.apply("a/b.c", failing_df if step == "writing" else batch_df)
    assert table.read().isEmpty()
    assert table.apply("next", batch_df) and table.apply("a/b.c", batch_df)
    assert not table.apply("next", batch_df) and not table.apply("a/b.c", batch_df)
    assert values(table.read(), "n") == [2]


def test_compaction_preserves_rows_and_applied_batch_ids(spark, tmp_path, crash_before):
    table, batch_df = make_counter_table(spark, tmp_path)
    assert all(table.apply(batch_id, batch_df) for batch_id in range(3))
    crash_before("applied")
    with pytest.raises(OSError, match="simulated crash"):
        table.compact()
    assert values(table.read(), "n") == [3]

    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert not table.apply(1, batch_df) and table.apply(3, batch_df)
    assert values(table.read(), "n") == [4]


def test_small_upsert_into_large_table_writes_only_batch_rows(
    spark, medium_source, tmp_path
):
    def get_row_counts_by_file():
        data_files = (tmp_path / "target" / "data").rglob("*.parquet")
        return {file: pq.read_metadata(file).num_rows for file in data_files}

    stream_source = IncrementalSource(medium_source, "volumetrics", tmp_path)
    stream_source.send(0)
    initial_count = streams.upsert_amended_volumes(
        spark, *stream_source.folders
    ).count()
    counts_before = get_row_counts_by_file()
    late_records = [
        line("late", month=shift_month("2024-01", offset)) for offset in range(24)
    ]
    write_parquet(stream_source.inbox / "late", "volumetrics", late_records)

    assert (
        streams.upsert_amended_volumes(spark, *stream_source.folders).count()
        == initial_count + 24
    )
    new_file_counts = [
        count
        for file, count in get_row_counts_by_file().items()
        if file not in counts_before
    ]
    assert initial_count > 20_000 and sum(new_file_counts) == 24

    compacted_df = streams.upsert_amended_volumes(
        spark, *stream_source.folders, compact=True
    )
    assert compacted_df.count() == initial_count + 24
    assert len({file.rpartition("/")[0] for file in compacted_df.inputFiles()}) == 1


def test_merge_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "notes.txt").write_text("keep")
    table, batch_df = make_counter_table(spark, tmp_path)
    with pytest.raises(ValueError, match="belongs to something else"):
        table.apply(0, batch_df)
    assert (tmp_path / "data" / "notes.txt").read_text() == "keep"


def test_ingest_writes_each_report_exactly_once_across_runs(
    spark, small_source, tmp_path
):
    stream_source = IncrementalSource(small_source, "ngl_volumes", tmp_path)
    stream_source.send(2)
    streams.stream_ingest_well_reports(spark, *stream_source.folders)
    stream_source.send(0, 1)
    streams.stream_ingest_well_reports(spark, *stream_source.folders, files_per_batch=1)
    summary_df = streams.stream_ingest_well_reports(spark, *stream_source.folders)

    expected_df = clean_measures(load_table(spark, small_source, "ngl_volumes"))
    stored_df = spark.read.parquet(str(tmp_path / "target" / "data"))
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)
    assert sum(values(summary_df, "row_count")) == len(stream_source.rows)


def test_streaming_emissions_match_batch_after_crash(
    spark, small_source, tmp_path, crash_before
):
    stream_source = IncrementalSource(small_source, "volumetrics", tmp_path)
    stream_source.send(0)
    streams.stream_facility_emissions(spark, *stream_source.folders)
    stream_source.send(1, 2)
    crash_before("applied")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        streams.stream_facility_emissions(
            spark, *stream_source.folders, files_per_batch=1
        )

    stored_df = streams.stream_facility_emissions(
        spark, *stream_source.folders, files_per_batch=1
    )

    assert_same_rows(
        stored_df,
        run_sql(small_source, sql.build_statement("build_facility_emissions")),
    )


def test_streaming_alerts_match_batch_after_crash_between_table_commits(
    spark, small_source, tmp_path, crash_before
):
    stream_source = IncrementalSource(small_source, "ngl_volumes", tmp_path)
    stream_source.send(0, 1, 2)
    crash_before("target/applied")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        streams.stream_yield_alerts(spark, *stream_source.folders, files_per_batch=2)

    stored_df = streams.stream_yield_alerts(
        spark, *stream_source.folders, files_per_batch=2
    )

    alerts_query = (
        "SELECT * EXCLUDE (baseline_months, alert) FROM yield_drift_alerts WHERE alert"
    )
    assert_same_rows(
        stored_df, run_sql(small_source, sql.prepend_definitions(alerts_query))
    )


def test_late_report_retracts_alert_six_months_later_and_keeps_subsequent_alerts(
    spark, tmp_path
):
    def ingest_batch(batch_name, butane_by_month):
        records = (
            report("W", m, facility="F", gas=10, butane=v)
            for m, v in butane_by_month.items()
        )
        write_parquet(tmp_path / "inbox" / batch_name, "ngl_volumes", records)
        alerts_df = streams.stream_yield_alerts(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return values(alerts_df, "production_month")

    initial_volumes = {
        "2024-01": 1,
        "2024-03": 1,
        "2024-04": 1,
        "2024-07": 2,
        "2024-08": 9,
    }
    assert ingest_batch("first", initial_volumes) == ["2024-07", "2024-08"]
    assert ingest_batch("empty", {}) == ["2024-07", "2024-08"]
    assert ingest_batch("late", {"2024-01": 5}) == ["2024-08"]
    assert ingest_batch("far off", {"0000-01": 1, "9999-12": 1}) == ["2024-08"]


def test_alert_updates_do_not_broadcast_batch(spark, tmp_path, monkeypatch, capsys):
    original_apply = MergedTable.apply

    def explain_and_apply(table, batch_id, batch_df):
        batch_df.collect()
        batch_df.explain()
        return original_apply(table, batch_id, batch_df)

    monkeypatch.setattr(MergedTable, "apply", explain_and_apply)
    write_parquet(
        tmp_path / "inbox" / "a", "ngl_volumes", [report("W", facility="F", gas=10)]
    )
    streams.stream_yield_alerts(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    plans = capsys.readouterr().out
    assert "Window" in plans and "Broadcast" not in plans


def test_upsert_applies_amendment_and_ignores_late_original(spark, tmp_path):
    def upsert_batch(batch_name, *records):
        write_parquet(tmp_path / "inbox" / batch_name, "volumetrics", records)
        return streams.upsert_amended_volumes(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )

    upsert_batch(
        "first",
        line("amended", volume=9.0, SubmissionDate="2025-02-01"),
        line("late original", volume=2.0, SubmissionDate="2025/03/01"),
        line("same day", volume=3.0),
        line("untouched", volume=4.0, month="2024-05"),
        line(None, volume=7.0),
    )
    stored_df = upsert_batch(
        "second",
        line("amended", volume=1.0, SubmissionDate="2025/02/02"),
        line("late original", volume=9.0, SubmissionDate="2025-02-01"),
        line("same day", volume=math.nan),
        line("new", volume=5.0),
    )

    assert values(stored_df, "volume") == [1, 2, 3, 4, 5]
    assert values(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "Volume"
    ) == [7]


@pytest.mark.parametrize("month", [None, "2025-13"])
def test_invalid_month_fails_stream_until_file_is_corrected(spark, tmp_path, month):
    input_path = tmp_path / "inbox" / "a"
    stream_dirs = (str(tmp_path / "inbox"), str(tmp_path / "out"))
    write_parquet(input_path, "volumetrics", [line("F"), line("F", month=month)])
    with pytest.raises(StreamingQueryException, match=f"YYYY-MM, got {month!r}"):
        streams.stream_facility_emissions(spark, *stream_dirs)

    write_parquet(input_path, "volumetrics", [line("F"), line("F")])
    assert values(
        streams.stream_facility_emissions(spark, *stream_dirs), "production_volume"
    ) == [2]


@pytest.mark.parametrize("month", [None, "2025-13"])
def test_invalid_month_fails_upsert_only_for_rows_with_facility_id(
    spark, tmp_path, month
):
    def upsert_batch(batch_name, *records):
        write_parquet(tmp_path / "inbox" / batch_name, "volumetrics", records)
        return streams.upsert_amended_volumes(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )

    assert upsert_batch("empty").isEmpty()
    assert upsert_batch("unkeyed", *[line(None, month=month)] * 2).isEmpty()
    with pytest.raises(StreamingQueryException, match=f"YYYY-MM, got {month!r}"):
        upsert_batch("keyed", line("F"), line("F", month=month))
    assert not (tmp_path / "out" / "data").exists()

    stored_df = upsert_batch("keyed", *[line("F", None, None, product=None)] * 2)
    assert values(stored_df, "facility_id", "activity_id", "volume") == [
        ("F", None, None)
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert values(quarantined_df, "ProductionMonth") == [month] * 2


def test_ingest_accepts_numeric_measures_but_rejects_missing_columns(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    partitioned_dir = tmp_path / "other"
    input_dir.mkdir()
    stream_dirs = (str(input_dir), str(tmp_path / "out"))
    assert streams.stream_ingest_well_reports(spark, *stream_dirs).isEmpty()

    numeric_df = clean_measures(reports(spark, report("W", gas=2.5)))
    numeric_df.write.parquet(str(input_dir / "first"))
    assert values(
        streams.stream_ingest_well_reports(spark, *stream_dirs), "gas_e3m3"
    ) == [2.5]

    numeric_df.write.partitionBy("ProductionMonth").parquet(str(partitioned_dir))
    with pytest.raises(SourceError, match="ProductionMonth is missing"):
        streams.stream_ingest_well_reports(
            spark, str(partitioned_dir), str(tmp_path / "unused")
        )


def test_rejects_existing_target_with_missing_checkpoint(spark, tmp_path):
    write_parquet(tmp_path / "inbox" / "a", "volumetrics", [line("F")])
    (tmp_path / "out" / "applied").mkdir(parents=True)
    with pytest.raises(ValueError, match="no record of progress"):
        streams.stream_facility_emissions(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )


def test_parses_only_valid_submission_dates_in_supported_formats(spark):
    leap_day = datetime.date(2024, 2, 29)
    expected = {"2024-02-29": leap_day, "2024/02/29": leap_day} | dict.fromkeys(
        [
            "2025-02-29",
            "2024-2-9",
            "2024-02/29",
            " 2024-02-29",
            "2024-02-29\n",
            "0000-01-01",
            None,
        ]
    )
    input_df = volumetrics_df(
        spark, *(line("F", SubmissionDate=date_str) for date_str in expected)
    )
    actual = collect_by_key(
        input_df.select("SubmissionDate", amendments.parse_submission_date())
    )
    assert {date_str: row[1] for date_str, row in actual.items()} == expected


def test_incremental_wells_refresh_matches_full_rebuild(spark, small_source, tmp_path):
    stream_source = IncrementalSource(small_source, "ngl_volumes", tmp_path)
    stream_source.send(0, 1, 2)
    for part in (2, 0, 2, 1, "0/"):
        stored_df = streams.incremental_wells_refresh(
            spark, *stream_source.folders, f"part {part}", lookups=small_source
        )
    assert_same_rows(
        stored_df, run_sql(small_source, sql.build_statement("build_wells"))
    )

"""Tests for measure parsing, row validation, referential integrity and monthly profiling."""

import math
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    collect_by_key,
    frame,
    line,
    volumetrics_df,
    report,
    reports,
    values,
    write_source,
)
from tests.compare import assert_same_rows, run_sql
from wellspark.operators import cleaning
from wellspark.operators.partitioning import ROWS_PER_TASK_SETTING
from wellspark.operators.quality import (
    PROFILE_QUANTILES,
    count_faults,
    profile_measures_by_month,
)
from wellspark.plans import quality, sql
from wellspark.sources.reader import load_table
from wellspark.sources.schemas import WELL_MEASURES, SourceError

PARSEABLE_VALUES = {
    " 1.5 ": 1.5,
    "+3": 3.0,
    "-.2": -0.2,
    "5.": 5.0,
    "1.2E+02": 120.0,
    "007": 7.0,
}
BLANK_VALUES = [None, "", "   "]
# Synthetic examples of corrupted values.
MALFORMED_VALUES = (
    "*** n/a NaN Infinity inf 12,5 1,204.5 1e999 0x1p3 2d 2f . + 1e 1.2.3 ٣".split()
)
MALFORMED_VALUES += ["1 2", "\t3", "3\n", "\t"]


def test_measures_are_classified_as_parseable_blank_or_malformed(spark):
    texts = [*PARSEABLE_VALUES, *BLANK_VALUES, *MALFORMED_VALUES]
    cleaned = cleaning.clean_measures(
        reports(spark, *(report(text, gas=text) for text in texts))
    )
    actual = {
        t: (r.GasProduction, r.malformed_count)
        for t, r in collect_by_key(cleaned, "WellID").items()
    }
    assert actual == {
        text: (PARSEABLE_VALUES.get(text), int(text in MALFORMED_VALUES))
        for text in texts
    }


def test_numeric_measures_pass_through_unless_non_finite(spark):
    df = frame(spark, "a double, b int", [(1.5, 2), (math.nan, None), (-math.inf, 3)])
    cleaned = cleaning.clean_measures(df, ["a", "b"])
    assert list(map(tuple, cleaned.collect())) == [
        (1.5, 2.0, 0),
        (None, None, 1),
        (None, 3.0, 1),
    ]


def test_measure_parsing_is_idempotent(spark, small_source):
    parsed_df = cleaning.parse_measures_or_null(
        load_table(spark, small_source, "ngl_volumes")
    )
    assert_same_rows(cleaning.parse_measures_or_null(parsed_df), parsed_df)


def test_strict_cleaning_fails_only_on_malformed_measures(spark):
    assert (
        cleaning.clean_measures(
            reports(spark, report("A", gas="")), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="malformed measure"):
        cleaning.clean_measures(
            reports(spark, report("A", gas="n/a")), strict=True
        ).count()


def test_malformed_reports_are_quarantined_with_raw_values(spark, tmp_path):
    bad_row = report(None, gas="12,5", oil=" 3 ", Hours="1e999")
    source = write_source(
        tmp_path, ngl_volumes=[bad_row, bad_row, report("A", gas=1), report("B")]
    )

    cleaned = quality.clean_measures(spark, source, "cleaning")

    assert values(cleaned, "malformed_count") == [0, 0, 2, 2]
    assert_same_rows(
        spark.table("cleaning.ngl_volumes_quarantine"), reports(spark, bad_row, bad_row)
    )
    with pytest.raises(SourceError, match="cleaning.ngl_volumes_quarantine"):
        quality.clean_measures(spark, source, "cleaning", strict=True)


def test_validation_counts_faults_and_overwrites_quarantine_on_rerun(spark, tmp_path):
    volumetrics = [
        line("fine", month="2024-02", Hours=696.0),
        line("fine", month="2024-02", Hours=math.inf),
        line("long", month="2024-02", Hours=696.5),
        line("", "prod", -1.0, "2024-02", FacilityMeridian="7"),
        line("copy", volume=math.nan, month="2024-02"),
        line("copy", volume=math.nan, month="2024-02"),
    ]
    source = write_source(tmp_path, volumetrics=volumetrics)

    quality.validate_volumetrics(spark, source, "validation")
    counts = quality.validate_volumetrics(spark, source, "validation")

    assert tuple(counts.first()) == ("2024-02", 6, 1, 1, 3, 1, 1, 4, 1)
    assert values(spark.table("validation.volumetrics_quarantine"), "faults") == [
        ["bad_hours"],
        ["bad_volume"],
        ["bad_volume"],
        ["missing_key", "unknown_activity", "bad_volume", "bad_location"],
    ]


def test_duplicate_counting_scales_partitions_with_row_count(spark, configure, capsys):
    configure({ROWS_PER_TASK_SETTING: 2})
    num_tasks = spark.sparkContext.defaultParallelism + 20
    counts = count_faults(
        volumetrics_df(
            spark, *(line(f"F{n % num_tasks}") for n in range(2 * num_tasks))
        )
    )

    assert values(counts, "total_rows", "surplus_copies") == [
        (2 * num_tasks, num_tasks)
    ]
    counts.explain()
    first_step = re.findall(r"HashAggregate|Exchange.*", capsys.readouterr().out)[-1]
    assert re.match(
        rf"Exchange hashpartitioning\(digest_1#\w+, {num_tasks}\)", first_step
    )


def test_integrity_audit_includes_relationships_with_no_rows(spark, tmp_path):
    transfers = [
        line("A", "DISP", FromToID=party) for party in ("A", "gone", "gone", "", None)
    ]
    audit = collect_by_key(
        quality.key_integrity_audit(
            spark, write_source(tmp_path, volumetrics=transfers)
        )
    )
    assert tuple(audit.pop("transfer_party"))[1:] == (5, 1, 3, 2)
    assert [tuple(row)[1:] for row in audit.values()] == [(0, 0, 0, 0)] * 5


def test_profile_distinguishes_blank_from_malformed(spark):
    texts = [*BLANK_VALUES, *MALFORMED_VALUES]
    profile = profile_measures_by_month(
        reports(spark, *(report(None, gas=text) for text in texts))
    )
    gas = collect_by_key(profile, "measure_name")["GasProduction"]
    assert tuple(gas)[2:] == (0, len(BLANK_VALUES), len(MALFORMED_VALUES), *[None] * 6)


def test_profile_matches_exact_statistics_within_tolerance(spark, medium_source):
    profile = quality.monthly_measure_profile(spark, medium_source)
    actual = collect_by_key(profile, "production_month", "measure_name")
    cleaned_pdf = run_sql(
        medium_source, sql.build_statement("clean_measures")
    ).to_pandas()

    assert len(actual) == cleaned_pdf.ProductionMonth.nunique() * len(WELL_MEASURES)
    assert sum(row.malformed_count for row in actual.values()) == sum(
        cleaned_pdf.malformed_count
    )
    for month, month_pdf in cleaned_pdf.groupby("ProductionMonth"):
        for measure in WELL_MEASURES:
            row, numbers = (
                actual[month, measure],
                month_pdf[measure].dropna().to_numpy(),
            )
            assert row.value_count == len(numbers)
            assert row.blank_count + row.malformed_count == len(month_pdf) - len(
                numbers
            )
            if len(numbers):
                expected = (numbers.min(), numbers.mean(), numbers.max())
                assert (row.min_value, row.mean_value, row.max_value) == pytest.approx(
                    expected
                )
                for name, quantile in PROFILE_QUANTILES.items():
                    assert row[name] in numbers
                    assert np.mean(numbers < row[name]) <= quantile + 0.01
                    assert np.mean(numbers <= row[name]) >= quantile - 0.01

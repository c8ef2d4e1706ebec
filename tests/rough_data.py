"""Build a deliberately corrupted copy of a source folder. All data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import SAMPLE_TABLES, write_source
from wellspark.sources.schemas import WELL_MEASURES

EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "All",
    "prod",
    ' a,"b"\\ ',
    "line\r\nbreak",
    "é",
    "\U0001f6e2",
    "￮",
]
EDGE_CASE_MEASURES = [
    None,
    "",
    "  ",
    "1e999",
    "0x1p3",
    "2d",
    "\t3",
    "5.",
    "-.2",
    "+1E1",
    "1 2",
    "-0",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.3]

# Columns to skew in each report table, with the fraction of rows assigned to the hot key.
HOT_KEYS = {
    "ngl_volumes": {"WellID": 0.1, "OperatorBAID": 0.3},
    "volumetrics": {"ReportingFacilityID": 0.1},
}


def _corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table_name == "well_costs":
        # A well's cost rows must be identical, so deduplicate now and add duplicates after corruption.
        rows = list({row["well_id"]: row for row in rows}.values())
    numeric_columns = {
        column
        for row in rows
        for column, value in row.items()
        if isinstance(value, float)
    }
    string_columns = {
        column
        for row in rows
        for column, value in row.items()
        if isinstance(value, str)
    }
    first_row = dict(rows[0])
    key_column = "ProductionMonth" if table_name in HOT_KEYS else next(iter(first_row))
    for row in rows:
        for column, fraction in HOT_KEYS.get(table_name, {}).items():
            if rng.random() < fraction:
                row[column] = first_row[column]
        for column in row:
            if column == key_column or rng.random() > 0.02:
                continue
            if column in numeric_columns:
                row[column] = rng.choice(EDGE_CASE_NUMBERS)
            elif column in string_columns:
                row[column] = rng.choice(
                    EDGE_CASE_MEASURES if column in WELL_MEASURES else EDGE_CASE_TEXT
                )
            else:
                row[column] = None
    if table_name in HOT_KEYS or table_name == "well_costs":
        rows += rng.choices(rows, k=len(rows) // 20)
    rng.shuffle(rows)
    return rows


def write_dirty_source(source: str, folder: Path, seed: int = 7) -> str:
    """Copy a source in random row order, injecting nulls, malformed values, hot keys and duplicates."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in SAMPLE_TABLES
    }
    return write_source(
        folder,
        **{name: _corrupt_rows(name, rows, rng) for name, rows in tables.items()},
    )

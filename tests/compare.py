"""Helpers for order-insensitive result comparison and running reference SQL in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each source table."""
    conn = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def run_sql(source_dir: str, query: str) -> pa.Table:
    with connect(source_dir) as conn:
        return conn.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder the rows."""
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    # Scale by an irrational factor to keep short decimals away from rounding boundaries.
    float_keys = [
        pc.round(pc.multiply(column, np.pi), 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows in any row order, matching doubles to ~10 digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        left, right = (table[field.name].to_numpy() for table in (actual, expected))
        if left.dtype.kind == right.dtype.kind == "f":
            is_equal = np.isclose(left, right, rtol=1e-10, atol=1e-8, equal_nan=True)
        else:
            is_equal = (left == right) | ((left != left) & (right != right))
        if not is_equal.all():
            first_mismatch = int(is_equal.argmin())
            raise AssertionError(
                f"{field.name} differs in {(~is_equal).sum()} rows, first in\n"
                f"  actual   {actual.slice(first_mismatch, 1).to_pylist()}\n"
                f"  expected {expected.slice(first_mismatch, 1).to_pylist()}"
            )

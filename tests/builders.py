"""Builders for small inline test tables. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellspark.functions.months import shift_month
from wellspark.operators.scoring import SCORED_COLUMNS
from wellspark.sources.schemas import SOURCE_TABLES, TABLE_SCHEMAS

SAMPLE_TABLES = (*SOURCE_TABLES, "wells", "facilities", "facility_emissions")

SHORT_NAMES = {
    "gas": "GasProduction",
    "oil": "OilProduction",
    "cond": "CondensateProduction",
    "water": "WaterProduction",
    "butane": "ButaneSpecVolume",
    "facility": "ReportingFacilityID",
    "operator": "OperatorBAID",
}

RATE_SERIES_SCHEMA = """
    well_id string, production_month string, month_index int, boe_per_day double,
    is_new_well boolean
"""


def report(well_id: str | None, month: str = "2025-01", **values: object) -> dict:
    """Build a well report row. Numbers are stored as strings, as in the raw filings."""
    fields = {
        SHORT_NAMES.get(k, k): None if v is None else str(v) for k, v in values.items()
    }
    return {"WellID": well_id, "ProductionMonth": month, **fields}


def line(
    facility: str | None,
    activity: str | None = "PROD",
    volume: float | None = 1.0,
    month: str = "2025-01",
    product: str | None = "GAS",
    **overrides: object,
) -> dict:
    """Build a facility report row with valid defaults."""
    return {
        "ReportingFacilityID": facility,
        "ActivityID": activity,
        "Volume": volume,
        "ProductionMonth": month,
        "ProductID": product,
        "OperatorBAID": "OP",
        "FacilityTownship": "040",
        "FacilityRange": "05",
        "FacilityMeridian": "5",
        "FacilitySection": "10",
        "FacilityLegalSubdivision": "07",
        **overrides,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings keyed by column name or sequences in schema order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    unknown_columns = {name for row in records for name in row} - set(schema.names)
    assert not unknown_columns, f"No such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(StructType.fromDDL(ddl), rows))


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(TABLE_SCHEMAS[name], rows))


def reports(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "ngl_volumes", rows)


def volumetrics_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "volumetrics", rows)


def write_parquet(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table_name], rows), path)


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a source directory and return its path. Omitted tables are written empty."""
    for name in SAMPLE_TABLES:
        write_parquet(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def scored(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a scored table, defaulting to sequential well IDs and a fixed location and score."""
    string_columns = SCORED_COLUMNS[:11] + [
        "region",
        "facility_type",
        "operator_size_bucket",
    ]
    dtypes = dict.fromkeys(SCORED_COLUMNS, "double") | dict.fromkeys(
        string_columns, "string"
    )
    dtypes |= {"active_months": "bigint", "operator_well_count": "bigint"}
    defaults = {"latitude": 53.0, "longitude": -114.0, "deal_score": 60.0}
    wells = (
        {"well_id": f"W{index:04d}", **defaults, **row}
        for index, row in enumerate(rows)
    )
    return frame(
        spark, ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items()), wells
    )


def rate_series_df(
    spark: SparkSession,
    rates: Mapping[str, Sequence[float | None]],
    start_month: str = "2024-02",
) -> DataFrame:
    """Build monthly rate series for new wells. A None rate marks a month without production."""
    rows = (
        (well_id, shift_month(start_month, index), index, float(rate), True)
        for well_id, history in rates.items()
        for index, rate in enumerate(history)
        if rate is not None
    )
    return frame(spark, RATE_SERIES_SCHEMA, rows)


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict by a unique key, which defaults to the first column."""
    keys = keys or (df.columns[0],)
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), "The key repeats"
    return by_key


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted column values, nulls first. Multiple columns are returned as tuples."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]

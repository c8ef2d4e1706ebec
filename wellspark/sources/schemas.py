"""Expected table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its expected schema."""


TEXT, NUMBER = StringType(), DoubleType()


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


# Well report measure columns: strings in raw reports, doubles after cleaning.
WELL_MEASURES = (
    "Hours",
    "GasProduction",
    "OilProduction",
    "CondensateProduction",
    "WaterProduction",
    "ResidueGasVolume",
    "Energy",
    "EthaneMixVolume",
    "EthaneSpecVolume",
    "PropaneMixVolume",
    "PropaneSpecVolume",
    "ButaneMixVolume",
    "ButaneSpecVolume",
    "PentaneMixVolume",
    "PentaneSpecVolume",
    "LiteMixVolume",
)

# Each natural gas liquid (NGL) has two volumes: mix (unseparated) and spec (separated to specification).
NGL_COMPONENTS = {
    "ethane": ("EthaneMixVolume", "EthaneSpecVolume"),
    "propane": ("PropaneMixVolume", "PropaneSpecVolume"),
    "butane": ("ButaneMixVolume", "ButaneSpecVolume"),
    "pentane": ("PentaneMixVolume", "PentaneSpecVolume"),
}
NGL_MEASURES = tuple(name for columns in NGL_COMPONENTS.values() for name in columns)

# Measures included in barrels of oil equivalent (BOE).
LIQUID_MEASURES = ("OilProduction", "CondensateProduction")
HYDROCARBON_MEASURES = ("GasProduction", *LIQUID_MEASURES)

SOURCE_SCHEMAS = {
    "volumetrics": _build_schema(
        (TEXT, "ProductionMonth OperatorBAID OperatorName ReportingFacilityID"),
        (
            TEXT,
            "ReportingFacilityProvinceState ReportingFacilityType ReportingFacilityIdentifier",
        ),
        (
            TEXT,
            "ReportingFacilityName ReportingFacilitySubType ReportingFacilitySubTypeDesc",
        ),
        (TEXT, "ReportingFacilityLocation FacilityLegalSubdivision FacilitySection"),
        (TEXT, "FacilityTownship FacilityRange FacilityMeridian SubmissionDate"),
        (TEXT, "ActivityID ProductID"),
        (TEXT, "FromToID FromToIDProvinceState FromToIDType FromToIDIdentifier"),
        (NUMBER, "Volume Energy Hours"),
        (TEXT, "CCICode ProrationProduct"),
        (NUMBER, "ProrationFactor Heat"),
    ),
    "ngl_volumes": _build_schema(
        (TEXT, "ReportingFacilityID ReportingFacilityName OperatorBAID OperatorName"),
        (TEXT, "ProductionMonth WellID WellLicenseNumber Field Pool Area"),
        (TEXT, " ".join(WELL_MEASURES)),
    ),
    "well_costs": _build_schema(
        (TEXT, "well_id"),
        (DateType(), "spud_date"),
        (NUMBER, "acci tvd_max tvd_avg tll tmd tppe opening_revenue"),
    ),
    "field_codes": _build_schema((TEXT, "field_code field_display_name")),
    "formation_codes": _build_schema((TEXT, "pool_prefix formation")),
    "region_boxes": _build_schema(
        (TEXT, "region"), (NUMBER, "lat_min lat_max lon_min lon_max")
    ),
    "par_prices": _build_schema(
        (TEXT, "production_month"),
        (NUMBER, "oil_cad_m3 gas_cad_gj propane_cad_m3 butane_cad_m3"),
    ),
    "market_prices": _build_schema(
        (TEXT, "production_month"),
        (NUMBER, "wti_usd_bbl wcs_cad_bbl aeco_cad_gj usd_cad"),
    ),
    "saved_screens": _build_schema(
        (LongType(), "screen_id"),
        (TEXT, "formation region size_bucket"),
        (IntegerType(), "min_score min_liquids_pct min_boe top_n"),
    ),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Tables that the jobs can derive from the reports, but that a source may also provide prebuilt.
PREBUILT_SCHEMAS = {
    "wells": _build_schema(
        (TEXT, "well_id facility_id facility_name operator_baid operator_name"),
        (TEXT, "field_name pool_name area_name formation field_display_name"),
        (NUMBER, "total_gas_e3m3 total_oil_m3 total_condensate_m3 total_water_m3"),
        *(
            (NUMBER, f"total_{name}_mix_m3 total_{name}_spec_m3")
            for name in NGL_COMPONENTS
        ),
        (TEXT, "first_production_month last_production_month"),
        (LongType(), "active_months"),
    ),
    "facilities": _build_schema(
        (TEXT, "facility_id facility_name facility_type_code facility_subtype"),
        (
            TEXT,
            "operator_baid operator_name township range_num meridian section lsd dls_location",
        ),
        (NUMBER, "latitude longitude"),
        (TEXT, "region facility_type"),
    ),
    "facility_emissions": _build_schema(
        (TEXT, "facility_id production_month"),
        (
            NUMBER,
            "production_volume flare_volume vent_volume fuel_volume total_emissions_volume",
        ),
    ),
    "operators": _build_schema((TEXT, "operator_baid")),
}
TABLE_SCHEMAS = SOURCE_SCHEMAS | PREBUILT_SCHEMAS


def _accepted_types(table: str, field: StructField) -> tuple[type[DataType], ...]:
    if table == "ngl_volumes" and field.name in WELL_MEASURES:
        return (StringType, NumericType)
    return (
        (NumericType,)
        if isinstance(field.dataType, NumericType)
        else (type(field.dataType),)
    )


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SourceError`` if a required column is missing or has an incompatible type.

    Extra columns are allowed, and tables not in ``TABLE_SCHEMAS`` are not validated.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in TABLE_SCHEMAS.get(table, ()):
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not isinstance(actual_types[field.name], _accepted_types(table, field)):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SourceError(f"Table {table}: {'; '.join(errors)}")

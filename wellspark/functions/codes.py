"""Code mappings for facility reports. Matching is case-sensitive and whitespace is not trimmed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col

from wellspark.functions.numeric import first_match

# Substrings that assign a product code to a family. The first matching family takes precedence.
PRODUCT_FAMILIES = {
    "oil": ("OIL", "CRD"),
    "gas": ("GAS",),
    "condensate": ("CND", "COND"),
    "water": ("WTR", "WATER"),
}

# The unit in which each family's volumes are reported.
FAMILY_UNITS = {"oil": "m3", "gas": "e3m3", "condensate": "m3", "water": "m3"}

# Activity codes and their display names.
ACTIVITY_NAMES = {
    "PROD": "Production",
    "DISP": "Disposition (sent out)",
    "REC": "Received",
    "FUEL": "Fuel gas consumed",
    "VENT": "Vented gas",
    "INJ": "Injection",
    "FLARE": "Flared gas",
}

# Facility type codes and their display names.
FACILITY_TYPES = {
    "BT": "Battery",
    "GP": "Gas Plant",
    "GS": "Gas Gathering System",
    "IF": "Injection Facility",
}


def _map_labels(
    col_name: str, labels: Mapping[str, str], default: str | None
) -> Column:
    code = col(col_name)
    return first_match(((code == key, label) for key, label in labels.items()), default)


def product_family(col_name: str = "ProductID") -> Column:
    """Classify a product code as 'oil', 'gas', 'condensate', 'water' or 'other'."""
    code = col(col_name)
    cases = (
        (reduce(or_, map(code.contains, substrings)), family)
        for family, substrings in PRODUCT_FAMILIES.items()
    )
    return first_match(cases, "other")


def family_unit(col_name: str = "product_family") -> Column:
    """Return the volume unit of a product family, or null for 'other'."""
    return _map_labels(col_name, FAMILY_UNITS, None)


def activity_name(col_name: str = "ActivityID") -> Column:
    """Return the display name of an activity code, or 'Other' if it is unknown."""
    return _map_labels(col_name, ACTIVITY_NAMES, "Other")


def facility_type(col_name: str = "ReportingFacilityType") -> Column:
    """Return the display name of a facility type code, or 'Other' if it is unknown."""
    return _map_labels(col_name, FACILITY_TYPES, "Other")

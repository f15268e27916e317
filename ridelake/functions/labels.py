"""Names and codes of companies, bases and service zones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps high-volume licence numbers to company names.
COMPANIES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# Special values of the zone lookup's service_zone column.
AIRPORTS = "Airports"
UNKNOWN_LOCATION = "N/A"


def map_values(column: str, mapping: Mapping[str, object]) -> Column:
    """Look up column values in a small mapping by exact match. Unmatched values become null."""
    return F.coalesce(
        *(F.when(F.col(column) == key, F.lit(value)) for key, value in mapping.items())
    )


def company_name(licence_column: str) -> Column:
    """Map a licence number to its company name. Unknown, padded and lower-case codes return null."""
    return map_values(licence_column, COMPANIES)


def base_code(column: str) -> Column:
    """Normalize a base code to ``B`` plus five digits, accepting surrounding spaces and a lower-case ``b``."""
    is_valid_code = F.col(column).rlike(r"^ *[Bb][0-9]{5} *\z")
    return F.when(is_valid_code, F.replace(F.trim(column), F.lit("b"), F.lit("B")))


def green_service_zone(column: str) -> Column:
    """Relabel the ``Boro Zone`` service zone as ``Green Zone``, after the green taxis that serve it."""
    return F.replace(column, F.lit("Boro"), F.lit("Green"))

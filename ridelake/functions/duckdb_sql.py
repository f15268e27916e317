"""DuckDB equivalents of the column functions, shared by the reference SQL that tests compare queries against."""

from __future__ import annotations

TRIPS = "(SELECT * FROM hv_trips WHERE dispatching_base_num IS NOT NULL)"

TRIPS_WITH_ZONES = f"""(
    SELECT t.*, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
           d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
    FROM {TRIPS} t
    LEFT JOIN zone_lookup p ON p.locationid = t.pulocationid
    LEFT JOIN zone_lookup d ON d.locationid = t.dolocationid
)"""

ALL_ROWS = """(
    SELECT 'hv' AS service_type, * RENAME (trip_miles AS trip_distance, base_passenger_fare AS fare_amount,
                                           tips AS tip_amount, tolls AS tolls_amount)
    FROM hv_trips
    UNION ALL BY NAME
    SELECT 'yellow' AS service_type,
           * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service_type,
           * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'fhv' AS service_type, * FROM fhv_trips
)"""

ALL_TRIPS = f"(SELECT * FROM {ALL_ROWS} WHERE service_type <> 'hv' OR dispatching_base_num IS NOT NULL)"

PICKUP_DATE = "pickup_datetime::DATE AS pickup_date"
PICKUP_MONTH = "strftime(pickup_datetime, '%Y-%m') AS pickup_month"
TRIP_ID = (
    "md5(dispatching_base_num || '-'"
    " || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '_null_'))"
)
WAIT_SECONDS = (
    "CASE WHEN request_datetime <= pickup_datetime"
    " THEN (epoch_us(pickup_datetime) - epoch_us(request_datetime)) // 1000000 END"
)


def rounded(column: str, scale: int = 2) -> str:
    """Round a double using its string representation. Non-finite values become null."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)::VARCHAR::DECIMAL(38,{scale})"


def added(*columns: str) -> str:
    """Sum the rounded amounts within a row."""
    return " + ".join(f"coalesce({rounded(column)}, 0)" for column in columns)


def total(*columns: str) -> str:
    """Sum the rounded amounts over a group."""
    return f"coalesce(sum({added(*columns)}), 0)::DECIMAL(38,2)"


def bigint_sum(expression: str) -> str:
    """Sum integers as BIGINT, returning 0 if there are no values."""
    return f"coalesce(sum({expression}), 0)::BIGINT"


def count_if(condition: str) -> str:
    """Count the rows in a group that satisfy a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def listed(column: str) -> str:
    """Check whether a zone id exists in the lookup table."""
    return f"({column} IN (SELECT locationid FROM zone_lookup))"


def orphan(column: str) -> str:
    """Check whether a zone id is non-null but missing from the lookup table."""
    return f"({column} IS NOT NULL AND NOT {listed(column)})"


def base_number(column: str) -> str:
    """Parse the number from a base code, returning null if it is malformed."""
    stripped = rf"trim(trim({column}, 'B'), E' \t\n\r\f' || chr(11))"
    return f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN try_cast({stripped} AS BIGINT) END"


def base_code(column: str) -> str:
    """Normalize a base code to its canonical form, returning null if it is malformed."""
    code = f"replace(trim({column}, ' '), 'b', 'B')"
    return f"CASE WHEN regexp_full_match({code}, 'B[0-9]{{5}}') THEN {code} END"

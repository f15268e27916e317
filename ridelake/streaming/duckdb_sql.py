"""Batch DuckDB reference queries used to test the final output of the streaming jobs."""

from ridelake.functions.duckdb_sql import (
    PICKUP_DATE,
    TRIPS,
    base_number,
    orphan,
    total,
    bigint_sum,
)
from ridelake.models.duckdb_sql import BUILD_TRIP_FACT
from ridelake.plans.duckdb_sql import LATEST_REVISION_ROWS

INGEST_NEW_FILES = f"""
SELECT source_month, {PICKUP_DATE}, count(*) AS row_count, {bigint_sum("trip_time")} AS trip_seconds
FROM hv_trips
GROUP BY 1, 2
"""

STREAM_TRIP_FACT = BUILD_TRIP_FACT

STREAM_DEDUP_TRIPS = "SELECT DISTINCT * EXCLUDE (source_month) FROM hv_trips"

STREAM_HOURLY_ZONE_DEMAND = f"""
SELECT pulocationid, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trip_count,
       {total("base_passenger_fare")} AS fare_total
FROM {TRIPS}
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""

STREAM_LATEST_REVISION_TOTALS = f"""
SELECT {PICKUP_DATE}, count(*) AS trip_count, {total("base_passenger_fare")} AS fare_total
FROM {LATEST_REVISION_ROWS}
WHERE dispatching_base_num IS NOT NULL
GROUP BY 1
"""

STREAM_TEST_MONITOR = f"""
SELECT *, if(null_bases + orphan_pickups + orphan_dropoffs > 0, 'warn', 'pass') AS test_status
FROM (
    SELECT source_month, count(*) AS raw_rows, count(*) - count(base) AS dropped_rows,
           count(base) - count({base_number("base")}) AS null_bases,
           count(base) FILTER (WHERE {orphan("pulocationid")}) AS orphan_pickups,
           count(base) FILTER (WHERE {orphan("dolocationid")}) AS orphan_dropoffs
    FROM (SELECT *, dispatching_base_num AS base FROM hv_trips)
    GROUP BY 1
)
"""

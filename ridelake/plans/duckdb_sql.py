"""Independent DuckDB reference queries that compute the expected results for this package's tests."""

from collections.abc import Sequence

from ridelake.functions.duckdb_sql import (
    TRIPS_WITH_ZONES,
    PICKUP_DATE,
    PICKUP_MONTH,
    count_if,
    total,
    bigint_sum,
)
from ridelake.schemas import OTHER_SERVICES


def _filled(columns: Sequence[str]) -> str:
    return " + ".join(f"count({column})" for column in columns)


LAND_HV_MONTHS = """
SELECT source_month, ((source_month || '-01')::DATE + INTERVAL 2 MONTH)::DATE AS logical_date,
       left(source_month, 4) AS year_folder, count(*) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM hv_trips
GROUP BY source_month
"""

LAND_SERVICE_MONTHS = "UNION ALL".join(f"""
    SELECT '{service.name}' AS service_type, source_month, count(*) AS row_count,
           {_filled(service.columns)} AS filled_values,
           min({service.pickup}) AS first_pickup, max({service.pickup}) AS last_pickup
    FROM {service.name}_trips
    GROUP BY source_month
    """ for service in OTHER_SERVICES)

LOAD_CUMULATIVE_TRIPS = (
    f"SELECT source_month, {PICKUP_DATE}, * EXCLUDE (source_month) FROM hv_trips"
)

LOAD_MONTH_TABLES = """
SELECT replace(source_month, '-', '_') AS table_suffix,
       ((source_month || '-01')::DATE + INTERVAL 3 MONTH)::DATE AS logical_date,
       count(*) AS row_count, count(DISTINCT dispatching_base_num) AS base_count,
       (source_month = (SELECT min(source_month) FROM hv_trips))::INTEGER AS refused_runs
FROM hv_trips
GROUP BY source_month
"""

LOAD_DIRECT_APPEND = f"""
SELECT {PICKUP_DATE}, count(*) AS row_count, {bigint_sum("trip_time")} AS trip_seconds
FROM (FROM hv_trips UNION ALL FROM hv_trips WHERE source_month = (SELECT max(source_month) FROM hv_trips))
GROUP BY 1
"""

REFRESH_SERVICE_TABLES = "UNION ALL".join(f"""
    SELECT '{service.name}' AS service_type, {service.pickup}::DATE AS pickup_date, {column_count} AS column_count,
           count(*) AS row_count, {_filled(service.kept_schema.names)} AS filled_values,
           max({service.dropoff}) AS last_dropoff
    FROM {service.name}_trips
    GROUP BY 2
    """ for service, column_count in zip(OTHER_SERVICES, (18, 19, 4), strict=True))

BACKFILL_MISSING_MONTHS = """
WITH wanted AS (
    SELECT strftime(DATE '2018-11-01' + to_months(step::INTEGER), '%Y-%m') AS source_month
    FROM range(7) months(step)
), held AS (
    SELECT strftime(logical_date - INTERVAL 2 MONTH, '%Y-%m')
    FROM load_runs WHERE job_name = 'hv_cumulative' AND run_state = 'success'
)
SELECT source_month,
       CASE WHEN n IS NULL THEN 'unavailable' WHEN source_month IN (FROM held) THEN 'kept' ELSE 'loaded' END
           AS outcome,
       coalesce(n, 0) AS row_count
FROM wanted LEFT JOIN (SELECT source_month, count(*) AS n FROM hv_trips GROUP BY 1) USING (source_month)
"""

LATEST_REVISION_ROWS = """(
    FROM (SELECT 0::BIGINT AS revision, * FROM hv_trips UNION ALL BY NAME FROM hv_reissues)
    QUALIFY revision = max(revision) OVER (PARTITION BY source_month)
)"""

RELOAD_CORRECTED_MONTHS = f"""
SELECT source_month, {PICKUP_DATE}, revision, count(*) AS row_count,
       {total("base_passenger_fare")} AS fare_total
FROM {LATEST_REVISION_ROWS}
GROUP BY 1, 2, 3
"""

CLUSTER_TRIPS_BY_BASE = f"""
SELECT dispatching_base_num, count(*) AS row_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, {bigint_sum("trip_time")} AS trip_seconds
FROM hv_trips
GROUP BY 1
"""

MONTHLY_RUN_END_TO_END = f"""
WITH published AS (
    SELECT {PICKUP_MONTH}, count(*) AS n FROM hv_trips GROUP BY 1
), fact AS (
    SELECT {PICKUP_MONTH}, count(*) AS n, {total("base_passenger_fare")} AS fares,
           {count_if("pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL")} AS located
    FROM {TRIPS_WITH_ZONES} GROUP BY 1
)
SELECT p.pickup_month, p.n AS landed_rows, p.n AS loaded_rows, coalesce(f.n, 0) AS fact_rows,
       coalesce(located, 0) AS located_rows, coalesce(fares, 0) AS fare_total
FROM published p LEFT JOIN fact f ON p.pickup_month IS NOT DISTINCT FROM f.pickup_month
"""

LOAD_CHOSEN_FORMAT = "SELECT unnest(['orc', 'json']) AS storage_format, * FROM hv_trips"

INCREMENTAL_MONTHLY_RUN = f"""
WITH published AS (SELECT 0::BIGINT AS revision, * FROM hv_trips UNION ALL BY NAME FROM hv_reissues),
runs AS (
    SELECT (row_number() OVER (ORDER BY pass, source_month, revision))::INTEGER AS run_no, source_month, revision
    FROM (SELECT DISTINCT source_month, revision, unnest(if(revision = 0, [1, 3], [2])) AS pass FROM published)
), outcomes AS (
    SELECT *, max(revision) OVER (
                  PARTITION BY source_month ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held,
           CASE WHEN held IS NULL THEN 'loaded' WHEN revision > held THEN 'corrected' ELSE 'skipped' END AS outcome
    FROM runs
), days AS (
    SELECT source_month, revision, [pickup_datetime::DATE] AS day, count(*) AS n,
           {total("base_passenger_fare")} AS fares,
           {count_if("p.borough IS NOT NULL AND d.borough IS NOT NULL")} AS located
    FROM published LEFT JOIN zone_lookup p ON p.locationid = pulocationid
                   LEFT JOIN zone_lookup d ON d.locationid = dolocationid
    WHERE dispatching_base_num IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT run_no, {bigint_sum("n")} AS fact_rows, count(DISTINCT day) AS fact_dates,
           {bigint_sum("located")} AS located_rows, coalesce(sum(fares), 0) AS fare_total
    FROM (SELECT r.run_no, e.source_month, max(e.revision) AS revision
          FROM runs r JOIN runs e ON e.run_no <= r.run_no GROUP BY ALL)
    LEFT JOIN days USING (source_month, revision) GROUP BY 1
)
SELECT run_no, source_month, revision, outcome,
       (SELECT count(DISTINCT day) FROM days d WHERE o.outcome <> 'skipped'
          AND d.source_month = o.source_month AND d.revision IN (o.revision, o.held)) AS touched_dates,
       totals.* EXCLUDE (run_no)
FROM outcomes o JOIN totals USING (run_no)
"""

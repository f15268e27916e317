"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

from ridelake.functions.duckdb_sql import (
    ALL_TRIPS,
    TRIPS_WITH_ZONES,
    PICKUP_DATE,
    PICKUP_MONTH,
    TRIP_ID,
    TRIPS,
    added,
    base_number,
    orphan,
    rounded,
    count_if,
    total,
    bigint_sum,
)
from ridelake.schemas import HV, PASSENGER_CHARGES

_BASE_NUMBER_COLUMNS = f"""
    {base_number("t.dispatching_base_num")} AS dispatching_base_num,
    CASE WHEN t.originating_base_num <> '' THEN {base_number("t.originating_base_num")}
         ELSE {base_number("t.dispatching_base_num")} END AS originating_base_num"""

_DEFAULT_NO_FLAGS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
)

_MEASURES = f"""
    {rounded("trip_miles", 9)} AS trip_miles,
    trip_time,
    {", ".join(f"if({flag} <> '', {flag}, 'N') AS {flag}" for flag in _DEFAULT_NO_FLAGS)},
    if(wav_match_flag <> '', wav_match_flag, 'NA') AS wav_match_flag,
    {rounded("base_passenger_fare", 9)} AS base_passenger_fare,
    {rounded("tolls", 9)} AS tolls,
    {rounded("bcf", 9)} AS black_car_fund,
    {rounded("sales_tax", 9)} AS sales_tax,
    {rounded("congestion_surcharge", 9)} AS congestion_surcharge,
    coalesce({rounded("airport_fee", 9)}, 0) AS airport_fee,
    {rounded("tips", 9)} AS tips,
    {rounded("driver_pay", 9)} AS driver_pay"""

BUILD_ZONE_DIMENSION = """
SELECT * REPLACE (locationid::DECIMAL(38,9) AS locationid,
                  regexp_replace(service_zone, 'Boro', 'Green', 'g') AS service_zone)
FROM zone_lookup
"""

STAGE_TRIPS = f"""
SELECT {TRIP_ID} AS tripid, {_BASE_NUMBER_COLUMNS},
       pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, {_MEASURES}
FROM {TRIPS} t
"""

BUILD_TRIP_FACT = f"""
SELECT {_BASE_NUMBER_COLUMNS}, request_datetime, pickup_datetime, on_scene_datetime, pickup_borough, pickup_zone,
       dropoff_datetime, dropoff_borough, dropoff_zone, {_MEASURES}
FROM {TRIPS_WITH_ZONES} t
"""

TRIAL_RUN_BUILD = f"""
SELECT pickup_datetime, pickup_borough, pickup_zone, dropoff_datetime, dropoff_borough, dropoff_zone
FROM {TRIPS_WITH_ZONES}
ORDER BY pickup_datetime NULLS LAST, dropoff_datetime NULLS LAST,
         pulocationid NULLS LAST, dolocationid NULLS LAST
LIMIT 100
"""

DEDUP_TRIPS = f"""
SELECT *, count(*) OVER same_key AS copies
FROM {TRIPS}
WINDOW same_key AS (PARTITION BY dispatching_base_num, pickup_datetime)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY source_month, {", ".join(f"{column} NULLS FIRST" for column in HV.columns)})
"""

_HV_OTHER_CHARGES = ("bcf", "sales_tax", "airport_fee")
_HV_TOTAL_CHARGES = (
    "fare_amount",
    "tolls_amount",
    "congestion_surcharge",
    "tip_amount",
    *_HV_OTHER_CHARGES,
)

UNION_SERVICES = f"""
SELECT service_type, source_month, pickup_datetime, dropoff_datetime,
       CASE WHEN service_type <> 'fhv' THEN pulocationid END AS pulocationid,
       CASE WHEN service_type <> 'fhv' THEN dolocationid END AS dolocationid,
       {rounded("trip_distance")} AS trip_distance,
       {rounded("fare_amount")} AS fare_amount,
       {rounded("tip_amount")} AS tip_amount,
       if(service_type = 'hv', {added(*_HV_TOTAL_CHARGES)}, {rounded("total_amount")}) AS total_amount
FROM {ALL_TRIPS}
"""

MONTHLY_ZONE_REVENUE = f"""
SELECT CASE WHEN service_type <> 'fhv' THEN zone_name END AS revenue_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month,
       service_type,
       {total("fare_amount")} AS revenue_fare,
       {total("tip_amount")} AS revenue_tips,
       {total("tolls_amount")} AS revenue_tolls,
       {total("congestion_surcharge")} AS revenue_congestion,
       if(service_type = 'hv', {total(*_HV_OTHER_CHARGES)},
          {total("extra", "mta_tax", "improvement_surcharge")}) AS revenue_other,
       if(service_type = 'hv', {total(*_HV_TOTAL_CHARGES)}, {total("total_amount")}) AS revenue_monthly_total_amount,
       count(*) AS trip_count,
       avg(trip_distance) FILTER (WHERE isfinite(trip_distance)) AS avg_trip_distance
FROM {ALL_TRIPS} LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY 1, 2, 3
"""

UPSERT_ZONE_REVENUE = f"""
SELECT {PICKUP_MONTH}, pulocationid, count(*) AS trip_count, {total(*PASSENGER_CHARGES)} AS passenger_charges,
       min(source_month) AS first_batch, max(source_month) AS last_batch
FROM {TRIPS}
GROUP BY 1, 2
"""

INCREMENTAL_FACT_REFRESH = f"""
SELECT pickup_date, pickup_borough, count(*) AS trip_count, {total("base_passenger_fare")} AS fare_total,
       max(max(source_month)) OVER (PARTITION BY pickup_date) AS refreshed_by
FROM (SELECT *, {PICKUP_DATE} FROM {TRIPS_WITH_ZONES})
GROUP BY 1, 2
"""

_IS_BEFORE_LATEST_MONTH = "source_month < (SELECT max(source_month) FROM hv_trips)"

GATED_MODEL_BUILD = f"""
WITH bases AS (
    SELECT build_no, {base_number("dispatching_base_num")} AS base, count(*) AS n,
           {count_if(orphan("pulocationid"))} AS pickups, {count_if(orphan("dolocationid"))} AS dropoffs
    FROM (SELECT *, unnest(if({_IS_BEFORE_LATEST_MONTH}, [1, 2, 3], [2, 3])) AS build_no FROM {TRIPS}) GROUP BY 1, 2
), builds AS (
    SELECT build_no, {bigint_sum("n")} AS trips,
           [{count_if("base IS NOT NULL AND n > 1")}, {bigint_sum("if(base IS NULL, n, 0)")},
            {bigint_sum("pickups")}, {bigint_sum("dropoffs")},
            (SELECT count(*) FROM (SELECT 1 FROM zone_lookup GROUP BY locationid HAVING count(*) > 1))] AS counts
    FROM (VALUES (1), (2), (3)) b(build_no) LEFT JOIN bases USING (build_no) GROUP BY 1
), tests AS (
    SELECT build_no, unnest(counts) AS failures,
           unnest(['unique_dispatching_base', 'not_null_dispatching_base', 'relationship_pickup_zone',
                   'relationship_dropoff_zone', 'unique_zone_id']) AS test_name,
           if(build_no = 2 AND counts[3] + counts[4] > 0, first(trips) OVER (ORDER BY build_no), trips) AS fact_rows
    FROM builds
)
SELECT build_no, test_name,
       if(test_name = 'unique_zone_id' OR (build_no = 2 AND test_name LIKE 'relation%'), 'error', 'warn') AS severity,
       failures, if(failures = 0, 'pass', severity) AS test_status, fact_rows
FROM tests
"""

REOPEN_WAREHOUSE = f"""
WITH staged AS (SELECT * REPLACE (coalesce(nullif(wav_match_flag, ''), 'NA') AS wav_match_flag) FROM {TRIPS})
SELECT layer_name, {PICKUP_MONTH}, count(*) AS row_count,
       {count_if("wav_match_flag = 'NA'")} AS unknown_wav_rows, {bigint_sum("trip_time")} AS trip_seconds
FROM (SELECT 'trips' AS layer_name, * FROM hv_trips
      UNION ALL SELECT 'staged', * FROM staged
      UNION ALL SELECT 'fact', * FROM staged WHERE {_IS_BEFORE_LATEST_MONTH})
GROUP BY 1, 2
"""

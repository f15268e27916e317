"""Independent DuckDB SQL reference queries used to test this package's exact reports."""

from ridelake.functions.duckdb_sql import (
    ALL_ROWS,
    ALL_TRIPS,
    TRIPS_WITH_ZONES,
    PICKUP_DATE,
    PICKUP_MONTH,
    TRIPS,
    WAIT_SECONDS,
    base_number,
    listed,
    rounded,
    count_if,
    total,
)
from ridelake.schemas import PASSENGER_CHARGES

_TRIPS_AND_FARES = (
    f"count(*) AS trip_count, {total('base_passenger_fare')} AS fare_total"
)

DAILY_TRIP_TOTALS = f"""
SELECT pickup_date, count(*) AS trip_count, {total("trip_miles")} AS total_miles,
       {total(*PASSENGER_CHARGES)} AS passenger_charges, {total("driver_pay")} AS driver_pay,
       sum(count(*)) OVER (ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS trips_7d
FROM (SELECT *, {PICKUP_DATE} FROM {TRIPS} WHERE pickup_datetime IS NOT NULL)
GROUP BY 1
"""

BOROUGH_FLOWS = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, pickup_borough) AS origin_share
FROM (SELECT {PICKUP_MONTH}, pickup_borough, dropoff_borough, {_TRIPS_AND_FARES},
             avg(trip_time) AS avg_trip_seconds
      FROM {TRIPS_WITH_ZONES} GROUP BY 1, 2, 3)
"""

PICKUP_RANGE_REPORT = f"""
SELECT {PICKUP_DATE}, pickup_borough, {_TRIPS_AND_FARES}
FROM {TRIPS_WITH_ZONES}
WHERE pickup_datetime >= '2018-12-24 18:00:00' AND pickup_datetime < '2019-01-02 06:00:00'
GROUP BY 1, 2
"""

TOP_ROUTES = f"""
SELECT pickup_month,
       row_number() OVER (PARTITION BY pickup_month
                          ORDER BY trip_count DESC, pulocationid, dolocationid)::INTEGER AS route_rank,
       * EXCLUDE (pickup_month)
FROM (SELECT {PICKUP_MONTH}, pulocationid, dolocationid, pickup_zone, dropoff_zone, {_TRIPS_AND_FARES}
      FROM {TRIPS_WITH_ZONES}
      WHERE pickup_datetime IS NOT NULL AND {listed("pulocationid")} AND {listed("dolocationid")}
      GROUP BY 1, 2, 3, 4, 5)
QUALIFY route_rank <= 10
"""

WEEKDAY_HOUR_DEMAND = f"""
SELECT pickup_borough, isodow(pickup_datetime)::INTEGER AS pickup_weekday,
       hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count,
       {count_if("timed")} AS timed_trips,
       3600 * sum(trip_miles) FILTER (WHERE timed) / sum(trip_time) FILTER (WHERE timed) AS speed_mph
FROM (SELECT *, isfinite(trip_miles) AND trip_miles > 0 AND trip_time > 0 AS timed FROM {TRIPS_WITH_ZONES})
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

ZONE_HOURLY_BALANCE = f"""
WITH ends AS (
    SELECT pulocationid AS zone_id, pickup_datetime AS moment, -1 AS cars FROM {TRIPS}
    UNION ALL SELECT dolocationid, dropoff_datetime, 1 FROM {TRIPS}
), hours AS (
    SELECT zone_id AS locationid, date_trunc('hour', moment) AS hour_start,
           {count_if("cars < 0")} AS pickups, {count_if("cars > 0")} AS dropoffs,
           sum(cars)::BIGINT AS net_arrivals
    FROM ends WHERE moment IS NOT NULL AND {listed("zone_id")} GROUP BY 1, 2
)
SELECT *, sum(net_arrivals) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
              AS day_balance
FROM hours
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH timed AS (
    FROM {TRIPS} WHERE dropoff_datetime > pickup_datetime
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY dispatching_base_num ORDER BY moment) AS under_way
    FROM (SELECT dispatching_base_num, pickup_datetime AS moment, 1 AS step FROM timed
          UNION ALL SELECT dispatching_base_num, dropoff_datetime, -1 FROM timed)
)
SELECT dispatching_base_num, moment::DATE AS pickup_date, count(*) AS trip_count,
       max(under_way)::BIGINT AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY 1, 2
"""

DRIVER_PAY_BY_BASE = f"""
SELECT {base_number("dispatching_base_num")} AS base_number, {PICKUP_MONTH}, {_TRIPS_AND_FARES},
       {total("tips")} AS tips_total, {total("driver_pay")} AS pay_total,
       CASE WHEN fare_total > 0 THEN pay_total::DOUBLE / fare_total::DOUBLE END AS pay_share,
       CASE WHEN sum(trip_time) > 0 THEN 3600 * pay_total::DOUBLE / sum(trip_time) END AS pay_per_hour
FROM {TRIPS}
GROUP BY 1, 2
"""

CHARGES_ROLLUP = f"""
SELECT CASE grouping(pickup_month, pickup_borough, pickup_zone)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS rollup_level,
       pickup_month, pickup_borough, pickup_zone, count(*) AS trip_count,
       {", ".join(f"{total(name)} AS {name.replace('bcf', 'black_car_fund')}" for name in PASSENGER_CHARGES)}
FROM (SELECT *, {PICKUP_MONTH} FROM {TRIPS_WITH_ZONES})
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_zone)
"""

TAXI_PAYMENT_MIX = f"""
SELECT service_type, pickup_month, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_month) AS trip_share,
       {total("total_amount")} AS total_amount, {total("tip_amount")} AS tip_amount,
       {count_if(f"{rounded('t.tip_amount')} > 0")} AS tipped_trips,
       CASE WHEN {total("fare_amount")} > 0
            THEN {total("t.tip_amount")}::DOUBLE / {total("fare_amount")}::DOUBLE END AS tip_rate
FROM (SELECT *, {PICKUP_MONTH} FROM {ALL_ROWS} WHERE service_type IN ('yellow', 'green')) t
GROUP BY 1, 2, 3
"""

WAIT_TIME_PERCENTILES = f"""
SELECT pickup_month, pickup_borough, n AS trip_count, waits[(50 * n + 99) // 100] AS wait_p50,
       waits[(90 * n + 99) // 100] AS wait_p90, waits[(99 * n + 99) // 100] AS wait_p99, waits[n] AS wait_max
FROM (SELECT {PICKUP_MONTH}, pickup_borough, count(*) AS n, list_sort(list({WAIT_SECONDS})) AS waits
      FROM {TRIPS_WITH_ZONES} WHERE request_datetime <= pickup_datetime GROUP BY 1, 2)
"""

WHEELCHAIR_SERVICE_LEVELS = f"""
SELECT {PICKUP_MONTH}, hvfhs_license_num, {count_if("asked")} AS wav_requests,
       {count_if("asked AND wav_match_flag = 'Y'")} AS wav_met,
       {count_if("asked AND wav_match_flag = 'N'")} AS wav_unmet,
       {count_if("asked AND coalesce(wav_match_flag, '') NOT IN ('Y', 'N')")} AS wav_unknown,
       wav_met / nullif(wav_met + wav_unmet, 0) AS met_rate,
       avg({WAIT_SECONDS}) FILTER (WHERE asked) AS avg_wav_wait,
       avg({WAIT_SECONDS}) FILTER (WHERE asked IS NOT TRUE) AS avg_other_wait
FROM (SELECT *, wav_request_flag = 'Y' AS asked FROM {TRIPS})
GROUP BY 1, 2
"""

SHARED_RIDE_MATCHING = f"""
SELECT {PICKUP_MONTH}, pickup_borough, count(*) AS trip_count,
       {count_if("shared_request_flag = 'Y'")} AS shared_requests,
       {count_if("shared_request_flag = 'Y' AND shared_match_flag = 'Y'")} AS matched_requests,
       {count_if("shared_match_flag = 'Y'")} - matched_requests AS unrequested_matches,
       shared_requests / trip_count AS request_rate,
       matched_requests / nullif(shared_requests, 0) AS match_rate
FROM {TRIPS_WITH_ZONES}
GROUP BY 1, 2
"""

COMPANY_MONTHLY_SHARE = f"""
WITH companies(hvfhs_license_num, company_name) AS (
    VALUES ('HV0002', 'Juno'), ('HV0003', 'Uber'), ('HV0004', 'Via'), ('HV0005', 'Lyft')
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_month) AS trip_share
FROM (SELECT {PICKUP_MONTH}, company_name, {_TRIPS_AND_FARES}
      FROM {TRIPS} LEFT JOIN companies USING (hvfhs_license_num) GROUP BY 1, 2)
"""

SERVICE_ZONE_MARKET_SHARE = f"""
WITH counts AS (
    SELECT date_trunc('month', pickup_datetime) AS first_day,
           regexp_replace(service_zone, 'Boro', 'Green', 'g') AS area, service_type, count(*) AS n
    FROM {ALL_TRIPS} LEFT JOIN zone_lookup ON locationid = pulocationid
    WHERE service_type <> 'fhv' AND pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT strftime(first_day, '%Y-%m') AS pickup_month, area AS service_zone, service_type, n AS trip_count,
       n / sum(n) OVER (PARTITION BY first_day, area) AS trip_share,
       (SELECT sum(if(p.service_type = c.service_type, p.n, 0)) / sum(p.n)
        FROM counts p
        WHERE p.first_day = c.first_day - INTERVAL 1 MONTH AND p.area IS NOT DISTINCT FROM c.area
       ) AS previous_share
FROM counts c
"""

ROUTE_PRICE_COMPARISON = f"""
WITH routes AS (
    SELECT service_type = 'hv' AS by_app, pulocationid, dolocationid, count(*) AS n, avg(fare_amount) AS fare
    FROM {ALL_TRIPS}
    WHERE isfinite(fare_amount) AND fare_amount > 0 AND {listed("pulocationid")} AND {listed("dolocationid")}
    GROUP BY 1, 2, 3
)
SELECT pulocationid, dolocationid, app.n AS hv_count, taxi.n AS taxi_count, app.fare AS hv_avg_fare,
       taxi.fare AS taxi_avg_fare, app.fare / taxi.fare AS fare_ratio
FROM routes app JOIN routes taxi USING (pulocationid, dolocationid)
WHERE app.by_app AND NOT taxi.by_app
"""

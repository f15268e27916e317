"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

from ridelake.functions.duckdb_sql import (
    ALL_ROWS,
    TRIPS_WITH_ZONES,
    PICKUP_DATE,
    PICKUP_MONTH,
    TRIP_ID,
    TRIPS,
    added,
    base_code,
    base_number,
    orphan,
    rounded,
    count_if,
    bigint_sum,
)
from ridelake.schemas import DOUBLE, HV, SERVICES, TEXT

_HV_COLUMNS = ", ".join(HV.columns)
_TAXI_ROWS = f"(FROM {ALL_ROWS} WHERE service_type IN ('yellow', 'green'))"

STAGING_TEST_REPORT = f"""
WITH staged AS (SELECT *, {base_number("dispatching_base_num")} AS base FROM {TRIPS})
SELECT test_name, 'warn' AS severity, failures, if(failures = 0, 'pass', 'warn') AS test_status
FROM (
    SELECT 'unique_dispatching_base' AS test_name, count(*) AS failures
    FROM (SELECT base FROM staged WHERE base IS NOT NULL GROUP BY base HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_dispatching_base', count(*) FROM staged WHERE base IS NULL
    UNION ALL SELECT 'relationship_pickup_zone', count(*) FROM staged WHERE {orphan("pulocationid")}
    UNION ALL SELECT 'relationship_dropoff_zone', count(*) FROM staged WHERE {orphan("dolocationid")}
)
"""

GATED_MONTH_PUBLISH = f"""
WITH zones AS (
    SELECT service_type, source_month, pulocationid, count(*) AS n,
           {count_if("isfinite(total_amount)")} AS totals
    FROM {_TAXI_ROWS} GROUP BY ALL
), batches AS (
    SELECT service_type, source_month, {bigint_sum("n")} AS row_count,
           {count_if("totals = 0")} AS null_revenue_zones,
           {bigint_sum(f"if({orphan('pulocationid')}, n, 0)")} AS orphan_pickups
    FROM zones GROUP BY 1, 2
)
SELECT *, CASE WHEN null_revenue_zones > 0 THEN 'error' WHEN orphan_pickups > 0 THEN 'warn' ELSE 'pass' END
           AS batch_status,
       if(null_revenue_zones > 0, 0, row_count) AS published_rows
FROM batches
"""

REPEATED_TRIP_IDS = f"""
SELECT {TRIP_ID} AS tripid, count(*) AS row_count, count(DISTINCT row({_HV_COLUMNS})) AS distinct_trips,
       count(DISTINCT source_month) AS file_count
FROM {TRIPS}
GROUP BY 1
HAVING count(*) > 1
"""


def _count_staged_blanks(column: str) -> str:
    return count_if(
        f"dispatching_base_num IS NOT NULL AND ({column} IS NULL OR {column} = '')"
    )


CLEANING_IMPACT_REPORT = f"""
SELECT source_month, count(*) AS raw_rows, count(*) - count(dispatching_base_num) AS dropped_rows,
       count(dispatching_base_num) AS staged_rows,
       {_count_staged_blanks("originating_base_num")} AS originating_filled,
       {_count_staged_blanks("shared_request_flag")} AS shared_request_filled,
       {_count_staged_blanks("shared_match_flag")} AS shared_match_filled,
       {_count_staged_blanks("access_a_ride_flag")} AS access_a_ride_filled,
       {_count_staged_blanks("wav_request_flag")} AS wav_request_filled,
       {_count_staged_blanks("wav_match_flag")} AS wav_match_filled,
       count(dispatching_base_num) FILTER (WHERE isfinite(airport_fee) IS NOT TRUE) AS airport_fee_filled
FROM hv_trips
GROUP BY 1
"""

QUARANTINE_BAD_BASES = f"""
SELECT source_month, dispatching_base_num, originating_base_num, pickup_datetime,
       CASE WHEN length(dispatching_base_num) > 0 AND {base_number("dispatching_base_num")} IS NULL
                THEN 'bad_dispatching'
            WHEN length(originating_base_num) > 0 AND {base_number("originating_base_num")} IS NULL
                THEN 'bad_originating'
            WHEN concat(dispatching_base_num, originating_base_num) = '' THEN 'no_base'
       END AS reason
FROM {TRIPS}
WHERE reason IS NOT NULL
"""

QUARANTINE_IMPLAUSIBLE_TRIPS = f"""
SELECT source_month,
       CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
            WHEN dropoff_datetime <= pickup_datetime THEN 'not_after_pickup'
            WHEN dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR THEN 'too_long'
            WHEN (isfinite(trip_miles) AND trip_miles > 0 AND trip_miles <= 500) IS NOT TRUE THEN 'bad_distance'
            WHEN (isfinite(base_passenger_fare) AND base_passenger_fare >= 0) IS NOT TRUE THEN 'bad_fare'
            ELSE 'ok'
       END AS verdict,
       count(*) AS trip_count
FROM {TRIPS}
GROUP BY 1, 2
"""

MONTH_COVERAGE_REPORT = f"""
WITH jobs(job_name, service_type, months_behind) AS (
    VALUES ('hv_cumulative', 'hv', 2), ('hv_month_table', 'hv', 3), ('hv_direct', 'hv', 3),
           ('yellow', 'yellow', 0), ('green', 'green', 0), ('fhv', 'fhv', 0)
), published AS (
    SELECT job_name, source_month AS data_month, count(*) AS n
    FROM {ALL_ROWS} JOIN jobs USING (service_type) GROUP BY ALL
), runs AS (
    SELECT job_name, strftime(logical_date - to_months(months_behind), '%Y-%m') AS data_month,
           count(*) AS tried, {count_if("run_state = 'success'")} AS succeeded,
           last(run_state ORDER BY started_at, run_id) AS last_state
    FROM load_runs JOIN jobs USING (job_name) GROUP BY 1, 2
)
SELECT job_name, data_month, left(data_month, 4) AS year_folder, coalesce(n, 0) AS published_rows,
       coalesce(tried, 0) AS attempts, coalesce(succeeded, 0) AS successes, last_state,
       CASE successes WHEN 0 THEN 'missing' WHEN 1 THEN 'loaded' ELSE 'repeated' END AS verdict
FROM published FULL JOIN runs USING (job_name, data_month)
"""

SOURCE_FRESHNESS = """
SELECT job_name,
       max(finished_at) FILTER (WHERE run_state = 'success' AND finished_at <= '2019-07-02 15:00:00')
           AS loaded_at,
       (epoch_us(TIMESTAMP '2019-07-02 15:00:00') - epoch_us(loaded_at)) // 1000000 AS age_seconds,
       if(age_seconds <= 21600, 'pass', 'error') AS test_status
FROM load_runs
GROUP BY 1
"""

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT source_month, '{field.name}' AS column_label, count(*) AS row_count,
           count(*) - count(cell) AS null_count,
           {count_if("cell = ''" if field.dataType == TEXT else "false")} AS empty_count,
           {count_if("NOT isfinite(cell)" if field.dataType == DOUBLE else "false")} AS non_finite_count,
           count(DISTINCT cell) AS distinct_count, count(cell) = 0 AS all_null
    FROM (SELECT source_month, {field.name} AS cell FROM hv_trips)
    GROUP BY 1
    """ for field in HV.schema)

_NON_NULL_COUNTS = "UNION ALL".join(f"""
    SELECT '{service.name}' AS service_type, *
    FROM (SELECT source_month, count(COLUMNS(* EXCLUDE (source_month))) FROM {service.name}_trips GROUP BY 1)
    UNPIVOT (n FOR column_label IN ({", ".join(service.columns)}))
    """ for service in SERVICES)

SCHEMA_DRIFT_REPORT = f"""
WITH expected AS (
    SELECT DISTINCT service_type, file.source_month, pinned.column_label, pinned.stored_type AS sample_type
    FROM file_columns file JOIN file_columns pinned USING (service_type)
    WHERE pinned.source_month = '2019-01'
), compared AS (
    FROM expected FULL JOIN file_columns USING (service_type, source_month, column_label)
)
SELECT service_type, source_month, column_label,
       CASE WHEN sample_type IS NULL THEN 'added' WHEN stored_type IS NULL THEN 'missing' ELSE 'retyped' END
           AS drift,
       sample_type, stored_type, coalesce(n, 0) AS filled_values
FROM compared LEFT JOIN ({_NON_NULL_COUNTS}) USING (service_type, source_month, column_label)
WHERE sample_type IS DISTINCT FROM stored_type
"""

OUT_OF_MONTH_PICKUPS = f"""
SELECT service_type, source_month,
       date_diff('month', pickup_datetime::DATE, (source_month || '-01')::DATE)::INTEGER AS months_late,
       count(*) AS trip_count, count(DISTINCT pickup_datetime::DATE) AS pickup_dates,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, source_month) AS file_share
FROM {ALL_ROWS}
GROUP BY 1, 2, 3
"""


def _dst_transition_time(month: int, earliest_day: int) -> str:
    """Return SQL for a DST transition: 02:00 on the first Sunday on or after the given day in the pickup year."""
    earliest_date = f"make_date(year(pickup_datetime), {month}, {earliest_day})"
    return f"({earliest_date} + ((7 - dayofweek({earliest_date})) % 7)::INTEGER + INTERVAL 2 HOUR)"


TRIP_CLOCK_AUDIT = f"""
SELECT source_month,
       CASE WHEN gap IS NULL THEN 'unknown' WHEN abs(gap) <= 60 THEN 'agree'
            WHEN abs(gap - 3600) <= 60 AND until_spring > 0 AND until_spring <= trip_time THEN 'clock_change'
            WHEN abs(gap + 3600) <= 60 AND until_autumn > 0 AND until_autumn <= trip_time THEN 'clock_change'
            ELSE 'disagree' END AS verdict,
       count(*) AS trip_count, count(DISTINCT pickup_datetime::DATE) AS pickup_dates,
       max(abs(gap)) AS largest_gap_seconds
FROM (SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 - trip_time AS gap,
             epoch({_dst_transition_time(3, 8)} - pickup_datetime) AS until_spring,
             epoch({_dst_transition_time(11, 1)} - pickup_datetime) AS until_autumn
      FROM {TRIPS})
GROUP BY 1, 2
"""

_MEASURES = [field.name for field in HV.schema if field.dataType == DOUBLE] + [
    "trip_time"
]

MONTHLY_VALUE_DRIFT = f"""
WITH cells AS (
    SELECT source_month AS file, unnest({_MEASURES}) AS label, unnest([{", ".join(_MEASURES)}]) AS x FROM hv_trips
), pairs AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM (SELECT DISTINCT source_month FROM hv_trips) QUALIFY previous_month IS NOT NULL
), shares AS (
    SELECT source_month, previous_month, label,
           count(*) FILTER (isfinite(x) AND file = source_month) OVER everything AS n,
           count(*) FILTER (isfinite(x) AND file = previous_month) OVER everything AS m,
           count(*) FILTER (isfinite(x) AND file = source_month) OVER (everything ORDER BY x) AS own,
           count(*) FILTER (isfinite(x) AND file = previous_month) OVER (everything ORDER BY x) AS other
    FROM pairs JOIN cells ON file IN (source_month, previous_month)
    WINDOW everything AS (PARTITION BY source_month, label)
)
SELECT source_month, label AS column_label, previous_month, n AS value_count, m AS previous_count,
       max(abs(own * m - other * n)) / nullif(n * m, 0) AS drift_distance,
       CASE WHEN n + m = 0 THEN 'empty' WHEN m = 0 THEN 'appeared' WHEN n = 0 THEN 'vanished'
            WHEN drift_distance > 0.1 THEN 'shifted' ELSE 'stable' END AS verdict
FROM shares
GROUP BY 1, 2, 3, 4, 5
"""

ORPHAN_ZONE_IDS = "UNION ALL".join(
    f"""
    SELECT service_type, '{trip_end}' AS trip_end, {column} AS locationid, count(*) AS trip_count,
           min(source_month) AS first_month, max(source_month) AS last_month
    FROM {ALL_ROWS}
    WHERE {orphan(column)}
    GROUP BY 1, 3
    """
    for trip_end, column in (("pickup", "pulocationid"), ("dropoff", "dolocationid"))
)

REISSUE_DIFF = f"""
WITH versions AS (
    SELECT 0::BIGINT AS revision, * FROM hv_trips UNION ALL BY NAME FROM hv_reissues
), files AS (
    SELECT source_month, revision AS newer,
           lag(revision, 1, 0) OVER (PARTITION BY source_month ORDER BY revision) AS older
    FROM (SELECT DISTINCT source_month, revision FROM hv_reissues)
), earlier AS (
    SELECT source_month, newer AS revision, {_HV_COLUMNS}
    FROM files JOIN versions USING (source_month) WHERE versions.revision = older
), later AS (
    SELECT source_month, revision, {_HV_COLUMNS} FROM hv_reissues
)
SELECT source_month, revision, {PICKUP_DATE}, {count_if("fate = 'unchanged'")} AS unchanged_rows,
       {count_if("fate = 'added'")} AS added_rows, {count_if("fate = 'removed'")} AS removed_rows
FROM (
    SELECT *, 'unchanged' AS fate FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
)
GROUP BY 1, 2, 3
"""

TAXI_TOTAL_AUDIT = f"""
WITH gaps AS (
    SELECT *, {rounded("total_amount")}
              - ({added("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")})
              - ({added("improvement_surcharge", "congestion_surcharge", "airport_fee", "ehail_fee")}) AS gap
    FROM {_TAXI_ROWS}
)
SELECT service_type, source_month, vendorid, count(*) AS trip_count, count(*) - count(gap) AS missing_totals,
       {count_if("gap <> 0")} AS mismatched_trips, coalesce(sum(gap), 0) AS net_gap,
       coalesce(sum(abs(gap)), 0) AS absolute_gap
FROM gaps
GROUP BY 1, 2, 3
"""

TAXI_REVERSAL_AUDIT = f"""
WITH charges AS (
    SELECT {PICKUP_MONTH}, service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           {rounded("total_amount")} AS amount
    FROM {_TAXI_ROWS}
), reversals AS (
    SELECT * REPLACE (-amount AS amount) FROM charges WHERE amount < 0
), originals AS (
    FROM charges WHERE amount >= 0 OR amount IS NULL
)
SELECT pickup_month, service_type, {count_if("kind = 'row'")} AS row_count,
       {count_if("kind = 'voided'")} AS voided_trips, {count_if("kind = 'unmatched'")} AS unmatched_reversals,
       {count_if("kind = 'standing'")} AS standing_trips,
       coalesce(sum(amount) FILTER (WHERE kind = 'voided'), 0) AS voided_total
FROM (
    SELECT *, 'row' AS kind FROM charges
    UNION ALL SELECT *, 'voided' FROM (FROM originals INTERSECT ALL FROM reversals)
    UNION ALL SELECT *, 'unmatched' FROM (FROM reversals EXCEPT ALL FROM originals)
    UNION ALL SELECT *, 'standing' FROM (FROM originals EXCEPT ALL FROM reversals)
)
GROUP BY 1, 2
"""

AIRPORT_FEE_AUDIT = f"""
WITH airports AS (
    SELECT locationid FROM zone_lookup WHERE service_zone = 'Airports'
), fees AS (
    SELECT {PICKUP_MONTH}, {added("airport_fee")} AS charged,
           if(pulocationid IN (FROM airports), 1, 0) + if(dolocationid IN (FROM airports), 1, 0) AS ends
    FROM {TRIPS}
)
SELECT pickup_month, ends AS airport_ends,
       CASE sign(charged - 2.50 * ends) WHEN 0 THEN 'correct' WHEN 1 THEN 'over' ELSE 'under' END AS verdict,
       count(*) AS trip_count, sum(charged) AS charged_total, sum(2.50 * ends) AS expected_total
FROM fees
GROUP BY 1, 2, 3
"""

FARE_OUTLIERS = f"""
WITH priced AS (
    SELECT *, floor(trip_miles) AS whole_miles, {rounded("base_passenger_fare")} AS fare
    FROM {TRIPS_WITH_ZONES}
    WHERE isfinite(trip_miles) AND trip_miles > 0
      AND isfinite(base_passenger_fare) AND base_passenger_fare > 0
), peers AS (
    SELECT pickup_borough AS borough, whole_miles AS miles,
           list(fare ORDER BY fare)[(count(*) + 3) // 4] AS fare_q1,
           list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS fare_q3
    FROM priced GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT dispatching_base_num, pickup_datetime, pickup_borough, trip_miles, fare, fare_q1, fare_q3
FROM priced JOIN peers ON pickup_borough IS NOT DISTINCT FROM borough AND whole_miles = miles
WHERE greatest(fare - fare_q3, fare_q1 - fare) > 3 * (fare_q3 - fare_q1)
"""

BASE_REPORTING_GAPS = f"""
WITH active AS (
    SELECT DISTINCT service_type, {base_code("dispatching_base_num")} AS base_code, {PICKUP_DATE}
    FROM {ALL_ROWS}
    WHERE strftime(pickup_datetime, '%Y-%m') = source_month AND base_code IS NOT NULL
)
SELECT service_type, base_code, pickup_date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - pickup_date - 1)::INTEGER AS gap_days
FROM (SELECT *, lead(pickup_date) OVER (PARTITION BY service_type, base_code ORDER BY pickup_date) AS next_date
      FROM active)
WHERE gap_days >= 3
"""

DAILY_VOLUME_ANOMALIES = f"""
WITH calendar AS (
    SELECT service_type,
           unnest(generate_series((min(source_month) || '-01')::DATE,
                                  last_day((max(source_month) || '-01')::DATE), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM {ALL_ROWS} GROUP BY 1
), days AS (
    SELECT service_type, pickup_date, count(pickup_datetime) AS n
    FROM calendar LEFT JOIN (SELECT *, {PICKUP_DATE} FROM {ALL_ROWS}) USING (service_type, pickup_date)
    GROUP BY 1, 2
), weeks AS (
    SELECT *, [lag(n, 7) OVER w, lag(n, 14) OVER w, lag(n, 21) OVER w, lag(n, 28) OVER w] AS earlier
    FROM days WINDOW w AS (PARTITION BY service_type ORDER BY pickup_date)
)
SELECT service_type, pickup_date, n AS trip_count,
       CASE WHEN earlier[4] IS NOT NULL THEN list_median(earlier) END AS usual_trips,
       CASE WHEN usual_trips IS NULL THEN 'unknown' WHEN n < usual_trips / 2 THEN 'low'
            WHEN n > usual_trips * 1.5 THEN 'high' ELSE 'normal' END AS verdict
FROM weeks
"""

CROSS_FEED_DOUBLE_REPORTS = f"""
WITH coded AS (
    SELECT service_type, source_month, {base_code("dispatching_base_num")} AS base_code,
           epoch_us(pickup_datetime) AS began, epoch_us(dropoff_datetime) AS ended
    FROM {ALL_ROWS} WHERE base_code IS NOT NULL
)
SELECT source_month, base_code, count(*) AS fhv_rows, {count_if("doubled")} AS double_reported
FROM (
    SELECT *, EXISTS (
        FROM coded h
        WHERE h.service_type = 'hv' AND h.base_code = f.base_code
          AND abs(h.began - f.began) <= 60000000 AND abs(h.ended - f.ended) <= 60000000) AS doubled
    FROM coded f WHERE service_type = 'fhv'
)
GROUP BY 1, 2
"""

"""Independent DuckDB SQL reference implementation of the base networks, used by the tests."""

from ridelake.functions.duckdb_sql import base_code

BASE_NETWORKS = f"""
WITH RECURSIVE pairs AS (
    SELECT {base_code("dispatching_base_num")} AS one, {base_code("originating_base_num")} AS other
    FROM hv_trips
    UNION SELECT {base_code("dispatching_base_num")}, {base_code("affiliated_base_number")} FROM fhv_trips
), links AS (
    FROM pairs UNION SELECT other, one FROM pairs
), reachable(base_code, found) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION SELECT base_code, other FROM reachable JOIN links ON one = found
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT base_code, min(found) AS network_id FROM reachable GROUP BY 1)
"""

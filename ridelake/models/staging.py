"""Staging layer: clean and cast raw high-volume rows.

Staging is one filter and one projection, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import cleaning
from ridelake.functions.clock import to_date
from ridelake.operators.duplicates import deduplicate_by_key
from ridelake.operators.frames import aggregate_by
from ridelake.schemas import HV

VALID_TRIP_FILTER = "dispatching_base_num IS NOT NULL"

# Two trips can share a base and pickup time, so the id derived from them is not unique.
TRIP_KEY = ("dispatching_base_num", "pickup_datetime")
TRIP_ID = cleaning.surrogate_key(
    "dispatching_base_num", cleaning.format_timestamp("pickup_datetime")
)

# Defaults for blank flags. wav_match_flag uses "NA" because an unreported vehicle may still have been accessible.
FLAG_DEFAULTS = {
    "shared_request_flag": "N",
    "shared_match_flag": "N",
    "access_a_ride_flag": "N",
    "wav_request_flag": "N",
    "wav_match_flag": "NA",
}

_TIMESTAMP_COLUMNS = (
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
)
_TRIAL_SORT_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

_STAGED_COLUMNS = {
    "tripid": TRIP_ID,
    "dispatching_base_num": cleaning.base_number("dispatching_base_num"),
    "originating_base_num": cleaning.base_number_with_fallback(
        "originating_base_num", "dispatching_base_num"
    ),
    "pickup_locationid": "cast(pulocationid AS bigint)",
    "dropoff_locationid": "cast(dolocationid AS bigint)",
    **{column: f"cast({column} AS timestamp_ntz)" for column in _TIMESTAMP_COLUMNS},
    "trip_miles": cleaning.to_decimal("trip_miles"),
    "trip_time": "cast(trip_time AS bigint)",
    **{
        flag: cleaning.flag_or_default(flag, default)
        for flag, default in FLAG_DEFAULTS.items()
    },
    "base_passenger_fare": cleaning.to_decimal("base_passenger_fare"),
    "tolls": cleaning.to_decimal("tolls"),
    "black_car_fund": cleaning.to_decimal("bcf"),
    "sales_tax": cleaning.to_decimal("sales_tax"),
    "congestion_surcharge": cleaning.to_decimal("congestion_surcharge"),
    "airport_fee": cleaning.zero_if_null(cleaning.to_decimal("airport_fee")),
    "tips": cleaning.to_decimal("tips"),
    "driver_pay": cleaning.to_decimal("driver_pay"),
}
_PROJECTION = [
    f"{expression} AS {name}" for name, expression in _STAGED_COLUMNS.items()
]


def filter_dispatched_trips(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-null dispatching base. An empty string counts as a base."""
    return raw.filter(VALID_TRIP_FILTER)


def staged_trips(
    raw: DataFrame, strict: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast raw rows: add a surrogate id, parse base numbers, default blank flags and use decimal amounts.

    An unparseable base becomes null, or fails the job if ``strict`` is set. ``carry`` lists
    additional columns of ``raw`` to pass through.
    """
    trips = filter_dispatched_trips(raw)
    if strict:
        rejection_reason = base_rejection_reason()
        error = F.raise_error(
            F.concat(F.lit("strict staging met a trip with: "), rejection_reason)
        )
        trips = trips.filter(F.when(rejection_reason.isNull(), True).otherwise(error))
    return trips.selectExpr(*_PROJECTION, *carry)


def build_staging_query(source: str) -> str:
    """Build the SQL equivalent of :func:`staged_trips` over a named source or subquery, for use in a view."""
    return f"SELECT {', '.join(_PROJECTION)} FROM {source} WHERE {VALID_TRIP_FILTER}"


def build_trial_subquery(raw: DataFrame, source: str, limit: int) -> str:
    """Build a SQL subquery for the earliest ``limit`` trips of ``raw``, referenced in SQL as ``source``.

    Ties are broken by all other columns, so the result is deterministic. Trips are first counted
    per date to find a cutoff, which lets the subquery skip all later dates.
    """
    daily_counts = aggregate_by(
        filter_dispatched_trips(raw), to_date("pickup_datetime"), trips=F.count("*")
    )
    condition, cumulative_count = VALID_TRIP_FILTER, 0
    for day, trip_count in sorted(daily_counts.dropna().collect()):
        cumulative_count += trip_count
        if cumulative_count >= limit:
            condition += f" AND pickup_datetime <= TIMESTAMP_NTZ '{day.isoformat()} 23:59:59.999999'"
            break
    order_by = ", ".join(
        f"{column} NULLS LAST"
        for column in dict.fromkeys([*_TRIAL_SORT_COLUMNS, *HV.columns])
    )
    return f"(SELECT * FROM {source} WHERE {condition} ORDER BY {order_by} LIMIT {limit:d})"


def base_rejection_reason() -> Column:
    """Return the reason a trip's base codes fail strict staging, or null if they pass."""

    def is_unparseable(column: str) -> str:
        return f"{column} <> '' AND {cleaning.base_number(column)} IS NULL"

    return F.expr(f"""
        CASE WHEN NOT ({VALID_TRIP_FILTER}) THEN NULL
             WHEN {is_unparseable("dispatching_base_num")} THEN 'bad_dispatching'
             WHEN {is_unparseable("originating_base_num")} THEN 'bad_originating'
             WHEN dispatching_base_num = '' AND {cleaning.is_blank("originating_base_num")} THEN 'no_base'
        END""")


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Keep one complete row per dispatching base and pickup time, with the key's row count in ``copies``.

    This can collapse distinct trips with the same pickup time, so staging does not apply it by default.
    """
    return deduplicate_by_key(filter_dispatched_trips(raw), TRIP_KEY)

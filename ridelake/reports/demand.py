"""Demand reports for high-volume trips by time and location."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.clock import to_date, hour_start, timestamp_ntz_literal
from ridelake.functions.money import is_positive, safe_divide, sum_cents
from ridelake.models.services import aggregate_by_pickup_month, trip_and_fare_measures
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import (
    with_pickup_borough,
    with_zone_attributes,
    filter_known_zones,
)
from ridelake.operators.frames import (
    alias_columns,
    share_of_total,
    aggregate_by,
    with_trailing_sum,
)
from ridelake.operators.intervals import compute_daily_peak_overlap
from ridelake.schemas import PASSENGER_CHARGES
from ridelake.storage.partitioned import PICKUP_DATE, with_pickup_date


def daily_totals(raw: DataFrame) -> DataFrame:
    """Aggregate trips, miles, passenger charges and driver pay by pickup date, with a trailing 7-day trip count."""
    totals = aggregate_by(
        with_pickup_date(filter_dispatched_trips(raw).dropna(subset="pickup_datetime")),
        PICKUP_DATE,
        trip_count=F.count("*"),
        total_miles=sum_cents("trip_miles"),
        passenger_charges=sum_cents(*PASSENGER_CHARGES),
        driver_pay=sum_cents("driver_pay"),
    )
    return with_trailing_sum(totals, PICKUP_DATE, "trip_count", days=7, name="trips_7d")


def aggregate_borough_flows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips, fares and mean duration by borough pair, with its share of the origin's trips."""
    trips = with_zone_attributes(
        with_pickup_borough(filter_dispatched_trips(raw), zones),
        zones,
        "dolocationid",
        dropoff_borough="borough",
    )
    flows = aggregate_by_pickup_month(
        trips,
        "pickup_borough",
        "dropoff_borough",
        **trip_and_fare_measures(),
        avg_trip_seconds=F.avg("trip_time"),
    )
    return flows.withColumn(
        "origin_share", share_of_total("trip_count", "pickup_month", "pickup_borough")
    )


def pickups_between(
    stored: DataFrame, zones: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Aggregate trips and fares by date and borough for pickups in ``[start, end)``.

    ``stored`` is a table partitioned by pickup date. Spark cannot derive a partition filter from the
    timestamp predicate, so an explicit date filter is added to enable partition pruning.
    """
    last_date = (end - timedelta(microseconds=1)).date()
    partition_filter = F.col(PICKUP_DATE).between(start.date(), last_date)
    in_range = (F.col("pickup_datetime") >= timestamp_ntz_literal(start)) & (
        F.col("pickup_datetime") < timestamp_ntz_literal(end)
    )
    trips = with_pickup_borough(
        filter_dispatched_trips(stored).filter(partition_filter & in_range), zones
    )
    return aggregate_by(
        trips, PICKUP_DATE, "pickup_borough", **trip_and_fare_measures()
    )


def find_busiest_routes(raw: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` routes between known zones by trip count, breaking ties by lowest zone IDs."""
    route_keys = ("pulocationid", "dolocationid")
    trips = filter_dispatched_trips(raw).dropna(subset="pickup_datetime")
    rank_window = Window.partitionBy("pickup_month").orderBy(
        F.desc("trip_count"), *route_keys
    )
    routes = filter_known_zones(
        aggregate_by_pickup_month(trips, *route_keys, **trip_and_fare_measures()),
        zones,
        *route_keys,
    )
    routes = routes.withColumn("route_rank", F.row_number().over(rank_window)).filter(
        F.col("route_rank") <= top_n
    )
    routes = with_zone_attributes(
        routes, zones, "pulocationid", pickup_zone="zone_name"
    )
    routes = with_zone_attributes(
        routes, zones, "dolocationid", dropoff_zone="zone_name"
    )
    return routes.select(
        "pickup_month",
        "route_rank",
        *route_keys,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "fare_total",
    )


def aggregate_weekday_hour_demand(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count and average speed by pickup borough, weekday (1 is Monday) and hour."""
    has_valid_speed = is_positive("trip_miles") & (F.col("trip_time") > 0)
    miles, seconds = (
        F.sum(F.when(has_valid_speed, F.col(name).cast("double")))
        for name in ("trip_miles", "trip_time")
    )
    return aggregate_by(
        with_pickup_borough(
            filter_dispatched_trips(raw).dropna(subset="pickup_datetime"), zones
        ),
        "pickup_borough",
        *alias_columns(
            pickup_weekday=F.weekday("pickup_datetime") + 1,
            pickup_hour=F.hour("pickup_datetime"),
        ),
        trip_count=F.count("*"),
        timed_trips=F.count_if(has_valid_speed),
        speed_mph=safe_divide(3600 * miles, seconds),
    )


def aggregate_hourly_zone_demand(raw: DataFrame) -> DataFrame:
    """Aggregate trips and fares by pickup zone ID and hour. ``raw`` may be a streaming DataFrame."""
    trips = filter_dispatched_trips(raw).dropna(subset="pickup_datetime")
    return aggregate_by(
        trips,
        "pulocationid",
        *alias_columns(hour_start=hour_start("pickup_datetime")),
        **trip_and_fare_measures(),
    )


def compute_hourly_zone_balance(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and hour, with a daily running total of net arrivals."""
    events = filter_dispatched_trips(raw).selectExpr(
        "stack(2, pulocationid, pickup_datetime, true, dolocationid, dropoff_datetime, false)"
        " AS (locationid, moment, is_pickup)"
    )
    pickups = F.count_if("is_pickup")
    dropoffs = F.count_if(~F.col("is_pickup"))
    hourly_counts = aggregate_by(
        events.dropna(subset="moment"),
        "locationid",
        *alias_columns(hour_start=hour_start("moment")),
        pickups=pickups,
        dropoffs=dropoffs,
        net_arrivals=dropoffs - pickups,
    )
    daily_window = Window.partitionBy("locationid", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return filter_known_zones(hourly_counts, zones, "locationid").withColumn(
        "day_balance", F.sum("net_arrivals").over(daily_window)
    )


def compute_peak_concurrency(raw: DataFrame) -> DataFrame:
    """Compute each base's daily peak of concurrent trips and the time it was first reached."""
    peaks = compute_daily_peak_overlap(
        filter_dispatched_trips(raw),
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
    )
    return peaks.withColumnsRenamed(
        {"day": PICKUP_DATE, "starts": "trip_count", "peak": "peak_trips"}
    )

"""Market share and fare comparison reports for ride-hailing companies and taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.clock import month_index
from ridelake.functions.labels import company_name
from ridelake.functions.money import is_positive
from ridelake.models.services import (
    Feeds,
    all_trips,
    aggregate_by_pickup_month,
    trip_and_fare_measures,
)
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import (
    with_zone_attributes,
    filter_known_zones,
    zone_dimension,
)
from ridelake.operators.frames import share_of_total, aggregate_by
from ridelake.schemas import HV


def compute_company_shares(raw: DataFrame) -> DataFrame:
    """Compute monthly trips, fares and trip share per company. Unknown licences are grouped under null."""
    company = company_name("hvfhs_license_num").alias("company_name")
    company_totals = aggregate_by_pickup_month(
        filter_dispatched_trips(raw), company, **trip_and_fare_measures()
    )
    return company_totals.withColumn(
        "trip_share", share_of_total("trip_count", "pickup_month")
    )


def compute_service_zone_shares(feeds: Feeds, zones: DataFrame) -> DataFrame:
    """Compute each service's monthly share of pickups per service zone, with the previous month's share.

    ``previous_share`` is 0 if only other services had trips in the zone that month, and null if none did.
    """
    trips = all_trips(feeds).dropna(subset="pickup_datetime")
    trips = with_zone_attributes(
        trips, zone_dimension(zones), "pulocationid", service_zone="service_zone"
    )
    shares = aggregate_by_pickup_month(
        trips, "service_zone", "service_type", trip_count=F.count("*")
    )
    shares = shares.withColumn(
        "trip_share", share_of_total("trip_count", "pickup_month", "service_zone")
    )

    previous_month_window = Window.orderBy(month_index("pickup_month")).rangeBetween(
        -1, -1
    )
    previous_share = F.max("trip_share").over(
        previous_month_window.partitionBy("service_zone", "service_type")
    )
    zone_had_trips = (
        F.count("*").over(previous_month_window.partitionBy("service_zone")) > 0
    )
    return shares.withColumn(
        "previous_share", F.when(zone_had_trips, F.coalesce(previous_share, F.lit(0.0)))
    )


def compare_route_prices(feeds: Feeds, zones: DataFrame) -> DataFrame:
    """Compare mean ride-hailing and taxi fares on routes served by both, limited to known zones."""
    route_keys = ("pulocationid", "dolocationid")
    is_hv = F.col("service_type") == HV.name
    routes = aggregate_by(
        all_trips(feeds).filter(is_positive("fare_amount")),
        *route_keys,
        hv_count=F.count_if(is_hv),
        taxi_count=F.count_if(~is_hv),
        hv_avg_fare=F.avg(F.when(is_hv, F.col("fare_amount"))),
        taxi_avg_fare=F.avg(F.when(~is_hv, F.col("fare_amount"))),
    )
    common_routes = filter_known_zones(
        routes.filter(F.least("hv_count", "taxi_count") > 0), zones, *route_keys
    )
    return common_routes.withColumn(
        "fare_ratio", F.col("hv_avg_fare") / F.col("taxi_avg_fare")
    )

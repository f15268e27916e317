"""Normalize the trips of all four services to common column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import month_label, month_start
from ridelake.functions.money import add_cents, round_to_cents, sum_cents
from ridelake.models.staging import filter_dispatched_trips
from ridelake.operators.frames import alias_columns, aggregate_by, union_all
from ridelake.schemas import FHV, HV, PASSENGER_CHARGES, Service

Feeds = Mapping[Service, DataFrame]

# Maps high-volume column names to their taxi equivalents.
TAXI_COLUMN_MAPPING = {
    "trip_miles": "trip_distance",
    "base_passenger_fare": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
}


def normalize_service_rows(service: Service, raw: DataFrame) -> DataFrame:
    """Rename a service's columns to the common names and add ``service_type``, keeping all rows."""
    renames = {
        service.pickup: "pickup_datetime",
        service.dropoff: "dropoff_datetime",
        **TAXI_COLUMN_MAPPING,
    }
    return raw.withColumnsRenamed(renames).select(
        F.lit(service.name).alias("service_type"), "*"
    )


def normalize_service_trips(service: Service, raw: DataFrame) -> DataFrame:
    """Apply :func:`normalize_service_rows`, excluding the high-volume rows that staging drops."""
    return normalize_service_rows(
        service, filter_dispatched_trips(raw) if service is HV else raw
    )


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union the normalized raw rows of several services, filling missing columns with null."""
    return union_all(
        normalize_service_rows(service, raw) for service, raw in feeds.items()
    )


def all_trips(feeds: Feeds) -> DataFrame:
    """Union the feeds like :func:`union_feeds`, excluding the high-volume rows that staging drops."""
    return union_all(
        normalize_service_trips(service, raw) for service, raw in feeds.items()
    )


def get_total_amount_columns(service: Service) -> list[str]:
    """Return the normalized columns that sum to the amount a passenger paid. Only taxis report a total."""
    if service is HV:
        return [TAXI_COLUMN_MAPPING.get(charge, charge) for charge in PASSENGER_CHARGES]
    return ["total_amount"]


def build_unified_trips(feeds: Feeds) -> DataFrame:
    """Union all trips into one schema of time, zone, distance and fare columns, with amounts rounded to cents.

    The fhv table has no zones or amounts, so those columns are null for its trips.
    """

    def align_schema(service: Service, raw: DataFrame) -> DataFrame:
        columns = [
            "service_type",
            "source_month",
            "pickup_datetime",
            "dropoff_datetime",
        ]
        if service is not FHV:
            amounts = {
                name: round_to_cents(name)
                for name in ("trip_distance", "fare_amount", "tip_amount")
            }
            total = (
                add_cents(*get_total_amount_columns(HV))
                if service is HV
                else round_to_cents("total_amount")
            )
            columns += [
                "pulocationid",
                "dolocationid",
                *alias_columns(**amounts, total_amount=total),
            ]
        return normalize_service_trips(service, raw).select(*columns)

    return union_all(align_schema(service, raw) for service, raw in feeds.items())


def aggregate_by_pickup_month(
    trips: DataFrame, /, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Aggregate by ``pickup_month`` (``yyyy-MM``) and ``keys``, formatting each month once per group."""
    aggregated = aggregate_by(
        trips, month_start("pickup_datetime").alias("pickup_month"), *keys, **measures
    )
    return aggregated.withColumn("pickup_month", month_label("pickup_month"))


def trip_and_fare_measures() -> dict[str, Column]:
    """Return the trip count and fare total aggregates used by most high-volume reports."""
    return {"trip_count": F.count("*"), "fare_total": sum_cents("base_passenger_fare")}

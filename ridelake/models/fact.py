"""The trip fact table that feeds the dashboard: every staged trip with its pickup and dropoff zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.money import MONEY
from ridelake.models.staging import FLAG_DEFAULTS
from ridelake.models.zones import with_zone_attributes
from ridelake.schemas import EXACT, LONG, TEXT, TIME, build_schema

FACT_SCHEMA = build_schema(
    dispatching_base_num=LONG,
    originating_base_num=LONG,
    request_datetime=TIME,
    pickup_datetime=TIME,
    on_scene_datetime=TIME,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    dropoff_datetime=TIME,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    trip_miles=EXACT,
    trip_time=LONG,
    **dict.fromkeys(FLAG_DEFAULTS, TEXT),
    base_passenger_fare=EXACT,
    tolls=EXACT,
    black_car_fund=EXACT,
    sales_tax=EXACT,
    congestion_surcharge=EXACT,
    airport_fee=EXACT,
    tips=EXACT,
    driver_pay=EXACT,
)


def trip_fact(
    staged: DataFrame, zones: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Enrich each trip with its pickup and dropoff borough and zone. Trips with unmatched zones are kept.

    ``carry`` lists passthrough columns of ``staged`` to append after the fact columns.
    """
    enriched = with_zone_attributes(
        staged,
        zones,
        "pickup_locationid",
        pickup_borough="borough",
        pickup_zone="zone_name",
    )
    enriched = with_zone_attributes(
        enriched,
        zones,
        "dropoff_locationid",
        dropoff_borough="borough",
        dropoff_zone="zone_name",
    )
    return enriched.select(*FACT_SCHEMA.names, *carry)


def sum_fact_fares() -> Column:
    """Sum a group's decimal fares, rounding each to cents first. The result is 0 if there are none."""
    return F.expr(f"coalesce(sum(cast(base_passenger_fare AS {MONEY})), 0)")

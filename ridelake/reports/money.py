"""Revenue reports: passenger charges, payment types and driver pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import cleaning
from ridelake.functions.money import round_to_cents, safe_divide, sum_cents
from ridelake.models.services import (
    Feeds,
    union_feeds,
    aggregate_by_pickup_month,
    trip_and_fare_measures,
)
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import with_zone_attributes
from ridelake.operators.frames import (
    alias_columns,
    share_of_total,
    sum_or_zero,
    aggregate_by,
    union_all,
)
from ridelake.schemas import PASSENGER_CHARGES


def aggregate_pay_by_base(raw: DataFrame) -> DataFrame:
    """Aggregate monthly fares, tips and driver pay by base number, with pay as a share of fares and per trip hour."""
    base_number = F.expr(cleaning.base_number("dispatching_base_num")).alias(
        "base_number"
    )
    measures = {
        **trip_and_fare_measures(),
        "tips_total": sum_cents("tips"),
        "pay_total": sum_cents("driver_pay"),
    }
    # Pre-aggregate by raw base number so that it is parsed once per group rather than once per trip.
    raw_base_totals = aggregate_by_pickup_month(
        filter_dispatched_trips(raw),
        "dispatching_base_num",
        **measures,
        seconds=F.sum("trip_time"),
    )
    base_totals = aggregate_by(
        raw_base_totals,
        base_number,
        "pickup_month",
        **{name: F.sum(name) for name in (*measures, "seconds")},
    )
    return base_totals.select(
        "base_number",
        "pickup_month",
        *measures,
        safe_divide("pay_total", "fare_total").alias("pay_share"),
        safe_divide(3600 * F.col("pay_total"), "seconds").alias("pay_per_hour"),
    )


def roll_up_charges(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum each passenger charge at the ``zone``, ``borough``, ``month`` and ``all`` rollup levels.

    A rollup copies each input row once per level, so trips are pre-aggregated by month and zone ID.
    ``rollup_level`` distinguishes nulls in subtotal rows from null grouping keys in the data.
    """
    charges = {
        "black_car_fund" if name == "bcf" else name: sum_cents(name)
        for name in PASSENGER_CHARGES
    }
    zone_totals = aggregate_by_pickup_month(
        filter_dispatched_trips(raw), "pulocationid", trip_count=F.count("*"), **charges
    )
    measures = {name: sum_or_zero(name) for name in ("trip_count", *charges)}

    keys = ["pickup_month", "pickup_borough", "pickup_zone"]
    level = F.when(F.grouping("pickup_borough") == 1, "month").when(
        F.grouping("pickup_zone") == 1, "borough"
    )
    subtotals = (
        with_zone_attributes(
            zone_totals,
            zones,
            "pulocationid",
            pickup_borough="borough",
            pickup_zone="zone_name",
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*alias_columns(rollup_level=level.otherwise("zone"), **measures))
    )
    grand_total = aggregate_by(zone_totals, rollup_level=F.lit("all"), **measures)
    return union_all([subtotals, grand_total]).select("rollup_level", *keys, *measures)


def compute_payment_mix(taxi_feeds: Feeds) -> DataFrame:
    """Aggregate trips, total amounts and tips by taxi service, month and payment type."""
    total_tips = sum_cents("tip_amount")
    payment_mix = aggregate_by_pickup_month(
        union_feeds(taxi_feeds),
        "service_type",
        "payment_type",
        trip_count=F.count("*"),
        total_amount=sum_cents("total_amount"),
        tip_amount=total_tips,
        tipped_trips=F.count_if(round_to_cents("tip_amount") > 0),
        tip_rate=safe_divide(total_tips, sum_cents("fare_amount")),
    )
    group_keys = ("service_type", "pickup_month")
    share = share_of_total("trip_count", *group_keys).alias("trip_share")
    return payment_mix.select(
        *group_keys,
        "payment_type",
        "trip_count",
        share,
        "total_amount",
        "tip_amount",
        "tipped_trips",
        "tip_rate",
    )

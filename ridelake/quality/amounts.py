"""Audits of charged amounts: taxi totals, reversals, airport fees and fare outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.labels import AIRPORTS
from ridelake.functions.money import MONEY, add_cents, round_to_cents, is_positive
from ridelake.models.services import Feeds, union_feeds, aggregate_by_pickup_month
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import with_pickup_borough, with_zone_attributes
from ridelake.operators.frames import (
    join_null_safe,
    alias_columns,
    sum_or_zero,
    aggregate_by,
)
from ridelake.operators.percentiles import exact_percentiles
from ridelake.storage.scratch import materialize

# Components of a taxi trip's total. airport_fee is yellow-only and ehail_fee is green-only.
TAXI_FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)
AIRPORT_FEE = Decimal("2.50")


def reconcile_taxi_totals(taxi_feeds: Feeds) -> DataFrame:
    """Reconcile reported totals against the sum of their components, per monthly file and vendor."""
    trips_df = union_feeds(taxi_feeds)
    component_columns = [
        column for column in TAXI_FARE_COMPONENTS if column in trips_df.columns
    ]
    return aggregate_by(
        trips_df.withColumn(
            "gap", round_to_cents("total_amount") - add_cents(*component_columns)
        ),
        "service_type",
        "source_month",
        "vendorid",
        trip_count=F.count("*"),
        missing_totals=F.count_if(F.isnull("gap")),
        mismatched_trips=F.count_if(F.col("gap") != 0),
        net_gap=sum_or_zero("gap"),
        absolute_gap=sum_or_zero(F.abs("gap")),
    )


def match_reversals(taxi_feeds: Feeds) -> DataFrame:
    """Count voided trips, unmatched reversals and remaining trips per service and pickup month.

    A meter voids a trip by reporting it again with negated amounts. Sums net out, but row counts
    include the trip twice instead of excluding it. A reversal cancels one charge with the same vendor,
    timestamps, zones and absolute total. Both are counted per key, which avoids pairing individual rows.
    """
    total = round_to_cents("total_amount")
    key_counts_df = aggregate_by(
        union_feeds(taxi_feeds),
        "service_type",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        F.abs(total).alias("amount"),
        rows=F.count("*"),
        reversals=F.count_if(total < 0),
    )
    voided_count = F.least("reversals", F.col("rows") - F.col("reversals"))
    return aggregate_by_pickup_month(
        key_counts_df,
        "service_type",
        row_count=F.sum("rows"),
        voided_trips=F.sum(voided_count),
        unmatched_reversals=F.sum(F.col("reversals") - voided_count),
        standing_trips=F.sum(F.col("rows") - F.col("reversals") - voided_count),
        voided_total=sum_or_zero(voided_count * F.col("amount")).cast(MONEY),
    )


def check_airport_fees(
    raw_df: DataFrame, zones: DataFrame, fee: Decimal = AIRPORT_FEE
) -> DataFrame:
    """Count ``correct``, ``under`` and ``over`` charges per month, expecting one fee per airport pickup or drop-off."""
    trips_df = with_zone_attributes(
        filter_dispatched_trips(raw_df),
        zones,
        "pulocationid",
        pickup_area="service_zone",
    )
    trips_df = with_zone_attributes(
        trips_df, zones, "dolocationid", dropoff_area="service_zone"
    )
    airport_pickup, airport_dropoff = (
        F.col(column).eqNullSafe(AIRPORTS).cast("int")
        for column in ("pickup_area", "dropoff_area")
    )
    fees_df = aggregate_by_pickup_month(
        trips_df,
        *alias_columns(airport_ends=airport_pickup + airport_dropoff),
        "airport_fee",
        trips=F.count("*"),
    )

    charged = add_cents("airport_fee")
    expected = F.col("airport_ends") * fee
    status = (
        F.when(charged < expected, "under")
        .when(charged > expected, "over")
        .otherwise("correct")
    )
    return aggregate_by(
        fees_df,
        "pickup_month",
        "airport_ends",
        status.alias("verdict"),
        trip_count=F.sum("trips"),
        charged_total=F.sum(charged * F.col("trips")).cast(MONEY),
        expected_total=F.sum(expected * F.col("trips")).cast(MONEY),
    )


def find_fare_outliers(
    raw_df: DataFrame,
    zones: DataFrame,
    iqr_multiplier: int = 3,
    min_group_size: int = 20,
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` IQRs below their group's Q1 or above its Q3.

    Trips are grouped by pickup borough and distance rounded down to whole miles.
    """
    valid_df = filter_dispatched_trips(raw_df).filter(
        is_positive("trip_miles") & is_positive("base_passenger_fare")
    )
    whole_miles = F.col("trip_miles") - F.col("trip_miles") % 1
    trips_df = with_pickup_borough(valid_df, zones).withColumns(
        {"whole_miles": whole_miles, "fare": round_to_cents("base_passenger_fare")}
    )
    group_keys = ("pickup_borough", "whole_miles")
    quartiles_df = exact_percentiles(
        trips_df, group_keys, "fare", fare_q1=25, fare_q3=75
    )
    quartiles_df = materialize(
        quartiles_df.filter(F.col("value_count") >= min_group_size)
    )

    margin = iqr_multiplier * (F.col("fare_q3") - F.col("fare_q1"))
    is_within_bounds = F.col("fare").between(
        F.col("fare_q1") - margin, F.col("fare_q3") + margin
    )
    outliers_df = join_null_safe(trips_df, quartiles_df, group_keys).filter(
        ~is_within_bounds
    )
    return outliers_df.select(
        "dispatching_base_num",
        "pickup_datetime",
        "pickup_borough",
        "trip_miles",
        "fare",
        "fare_q1",
        "fare_q3",
    )

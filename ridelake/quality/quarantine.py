"""Quarantine invalid trips unmodified, with a rejection reason, instead of dropping or repairing them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.money import is_finite
from ridelake.models.staging import (
    base_rejection_reason,
    filter_dispatched_trips,
    staged_trips,
)
from ridelake.operators.frames import aggregate_by
from ridelake.session import run_concurrently
from ridelake.storage.partitioned import split_and_overwrite_tables, overwrite_table

STATUS_OK = "ok"
MAX_DURATION = timedelta(hours=24)
MAX_MILES = 500.0


@dataclass(frozen=True)
class Split:
    """The two output tables of a quarantine job. Every trip is in exactly one of them."""

    clean: DataFrame
    quarantine: DataFrame


def stage_strictly(raw: DataFrame, target: str, quarantine: str) -> Split:
    """Stage trips with parseable base codes and quarantine the rest with a rejection reason."""
    trips = filter_dispatched_trips(raw).withColumn("reason", base_rejection_reason())
    is_valid = F.isnull("reason")
    outputs = [
        (staged_trips(trips.filter(is_valid)), target),
        (trips.filter(~is_valid), quarantine),
    ]
    return Split(
        *run_concurrently(
            raw.sparkSession, lambda output: overwrite_table(*output), outputs
        )
    )


def plausibility_status(
    max_duration: timedelta = MAX_DURATION, max_miles: float = MAX_MILES
) -> Column:
    """Return the first plausibility check that a trip fails, or ``ok`` if it passes all of them."""
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    miles = F.col("trip_miles")
    is_valid_distance = is_finite("trip_miles") & (miles > 0) & (miles <= max_miles)
    is_valid_fare = is_finite("base_passenger_fare") & (
        F.col("base_passenger_fare") >= 0
    )
    return (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff <= pickup, "not_after_pickup")
        .when(dropoff - pickup > max_duration, "too_long")
        .when(~is_valid_distance.eqNullSafe(True), "bad_distance")
        .when(~is_valid_fare.eqNullSafe(True), "bad_fare")
        .otherwise(STATUS_OK)
    )


def split_implausible(
    raw: DataFrame,
    target: str,
    quarantine: str,
    max_duration: timedelta = MAX_DURATION,
    max_miles: float = MAX_MILES,
) -> Split:
    """Write plausible trips unchanged and quarantine those with invalid times, distances or fares, in one scan."""
    trips = filter_dispatched_trips(raw).withColumn(
        "verdict", plausibility_status(max_duration, max_miles)
    )
    return Split(
        *split_and_overwrite_tables(trips, "verdict", STATUS_OK, target, quarantine)
    )


def count_trips_by_verdict(split: Split) -> DataFrame:
    """Count trips per monthly file and verdict across both outputs of :func:`split_implausible`."""
    trips = split.clean.withColumn("verdict", F.lit(STATUS_OK)).unionByName(
        split.quarantine
    )
    return aggregate_by(trips, "source_month", "verdict", trip_count=F.count("*"))

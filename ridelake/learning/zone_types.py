"""Identify residential, business, nightlife and airport zones by clustering their hourly pickup profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import filter_known_zones
from ridelake.operators.clustering import cluster_histograms
from ridelake.operators.frames import aggregate_by


def cluster_zones_by_hourly_profile(
    raw: DataFrame, zones: DataFrame, clusters: int = 4
) -> DataFrame:
    """Cluster zones by the distribution of their pickups over the 24 hours of the day."""
    trips = filter_dispatched_trips(raw).dropna(subset="pickup_datetime")
    hourly_counts = aggregate_by(
        trips,
        "pulocationid",
        F.hour("pickup_datetime").alias("hour"),
        trips=F.count("*"),
    )
    hourly_sums_sql = ", ".join(
        f"sum(if(hour = {hour}, trips, 0))" for hour in range(24)
    )
    profiles = aggregate_by(
        hourly_counts, "pulocationid", counts=F.expr(f"array({hourly_sums_sql})")
    )
    profiles = filter_known_zones(profiles, zones, "pulocationid")
    clustered = cluster_histograms(profiles, "pulocationid", bins=24, clusters=clusters)
    return clustered.toDF("locationid", "trip_count", "cluster_id", "centre_distance")

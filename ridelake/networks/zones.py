"""Graph analyses of the zones connected by high-volume trips, excluding unknown locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.labels import AIRPORTS
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import places, filter_known_zones
from ridelake.operators.communities import optimize_modularity
from ridelake.operators.frames import aggregate_by
from ridelake.operators.graphs import shortest_paths, page_rank
from ridelake.operators.percentiles import exact_percentiles

_EDGE_COLUMNS = ("source", "target")


def compute_zone_page_rank(
    raw: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count."""
    scores = page_rank(
        places(zones).selectExpr("locationid AS node"),
        _build_trip_edges(raw, zones),
        damping,
    )
    named_scores = scores.join(zones, F.col("node") == F.col("locationid"))
    return named_scores.selectExpr("locationid", "zone_name", "score AS flow_score")


def compute_airport_travel_times(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest paths from each airport to every zone, using median trip duration as the edge cost."""
    trips = _get_interzone_trips(raw).filter(F.col("trip_time") > 0)
    edges = filter_known_zones(
        exact_percentiles(trips, _EDGE_COLUMNS, "trip_time", cost=50),
        places(zones),
        *_EDGE_COLUMNS,
    )
    airports = zones.filter(F.col("service_zone") == AIRPORTS).selectExpr(
        "locationid AS origin"
    )
    return shortest_paths(airports, edges).toDF(
        "airport_id", "locationid", "total_seconds", "legs"
    )


def detect_zone_communities(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones that exchange more trips with each other than with other zones.

    Starts with one community per borough and reassigns zones to increase modularity.
    """
    borough_community = (
        F.min("locationid").over(Window.partitionBy("borough")).alias("community")
    )
    initial_communities = places(zones).select(
        F.col("locationid").alias("node"), borough_community
    )
    communities = optimize_modularity(
        _build_trip_edges(raw, zones), initial_communities
    )
    return communities.toDF("locationid", "trip_ends", "community_id", "modularity")


def _get_interzone_trips(raw: DataFrame) -> DataFrame:
    """Return trips between different zones, with the zone ids renamed to ``source`` and ``target``."""
    trips = filter_dispatched_trips(raw).withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )
    return trips.filter("source <> target")


def _build_trip_edges(raw: DataFrame, zones: DataFrame) -> DataFrame:
    return filter_known_zones(
        aggregate_by(_get_interzone_trips(raw), *_EDGE_COLUMNS, weight=F.count("*")),
        places(zones),
        *_EDGE_COLUMNS,
    )

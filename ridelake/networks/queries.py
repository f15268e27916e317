"""Network analysis queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.networks import bases, zones
from ridelake.schemas import FHV
from ridelake.sources.dataset import Dataset


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their PageRank in the trip graph."""
    dataset = Dataset(spark, data_dir)
    return zones.compute_zone_page_rank(dataset.hv, dataset.zones)


def airport_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each airport to every zone, using median trip durations."""
    dataset = Dataset(spark, data_dir)
    return zones.compute_airport_travel_times(dataset.hv, dataset.zones)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones whose trips mostly stay within the community."""
    dataset = Dataset(spark, data_dir)
    return zones.detect_zone_communities(dataset.hv, dataset.zones)


def base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively connected bases into networks."""
    dataset = Dataset(spark, data_dir)
    return bases.find_base_networks(dataset.hv, dataset.rows(FHV))

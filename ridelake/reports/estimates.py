"""Low-cost approximations with documented error: sketches, quantiles, frequent routes and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ridelake.functions.money import is_finite
from ridelake.models.services import (
    Feeds,
    union_feeds,
    all_trips,
    aggregate_by_pickup_month,
)
from ridelake.models.staging import TRIP_KEY, filter_dispatched_trips
from ridelake.models.zones import with_pickup_borough
from ridelake.operators.frames import alias_columns, sum_or_zero, aggregate_by
from ridelake.operators.sampling import stratified_sample
from ridelake.schemas import LONG, TEXT, build_schema
from ridelake.storage.partitioned import partition_overwriter, read_or_empty

# 2^14 registers per sketch: at most 16 KiB, with a standard error of about 0.8 percent.
HLL_PRECISION_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_ROUTE_KEYS = ("pulocationid", "dolocationid")
_SKETCH_SCHEMA = build_schema(
    trip_count=LONG, trip_keys=BinaryType(), routes=BinaryType(), source_month=TEXT
)


def store_month_sketches(raw: DataFrame, table: str) -> None:
    """Store HyperLogLog sketches of the trip keys and routes for each source month.

    Only the partitions in ``raw`` are overwritten, so new months are added without rereading old ones.
    """
    route_hash = F.when(
        F.isnotnull("pulocationid") & F.isnotnull("dolocationid"),
        F.xxhash64(*_ROUTE_KEYS),
    )
    sketches = aggregate_by(
        filter_dispatched_trips(raw),
        "source_month",
        trip_count=F.count("*"),
        trip_keys=F.hll_sketch_agg(F.xxhash64(*TRIP_KEY), HLL_PRECISION_BITS),
        routes=F.hll_sketch_agg(route_hash, HLL_PRECISION_BITS),
    )
    partition_overwriter(sketches, "source_month").parquet(table)


def estimate_distinct_counts(spark: SparkSession, table: str) -> DataFrame:
    """Estimate distinct trip keys and routes per month and overall, using only the stored sketches."""
    monthly_sketches = read_or_empty(spark, table, _SKETCH_SCHEMA)
    merged_sketches = aggregate_by(
        monthly_sketches,
        trip_count=sum_or_zero("trip_count"),
        trip_keys=F.hll_union_agg("trip_keys"),
        routes=F.hll_union_agg("routes"),
        source_month=F.lit("all"),
    )
    estimates = alias_columns(
        distinct_trip_keys=F.hll_sketch_estimate("trip_keys"),
        distinct_routes=F.hll_sketch_estimate("routes"),
    )
    return monthly_sketches.unionByName(merged_sketches).select(
        "source_month", "trip_count", *estimates
    )


def estimate_fare_quantiles(
    feeds: Feeds, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite fares per service and month."""
    monthly_stats = aggregate_by_pickup_month(
        all_trips(feeds).filter(is_finite("fare_amount")),
        "service_type",
        fare_count=F.count("*"),
        fares=F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy),
    )
    fares = F.col("fares")
    quantiles = alias_columns(fare_p50=fares[0], fare_p90=fares[1], fare_p99=fares[2])
    return monthly_stats.select(
        "service_type", "pickup_month", "fare_count", *quantiles
    )


def find_frequent_routes(
    feeds: Feeds, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Return every route with at least ``min_share`` of all trips, and none below ``min_share - tolerance``.

    Counts are allowed an error of ``tolerance`` times the total trip count, but are computed exactly.
    Route cardinality is low enough that exact counts use less memory than a frequent-items sketch of
    that accuracy. Counts also merge in parallel, whereas sketches would be merged in a single task.
    """
    if not 0 <= tolerance < min_share:
        raise ValueError("the tolerance must be smaller than the share")
    routes = aggregate_by(
        union_feeds(feeds).dropna(subset=_ROUTE_KEYS),
        *_ROUTE_KEYS,
        estimated_trips=F.count("*"),
    )
    routes_with_total = routes.withColumn(
        "total_trips", routes.select(F.sum("estimated_trips")).scalar()
    )
    return routes_with_total.filter(
        F.col("estimated_trips") >= (min_share - tolerance / 2) * F.col("total_trips")
    )


def sample_trips(
    raw: DataFrame, zones: DataFrame, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Return a deterministic stratified sample of trips covering every source month and pickup borough."""
    trips = with_pickup_borough(filter_dispatched_trips(raw), zones)
    sample = stratified_sample(trips, ("source_month", "pickup_borough"), one_in, seed)
    return sample.withColumnRenamed("stratum_size", "stratum_trips")

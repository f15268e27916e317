"""Monthly revenue per pickup zone, as a full rebuild across all services or an incremental monthly upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelake.functions.clock import month_label, month_start
from ridelake.functions.money import finite, safe_divide, sum_cents
from ridelake.models.services import (
    Feeds,
    union_feeds,
    aggregate_by_pickup_month,
    normalize_service_trips,
    get_total_amount_columns,
    trip_and_fare_measures,
)
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import with_zone_attributes
from ridelake.operators.frames import (
    alias_columns,
    sum_or_zero,
    aggregate_by,
    union_all,
)
from ridelake.periods import validate_month
from ridelake.schemas import (
    CENTS,
    DATE,
    FHV,
    HV,
    LONG,
    PASSENGER_CHARGES,
    SOURCE_MONTH,
    Service,
    build_schema,
)
from ridelake.storage import filesystem
from ridelake.storage.partitioned import recover_merges, merge_into, read_or_empty
from ridelake.storage.warehouse import Warehouse

TOTAL_REVENUE = "revenue_monthly_total_amount"
RUNNING_REVENUE = "running_zone_revenue"

_TOTALS = build_schema(trip_count=LONG, fare_total=CENTS, passenger_charges=CENTS)
_RUNNING_SCHEMA = build_schema(
    _TOTALS,
    pulocationid=LONG,
    batches=ArrayType(build_schema(SOURCE_MONTH, _TOTALS)),
    month_start=DATE,
)


def zone_revenue(feeds: Feeds, zones: DataFrame) -> DataFrame:
    """Aggregate revenue by fare component, trip count and mean distance per pickup zone name, month and service.

    Trips are pre-aggregated by zone id before the lookup join. Ids that share a name are combined, and fhv
    trips, which have no zones or fares, are counted under a null zone.
    """
    zone_totals = union_all(
        _aggregate_revenue_by_zone_id(service, raw) for service, raw in feeds.items()
    )
    return aggregate_by(
        with_zone_attributes(
            zone_totals, zones, "pulocationid", revenue_zone="zone_name"
        ),
        "revenue_zone",
        "revenue_month",
        "service_type",
        **{name: sum_or_zero(name) for name in _get_fare_components(HV)},
        trip_count=F.sum("trip_count"),
        avg_trip_distance=safe_divide(F.sum("distance"), F.sum("measured_trips")),
    )


def aggregate_service_revenue(tables: Feeds, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue from the service tables by service, pickup month and zone name.

    The fhv table has no zones, passengers or amounts, so its trips are counted under a null zone.
    """
    zone_totals = aggregate_by_pickup_month(
        union_feeds(tables),
        "service_type",
        "pulocationid",
        trip_count=F.count("*"),
        passenger_total=sum_or_zero("passenger_count"),
        revenue_total=sum_cents("total_amount"),
    )
    return aggregate_by(
        with_zone_attributes(
            zone_totals, zones, "pulocationid", revenue_zone="zone_name"
        ),
        "service_type",
        "pickup_month",
        "revenue_zone",
        **{
            measure: F.sum(measure)
            for measure in ("trip_count", "passenger_total", "revenue_total")
        },
    )


def merge_month_revenue(trips: DataFrame, month: str, table: str) -> None:
    """Upsert one monthly file's trips into the stored revenue per pickup month and zone.

    Late-arriving rows are added to the totals of their pickup month. Earlier trips are not read, and
    unaffected pickup month partitions are not rewritten. Every stored row tracks a subtotal per source
    file, and reprocessing a file replaces its subtotal. The merge is therefore idempotent, and a corrected
    file retracts the trips it no longer contains.
    """
    _upsert_monthly_revenue(trips, [validate_month(month)], table)


def refresh_running_revenue(
    warehouse: Warehouse, trips: DataFrame, months: Sequence[str]
) -> None:
    """Upsert several files into the warehouse table ``running_zone_revenue``. See :func:`merge_month_revenue`."""
    table_path = f"{warehouse.root}/{RUNNING_REVENUE}/merged"
    filesystem.make_folder(warehouse.spark, table_path)
    _upsert_monthly_revenue(trips, months, table_path)
    if warehouse.has(RUNNING_REVENUE):
        warehouse.sync_partitions(RUNNING_REVENUE)
    else:
        warehouse.register_external(
            RUNNING_REVENUE, table_path, _RUNNING_SCHEMA, ["month_start"]
        )


def read_running_revenue(spark: SparkSession, table: str) -> DataFrame:
    """Read the totals maintained by :func:`merge_month_revenue`, with each row's first and last source batch."""
    stored = read_or_empty(spark, table, _RUNNING_SCHEMA).filter("trip_count > 0")
    return stored.select(
        month_label("month_start").alias("pickup_month"),
        "pulocationid",
        "trip_count",
        "passenger_charges",
        *alias_columns(
            first_batch=F.array_min("batches.source_month"),
            last_batch=F.array_max("batches.source_month"),
        ),
    )


def _upsert_monthly_revenue(
    trips: DataFrame, months: Sequence[str], table: str
) -> None:
    """Replace the subtotals of the given source months. Keys left with no trips are kept with zero totals."""
    spark = trips.sparkSession
    merge_keys = ["month_start", "pulocationid"]
    subtotals = aggregate_by(
        filter_dispatched_trips(trips).filter(F.col("source_month").isin(months)),
        month_start("pickup_datetime").alias("month_start"),
        "pulocationid",
        "source_month",
        **trip_and_fare_measures(),
        passenger_charges=sum_cents(*PASSENGER_CHARGES),
    )
    recover_merges(spark, table, "month_start")
    stored = read_or_empty(spark, table, _RUNNING_SCHEMA)
    stale_keys = stored.filter(
        F.arrays_overlap("batches.source_month", F.lit(list(months)))
    ).select(*merge_keys)
    incoming = subtotals.select(
        *merge_keys, F.struct("source_month", *_TOTALS.names).alias("share")
    )
    changes = aggregate_by(
        union_all([incoming, stale_keys]), *merge_keys, batches=F.collect_list("share")
    )

    retained_batches = F.filter(
        "batches",
        lambda share: F.col("is_change") | ~share["source_month"].isin(months),
    )
    batches = F.sort_array(F.flatten(F.collect_list(retained_batches)))
    totals = {
        field.name: F.aggregate(
            batches[field.name], F.lit(0).cast(field.dataType), _add
        )
        for field in _TOTALS
    }
    merge_into(
        changes, table, "month_start", ["pulocationid"], **totals, batches=batches
    )


def _add(total: Column, share: Column) -> Column:
    return total + share


def _get_fare_components(service: Service) -> dict[str, list[str]]:
    """Map each revenue column to the normalized trip columns that it sums."""
    hv_other = ["bcf", "sales_tax", "airport_fee"]
    taxi_other = ["extra", "mta_tax", "improvement_surcharge"]
    return {
        "revenue_fare": ["fare_amount"],
        "revenue_tips": ["tip_amount"],
        "revenue_tolls": ["tolls_amount"],
        "revenue_congestion": ["congestion_surcharge"],
        "revenue_other": hv_other if service is HV else taxi_other,
        TOTAL_REVENUE: get_total_amount_columns(service),
    }


def _aggregate_revenue_by_zone_id(service: Service, raw: DataFrame) -> DataFrame:
    trips = normalize_service_trips(service, raw)
    keys = ["service_type", month_start("pickup_datetime").alias("revenue_month")]
    if service is FHV:
        return aggregate_by(trips, *keys, trip_count=F.count("*"))
    return aggregate_by(
        trips,
        *keys,
        "pulocationid",
        **{
            name: sum_cents(*columns)
            for name, columns in _get_fare_components(service).items()
        },
        trip_count=F.count("*"),
        distance=F.sum(finite("trip_distance")),
        measured_trips=F.count(finite("trip_distance")),
    )

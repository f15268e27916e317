"""Model queries over a dataset directory. Published tables are written to a scratch warehouse and read back."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.models import build, descriptions, incremental, revenue
from ridelake.models.services import build_unified_trips, aggregate_by_pickup_month
from ridelake.models.staging import deduplicate_trips
from ridelake.operators.frames import sum_or_zero
from ridelake.plans.loading import load_published
from ridelake.quality.checks import DataTestError
from ridelake.schemas import HV
from ridelake.sources.dataset import Dataset
from ridelake.storage.scratch import scratch_folder
from ridelake.storage.warehouse import Warehouse


def build_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone dimension: the lookup with a decimal id and green service zones."""
    return build.publish_zone_dimension(
        Warehouse.scratch(spark), Dataset(spark, data_dir).zones
    )


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of cleaned, typed high-volume trips."""
    return build.publish_staging_view(
        Warehouse.scratch(spark), Dataset(spark, data_dir).source(HV)
    )


def build_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip fact table: cleaned trips enriched with pickup and drop-off borough and zone."""
    dataset = Dataset(spark, data_dir)
    return build.build_models(
        Warehouse.scratch(spark), dataset.source(HV), dataset.zones
    )


def build_trial_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial build and return each trip's pickup and drop-off time, borough and zone."""
    dataset = Dataset(spark, data_dir)
    fact = build.build_models(
        Warehouse.scratch(spark), dataset.source(HV), dataset.zones, trial=True
    )
    columns = [
        f"{prefix}_{suffix}"
        for prefix in ("pickup", "dropoff")
        for suffix in ("datetime", "borough", "zone")
    ]
    return fact.select(*columns)


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw trips by dispatching base and pickup time, adding the row count per key."""
    return deduplicate_trips(Dataset(spark, data_dir).hv)


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips of all four services with common time, zone, distance and fare columns."""
    return build_unified_trips(Dataset(spark, data_dir).feeds())


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, trip count and mean distance per pickup zone, month and service."""
    dataset = Dataset(spark, data_dir)
    return build.publish_zone_revenue(
        Warehouse.scratch(spark), dataset.feeds(), dataset.zones
    )


def upsert_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every month, replay the last one, and return running revenue per pickup month and zone."""
    dataset = Dataset(spark, data_dir)
    table = scratch_folder(spark, "zone_revenue")
    months = dataset.months(HV)
    for month in months + months[-1:]:
        revenue.merge_month_revenue(dataset.hv, month, table)
    return revenue.read_running_revenue(spark, table)


def refresh_fact_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table one month at a time and return trip counts and fares per date and borough."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "trip_fact")
    trips = load_published(dataset, scratch_folder(spark, "trips")).read()
    zones = dataset.zones
    for month in dataset.months(HV):
        incremental.refresh_fact_dates(
            trips.filter(F.col("source_month") <= month), zones, month, target
        )
    return incremental.summarize_fact_refresh(spark, target)


def gated_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data test results and fact row counts for three builds.

    The first excludes the latest month. The other two include it, with strict and then default zone test severities.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = scratch_folder(spark, "trips")
    months, fact_counts = dataset.months(HV), []
    strict_severities = {
        "relationship_pickup_zone": "error",
        "relationship_dropoff_zone": "error",
    }
    for new_months, severities in (
        (months[:-1], None),
        (months[-1:], strict_severities),
        ([], None),
    ):
        load_published(dataset, table, new_months)
        with suppress(DataTestError):
            build.build_tested_models(warehouse, table, dataset.zones, severities)
        fact_counts.append(
            warehouse.table(build.TRIP_FACT).count()
            if warehouse.has(build.TRIP_FACT)
            else 0
        )
    fact_rows = F.element_at(
        F.lit(fact_counts).cast("array<long>"), F.col("build_no")
    ).alias("fact_rows")
    reports = warehouse.table(build.TEST_REPORTS)
    return reports.select(
        "build_no", "test_name", "severity", "failures", "test_status", fact_rows
    )


def publish_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models, reopen the warehouse, and list every column with its type and description."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build.build_models(warehouse, dataset.source(HV), dataset.zones)
    warehouse.close()
    return descriptions.data_dictionary(Warehouse(spark, warehouse.root))


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a reopened warehouse by layer and pickup month, after loading the latest month without a rebuild."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = scratch_folder(spark, "trips")
    months = dataset.months(HV)
    build.build_models(
        warehouse, load_published(dataset, table, months[:-1]).path, dataset.zones
    )
    for new_months in (months[-1:], []):
        warehouse.close()
        warehouse = Warehouse(spark, warehouse.root)
        load_published(dataset, table, new_months)
    layers = {
        "trips": build.TRIPS,
        "staged": build.STAGED_TRIPS,
        "fact": build.TRIP_FACT,
    }
    selects = (
        f"SELECT '{layer}' AS layer_name, pickup_datetime, wav_match_flag, trip_time FROM {name}"
        for layer, name in layers.items()
    )
    measures = {
        "row_count": F.count("*"),
        "unknown_wav_rows": F.count_if(F.col("wav_match_flag") == "NA"),
        "trip_seconds": sum_or_zero("trip_time"),
    }
    totals = aggregate_by_pickup_month(
        warehouse.sql(" UNION ALL ".join(selects)), "layer_name", **measures
    )
    return totals.select("layer_name", "pickup_month", *measures)

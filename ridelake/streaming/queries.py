"""Run the streaming jobs on a dataset folder, writing to scratch storage.

Months are landed in several deliveries, and the job restarts from its checkpoint after each one. Each
delivery also re-lands the preceding month to simulate a retry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ridelake.models.fact import FACT_SCHEMA
from ridelake.plans.inventory import aggregate_trip_totals
from ridelake.plans.landing import land_correction, land_months
from ridelake.schemas import HV, SOURCE_MONTH, build_schema
from ridelake.sources.dataset import Dataset
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    read_date_partitioned,
    read_or_empty,
)
from ridelake.storage.scratch import scratch_folder, temporary_folder
from ridelake.streaming import tables, totals
from ridelake.streaming.arrivals import IncrementalFileSource


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed file once and return row counts and trip seconds per source month and pickup date."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "trips")
    months = dataset.months(HV)
    for arrivals in _simulate_arrivals(dataset, [months[:-1], months[-1:], []]):
        tables.ingest(arrivals, target)
    ingested_df = read_date_partitioned(
        spark, target, build_schema(SOURCE_MONTH, HV.schema)
    )
    return aggregate_trip_totals(ingested_df, "source_month", PICKUP_DATE)


def stream_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table incrementally as files arrive."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "trip_fact")
    for arrivals in _simulate_arrivals(dataset, _split_months_into_thirds(dataset)):
        tables.append_trip_fact(arrivals, dataset.zones, target)
    return read_or_empty(spark, target, FACT_SCHEMA)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-volume rows deduplicated across files and job restarts."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "trips")
    for arrivals in _simulate_arrivals(dataset, _split_months_into_thirds(dataset)):
        tables.append_deduplicated_trips(arrivals, target)
    return read_date_partitioned(spark, target, HV.schema).select(*HV.columns)


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and fare totals per pickup zone and hour, including late-arriving rows."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "hourly_demand")
    for arrivals in _simulate_arrivals(dataset, _split_months_into_thirds(dataset)):
        demand_df = totals.update_hourly_demand(arrivals, target)
    return demand_df


def stream_latest_revision_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and fare totals from each month's latest revision, landing corrections mid-stream."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "daily_totals")
    for delivery_index, arrivals in enumerate(
        _simulate_arrivals(dataset, _split_months_into_thirds(dataset))
    ):
        for month, revision in dataset.corrections() if delivery_index == 1 else []:
            land_correction(
                spark, dataset.corrections_source, month, revision, arrivals.raw_root
            )
        totals_df = totals.update_revision_totals(arrivals, target)
    return totals_df


def stream_test_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging test counts and status per monthly file, updated as files arrive."""
    dataset = Dataset(spark, data_dir)
    target = scratch_folder(spark, "test_status")
    for arrivals in _simulate_arrivals(dataset, _split_months_into_thirds(dataset)):
        status_df = totals.update_test_status(arrivals, dataset.zones, target)
    return status_df


def _split_months_into_thirds(dataset: Dataset) -> list[list[str]]:
    months = dataset.months(HV)
    return [months[len(months) * i // 3 : len(months) * (i + 1) // 3] for i in range(3)]


def _simulate_arrivals(
    dataset: Dataset, month_groups: list[list[str]]
) -> Iterator[IncrementalFileSource]:
    """Land each group of months in a temporary raw area, yielding a file source after each group."""
    with temporary_folder(dataset.spark, "stream") as root:
        for previous_months, months in pairwise([[], *month_groups]):
            land_months(
                dataset.spark,
                HV,
                previous_months[-1:] + months,
                dataset.source(HV),
                f"{root}/raw",
            )
            yield IncrementalFileSource(
                dataset.spark, f"{root}/raw", f"{root}/checkpoint"
            )

"""Incrementally refresh the date-partitioned trip fact table and the running revenue.

The fact table's directory holds two metadata records. ``_dates`` maps each monthly file to the pickup dates that may
contain its rows, so a correction can remove them without a scan. ``_inputs`` holds the month and lookup versions of
the last successful refresh. It is written last, so an interrupted refresh is retried on the next run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.models import build, descriptions, revenue
from ridelake.models.fact import FACT_SCHEMA, sum_fact_fares, trip_fact
from ridelake.models.staging import filter_dispatched_trips, staged_trips
from ridelake.operators.checksums import fingerprint
from ridelake.operators.frames import aggregate_by
from ridelake.periods import validate_month
from ridelake.schemas import SOURCE_MONTH, build_schema
from ridelake.session import run_concurrently
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    read_date_partitioned,
    replace_dates,
    overwrite_source_months,
)
from ridelake.storage.records import read_record, write_record
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse

_DatesByMonth = dict[str, list[str | None]]


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh: months processed, fact partitions rewritten and failure counts per data test."""

    months: list[str] = field(default_factory=list)
    dates: list[date | None] = field(default_factory=list)
    test_failures: dict[str, int] = field(default_factory=dict)


def refresh_models(
    warehouse: Warehouse,
    trips_path: str,
    zones: DataFrame | str,
    severities: Mapping[str, str] | None = None,
) -> RefreshResult:
    """Test the months loaded or corrected since the last refresh, then update the fact and revenue tables.

    Only the pickup dates affected by those months are read, and only those months' trips are written. Rows from
    other months in the same partitions are preserved. This is a no-op if no input changed, while a changed lookup
    triggers a full rebuild of the fact table. A failed error-level test raises before any model is modified.
    """
    spark = warehouse.spark
    table = TripTable(warehouse.spark, trips_path)
    lookup, fact_path = build.read_zone_lookup(spark, zones), warehouse.location(
        build.TRIP_FACT
    )
    inputs = {"lookup": fingerprint(lookup), "months": table.versions()}
    previous_inputs = fact_path and read_record(spark, f"{fact_path}/_inputs")
    is_rebuild = not previous_inputs or previous_inputs["lookup"] != inputs["lookup"]
    changed_versions = (
        inputs["months"].items()
        ^ ({} if is_rebuild else previous_inputs["months"]).items()
    )
    if not (months := sorted({month for month, _ in changed_versions})):
        return RefreshResult()

    trips = table.read()
    report = build.run_model_tests(
        warehouse, trips.filter(F.col("source_month").isin(months)), lookup, severities
    )
    lookup = build.deduplicate_lookup_if_allowed(lookup, severities)

    def update_fact() -> list[date | None]:
        if is_rebuild:
            return _rebuild_fact(warehouse, table, lookup, months)
        dates = _refresh_date_partitions(
            trips, lookup, months, fact_path, [PICKUP_DATE]
        )
        warehouse.sync_partitions(build.TRIP_FACT)
        return dates

    jobs = [
        update_fact,
        lambda: revenue.refresh_running_revenue(warehouse, trips, months),
    ]
    dates, _ = run_concurrently(spark, lambda job: job(), jobs)
    write_record(spark, f"{warehouse.location(build.TRIP_FACT)}/_inputs", inputs)
    return RefreshResult(
        months, dates, {test.test_name: test.failures for test in report.collect()}
    )


def refresh_fact_dates(
    trips: DataFrame, zones: DataFrame, month: str, target: str
) -> list[date | None]:
    """Overwrite the fact partitions affected by one monthly file, and return their pickup dates.

    ``trips`` is the cumulative table, from which only those dates are read. Each partition is rebuilt from
    all loaded files, so late-arriving rows never erase earlier ones, and the refresh is idempotent even after
    an interruption. A correction also rebuilds the partitions of the replaced file and drops any that become
    empty. Every fact row keeps its ``source_month``.
    """
    return _refresh_date_partitions(
        trips,
        zones,
        [validate_month(month)],
        target,
        ["source_month", PICKUP_DATE],
        whole_dates=True,
    )


def summarize_fact_refresh(spark: SparkSession, target: str) -> DataFrame:
    """Aggregate the stored fact table's trips and fares by date and borough, with each date's latest source month."""
    totals = aggregate_by(
        read_date_partitioned(spark, target, build_schema(FACT_SCHEMA, SOURCE_MONTH)),
        PICKUP_DATE,
        "pickup_borough",
        trip_count=F.count("*"),
        fare_total=sum_fact_fares(),
        refreshed_by=F.max("source_month"),
    )
    return totals.withColumn(
        "refreshed_by", F.max("refreshed_by").over(Window.partitionBy(PICKUP_DATE))
    )


def _rebuild_fact(
    warehouse: Warehouse, table: TripTable, lookup: DataFrame, months: list[str]
) -> list[date | None]:
    dimension = build.publish_zone_dimension(warehouse, lookup)
    trips = table.read()
    build.publish_staging_view(warehouse, table.path)
    schema = _build_fact_rows(trips, dimension, [PICKUP_DATE]).schema
    with warehouse.replacing_table(
        build.TRIP_FACT, schema, PICKUP_DATE, descriptions.TRIP_FACT
    ) as fact_path:
        return _refresh_date_partitions(
            trips, dimension, months, fact_path, [PICKUP_DATE]
        )


def _build_fact_rows(
    trips: DataFrame, zones: DataFrame, carry: Sequence[str]
) -> DataFrame:
    return trip_fact(staged_trips(trips, carry=carry), zones, carry)


def _refresh_date_partitions(
    trips: DataFrame,
    zones: DataFrame,
    months: Sequence[str],
    target: str,
    carry: Sequence[str],
    whole_dates: bool = False,
) -> list[date | None]:
    spark = trips.sparkSession
    record_path = f"{target}/_dates"
    existing_dates = read_record(spark, record_path) or {}
    incoming_dates = _get_dates_by_month(trips, months)
    affected_dates = {
        month: list({*existing_dates.get(month, ()), *incoming_dates[month]})
        for month in months
    }
    # Record the dates before writing, so a later correction also removes rows left by an interrupted refresh.
    write_record(spark, record_path, existing_dates | affected_dates)
    dates = _get_distinct_dates(affected_dates)
    source = filter_dispatched_trips(trips)
    transform = partial(_build_fact_rows, zones=zones, carry=carry)
    dates_to_rebuild = (
        dates
        if whole_dates
        else overwrite_source_months(source, target, months, dates, transform)
    )
    replace_dates(source, target, dates_to_rebuild, transform, stored_by_date=True)
    write_record(spark, record_path, existing_dates | incoming_dates)
    return dates


def _get_dates_by_month(trips: DataFrame, months: Sequence[str]) -> _DatesByMonth:
    month_trips = filter_dispatched_trips(trips).filter(
        F.col("source_month").isin(months)
    )
    rows = (
        month_trips.select("source_month", F.col(PICKUP_DATE).cast("string"))
        .distinct()
        .collect()
    )
    return {
        month: [day for source_month, day in rows if source_month == month]
        for month in months
    }


def _get_distinct_dates(dates_by_month: _DatesByMonth) -> list[date | None]:
    return list(
        {
            day and date.fromisoformat(day)
            for days in dates_by_month.values()
            for day in days
        }
    )

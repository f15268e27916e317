"""Queries that run the batch jobs over every month in a dataset directory, writing to scratch storage.

Each query replays a job's schedule, including a simulated scheduler retry, and returns
the result as read back from storage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.clock import to_date
from ridelake.functions.money import MONEY
from ridelake.operators.frames import create_local_dataframe, union_all
from ridelake.periods import get_logical_date
from ridelake.plans import (
    inventory,
    landing,
    layout,
    loading,
    month_tables,
    monthly_run,
    service_tables,
)
from ridelake.plans.landing import PUBLICATION_LAG
from ridelake.plans.month_tables import MONTH_TABLE_LAG, MONTH_TABLE_PREFIX
from ridelake.plans.progress import RunInterrupted, interrupt_after
from ridelake.quality.runs import get_successful_months
from ridelake.schemas import HV, OTHER_SERVICES, Service
from ridelake.session import run_concurrently
from ridelake.sources.dataset import Dataset
from ridelake.storage.formats import FileFormat
from ridelake.storage.partitioned import PICKUP_DATE, read_date_partitioned
from ridelake.storage.raw_area import RawArea
from ridelake.storage.scratch import scratch_folder, temporary_folder
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import TableExistsError, Warehouse


def land_hv_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each high-volume month in its own scheduled run and return its row count and pickup time range."""
    dataset = Dataset(spark, data_dir)
    raw_area = RawArea(spark, scratch_folder(spark, "raw"))
    schedule = [
        get_logical_date(month, PUBLICATION_LAG) for month in dataset.months(HV)
    ]
    for batch in (schedule, schedule[:1]):
        run_concurrently(
            spark,
            lambda run_date: landing.land_scheduled_month(
                spark, run_date, dataset.source(HV), raw_area.root
            ),
            batch,
        )
    logical_date = F.add_months(to_date("source_month"), PUBLICATION_LAG).alias(
        "logical_date"
    )
    summary_df = inventory.summarize_raw_months(raw_area, [HV])
    return summary_df.select(
        "source_month",
        logical_date,
        "year_folder",
        "row_count",
        "first_pickup",
        "last_pickup",
    )


def land_service_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each yellow, green and fhv month and summarize its rows, values and pickup time range."""
    dataset = Dataset(spark, data_dir)
    raw_area = _land_all(dataset, OTHER_SERVICES, scratch_folder(spark, "raw"))

    def retry_earliest_month(service: Service) -> None:
        for month in raw_area.months(service)[:1]:
            landing.land_month_range(
                spark, service, month, month, dataset.source(service), raw_area.root
            )

    run_concurrently(spark, retry_earliest_month, OTHER_SERVICES)
    return inventory.summarize_raw_months(raw_area, OTHER_SERVICES).drop("year_folder")


def load_cumulative_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw month, retry the latest, and return the cumulative trip table."""
    table = TripTable(spark, scratch_folder(spark, "trips"))
    with temporary_folder(spark, "raw") as raw_root:
        months = _land_all(Dataset(spark, data_dir), [HV], raw_root).months(HV)
        for batch in (months, months[-1:]):
            loading.load_months(spark, batch, raw_root, table.path)
    return table.read().select("source_month", PICKUP_DATE, *HV.columns)


def load_month_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one table per month and count its rows, its bases and the runs rejected because it already existed."""
    warehouse = Warehouse.scratch(spark)
    rejected_runs: Counter[str] = Counter()
    with temporary_folder(spark, "raw") as raw_root:
        months = _land_all(Dataset(spark, data_dir), [HV], raw_root).months(HV)
        schedule = {month: get_logical_date(month, MONTH_TABLE_LAG) for month in months}

        def try_load_month(month: str) -> None:
            try:
                month_tables.load_scheduled_month_table(
                    warehouse, schedule[month], raw_root
                )
            except TableExistsError:
                rejected_runs[month] += 1

        for batch in (months, months[:1]):
            run_concurrently(spark, try_load_month, batch)
    run_log_df = create_local_dataframe(
        spark,
        [
            (month_tables.table_suffix(month), schedule[month], rejected_runs[month])
            for month in months
        ],
        "table_suffix string, logical_date date, refused_runs int",
    )
    summary_df = inventory.summarize_month_tables(
        month_tables.union_tables_by_prefix(warehouse, MONTH_TABLE_PREFIX)
    )
    report_df = run_log_df.join(summary_df, "table_suffix")
    return report_df.select(
        "table_suffix", "logical_date", "row_count", "base_count", "refused_runs"
    )


def load_direct_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every file, retry the latest, and return row counts and trip seconds per pickup date."""
    dataset = Dataset(spark, data_dir)
    table_path = scratch_folder(spark, "trips")
    months = dataset.months(HV)
    for month in months + months[-1:]:
        loading.append_file(spark, dataset.source(HV), table_path, month)
    return inventory.aggregate_trip_totals(
        read_date_partitioned(spark, table_path, HV.schema), PICKUP_DATE
    )


def refresh_service_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yellow, green and fhv tables and return control totals per pickup date."""
    warehouse = Warehouse.scratch(spark)
    raw_area = _land_all(
        Dataset(spark, data_dir), OTHER_SERVICES, scratch_folder(spark, "raw")
    )
    table_names = service_tables.rebuild_service_tables(warehouse, raw_area.root)
    return inventory.summarize_service_tables(
        {service: warehouse.table(table_names[service]) for service in table_names}
    )


def backfill_missing_months(
    spark: SparkSession, data_dir: str, start: str = "2019-01", end: str = "2019-07"
) -> DataFrame:
    """Seed a cumulative table with the months whose runs succeeded, backfill it, and return the backfill report."""
    dataset = Dataset(spark, data_dir)
    table_path = scratch_folder(spark, "trips")
    with temporary_folder(spark, "raw") as raw_root:
        landed_months = _land_all(dataset, [HV], raw_root).months(HV)
        successful_months = get_successful_months(
            dataset.load_runs, "hv_cumulative"
        ).intersection(landed_months)
        loading.load_months(spark, sorted(successful_months), raw_root, table_path)
        return loading.backfill(spark, start, end, raw_root, table_path)


def reload_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions in order, retry the latest, and return revision, row count and fares per file and pickup date."""
    dataset = Dataset(spark, data_dir)
    table = loading.load_published(dataset, scratch_folder(spark, "trips"))
    revisions = sorted({revision for _, revision in dataset.corrections()})
    for revision in revisions + revisions[-1:]:
        loading.apply_corrections(
            dataset.reissues.filter(F.col("revision") == revision), table.path
        )
    return inventory.summarize_revisions(table)


def load_chosen_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month as both ORC and gzipped JSON, retry the latest, and union the two cumulative tables."""

    def load_in_format(file_format: FileFormat) -> DataFrame:
        table = TripTable(spark, scratch_folder(spark, f"trips_{file_format.name}"))
        for batch in (months, months[-1:]):
            loading.load_months(spark, batch, raw_root, table.path, file_format)
        return table.read().select(
            F.lit(file_format.name).alias("storage_format"), "source_month", *HV.columns
        )

    with temporary_folder(spark, "raw") as raw_root:
        months = _land_all(Dataset(spark, data_dir), [HV], raw_root).months(HV)
        return union_all(
            run_concurrently(
                spark,
                load_in_format,
                [FileFormat("orc"), FileFormat("json", {"compression": "gzip"})],
            )
        )


def cluster_trips_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket trips by dispatching base and return the row count, pickup time range and trip seconds per base."""
    warehouse = Warehouse.scratch(spark)
    layout.cluster_trips(warehouse, Dataset(spark, data_dir).hv)
    pickup_range = {
        "first_pickup": F.min("pickup_datetime"),
        "last_pickup": F.max("pickup_datetime"),
    }
    return inventory.aggregate_trip_totals(
        warehouse.table_by_splits(layout.TRIPS_BY_BASE),
        "dispatching_base_num",
        **pickup_range,
    )


def monthly_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a monthly run between two loads, resume it, and return each layer's row counts per pickup month."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_root = scratch_folder(spark, "raw")
    table_path = scratch_folder(spark, "trips")
    run_pipeline = partial(
        monthly_run.run_monthly,
        warehouse,
        dataset.source(HV),
        dataset.zones,
        raw_root,
        table_path,
    )
    with suppress(RunInterrupted):
        run_pipeline(months_at_once=1, on_progress=interrupt_after("loaded"))
    run_pipeline()
    return monthly_run.reconcile_layers(warehouse, raw_root, table_path)


def incremental_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process original files, corrections, then the originals again; return each run's outcome and control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_root = scratch_folder(spark, "raw")
    table_path = scratch_folder(spark, "trips")
    zones = dataset.zones
    originals = [(dataset.source(HV), month, 0) for month in dataset.months(HV)]
    corrections = [
        (dataset.corrections_source, month, revision)
        for month, revision in dataset.corrections()
    ]
    run_log = []
    for run_number, (source, month, revision) in enumerate(
        originals + corrections + originals, start=1
    ):
        result = monthly_run.run_file(
            warehouse, source, month, zones, raw_root, table_path, revision
        )
        outcome = (
            "loaded"
            if result.loaded
            else "corrected" if result.corrected else "skipped"
        )
        run_log.append(
            (
                run_number,
                month,
                revision,
                outcome,
                result.touched_dates,
                *monthly_run.compute_control_totals(warehouse).first(),
            )
        )
    run_schema = "run_no int, source_month string, revision long, outcome string, touched_dates long"
    return create_local_dataframe(
        spark,
        run_log,
        f"{run_schema}, fact_rows long, fact_dates long, located_rows long, fare_total {MONEY}",
    )


def _land_all(dataset: Dataset, services: Sequence[Service], raw_root: str) -> RawArea:
    """Land every month for the given services."""

    def land_service(service: Service) -> None:
        landing.land_months(
            dataset.spark,
            service,
            dataset.months(service),
            dataset.source(service),
            raw_root,
        )

    run_concurrently(dataset.spark, land_service, services)
    return RawArea(dataset.spark, raw_root)

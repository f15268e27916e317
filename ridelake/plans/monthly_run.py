"""End-to-end monthly pipeline, from published files to the validated trip fact and running revenue tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.models import build
from ridelake.models.fact import FACT_SCHEMA, sum_fact_fares
from ridelake.models.incremental import refresh_models
from ridelake.models.revenue import RUNNING_REVENUE
from ridelake.models.services import aggregate_by_pickup_month
from ridelake.operators.frames import (
    create_local_dataframe,
    sum_or_zero,
    aggregate_by,
    union_all,
)
from ridelake.plans.landing import land_months
from ridelake.plans.loading import apply_corrections, load_month, load_months
from ridelake.plans.progress import Progress, log_progress
from ridelake.schemas import HV
from ridelake.session import MAX_CONCURRENT_JOBS
from ridelake.sources.published import list_published_months, read_revision
from ridelake.storage.partitioned import PICKUP_DATE
from ridelake.storage.raw_area import RawArea
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RunOutcome:
    """Run summary: months loaded and corrected, number of fact dates rewritten, and failure count per data test."""

    loaded: list[str]
    corrected: list[str]
    touched_dates: int
    test_failures: dict[str, int]


def run_monthly(
    warehouse: Warehouse,
    source: str,
    zones: DataFrame | str,
    raw_root: str,
    target: str,
    severities: Mapping[str, str] | None = None,
    months_at_once: int = MAX_CONCURRENT_JOBS,
    on_progress: Callable[[Progress], None] = log_progress,
) -> RunOutcome:
    """Land and load all pending months, apply landed corrections, then test and refresh the models.

    Only changed data is tested and rebuilt, so a run with no new data writes nothing. A month is pending
    until the cumulative table marks it complete, so rerunning resumes a run interrupted at any point.
    A failed stage, or a failed test set to ``error`` in ``severities``, aborts the downstream stages.
    """
    spark = warehouse.spark
    loaded_revisions = TripTable(spark, target).revisions()
    pending_months = [
        month
        for month in list_published_months(spark, source)
        if month not in loaded_revisions
    ]
    land_months(spark, HV, pending_months, source, raw_root)
    on_progress(Progress("landed", pending_months))
    for months in batched(pending_months, months_at_once):
        load_months(spark, months, raw_root, target)
        on_progress(Progress("loaded", months))
    corrected_months = list(
        apply_corrections(RawArea(spark, raw_root).read_corrections(), target)
    )
    refresh = refresh_models(warehouse, target, zones, severities)
    on_progress(Progress("published", refresh.months))
    return RunOutcome(
        pending_months, corrected_months, len(refresh.dates), refresh.test_failures
    )


def run_file(
    warehouse: Warehouse,
    source: str,
    month: str,
    zones: DataFrame | str,
    raw_root: str,
    target: str,
    revision: int = 0,
    severities: Mapping[str, str] | None = None,
    on_progress: Callable[[Progress], None] = log_progress,
) -> RunOutcome:
    """Land, load and test one new or corrected published file, then incrementally refresh the models.

    A higher revision overwrites the entire month. A file that is not newer than the current revision is skipped,
    but any refresh left unfinished by an earlier run is still completed.
    """
    spark = warehouse.spark
    raw_area = RawArea(spark, raw_root)
    table = TripTable(spark, target)
    current_revision = table.revision(month)
    is_new = current_revision is None
    is_correction = current_revision is not None and revision > current_revision
    if is_new or is_correction:
        source_df = read_revision(spark, source, month, revision)
        if revision:
            raw_area.put_correction(month, revision, source_df)
            on_progress(Progress("landed", [month]))
            table.replace_month(
                month, raw_area.read_correction(month, revision), revision
            )
        else:
            raw_area.put_months(HV, {month: source_df})
            on_progress(Progress("landed", [month]))
            load_month(spark, month, raw_root, target)
        on_progress(Progress("loaded", [month]))
    refresh = refresh_models(warehouse, target, zones, severities)
    on_progress(Progress("published", refresh.months))
    return RunOutcome(
        [month] * is_new,
        [month] * is_correction,
        len(refresh.dates),
        refresh.test_failures,
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of control totals: fact rows, fact dates, rows with both boroughs, and revenue table fares."""
    daily_df = aggregate_by(
        warehouse.table(build.TRIP_FACT),
        PICKUP_DATE,
        rows=F.count("*"),
        located=_count_located_rows(),
    )
    totals_df = aggregate_by(
        daily_df,
        fact_rows=sum_or_zero("rows"),
        fact_dates=F.count("*"),
        located_rows=sum_or_zero("located"),
    )
    return totals_df.withColumn(
        "fare_total",
        warehouse.table(RUNNING_REVENUE).select(sum_or_zero("fare_total")).scalar(),
    )


def reconcile_layers(warehouse: Warehouse, raw_root: str, target: str) -> DataFrame:
    """Count rows per pickup month in the raw area, the cumulative table and the trip fact table."""
    spark, row_count = warehouse.spark, F.count("*")
    fact_df = (
        warehouse.table(build.TRIP_FACT)
        if warehouse.has(build.TRIP_FACT)
        else create_local_dataframe(spark, [], FACT_SCHEMA)
    )
    layer_dfs = [
        aggregate_by_pickup_month(
            RawArea(spark, raw_root).read(HV), landed_rows=row_count
        ),
        aggregate_by_pickup_month(
            TripTable(spark, target).read(), loaded_rows=row_count
        ),
        aggregate_by_pickup_month(
            fact_df,
            fact_rows=row_count,
            located_rows=_count_located_rows(),
            fare_total=sum_fact_fares(),
        ),
    ]
    measures = ("landed_rows", "loaded_rows", "fact_rows", "located_rows", "fare_total")
    return aggregate_by(
        union_all(layer_dfs),
        "pickup_month",
        **{name: sum_or_zero(name) for name in measures},
    )


def _count_located_rows() -> Column:
    return F.count_if(F.isnotnull("pickup_borough") & F.isnotnull("dropoff_borough"))

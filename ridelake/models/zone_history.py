"""Zone history as a type 2 slowly changing dimension (SCD2), so a new lookup does not relabel earlier trips.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound is open-ended.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.models.staging import filter_dispatched_trips
from ridelake.operators.frames import aggregate_by
from ridelake.quality.checks import enforce_test_results, find_duplicate_values
from ridelake.quality.staging import build_lookup_report
from ridelake.schemas import DATE, LONG, TEXT, ZONE_LOOKUP, build_schema
from ridelake.sources.csv import read_csv_by_position
from ridelake.sources.parquet import conform
from ridelake.storage.partitioned import PICKUP_DATE, with_pickup_date
from ridelake.storage.scratch import temporary_tables
from ridelake.storage.warehouse import Warehouse

ZONE_HISTORY = "zone_history"

_TRACKED_COLUMNS = ("borough", "zone_name", "service_zone")
_SCHEMA = build_schema(
    locationid=LONG,
    valid_from=DATE,
    valid_to=DATE,
    **dict.fromkeys(_TRACKED_COLUMNS, TEXT),
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotReport:
    """The result of applying a snapshot: the updated history, ignored invalid lines and duplicate ids."""

    history: DataFrame
    ignored_lines: DataFrame
    repeated_ids: DataFrame


def initialize_history(warehouse: Warehouse, lookup: DataFrame) -> DataFrame:
    """Store the initial lookup snapshot as versions with unbounded validity. Fails if the history already exists."""
    enforce_test_results(build_lookup_report(lookup))
    warehouse.create_table(
        ZONE_HISTORY, conform(lookup.dropna(subset="locationid"), _SCHEMA)
    )
    return warehouse.table(ZONE_HISTORY)


def apply_snapshot(
    warehouse: Warehouse, edition: str, first_date: date
) -> SnapshotReport:
    """Merge the CSV lookup snapshot at ``edition`` into the zone history, effective from ``first_date``.

    Versions of deleted or changed zones are closed on that date, and new or changed zones get a new version.
    Ids duplicated in the snapshot are left unchanged. Reapplying a snapshot is a no-op. Changes dated before
    an already applied snapshot raise ``ValueError``.
    """
    zones, ignored_lines = read_csv_by_position(
        warehouse.spark, edition, ZONE_LOOKUP, required="locationid"
    )
    history = warehouse.table(ZONE_HISTORY)
    effective_date = F.lit(first_date)
    incoming = aggregate_by(
        zones, "locationid", lines=F.count("*"), new=F.min(F.struct(*_TRACKED_COLUMNS))
    )
    active = history.filter(_is_valid_on(effective_date)).select(
        "locationid", F.struct(*_TRACKED_COLUMNS).alias("old")
    )
    with temporary_tables() as store:
        changes = store(
            active.join(incoming, "locationid", "full").filter(
                "nvl(lines, 1) = 1 AND NOT old <=> new"
            )
        )
        if not changes.isEmpty():
            if not history.filter(
                F.greatest("valid_from", "valid_to") > effective_date
            ).isEmpty():
                raise ValueError(
                    f"the history already has an edition after {first_date}"
                )
            warehouse.replace_table(
                ZONE_HISTORY, _apply_scd2_changes(history, changes, effective_date)
            )

    report = SnapshotReport(
        warehouse.table(ZONE_HISTORY),
        ignored_lines,
        find_duplicate_values(zones, "locationid"),
    )
    if any(counts := (report.ignored_lines.count(), report.repeated_ids.count())):
        log.warning(
            "%s has %d lines that are not zones and %d repeated ids", edition, *counts
        )
    return report


def with_zone_version(
    trips: DataFrame, history: DataFrame, zone_id_col: str = "pulocationid"
) -> DataFrame:
    """Join each row to the zone version valid on its ``pickup_date``. Unmatched rows get nulls."""
    valid_at_pickup = F.isnotnull(PICKUP_DATE) & _is_valid_on(F.col(PICKUP_DATE))
    return trips.join(
        history, (F.col(zone_id_col) == F.col("locationid")) & valid_at_pickup, "left"
    )


def count_trips_per_version(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count the pickups in each zone version's validity period, including versions with no trips."""
    daily = aggregate_by(
        with_pickup_date(filter_dispatched_trips(raw)),
        "pulocationid",
        PICKUP_DATE,
        trips=F.count("*"),
    )
    matched = (
        with_zone_version(daily, history)
        .dropna(subset="locationid")
        .select(*history.columns, "trips")
    )
    return aggregate_by(
        matched.union(history.withColumn("trips", F.lit(0))),
        *history.columns,
        trip_count=F.sum("trips"),
    )


def _is_valid_on(as_of: Column) -> Column:
    return F.coalesce(F.col("valid_from") <= as_of, F.lit(True)) & F.coalesce(
        as_of < F.col("valid_to"), F.lit(True)
    )


def _apply_scd2_changes(
    history: DataFrame, changes: DataFrame, effective_date: Column
) -> DataFrame:
    joined = history.join(
        changes.select("locationid", effective_date.alias("changed_on")),
        "locationid",
        "left",
    )
    end_dated = joined.withColumn("valid_to", F.coalesce("valid_to", "changed_on"))
    # Drop the zero-length versions left by a second snapshot with the same effective date.
    retained_versions = end_dated.filter("nvl(valid_from < valid_to, true)")
    new_versions = changes.dropna(subset="new").select(
        "locationid", effective_date.alias("valid_from"), "new.*"
    )
    return conform(retained_versions, _SCHEMA).union(conform(new_versions, _SCHEMA))

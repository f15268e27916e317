"""Referential integrity checks and snapshot diffs for the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.models.services import Feeds, union_feeds
from ridelake.operators.frames import aggregate_by
from ridelake.quality.checks import find_orphan_rows

_ATTRIBUTE_COLUMNS = ("zone_name", "borough", "service_zone")


def find_orphan_zone_ids(feeds: Feeds, zones: DataFrame) -> DataFrame:
    """Return zone IDs referenced by trips but missing from the lookup, per service and trip end."""
    group_keys = ("service_type", "trip_end", "locationid")
    monthly_counts = aggregate_by(
        _unpivot_zone_ids(feeds), *group_keys, "source_month", trips=F.count("*")
    )
    return aggregate_by(
        find_orphan_rows(monthly_counts, "locationid", zones, "locationid"),
        *group_keys,
        trip_count=F.sum("trips"),
        first_month=F.min("source_month"),
        last_month=F.max("source_month"),
    )


def diff_lookup_snapshot(
    current_zones: DataFrame, snapshot: DataFrame, feeds: Feeds
) -> DataFrame:
    """Return the zones ``added``, ``removed``, ``renamed`` or ``regrouped`` in a new snapshot, plus its invalid rows.

    A zone is regrouped if its borough or service zone changes, and may be ``renamed_and_regrouped``. Every row
    with a duplicate ID is marked ``repeated``, as it would duplicate trips in the fact table. A row with a
    null ID is marked ``no_id``. ``trip_ends`` counts the pickups and drop-offs in the zone.
    """
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    id_counts = aggregate_by(snapshot, "locationid", lines=F.count("*"))
    new_zones = snapshot.join(id_counts, "locationid", "left").select(
        "locationid", "lines", attributes.alias("new")
    )
    change_type = F.expr("""
        CASE WHEN locationid IS NULL THEN 'no_id'
             WHEN lines > 1 THEN 'repeated'
             WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN 'removed'
             WHEN old = new THEN NULL
             WHEN old.zone_name <=> new.zone_name THEN 'regrouped'
             WHEN old.borough <=> new.borough AND old.service_zone <=> new.service_zone THEN 'renamed'
             ELSE 'renamed_and_regrouped'
        END""")
    diff_columns = [
        F.col(side)[column].alias(f"{side}_{column}")
        for column in _ATTRIBUTE_COLUMNS
        for side in ("old", "new")
    ]
    joined = current_zones.select("locationid", attributes.alias("old")).join(
        new_zones, "locationid", "full"
    )
    changes = joined.select(
        "locationid", change_type.alias("change"), *diff_columns
    ).dropna(subset="change")
    usage_counts = aggregate_by(
        _unpivot_zone_ids(feeds), "locationid", trip_ends=F.count("*")
    )
    return changes.join(usage_counts, "locationid", "left").fillna({"trip_ends": 0})


def _unpivot_zone_ids(feeds: Feeds) -> DataFrame:
    stack_expr = "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)"
    return union_feeds(feeds).selectExpr("service_type", "source_month", stack_expr)

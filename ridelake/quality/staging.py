"""Data quality tests for staged trips and reports on the impact of cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import cleaning
from ridelake.functions.money import finite
from ridelake.models.staging import (
    FLAG_DEFAULTS,
    VALID_TRIP_FILTER,
    TRIP_ID,
    TRIP_KEY,
    filter_dispatched_trips,
)
from ridelake.models.zones import with_orphan_flag
from ridelake.operators.frames import join_null_safe, sum_or_zero, aggregate_by
from ridelake.quality.checks import (
    DataTest,
    find_null_rows,
    find_orphan_rows,
    find_duplicate_values,
    build_report_from_counts,
)
from ridelake.schemas import HV
from ridelake.storage.scratch import materialize

SEVERITIES = {
    "unique_dispatching_base": "warn",
    "not_null_dispatching_base": "warn",
    "relationship_pickup_zone": "warn",
    "relationship_dropoff_zone": "warn",
    "unique_zone_id": "error",
}


def build_staging_report(
    staged: DataFrame, zones: DataFrame, severities: Mapping[str, str] = SEVERITIES
) -> DataFrame:
    """Report the results of the four staging tests, computed in one pass over three columns."""
    zone_ids = zones.select("locationid").distinct()
    flagged = with_orphan_flag(staged, zone_ids, "pickup_locationid", "orphan_pickup")
    counts_by_base = aggregate_by(
        with_orphan_flag(flagged, zone_ids, "dropoff_locationid", "orphan_dropoff"),
        F.col("dispatching_base_num").alias("base"),
        trips=F.count("*"),
        orphan_pickups=F.count_if("orphan_pickup"),
        orphan_dropoffs=F.count_if("orphan_dropoff"),
    )
    failure_counts = aggregate_by(
        counts_by_base,
        unique_dispatching_base=F.expr("count_if(base IS NOT NULL AND trips > 1)"),
        not_null_dispatching_base=sum_or_zero(F.when(F.isnull("base"), F.col("trips"))),
        relationship_pickup_zone=sum_or_zero("orphan_pickups"),
        relationship_dropoff_zone=sum_or_zero("orphan_dropoffs"),
    )
    return build_report_from_counts(failure_counts, severities)


def build_lookup_report(
    zones: DataFrame, severities: Mapping[str, str] = SEVERITIES
) -> DataFrame:
    """Report the result of the zone ID uniqueness test."""
    return build_report_from_counts(
        aggregate_by(
            find_duplicate_values(zones, "locationid"), unique_zone_id=F.count("*")
        ),
        severities,
    )


def build_model_report(
    staged: DataFrame, zones: DataFrame, severities: Mapping[str, str] | None = None
) -> DataFrame:
    """Report the results of all five tests. ``severities`` overrides the default severity by test name."""
    merged_severities = SEVERITIES | dict(severities or {})
    if merged_severities.keys() != SEVERITIES.keys() or not set(
        merged_severities.values()
    ) <= {"warn", "error"}:
        raise ValueError(
            f"a severity is warn or error, and the tests are {', '.join(SEVERITIES)}"
        )
    return build_staging_report(staged, zones, merged_severities).union(
        build_lookup_report(zones, merged_severities)
    )


def build_staging_tests(staged: DataFrame, zones: DataFrame) -> list[DataTest]:
    """Return the four staging tests with their failing rows, for investigating reported failures."""
    zone_ids = zones.selectExpr("cast(locationid AS bigint) AS locationid")
    return [
        DataTest(
            "unique_dispatching_base",
            find_duplicate_values(staged, "dispatching_base_num"),
        ),
        DataTest(
            "not_null_dispatching_base", find_null_rows(staged, "dispatching_base_num")
        ),
        DataTest(
            "relationship_pickup_zone",
            find_orphan_rows(staged, "pickup_locationid", zone_ids, "locationid"),
        ),
        DataTest(
            "relationship_dropoff_zone",
            find_orphan_rows(staged, "dropoff_locationid", zone_ids, "locationid"),
        ),
    ]


def count_failures_per_file(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count row-level staging test failures per monthly file in one pass. ``raw`` may be a streaming DataFrame."""
    flagged = with_orphan_flag(raw, zones, "pulocationid", "orphan_pickup")
    flagged = with_orphan_flag(flagged, zones, "dolocationid", "orphan_dropoff")
    is_staged = F.expr(VALID_TRIP_FILTER)
    counts = aggregate_by(
        flagged,
        "source_month",
        raw_rows=F.count("*"),
        dropped_rows=F.count_if(~is_staged),
        null_bases=F.count_if(
            is_staged & F.expr(cleaning.base_number("dispatching_base_num")).isNull()
        ),
        orphan_pickups=F.count_if(is_staged & F.col("orphan_pickup")),
        orphan_dropoffs=F.count_if(is_staged & F.col("orphan_dropoff")),
    )
    has_failures = F.greatest("null_bases", "orphan_pickups", "orphan_dropoffs") > 0
    return counts.withColumn(
        "test_status", F.when(has_failures, "warn").otherwise("pass")
    )


def summarize_cleaning_impact(raw: DataFrame) -> DataFrame:
    """Count the rows dropped by staging and the values defaulted in each column, per monthly file."""
    defaulted_columns = {"originating": "originating_base_num"}
    defaulted_columns.update(
        {flag.removesuffix("_flag"): flag for flag in FLAG_DEFAULTS}
    )
    is_staged = F.expr(VALID_TRIP_FILTER)
    return aggregate_by(
        raw,
        "source_month",
        raw_rows=F.count("*"),
        dropped_rows=F.count_if(~is_staged),
        staged_rows=F.count_if(is_staged),
        **{
            f"{name}_filled": F.count_if(is_staged & F.expr(cleaning.is_blank(column)))
            for name, column in defaulted_columns.items()
        },
        airport_fee_filled=F.count_if(is_staged & finite("airport_fee").isNull()),
    )


def find_duplicate_trip_ids(raw: DataFrame) -> DataFrame:
    """Return trip IDs shared by multiple rows. ``distinct_trips`` is 1 when the rows are exact duplicates.

    The few duplicate keys are found by scanning three columns. Only trips with those keys are then
    compared on all columns and hashed.
    """
    trips = filter_dispatched_trips(raw)
    per_file_counts = aggregate_by(trips, *TRIP_KEY, "source_month", rows=F.count("*"))
    key_counts = aggregate_by(
        per_file_counts, *TRIP_KEY, row_count=F.sum("rows"), file_count=F.count("*")
    )
    duplicate_keys = materialize(key_counts.filter(F.col("row_count") > 1))
    distinct_trips = join_null_safe(
        trips.select(*HV.columns), duplicate_keys, TRIP_KEY
    ).distinct()
    counts = aggregate_by(
        distinct_trips, *duplicate_keys.columns, distinct_trips=F.count("*")
    )
    return counts.selectExpr(
        f"{TRIP_ID} AS tripid", "row_count", "distinct_trips", "file_count"
    )

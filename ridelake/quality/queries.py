"""Data quality tests and audits over a dataset directory. Jobs that write output use scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.models.staging import staged_trips
from ridelake.operators.frames import union_all
from ridelake.quality import (
    amounts,
    completeness,
    drift,
    files,
    gate,
    lookup,
    quarantine,
    runs,
    staging,
)
from ridelake.schemas import FHV, HV, TAXIS
from ridelake.session import run_concurrently
from ridelake.sources.dataset import Dataset
from ridelake.storage.scratch import scratch_folder

FRESHNESS_AS_OF = datetime(2019, 7, 2, 15)


def staging_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of each of the four staging tests."""
    dataset = Dataset(spark, data_dir)
    return staging.build_staging_report(staged_trips(dataset.hv), dataset.zones)


def gated_month_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish taxi months that have no errors, and report validation results and published rows for every month."""
    dataset = Dataset(spark, data_dir)
    root = scratch_folder(spark, "published")
    reports = run_concurrently(
        spark,
        lambda service: gate.publish_validated_months(
            service, dataset.rows(service), dataset.zones, root
        ),
        TAXIS,
    )
    return union_all(reports)


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs, distinguishing exact duplicate rows from key collisions between different trips."""
    return staging.find_duplicate_trip_ids(Dataset(spark, data_dir).hv)


def cleaning_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values defaulted by staging, per monthly file."""
    return staging.summarize_cleaning_impact(Dataset(spark, data_dir).hv)


def quarantine_bad_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that strict staging quarantines for invalid base codes, with the rejection reason."""
    output_paths = scratch_folder(spark, "staged"), scratch_folder(spark, "quarantine")
    split = quarantine.stage_strictly(Dataset(spark, data_dir).hv, *output_paths)
    return split.quarantine.select(
        "source_month",
        "dispatching_base_num",
        "originating_base_num",
        "pickup_datetime",
        "reason",
    )


def quarantine_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible and quarantined trips per monthly file and verdict."""
    output_paths = scratch_folder(spark, "clean"), scratch_folder(spark, "quarantine")
    return quarantine.count_trips_by_verdict(
        quarantine.split_implausible(Dataset(spark, data_dir).hv, *output_paths)
    )


def month_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published months each scheduled job missed, loaded once or loaded more than once."""
    dataset = Dataset(spark, data_dir)
    return runs.check_month_coverage(dataset.load_runs, dataset.feeds())


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_AS_OF
) -> DataFrame:
    """Check that each job's latest successful load was at most six hours old at ``as_of``."""
    return runs.check_load_freshness(Dataset(spark, data_dir).load_runs, as_of)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, non-finite and distinct values for each column of each high-volume file."""
    return files.profile_columns(Dataset(spark, data_dir).hv)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's schema drift from the sample month and the number of values affected."""
    dataset = Dataset(spark, data_dir)
    return files.detect_schema_drift(dataset.file_columns, dataset.feeds())


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many months late or early the rows of each monthly file arrived."""
    return files.summarize_late_arrivals(Dataset(spark, data_dir).feeds())


def monthly_value_drift(
    spark: SparkSession, data_dir: str, threshold: float = drift.DRIFT_THRESHOLD
) -> DataFrame:
    """Measure distribution drift in distances, durations, charges and pay between consecutive monthly files."""
    return drift.compute_value_drift(Dataset(spark, data_dir).hv, threshold)


def trip_clock_audit(
    spark: SparkSession, data_dir: str, time_zone: str = files.CITY_TIME_ZONE
) -> DataFrame:
    """Check reported trip durations against trip timestamps, distinguishing DST transitions from errors."""
    return files.check_trip_durations(Dataset(spark, data_dir).hv, time_zone)


def orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip zone IDs missing from the lookup, with trip counts and the first and last month seen."""
    dataset = Dataset(spark, data_dir)
    return lookup.find_orphan_zone_ids(dataset.feeds(), dataset.zones)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows per pickup date for each reissued file."""
    dataset = Dataset(spark, data_dir)
    return files.diff_revisions(dataset.hv, dataset.reissues)


def taxi_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile taxi totals with the sum of their fare components, per monthly file and vendor."""
    return amounts.reconcile_taxi_totals(Dataset(spark, data_dir).feeds(*TAXIS))


def taxi_reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taxi trips voided by a reversal and the remaining trips, per month and service."""
    return amounts.match_reversals(Dataset(spark, data_dir).feeds(*TAXIS))


def airport_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged airport fees with the fees expected for airport pickups and drop-offs."""
    dataset = Dataset(spark, data_dir)
    return amounts.check_airport_fees(dataset.hv, dataset.zones)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers among trips of similar distance from the same pickup borough."""
    dataset = Dataset(spark, data_dir)
    return amounts.find_fare_outliers(dataset.hv, dataset.zones)


def base_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in which an otherwise active base reported no trips."""
    return completeness.find_reporting_gaps(Dataset(spark, data_dir).feeds(HV, FHV))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a service's trip count is far below or above the recent baseline for that weekday."""
    return completeness.check_daily_volume(Dataset(spark, data_dir).feeds())


def cross_feed_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the FHV trips that each base also reported in the high-volume feed."""
    dataset = Dataset(spark, data_dir)
    return completeness.count_cross_feed_duplicates(dataset.rows(FHV), dataset.hv)

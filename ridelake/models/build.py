"""Publish the models as named views and tables in dependency order.

::

    trips (view over the cumulative table) -> staged_trips (view) --+
                                                                    +-> trip_fact (table)
    zone_lookup (table) -> zone_dimension (table) ------------------+
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.models import descriptions
from ridelake.models.fact import trip_fact
from ridelake.models.revenue import TOTAL_REVENUE, zone_revenue
from ridelake.models.services import Feeds
from ridelake.models.staging import (
    staged_trips,
    build_staging_query,
    build_trial_subquery,
)
from ridelake.models.zones import LOOKUP_TYPES, zone_dimension
from ridelake.operators.duplicates import deduplicate_by_key
from ridelake.quality.checks import (
    DataTest,
    enforce_test_results,
    find_null_rows,
    build_quality_report,
)
from ridelake.quality.staging import build_lookup_report, build_model_report
from ridelake.sources.csv import read_csv_inferred
from ridelake.storage import filesystem
from ridelake.storage.scratch import temporary_tables
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse

TRIPS = "trips"
STAGED_TRIPS = "staged_trips"
ZONE_LOOKUP = "zone_lookup"
ZONE_DIMENSION = "zone_dimension"
TRIP_FACT = "trip_fact"
TEST_REPORTS = "test_reports"
ZONE_REVENUE = "monthly_zone_revenue"

TRIAL_ROWS = 100


def read_zone_lookup(spark: SparkSession, zones: DataFrame | str) -> DataFrame:
    """Load the zone lookup from a DataFrame or CSV path and cast its id to a numeric type."""
    lookup = (
        read_csv_inferred(spark, zones, LOOKUP_TYPES)
        if isinstance(zones, str)
        else zones
    )
    casts = {
        column: F.col(column).cast(data_type)
        for column, data_type in LOOKUP_TYPES.items()
    }
    # Some versions of the lookup call the name column "zone".
    return lookup.withColumns(casts).withColumnRenamed("zone", "zone_name")


def publish_zone_dimension(warehouse: Warehouse, zones: DataFrame | str) -> DataFrame:
    """Overwrite the zone lookup and zone dimension tables, and return the dimension.

    A lookup with duplicate ids is rejected because the join would duplicate trips in the fact table.
    """
    lookup = read_zone_lookup(warehouse.spark, zones)
    enforce_test_results(build_lookup_report(lookup))
    warehouse.replace_table(ZONE_LOOKUP, lookup)
    dimension = zone_dimension(warehouse.table(ZONE_LOOKUP))
    warehouse.replace_table(
        ZONE_DIMENSION, dimension, description=descriptions.ZONE_DIMENSION
    )
    return warehouse.table(ZONE_DIMENSION)


def publish_staging_view(
    warehouse: Warehouse, trips_path: str, trial_rows: int | None = None
) -> DataFrame:
    """Publish the cumulative trips view and the staging view, which reflects later loads automatically."""
    warehouse.replace_view(TRIPS, TripTable(warehouse.spark, trips_path).query())
    source = (
        TRIPS
        if trial_rows is None
        else build_trial_subquery(warehouse.table(TRIPS), TRIPS, trial_rows)
    )
    warehouse.replace_view(
        STAGED_TRIPS, build_staging_query(source), [TRIPS], descriptions.STAGED_TRIPS
    )
    return warehouse.table(STAGED_TRIPS)


def build_models(
    warehouse: Warehouse,
    trips_path: str,
    zones: DataFrame | str,
    trial: bool = False,
    trial_rows: int = TRIAL_ROWS,
) -> DataFrame:
    """Publish the staging view, the zone dimension and the trip fact table, and return the fact table.

    A trial run uses only the earliest ``trial_rows`` staged trips to test a change cheaply. It writes to
    the ``<database>_trial`` database and leaves the published models unchanged.
    """
    target = warehouse.for_trials() if trial else warehouse
    dimension = publish_zone_dimension(target, zones)
    staged = publish_staging_view(target, trips_path, trial_rows if trial else None)
    target.replace_table(
        TRIP_FACT, trip_fact(staged, dimension), description=descriptions.TRIP_FACT
    )
    return target.table(TRIP_FACT)


def build_tested_models(
    warehouse: Warehouse,
    trips_path: str,
    zones: DataFrame | str,
    severities: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run data tests on the trips and the lookup, publish the models, and return the test report.

    ``severities`` maps test names to ``warn`` or ``error``. If an error-level test fails, the report is saved
    and the build raises, leaving all models unchanged.
    """
    spark = warehouse.spark
    trips = spark.sql(TripTable(spark, trips_path).query())
    lookup = read_zone_lookup(spark, zones)
    report = run_model_tests(warehouse, trips, lookup, severities)
    build_models(
        warehouse, trips_path, deduplicate_lookup_if_allowed(lookup, severities)
    )
    return report


def deduplicate_lookup_if_allowed(
    lookup: DataFrame, severities: Mapping[str, str] | None
) -> DataFrame:
    """If ``unique_zone_id`` is set to warn, keep the first row per id in sort order to avoid join fan-out."""
    warn_only = (severities or {}).get("unique_zone_id") == "warn"
    return (
        deduplicate_by_key(lookup, ["locationid"]).drop("copies")
        if warn_only
        else lookup
    )


def run_model_tests(
    warehouse: Warehouse,
    trips: DataFrame,
    lookup: DataFrame,
    severities: Mapping[str, str] | None = None,
) -> DataFrame:
    """Test the raw trips and lookup, append to ``test_reports`` under the next ``build_no``, and raise on errors."""
    reports_path = warehouse.location(TEST_REPORTS)
    partitions = (
        filesystem.glob(warehouse.spark, f"{reports_path}/build_no=*")
        if reports_path
        else []
    )
    build_no = 1 + max(
        (int(partition.partition_value()) for partition in partitions), default=0
    )
    report = build_model_report(staged_trips(trips), lookup, severities).withColumn(
        "build_no", F.lit(build_no)
    )
    if reports_path:
        report.write.parquet(reports_path, "append", "build_no")
        warehouse.sync_partitions(TEST_REPORTS)
    else:
        warehouse.replace_table(TEST_REPORTS, report, "build_no")
    stored_report = warehouse.table(TEST_REPORTS).filter(F.col("build_no") == build_no)
    enforce_test_results(stored_report)
    return stored_report


def publish_zone_revenue(
    warehouse: Warehouse, feeds: Feeds, zones: DataFrame
) -> DataFrame:
    """Overwrite monthly revenue per zone and service. Raise before publishing if any monthly total is null."""
    with temporary_tables() as materialize:
        revenue = materialize(zone_revenue(feeds, zones))
        enforce_test_results(
            build_quality_report(
                [
                    DataTest(
                        "not_null_monthly_total",
                        find_null_rows(revenue, TOTAL_REVENUE),
                        "error",
                    )
                ]
            )
        )
        warehouse.replace_table(ZONE_REVENUE, revenue)
    return warehouse.table(ZONE_REVENUE)

"""Entry points that run each report against a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.reports import demand, estimates, market, money, service_levels
from ridelake.schemas import HV, TAXIS
from ridelake.sources.dataset import Dataset
from ridelake.storage.partitioned import (
    append_by_date,
    read_date_partitioned,
    with_pickup_date,
)
from ridelake.storage.scratch import scratch_folder

HOLIDAYS_START = datetime(2018, 12, 24, 18)
HOLIDAYS_END = datetime(2019, 1, 2, 6)


def daily_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, miles, passenger charges and driver pay per day, with a trailing 7-day trip count."""
    return demand.daily_totals(Dataset(spark, data_dir).hv)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips, fares and travel time between each pair of boroughs."""
    dataset = Dataset(spark, data_dir)
    return demand.aggregate_borough_flows(dataset.hv, dataset.zones)


def pickup_range_report(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HOLIDAYS_START,
    end: datetime = HOLIDAYS_END,
) -> DataFrame:
    """Return trips and fares per date and borough in a time range, read from a date-partitioned table."""
    dataset = Dataset(spark, data_dir)
    table_path = scratch_folder(spark, "trips")
    append_by_date(with_pickup_date(dataset.hv), table_path)
    return demand.pickups_between(
        read_date_partitioned(spark, table_path, HV.schema), dataset.zones, start, end
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest zone-to-zone routes of each month."""
    dataset = Dataset(spark, data_dir)
    return demand.find_busiest_routes(dataset.hv, dataset.zones)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and average speed by pickup borough, weekday and hour of day."""
    dataset = Dataset(spark, data_dir)
    return demand.aggregate_weekday_hour_demand(dataset.hv, dataset.zones)


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, drop-offs and net arrivals per zone and hour to show vehicle surpluses and shortages."""
    dataset = Dataset(spark, data_dir)
    return demand.compute_hourly_zone_balance(dataset.hv, dataset.zones)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base's daily peak of concurrent trips, a proxy for required fleet size."""
    return demand.compute_peak_concurrency(Dataset(spark, data_dir).hv)


def driver_pay_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fares, tips and driver pay per dispatching base."""
    return money.aggregate_pay_by_base(Dataset(spark, data_dir).hv)


def charges_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each fare component, tax and fee: overall, by month, by borough and by zone."""
    dataset = Dataset(spark, data_dir)
    return money.roll_up_charges(dataset.hv, dataset.zones)


def taxi_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi payment and tip metrics per service, month and payment type."""
    return money.compute_payment_mix(Dataset(spark, data_dir).feeds(*TAXIS))


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of request-to-pickup wait time per month and borough."""
    dataset = Dataset(spark, data_dir)
    return service_levels.compute_wait_percentiles(dataset.hv, dataset.zones)


def wheelchair_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wheelchair request fulfilment rates and mean wait times compared with other trips."""
    return service_levels.summarize_wheelchair_service(Dataset(spark, data_dir).hv)


def shared_ride_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared-ride request and match rates."""
    dataset = Dataset(spark, data_dir)
    return service_levels.summarize_shared_rides(dataset.hv, dataset.zones)


def company_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips, fares and market share per ride-hailing company."""
    return market.compute_company_shares(Dataset(spark, data_dir).hv)


def service_zone_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's monthly and previous-month pickup share in yellow, green and airport zones."""
    dataset = Dataset(spark, data_dir)
    return market.compute_service_zone_shares(dataset.feeds(HV, *TAXIS), dataset.zones)


def route_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean ride-hailing and taxi fares on routes served by both."""
    dataset = Dataset(spark, data_dir)
    return market.compare_route_prices(dataset.feeds(HV, *TAXIS), dataset.zones)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip keys and routes per source month and overall from stored sketches."""
    table_path = scratch_folder(spark, "sketches")
    estimates.store_month_sketches(Dataset(spark, data_dir).hv, table_path)
    return estimates.estimate_distinct_counts(spark, table_path)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per service and month."""
    return estimates.estimate_fare_quantiles(Dataset(spark, data_dir).feeds(HV, *TAXIS))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all ride-hailing and taxi trips."""
    return estimates.find_frequent_routes(Dataset(spark, data_dir).feeds(HV, *TAXIS))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample of trips covering every source month and borough."""
    dataset = Dataset(spark, data_dir)
    columns = (
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "trip_time",
    )
    sample = estimates.sample_trips(
        dataset.hv.select("source_month", *columns), dataset.zones
    )
    return sample.select("source_month", "pickup_borough", "stratum_trips", *columns)

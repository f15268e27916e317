"""Service level reports: wait times, wheelchair requests and shared rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import month_label, month_start, wait_seconds
from ridelake.functions.money import safe_divide
from ridelake.models.services import aggregate_by_pickup_month
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import with_pickup_borough
from ridelake.operators.percentiles import exact_percentiles


def compute_wait_percentiles(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum request-to-pickup wait in seconds, per month and borough."""
    trips = with_pickup_borough(filter_dispatched_trips(raw), zones).withColumns(
        {"pickup_month": month_start("pickup_datetime"), "wait": wait_seconds()}
    )
    percentiles = exact_percentiles(
        trips,
        ("pickup_month", "pickup_borough"),
        "wait",
        wait_p50=50,
        wait_p90=90,
        wait_p99=99,
        wait_max=100,
    )
    percentiles = percentiles.withColumn("pickup_month", month_label("pickup_month"))
    return percentiles.withColumnRenamed("value_count", "trip_count")


def summarize_wheelchair_service(raw: DataFrame) -> DataFrame:
    """Compute wheelchair request fulfilment rates and mean wait times per month and licence.

    Requests with no reported outcome are counted as unknown and excluded from the rate.
    """
    is_requested = _flag_equals("wav_request_flag", "Y")
    request_count = F.count_if(is_requested)
    met_count, unmet_count = (
        F.count_if(is_requested & _flag_equals("wav_match_flag", flag)) for flag in "YN"
    )
    return aggregate_by_pickup_month(
        filter_dispatched_trips(raw),
        "hvfhs_license_num",
        wav_requests=request_count,
        wav_met=met_count,
        wav_unmet=unmet_count,
        wav_unknown=request_count - met_count - unmet_count,
        met_rate=safe_divide(met_count, met_count + unmet_count),
        avg_wav_wait=F.avg(F.when(is_requested, wait_seconds())),
        avg_other_wait=F.avg(F.when(~is_requested, wait_seconds())),
    )


def summarize_shared_rides(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shared-ride request and match rates per month and borough."""
    is_requested = _flag_equals("shared_request_flag", "Y")
    is_matched = _flag_equals("shared_match_flag", "Y")
    trip_count = F.count("*")
    request_count = F.count_if(is_requested)
    match_count = F.count_if(is_requested & is_matched)
    return aggregate_by_pickup_month(
        with_pickup_borough(filter_dispatched_trips(raw), zones),
        "pickup_borough",
        trip_count=trip_count,
        shared_requests=request_count,
        matched_requests=match_count,
        unrequested_matches=F.count_if(is_matched & ~is_requested),
        request_rate=safe_divide(request_count, trip_count),
        match_rate=safe_divide(match_count, request_count),
    )


def _flag_equals(column: str, value: str) -> Column:
    return F.col(column).eqNullSafe(value)

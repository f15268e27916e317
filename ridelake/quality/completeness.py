"""Checks for missing or double-counted trips: reporting gaps, daily volume anomalies and cross-feed duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.clock import to_date, month_start
from ridelake.functions.labels import base_code
from ridelake.models.services import Feeds, union_feeds
from ridelake.operators.frames import alias_columns, sum_or_zero, aggregate_by
from ridelake.operators.intervals import flag_near_matches
from ridelake.storage.scratch import materialize


def find_reporting_gaps(feeds: Feeds, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days in which an otherwise active base reported no pickups.

    Pickups outside their file's source month are ignored, so an outlier date cannot create a false gap.
    """
    if min_days < 1:
        raise ValueError("a gap has at least one day")
    days_df = union_feeds(feeds).select(
        "service_type",
        "source_month",
        "dispatching_base_num",
        to_date("pickup_datetime").alias("day"),
    )
    days_df = days_df.distinct().filter(month_start("day") == to_date("source_month"))
    active_days_df = days_df.withColumn(
        "base_code", base_code("dispatching_base_num")
    ).dropna(subset="base_code")
    previous_day = F.lag("day").over(
        Window.partitionBy("service_type", "base_code").orderBy("day")
    )
    gaps_df = active_days_df.select(
        "service_type",
        "base_code",
        *alias_columns(
            gap_start=F.date_add(previous_day, 1),
            gap_end=F.date_sub("day", 1),
            gap_days=F.datediff("day", previous_day) - 1,
        ),
    )
    return gaps_df.filter(F.col("gap_days") >= min_days)


def check_daily_volume(
    feeds: Feeds, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Compare each service's daily trip count with the median for that weekday over the previous four weeks."""
    group_keys = (
        "service_type",
        "source_month",
        to_date("pickup_datetime").alias("pickup_date"),
    )
    file_counts_df = materialize(
        aggregate_by(union_feeds(feeds), *group_keys, trips=F.count("*"))
    )
    date_range = F.sequence(
        F.min(to_date("source_month")), F.last_day(F.max(to_date("source_month")))
    )
    calendar_df = aggregate_by(
        file_counts_df, "service_type", pickup_date=F.explode(date_range)
    )
    counts_df = aggregate_by(
        file_counts_df, "service_type", "pickup_date", trip_count=F.sum("trips")
    )
    daily_df = calendar_df.join(
        counts_df, ["service_type", "pickup_date"], "left"
    ).fillna({"trip_count": 0})

    weekday_window = Window.partitionBy(
        "service_type", F.weekday("pickup_date")
    ).orderBy("pickup_date")
    prior_counts = F.sort_array(
        F.collect_list("trip_count").over(weekday_window.rowsBetween(-4, -1))
    )
    daily_df = daily_df.withColumn(
        "usual_trips",
        F.when(F.size(prior_counts) == 4, (prior_counts[1] + prior_counts[2]) / 2),
    )
    trip_count = F.col("trip_count")
    baseline = F.col("usual_trips")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(trip_count < min_ratio * baseline, "low")
        .when(trip_count > max_ratio * baseline, "high")
    )
    return daily_df.withColumn("verdict", status.otherwise("normal"))


def count_cross_feed_duplicates(
    fhv_df: DataFrame, hv_df: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count the fhv rows that the same base also reported in the high-volume feed, per file and base.

    Pickup and drop-off times are matched within a tolerance to allow for clock skew between the feeds.
    """
    time_columns = ("pickup_datetime", "dropoff_datetime")
    join_key = base_code("dispatching_base_num").alias("base_code")
    keyed_fhv_df = fhv_df.select("source_month", join_key, *time_columns).dropna(
        subset="base_code"
    )
    flagged_df = flag_near_matches(
        keyed_fhv_df,
        hv_df.select(join_key, *time_columns),
        "base_code",
        time_columns,
        tolerance_seconds,
    )
    return aggregate_by(
        flagged_df,
        "source_month",
        "base_code",
        fhv_rows=F.sum("copies"),
        double_reported=sum_or_zero(F.when(F.col("matched"), F.col("copies"))),
    )

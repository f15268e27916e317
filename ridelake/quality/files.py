"""Monthly file audits: column profiles, schema drift, late arrivals, trip durations and revision diffs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ridelake.functions.clock import to_date, month_index, seconds_between
from ridelake.functions.money import is_finite
from ridelake.models.services import Feeds, union_feeds
from ridelake.models.staging import filter_dispatched_trips
from ridelake.operators.frames import (
    create_local_dataframe,
    alias_columns,
    share_of_total,
    sum_or_zero,
    aggregate_by,
    union_all,
)
from ridelake.schemas import DOUBLE, HV, TEXT, Service
from ridelake.storage.raw_area import SAMPLE_MONTH

CITY_TIME_ZONE = "America/New_York"

_YEAR_SECONDS = 365 * 24 * 3600


def profile_columns(df: DataFrame, group_column: str = "source_month") -> DataFrame:
    """Count nulls, empty strings, non-finite numbers and exact distinct values for each column and group.

    Columns of the same type are read together and unpivoted. Equal values are aggregated map-side,
    and the shuffle key includes the value, so no group or column is skewed into a single task.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in df.drop(group_column).schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)

    def count_matching_values(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("cells")))

    def build_profile(data_type: DataType, columns: list[str]) -> DataFrame:
        unpivoted = df.select(
            group_column, F.posexplode(F.array(*columns)).alias("position", "value")
        )
        return aggregate_by(
            aggregate_by(unpivoted, *unpivoted.columns, cells=F.count("*")),
            group_column,
            "position",
            row_count=F.sum("cells"),
            null_count=count_matching_values(F.isnull("value")),
            empty_count=count_matching_values(
                F.col("value") == "" if data_type == TEXT else F.lit(False)
            ),
            non_finite_count=count_matching_values(
                ~is_finite("value") if data_type == DOUBLE else F.lit(False)
            ),
            distinct_count=F.count("value"),
            all_null=F.count("value") == 0,
        ).withColumn("position", F.lit(columns)[F.col("position")])

    profiles = union_all(
        build_profile(data_type, columns)
        for data_type, columns in columns_by_type.items()
    )
    return profiles.withColumnRenamed("position", "column_label")


def detect_schema_drift(
    file_columns: DataFrame, feeds: Feeds, sample_month: str = SAMPLE_MONTH
) -> DataFrame:
    """Return each file's ``added``, ``missing`` and ``retyped`` columns relative to the sample month's schema.

    ``filled_values`` is the number of non-null values affected. To compute it, only the trip columns
    that drift in at least one file are read.
    """
    join_keys = ["service_type", "source_month", "column_label"]
    sample_columns = file_columns.filter(F.col("source_month") == sample_month).drop(
        "source_month"
    )
    files = file_columns.select("service_type", "source_month").distinct()
    expected = files.join(
        sample_columns.withColumnRenamed("stored_type", "sample_type"), "service_type"
    )
    drift_type = (
        F.when(F.isnull("sample_type"), "added")
        .when(F.isnull("stored_type"), "missing")
        .when(F.col("sample_type") != F.col("stored_type"), "retyped")
    )
    joined = expected.join(file_columns, join_keys, "full")
    schema_diff = joined.select(
        *join_keys, drift_type.alias("drift"), "sample_type", "stored_type"
    ).dropna(subset="drift")

    drifted_columns = set(
        map(
            tuple,
            schema_diff.select("service_type", "column_label").distinct().collect(),
        )
    )
    non_null_counts = union_all(
        _count_non_null_values(
            service,
            df,
            [
                column
                for column in service.columns
                if (service.name, column) in drifted_columns
            ],
        )
        for service, df in feeds.items()
    )
    return schema_diff.join(non_null_counts, join_keys, "left").fillna(
        {"filled_values": 0}
    )


def summarize_late_arrivals(feeds: Feeds) -> DataFrame:
    """Count rows and distinct pickup dates per monthly file, grouped by how many months late they arrived."""
    file_keys = ("service_type", "source_month")
    daily_counts = aggregate_by(
        union_feeds(feeds),
        *file_keys,
        *alias_columns(pickup_date=to_date("pickup_datetime")),
        trips=F.count("*"),
    )
    lateness_counts = aggregate_by(
        daily_counts,
        *file_keys,
        *alias_columns(
            months_late=month_index("source_month") - month_index("pickup_date")
        ),
        trip_count=F.sum("trips"),
        pickup_dates=F.count("pickup_date"),
    )
    return lateness_counts.withColumn(
        "file_share", share_of_total("trip_count", *file_keys)
    )


def check_trip_durations(
    raw: DataFrame, time_zone: str = CITY_TIME_ZONE, tolerance_seconds: int = 60
) -> DataFrame:
    """Compare reported trip durations with pickup and drop-off timestamps, summarized per monthly file.

    Timestamps are in local time. A mismatch is classified as ``clock_change`` only if ``time_zone`` had a
    DST transition of the same size and direction during the trip. Other trips are classified as ``agree``,
    ``disagree``, or ``unknown`` if a value is missing.
    """
    duration_diff = seconds_between("pickup_datetime", "dropoff_datetime") - F.col(
        "trip_time"
    )
    abs_diff = F.abs(duration_diff)
    local_tz = F.lit(time_zone)
    utc = F.lit("UTC")
    start_utc = F.convert_timezone(local_tz, utc, "pickup_datetime")
    end_utc = start_utc + F.expr(
        f"make_dt_interval(0, 0, 0, if(trip_time BETWEEN 0 AND {_YEAR_SECONDS}, trip_time, NULL))"
    )
    dst_shift = seconds_between(
        *(F.convert_timezone(utc, local_tz, ts) for ts in (start_utc, end_utc))
    ) - F.col("trip_time")
    verdict = (
        F.when(abs_diff.isNull(), "unknown")
        .when(abs_diff <= tolerance_seconds, "agree")
        .when(F.abs(duration_diff - dst_shift) <= tolerance_seconds, "clock_change")
        .otherwise("disagree")
    )
    return aggregate_by(
        filter_dispatched_trips(raw),
        "source_month",
        verdict.alias("verdict"),
        trip_count=F.count("*"),
        pickup_dates=F.count_distinct(to_date("pickup_datetime")),
        largest_gap_seconds=F.max(abs_diff),
    )


def diff_revisions(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows per pickup date between consecutive revisions of each file.

    Files are compared as multisets by counting each full row on both sides, which avoids join fan-out
    on duplicates. Months that were not reissued are not read.
    """
    revisions: dict[str, list[int]] = {}
    for month, revision in sorted(
        reissues.select("source_month", "revision").distinct().collect()
    ):
        revisions.setdefault(month, [0]).append(revision)
    revision_pairs = create_local_dataframe(
        reissues.sparkSession,
        [
            (month, side, new)
            for month in revisions
            for old, new in pairwise(revisions[month])
            for side in (old, new)
        ],
        "source_month string, revision bigint, new_revision bigint",
    )
    superseded = originals.filter(F.col("source_month").isin(*revisions)).withColumn(
        "revision", F.lit(0)
    )
    is_new = F.col("revision") == F.col("new_revision")
    row_counts = aggregate_by(
        superseded.unionByName(reissues).join(
            revision_pairs, ["source_month", "revision"]
        ),
        "source_month",
        "new_revision",
        *HV.columns,
        before=F.count_if(~is_new),
        after=F.count_if(is_new),
    )
    unchanged_count = F.least("before", "after")
    return aggregate_by(
        row_counts,
        "source_month",
        *alias_columns(
            revision=F.col("new_revision"), pickup_date=to_date("pickup_datetime")
        ),
        unchanged_rows=F.sum(unchanged_count),
        added_rows=F.sum(F.col("after") - unchanged_count),
        removed_rows=F.sum(F.col("before") - unchanged_count),
    )


def _count_non_null_values(
    service: Service, df: DataFrame, columns: list[str]
) -> DataFrame:
    counts = F.map_from_arrays(F.lit(columns), F.array(*map(F.count, columns))).cast(
        "map<string,bigint>"
    )
    monthly_counts = aggregate_by(
        df, "source_month", service_type=F.lit(service.name), counts=counts
    )
    return monthly_counts.select(
        "service_type",
        "source_month",
        F.explode("counts").alias("column_label", "filled_values"),
    )

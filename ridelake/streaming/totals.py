"""Streaming jobs that maintain aggregate tables. Each call processes all available files and returns the table.

No job sets a watermark: rows arrive months late, and a single pickup dated decades in the future would
advance it past all other data. Stateful jobs keep at most one state entry per file and date and write absolute
totals, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.clock import month_start
from ridelake.models.services import trip_and_fare_measures
from ridelake.models.staging import VALID_TRIP_FILTER
from ridelake.operators.frames import aggregate_by
from ridelake.quality.staging import count_failures_per_file
from ridelake.reports.demand import aggregate_hourly_zone_demand
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    merge_into,
    read_or_empty,
    overwrite_table,
    with_pickup_date,
)
from ridelake.streaming.arrivals import IncrementalFileSource

# Column pruning does not propagate from foreachBatch to the source scan, so select these columns up front.
_DEMAND_COLUMNS = (
    "dispatching_base_num",
    "pickup_datetime",
    "pulocationid",
    "base_passenger_fare",
)


def update_hourly_demand(arrivals: IncrementalFileSource, target: str) -> DataFrame:
    """Upsert trip counts and fare totals per pickup zone and hour.

    The target table is the only state. Each batch adds its totals to the affected month partitions, and each row
    records the last batch ID applied, making replays idempotent. The table is therefore tied to a single
    checkpoint, and writes from any other are rejected.
    """

    def sum_idempotently(measure: str) -> Column:
        is_replay = F.expr(
            "max(batch_id) FILTER (WHERE NOT is_change) >= max(batch_id) FILTER (WHERE is_change)"
        )
        return F.when(
            is_replay, F.sum(F.when(~F.col("is_change"), F.col(measure)))
        ).otherwise(F.sum(measure))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.claim(target)
        extra_columns = {
            "month_start": month_start("hour_start"),
            "batch_id": F.lit(batch_id).cast("long"),
        }
        merge_exprs = {
            measure: sum_idempotently(measure)
            for measure in ("trip_count", "fare_total")
        } | {"batch_id": F.max("batch_id")}
        increments_df = aggregate_hourly_zone_demand(batch_df).withColumns(
            extra_columns
        )
        merge_into(
            increments_df,
            target,
            "month_start",
            ["pulocationid", "hour_start"],
            **merge_exprs,
        )

    arrivals.drain(
        arrivals.trips().select(*_DEMAND_COLUMNS).writeStream.foreachBatch(upsert_batch)
    )
    schema = aggregate_hourly_zone_demand(arrivals.trips()).schema
    return read_or_empty(arrivals.spark, target, schema).select(*schema.names)


def update_revision_totals(arrivals: IncrementalFileSource, target: str) -> DataFrame:
    """Update daily trip counts and fare totals using only the highest revision seen for each month.

    The streaming state holds totals per file and date, and the target is rebuilt from it after each batch.
    Files can therefore arrive out of order or in parts, and dates left empty by a correction are removed.
    """
    # Keep invalid trips in the state: a revision with only invalid rows still supersedes earlier ones.
    flagged_df = with_pickup_date(arrivals.revisions()).withColumn(
        "is_trip", F.expr(VALID_TRIP_FILTER)
    )
    totals_df = aggregate_by(
        flagged_df,
        "source_month",
        "revision",
        PICKUP_DATE,
        "is_trip",
        **trip_and_fare_measures(),
    )
    return _maintain_aggregate_table(arrivals, totals_df, _sum_latest_revisions, target)


def update_test_status(
    arrivals: IncrementalFileSource, zones: DataFrame, target: str
) -> DataFrame:
    """Run the staging tests on new rows and update the status per monthly file. Warnings do not fail the job."""
    return _maintain_aggregate_table(
        arrivals,
        count_failures_per_file(arrivals.trips(), zones),
        lambda df: df,
        target,
    )


def _sum_latest_revisions(files: DataFrame) -> DataFrame:
    latest_revision = F.max("revision").over(Window.partitionBy("source_month"))
    latest_df = files.withColumn(
        "in_force", F.col("revision") == latest_revision
    ).filter("in_force AND is_trip")
    return aggregate_by(
        latest_df,
        PICKUP_DATE,
        trip_count=F.sum("trip_count"),
        fare_total=F.sum("fare_total"),
    )


def _maintain_aggregate_table(
    arrivals: IncrementalFileSource,
    totals_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
) -> DataFrame:
    """Apply ``transform`` to a streaming aggregate and overwrite a small target table after each batch."""
    writer = totals_df.writeStream.outputMode("complete")
    arrivals.drain(
        writer.foreachBatch(
            lambda batch_df, _batch_id: overwrite_table(transform(batch_df), target)
        )
    )
    return read_or_empty(arrivals.spark, target, transform(totals_df).schema)

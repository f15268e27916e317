"""Append-only streaming jobs. Each call processes all available files and then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import is_in_dates
from ridelake.models.fact import trip_fact
from ridelake.models.staging import staged_trips
from ridelake.operators.checksums import row_hash
from ridelake.operators.duplicates import subtract_distinct
from ridelake.schemas import HV, LONG, build_schema
from ridelake.storage import filesystem
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    append_by_date,
    distinct_dates,
    rebalance,
    read_date_partitioned,
    with_pickup_date,
)
from ridelake.storage.scratch import temporary_tables
from ridelake.streaming.arrivals import IncrementalFileSource


def ingest(arrivals: IncrementalFileSource, target: str) -> None:
    """Append newly landed rows, unchanged, to a table partitioned by pickup date.

    The file sink's metadata log gives exactly-once semantics across restarts. It also hides files from
    other writers, so this job must be the target's only writer.
    """
    writer = rebalance(
        with_pickup_date(arrivals.trips()), PICKUP_DATE
    ).writeStream.format("parquet")
    arrivals.drain(writer.partitionBy(PICKUP_DATE).option("path", target))


def append_trip_fact(
    arrivals: IncrementalFileSource, zones: DataFrame, target: str
) -> None:
    """Clean and zone-enrich newly landed trips using the batch models, and append them exactly once."""
    writer = trip_fact(staged_trips(arrivals.trips()), zones).writeStream.format(
        "parquet"
    )
    arrivals.drain(writer.option("path", target))


def append_deduplicated_trips(arrivals: IncrementalFileSource, target: str) -> None:
    """Append only rows not already in the target, regardless of how late a duplicate arrives.

    No watermark could bound the ``dropDuplicates`` state here, so batches are deduplicated against the target.
    Each batch scans only the stored ``row_hash`` column in its own date partitions, then compares full rows
    only in files with a hash match. Replaying a batch is idempotent because its rows are already present.
    """

    def append_new_rows(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_tables() as materialize_temp:
            incoming_df = materialize_temp(
                with_pickup_date(batch_df.withColumn("row_hash", row_hash(HV.columns)))
            )
            target_df = read_date_partitioned(
                batch_df.sparkSession, target, build_schema(HV.schema, row_hash=LONG)
            )
            target_df = target_df.withColumn("file", F.col("_metadata.file_path"))
            hashes_df = target_df.filter(
                is_in_dates(PICKUP_DATE, distinct_dates(incoming_df))
            ).select("row_hash", "file")
            matches_df = materialize_temp(
                hashes_df.join(
                    incoming_df.select("row_hash").distinct(), "row_hash", "left_semi"
                )
            )
            files = [file for (file,) in matches_df.select("file").distinct().collect()]
            candidates_df = (
                target_df.filter(F.col("file").isin(files))
                .join(matches_df, "row_hash", "left_semi")
                .drop("file")
            )
            append_by_date(subtract_distinct(incoming_df, candidates_df), target)

    filesystem.make_folder(arrivals.spark, target)
    arrivals.drain(
        arrivals.trips().select(*HV.columns).writeStream.foreachBatch(append_new_rows)
    )

"""Appends, partition overwrites and safe rewrites for path-based partitioned Parquet tables.

Each partition supports one writer at a time. Appends and rewrites require exclusive access to the table.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.clock import to_date, is_in_dates
from ridelake.operators.frames import create_local_dataframe, aggregate_by
from ridelake.schemas import DATE, build_schema
from ridelake.session import run_concurrently
from ridelake.storage import filesystem
from ridelake.storage.formats import FileFormat, resolve_table_format
from ridelake.storage.swap import (
    recover_rewrites,
    archive_folders,
    staging_folder,
    find_interrupted_rewrites,
    promote_staged_folders,
)

PICKUP_DATE = "pickup_date"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH_ROWS_PER_CORE = 250_000


def with_pickup_date(rows: DataFrame, pickup: str = "pickup_datetime") -> DataFrame:
    """Add the ``pickup_date`` partition column."""
    return rows.withColumn(PICKUP_DATE, to_date(pickup))


def rebalance(rows: DataFrame, *columns: str) -> DataFrame:
    """Colocate rows by ``columns`` so that each partition is written as a few large files.

    Unlike ``repartition``, a rebalance lets adaptive query execution split a skewed partition, such as a
    placeholder date, across many tasks.
    """
    return rows.hint("rebalance", *columns)


def distinct_dates(rows: DataFrame, column: str = PICKUP_DATE) -> list[date | None]:
    """Collect the distinct values of a date column. The result size is bounded by the date range, not the row count."""
    return [day for (day,) in rows.select(column).distinct().collect()]


def read_date_partitioned(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Read a table partitioned by pickup date, where ``schema`` is the schema of its data files."""
    return read_or_empty(spark, table, build_schema(schema, pickup_date=DATE))


def read_or_empty(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    if not filesystem.exists(spark, table):
        return create_local_dataframe(spark, [], schema)
    return resolve_table_format(spark, table).read(spark, table, schema)


def overwrite_table(
    rows: DataFrame, table: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a table with ``rows`` and return the written table. A failed write leaves it unchanged.

    Raises ``FileExistsError`` if the path contains anything other than a table with the same layout, so that
    a mistyped target does not replace unrelated files.
    """
    spark = rows.sparkSession
    parent, name = _validate_overwrite_target(spark, table, partition_by)
    with staging_folder(spark, parent) as staging:
        rows.write.parquet(f"{staging}/{name}", partitionBy=partition_by)
        promote_staged_folders(spark, staging, parent, [name])
    return spark.read.schema(rows.schema).parquet(table)


def split_and_overwrite_tables(
    rows: DataFrame, column: str, main_value: str, table: str, side_table: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite two tables in a single pass over ``rows`` and return both. A failed write changes neither.

    Rows whose string ``column`` equals ``main_value`` are written once, to ``table``, without that column.
    ``main_value`` must not need escaping in a partition path. The remaining rows are expected to be few and are
    copied to ``side_table``, which may be on another file system.
    """
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    parent, name = _validate_overwrite_target(spark, table)
    _validate_overwrite_target(spark, side_table)
    with staging_folder(spark, parent) as staging:
        partitions_path = f"{staging}/parts"
        ready_path = f"{staging}/ready"
        rows.write.parquet(partitions_path, partitionBy=column)
        if filesystem.exists(spark, f"{partitions_path}/{column}={main_value}"):
            filesystem.move(
                spark,
                f"{partitions_path}/{column}={main_value}",
                f"{ready_path}/{name}",
            )
        else:
            create_local_dataframe(spark, [], schema).write.parquet(
                f"{ready_path}/{name}"
            )
        side_df = overwrite_table(
            spark.read.schema(rows.schema).parquet(partitions_path), side_table
        )
        promote_staged_folders(spark, ready_path, parent, [name])
    return spark.read.schema(schema).parquet(table), side_df


def append_by_date(
    rows: DataFrame, table: str, storage: FileFormat | None = None
) -> None:
    """Append rows with a ``pickup_date`` column to a date-partitioned table, without deduplicating."""
    spark = rows.sparkSession
    if find_interrupted_rewrites(spark, table):
        raise RuntimeError(
            f"a rewrite of {table} was stopped; run it again before appending"
        )
    storage = resolve_table_format(spark, table, storage)
    writer = rebalance(rows, PICKUP_DATE).write.mode("append").partitionBy(PICKUP_DATE)
    # Appends with the same attempt ID share a temp folder. Randomize it to avoid committing a killed job's files.
    storage.write(
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)),
        table,
    )
    storage.record_for(spark, table)


def partition_overwriter(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a dynamic overwrite writer that replaces only the partitions in ``rows``, after all files are written."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def replace_dates(
    source: DataFrame,
    table: str,
    dates: Collection[date | None],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    stored_by_date: bool = False,
) -> None:
    """Overwrite the given pickup date partitions from ``source``. Partitions with no source rows are archived.

    ``transform`` maps each source row to a table row. It runs after the shuffle, which is cheaper if it widens
    rows. The shuffle is skipped if the source is ``stored_by_date``. The source must be a different table, so that
    an interrupted call can be retried.
    """
    if not dates:
        return
    spark = source.sparkSession
    rows = source.filter(is_in_dates(PICKUP_DATE, dates))
    recover_rewrites(spark, table)
    row_counts = dict(rows.groupBy(PICKUP_DATE).count().collect())
    storage = resolve_table_format(spark, table)
    batches = (
        _split_into_date_batches(source, row_counts)
        if stored_by_date
        else [rebalance(rows, PICKUP_DATE)]
    )
    run_concurrently(
        spark,
        lambda batch: storage.write(
            partition_overwriter(transform(batch), PICKUP_DATE), table
        ),
        batches,
    )
    archive_folders(
        spark,
        table,
        [_date_partition_name(day) for day in dates if day not in row_counts],
    )


def overwrite_source_months(
    source: DataFrame,
    table: str,
    months: Collection[str],
    dates: Collection[date | None],
    transform: Callable[[DataFrame], DataFrame],
) -> list[date | None]:
    """Overwrite the rows of the given source months in the given date partitions, preserving other months' rows.

    ``source`` is stored by ``source_month`` and date, and is not shuffled. Files in each date partition are
    prefixed with their source month, so a few late-arriving rows add a small file instead of forcing a partition
    rewrite. An interrupted call is recovered by any later call that covers its months and dates.

    Returns the dates that must be handled by :func:`replace_dates`: those with no remaining rows, and those whose
    file name prefixes do not match the other source months present on that date.
    """
    spark = source.sparkSession
    row_counts = {day: {} for day in dates}
    recover_rewrites(spark, table)
    counts_df = (
        source.filter(is_in_dates(PICKUP_DATE, dates))
        .groupBy(PICKUP_DATE, "source_month")
        .count()
    )
    for day, month, row_count in counts_df.collect():
        row_counts[day][month] = row_count

    fallback_dates, stale_files = [], []
    for day in dates:
        files = filesystem.list_visible_entries(
            spark, f"{table}/{_date_partition_name(day)}"
        )
        file_months = {
            file.segment(): file.segment().partition("_")[0] for file in files
        }
        if row_counts[day] and (row_counts[day].keys() ^ file_months.values()).issubset(
            months
        ):
            stale_files += [
                f"{_date_partition_name(day)}/{name}"
                for name, month in file_months.items()
                if month in months
            ]
        else:
            fallback_dates.append(day)
            del row_counts[day]

    storage = resolve_table_format(spark, table)
    writers = {}
    for month in months:
        daily_counts = {
            day: by_month[month]
            for day, by_month in row_counts.items()
            if month in by_month
        }
        for i, batch in enumerate(
            _split_into_date_batches(
                source.filter(F.col("source_month") == month), daily_counts
            )
        ):
            writers[f"{month}/{i}"] = transform(batch).write.partitionBy(PICKUP_DATE)
    with staging_folder(spark, table) as staging:
        run_concurrently(
            spark,
            lambda name: storage.write(writers[name], f"{staging}/{name}"),
            writers,
        )
        archive_folders(spark, table, stale_files)
        for file in filesystem.glob(spark, f"{staging}/*/*/{PICKUP_DATE}=*/[^_.]*"):
            filesystem.move(
                spark,
                file.path,
                f"{table}/{file.segment(1)}/{file.segment(3)}_{file.segment()}",
            )
    return fallback_dates


def merge_into(
    updates: DataFrame,
    table: str,
    period: str,
    keys: Sequence[str],
    /,
    **merge_exprs: Column,
) -> None:
    """Upsert ``updates`` into an aggregate table with one row per ``period`` and ``keys``.

    The table is partitioned by the date column ``period``, and only the partitions affected by ``updates``
    are read and rewritten. Each of ``merge_exprs`` aggregates a key's existing and incoming rows, which are
    distinguished by ``is_change``. The merge is idempotent if these aggregations are.

    Spark replaces a partition by deleting it and renaming the new one, so a crash in between would lose the only
    copy of its rows. The merged rows are therefore written to a hidden journal first and published from there.
    """
    spark = updates.sparkSession
    recover_merges(spark, table, period)
    updates.persist()
    try:
        if not (affected_dates := distinct_dates(updates, period)):
            return
        existing = read_or_empty(spark, table, updates.schema).filter(
            is_in_dates(period, affected_dates)
        )
        combined = existing.withColumn("is_change", F.lit(False)).unionByName(
            updates.withColumn("is_change", F.lit(True))
        )
        merged = aggregate_by(combined, period, *keys, **merge_exprs)
        journal = f"{table}/_journal/{uuid.uuid4().hex}"
        merged.write.parquet(journal)
    finally:
        updates.unpersist()
    filesystem.touch(spark, f"{journal}/_COMPLETE")
    _publish_journal(spark.read.schema(merged.schema).parquet(journal), table, period)
    # Delete the marker first so that a partially deleted journal is never replayed.
    for path in (f"{journal}/_COMPLETE", journal):
        fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def recover_merges(spark: SparkSession, table: str, period: str) -> None:
    """Replay journals left by an interrupted :func:`merge_into`. Each is marked published and kept for inspection."""
    for marker in filesystem.glob(spark, f"{table}/_journal/*/_COMPLETE"):
        journal = marker.path.rpartition("/")[0]
        if not filesystem.exists(spark, f"{journal}/_PUBLISHED"):
            _publish_journal(spark.read.parquet(journal), table, period)
            filesystem.touch(spark, f"{journal}/_PUBLISHED")


def _date_partition_name(day: date | None) -> str:
    return f"{PICKUP_DATE}={day or _NULL_PARTITION}"


def _split_into_date_batches(
    source: DataFrame, row_counts: Mapping[date | None, int]
) -> list[DataFrame]:
    """Group the dates in ``row_counts`` into batches by size, each to be written by a separate job.

    A partitioned write sorts each task's input, and Spark packs more files into each task as the scan grows.
    Limiting the scan size keeps that sort from spilling.
    """
    rows_per_batch = (
        _BATCH_ROWS_PER_CORE * source.sparkSession.sparkContext.defaultParallelism
    )
    batches, cumulative_rows = {}, 0
    for day in sorted(row_counts, key=row_counts.get, reverse=True):
        batches.setdefault(cumulative_rows // rows_per_batch, []).append(day)
        cumulative_rows += row_counts[day]
    return [source.filter(is_in_dates(PICKUP_DATE, days)) for days in batches.values()]


def _validate_overwrite_target(
    spark: SparkSession, table: str, partition_by: str | None = None
) -> tuple[str, str]:
    """Check that a path is unused or contains a table with the same layout, and return its parent and name."""
    expected_prefix = f"{partition_by}=" if partition_by else "part-"
    names = [entry.segment() for entry in filesystem.list_visible_entries(spark, table)]
    if filesystem.is_file(spark, table) or not all(
        name.startswith(expected_prefix) for name in names
    ):
        raise FileExistsError(f"{table} holds something other than an earlier result")
    parent, _, name = filesystem.qualify_path(spark, table).rpartition("/")
    return parent, name


def _publish_journal(journal_df: DataFrame, table: str, period: str) -> None:
    partition_overwriter(rebalance(journal_df, period), period).parquet(table)

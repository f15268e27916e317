"""Physical layout of trip tables: small-file compaction and bucketing by dispatching base."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.clock import is_in_dates
from ridelake.operators.frames import alias_columns, aggregate_by
from ridelake.session import run_concurrently
from ridelake.storage import filesystem
from ridelake.storage.formats import PARQUET, resolve_table_format
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    distinct_dates,
    read_date_partitioned,
)
from ridelake.storage.scratch import temporary_tables
from ridelake.storage.swap import recover_rewrites, rewrite_partitions
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000
TRIPS_BY_BASE = "trips_by_base"


def compact_table(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE
) -> list[date | None]:
    """Compact each pickup date partition into the fewest files of at most ``rows_per_file`` rows.

    Skips partitions that are already compact and returns the rewritten dates. Each row is assigned an output
    file from its index in its source file and the row counts of the preceding files. This avoids a sort and
    lets a large partition be written by as many tasks as it has output files. An interrupted run is safe to
    retry. Months of the cumulative table are compacted separately, so each can still be replaced as a unit.
    """
    if rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    if resolve_table_format(spark, table).name != PARQUET.name:
        raise ValueError(f"{table} is not stored as Parquet")
    folders = [
        f"{table}/source_month={month}" for month in TripTable(spark, table).revisions()
    ] or [table]
    return list(
        set().union(
            *run_concurrently(
                spark, lambda folder: _compact(spark, folder, rows_per_file), folders
            )
        )
    )


def cluster_trips(
    warehouse: Warehouse,
    trips: DataFrame,
    table: str = TRIPS_BY_BASE,
    key: str = "dispatching_base_num",
    buckets: int = 50,
) -> DataFrame:
    """Save trips as a named table bucketed by base, so a query for one base scans only one bucket."""
    warehouse.replace_bucketed_table(table, trips, key, buckets)
    return warehouse.table(table)


def _compact(spark: SparkSession, table: str, rows_per_file: int) -> list[date | None]:
    recover_rewrites(spark, table)
    table_df = _read_for_compaction(spark, table)
    indexed = table_df.select("*", "_metadata.file_path", "_metadata.row_index")
    with temporary_tables() as materialize_temp:
        files = materialize_temp(_find_files_to_compact(indexed, rows_per_file))
        if dates := distinct_dates(files):
            joined = indexed.filter(is_in_dates(PICKUP_DATE, dates)).join(
                files.drop(PICKUP_DATE), "file_path"
            )
            repartitioned = joined.repartition(
                PICKUP_DATE, F.expr(f"(rows_before + row_index) div {rows_per_file}")
            )
            writer = repartitioned.select(*table_df.columns).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            rewrite_partitions(spark, table, writer.partitionBy(PICKUP_DATE).parquet)
    return dates


def _read_for_compaction(spark: SparkSession, table: str) -> DataFrame:
    """Check that the table is safe to rewrite, then read it with the merged schema of all its files."""
    folders = [
        entry.segment() for entry in filesystem.list_visible_entries(spark, table)
    ]
    if not all(
        name.startswith(f"{PICKUP_DATE}=") for name in folders
    ) or filesystem.glob(spark, f"{table}/*=*/*=*"):
        raise ValueError(f"{table} is not partitioned by {PICKUP_DATE} alone")
    if filesystem.exists(spark, f"{table}/_spark_metadata"):
        raise ValueError(
            f"{table} belongs to a stream, whose log would go on naming the old files"
        )
    schema = spark.read.option("mergeSchema", True).parquet(table).schema
    return read_date_partitioned(
        spark,
        table,
        StructType([field for field in schema if field.name != PICKUP_DATE]),
    )


def _find_files_to_compact(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the files of partitions needing compaction, each with its offset in the partition as ``rows_before``."""
    files = aggregate_by(df, PICKUP_DATE, "file_path", file_rows=F.count("*"))
    date_window = Window.partitionBy(PICKUP_DATE)
    target_file_count = F.ceil(F.sum("file_rows").over(date_window) / rows_per_file)
    files = files.select(
        PICKUP_DATE,
        "file_path",
        *alias_columns(
            rows_before=F.sum("file_rows").over(date_window.orderBy("file_path"))
            - F.col("file_rows"),
            too_many=F.count("*").over(date_window) > target_file_count,
            too_large=F.max("file_rows").over(date_window) > rows_per_file,
        ),
    )
    return files.filter(F.col("too_many") | F.col("too_large")).drop(
        "too_many", "too_large"
    )

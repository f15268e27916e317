"""Convert CSV exports and Parquet files with schema drift to Parquet with a consistent schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import YELLOW, YELLOW_CSV, ZONE_LOOKUP, Service, build_schema
from ridelake.session import run_concurrently
from ridelake.sources.csv import (
    CsvScan,
    read_csv_by_header,
    read_csv_by_position,
    read_csv_inferred,
)
from ridelake.storage.partitioned import read_or_empty, overwrite_table
from ridelake.storage.raw_area import RAW_PARTITION_SCHEMA, RawArea

log = logging.getLogger(__name__)


def csv_to_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert any well-formed CSV file with a header to Parquet, inferring its schema."""
    return overwrite_table(read_csv_inferred(spark, source), target)


def convert_zone_file(spark: SparkSession, source: str, raw_root: str) -> DataFrame:
    """Convert the published zone lookup from CSV to typed Parquet in the raw area.

    Valid rows are written to ``zone_lookup``. Malformed lines go to ``zone_lookup_rejected``, with a warning.
    """
    zones, malformed = read_csv_by_position(spark, source, ZONE_LOOKUP)
    rejected = overwrite_table(malformed, f"{raw_root}/zone_lookup_rejected")
    if rejected_count := rejected.count():
        log.warning(
            "%s has %d malformed lines; see %s/zone_lookup_rejected",
            source,
            rejected_count,
            raw_root,
        )
    return overwrite_table(zones, f"{raw_root}/zone_lookup")


def convert_trip_files(spark: SparkSession, folder: str, target: str) -> CsvScan:
    """Convert a folder of yellow taxi CSV files with differing headers to typed Parquet.

    The input is parsed once. Valid rows are written to ``<target>/lines/status=accepted``, all other data
    lines to ``<target>/rejected_lines``, and rejected files are listed in ``<target>/rejected_files``.
    """
    scan = read_csv_by_header(spark, folder, YELLOW_CSV, required=YELLOW.pickup)
    stored_scan = CsvScan(
        lines=overwrite_table(scan.lines, f"{target}/lines", partition_by="status"),
        rejected_files=overwrite_table(scan.rejected_files, f"{target}/rejected_files"),
    )
    overwrite_table(stored_scan.rejected_lines, f"{target}/rejected_lines")
    if rejected_count := stored_scan.rejected_files.count():
        log.warning(
            "%d files in %s were rejected; see %s/rejected_files",
            rejected_count,
            folder,
            target,
        )
    return stored_scan


def conform_service(
    spark: SparkSession, service: Service, raw_root: str, target_root: str
) -> DataFrame:
    """Rewrite a service's raw months as one dataset with a single schema.

    Each file is read with its own schema, so columns whose types drift are preserved. The output
    has the same layout as the raw area, so any job that takes a raw root can read it instead.
    """
    raw_area = RawArea(spark, raw_root)
    target_area = RawArea(spark, target_root)
    months = raw_area.months(service)
    monthly_dfs = run_concurrently(
        spark, lambda month: raw_area.read_month(service, month), months
    )
    target_area.put_months(service, dict(zip(months, monthly_dfs, strict=True)))
    return read_or_empty(
        spark,
        target_area.service_folder(service),
        build_schema(service.schema, RAW_PARTITION_SCHEMA),
    )

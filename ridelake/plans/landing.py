"""Ingest published files into the raw area without transformation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from ridelake.periods import MONTH_PATTERN, data_month, month_range
from ridelake.schemas import HV, Service
from ridelake.session import run_concurrently
from ridelake.sources.parquet import read_with_merged_schema
from ridelake.sources.published import read_published, read_revision
from ridelake.storage import filesystem
from ridelake.storage.raw_area import RawArea

PUBLICATION_LAG = 2


def land_scheduled_month(
    spark: SparkSession,
    logical_date: date,
    source: str,
    raw_root: str,
    lag: int = PUBLICATION_LAG,
) -> str:
    """Land the high-volume file that is due on a logical date, and return its month.

    A rerun overwrites only that month.
    """
    month = data_month(logical_date, lag)
    land_months(spark, HV, [month], source, raw_root)
    return month


def land_month_range(
    spark: SparkSession,
    service: Service,
    first: str,
    last: str,
    source: str,
    raw_root: str,
) -> None:
    """Land a service's files for the months from ``first`` to ``last``, inclusive."""
    land_months(spark, service, month_range(first, last), source, raw_root)


def land_months(
    spark: SparkSession,
    service: Service,
    months: Sequence[str],
    source: str,
    raw_root: str,
) -> None:
    """Land a service's files for the given months, preserving each file's schema.

    No month is committed until all are written, so nothing lands if a file is missing or unreadable. A month
    already landed with the same content keeps its existing files.
    """
    RawArea(spark, raw_root).put_months(service, read_published(spark, source, months))


def land_correction(
    spark: SparkSession, path: str, month: str, revision: int, raw_root: str
) -> None:
    """Land a corrected high-volume file under its revision, alongside the month's original.

    Revisions are immutable, so an existing one is skipped; rewriting it would make a stream count it twice.
    """
    RawArea(spark, raw_root).put_correction(
        month, revision, read_revision(spark, path, month, revision)
    )


def sort_loose_files(
    spark: SparkSession, folder: str, pattern: str, service: Service, raw_root: str
) -> list[str]:
    """Copy Parquet files matching a glob pattern into a service's raw folder, and return their months.

    The month is parsed from the file name, never from pickup times. All files for a month together
    overwrite that month, so reruns are idempotent. Source files are left in place.
    """
    paths_by_month: dict[str, list[str]] = {}
    for file in filesystem.glob(spark, f"{folder}/{pattern}"):
        month_match = re.search(MONTH_PATTERN, file.segment())
        if month_match is None:
            raise ValueError(f"no yyyy-MM month in the name of {file.path}")
        paths_by_month.setdefault(month_match.group(), []).append(file.path)
    monthly_dfs = run_concurrently(
        spark,
        lambda paths: read_with_merged_schema(spark, *paths),
        paths_by_month.values(),
    )
    RawArea(spark, raw_root).put_months(
        service, dict(zip(paths_by_month, monthly_dfs, strict=True))
    )
    return sorted(paths_by_month)

"""Readers for the monthly files published upstream.

A *source* is one of two kinds of path:

* a template with ``{month}`` and optionally ``{year}``, such as ``/published/{year}/hv_{month}.parquet``;
* a consolidated Parquet table whose ``source_month`` column identifies each row's source file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.periods import MONTH_PATTERN, validate_month
from ridelake.schemas import SOURCE_MONTH
from ridelake.session import run_concurrently
from ridelake.sources.dataset import list_source_months
from ridelake.sources.parquet import read_with_merged_schema
from ridelake.storage import filesystem


def list_published_months(spark: SparkSession, source: str) -> list[str]:
    """List the months available in a source in ascending order."""
    if "{month}" not in source:
        return list_source_months(spark.read.schema(SOURCE_MONTH).parquet(source))
    template = filesystem.qualify_path(spark, source)
    pattern = template.format(
        month="[0-9][0-9][0-9][0-9]-[0-9][0-9]", year="[0-9][0-9][0-9][0-9]"
    )
    return sorted(
        {
            month
            for entry in filesystem.glob(spark, pattern)
            for month in re.findall(f"(?=({MONTH_PATTERN}))", entry.path)
            if _format_file_path(template, month) == entry.path
        }
    )


def read_published(
    spark: SparkSession, source: str, months: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the given months into one DataFrame each, preserving their source schemas.

    A missing or empty month raises ``FileNotFoundError``. A non-Parquet file, such as a saved
    error page, also fails the read rather than being skipped.
    """
    months = [validate_month(month) for month in months]
    if "{month}" in source:
        dfs = run_concurrently(
            spark,
            lambda month: _read_published_file(spark, _format_file_path(source, month)),
            months,
        )
        return dict(zip(months, dfs, strict=True))
    df = read_with_merged_schema(spark, source)
    source_month = F.col("source_month")
    if missing_months := set(months).difference(
        list_source_months(df.filter(source_month.isin(months)))
    ):
        raise FileNotFoundError(
            f"{source} has no rows for {', '.join(sorted(missing_months))}"
        )
    return {
        month: df.filter(source_month == month).drop("source_month") for month in months
    }


def read_revision(
    spark: SparkSession, source: str, month: str, revision: int
) -> DataFrame:
    """Read one original or corrected file. ``source`` may also be a file path or a table with a ``revision`` column."""
    df = _read_published_file(spark, _format_file_path(source, validate_month(month)))
    filters = {
        name: value
        for name, value in (("source_month", month), ("revision", revision))
        if name in df.columns
    }
    for name, value in filters.items():
        df = df.filter(F.col(name) == value).drop(name)
    if filters and df.isEmpty():
        raise FileNotFoundError(
            f"{source} has no rows for revision {revision} of {month}"
        )
    return df


def _read_published_file(spark: SparkSession, path: str) -> DataFrame:
    if (
        not filesystem.exists(spark, path)
        or (df := read_with_merged_schema(spark, path)).isEmpty()
    ):
        raise FileNotFoundError(f"{path} is missing or has no rows")
    return df


def _format_file_path(template: str, month: str) -> str:
    return template.format(month=month, year=month[:4])

"""Data quality tests. Each test has a name, a severity and a DataFrame of failing rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import alias_columns, aggregate_by, union_all

log = logging.getLogger(__name__)


class DataTestError(RuntimeError):
    """Raised when a test with severity ``error`` has failing rows."""


@dataclass(frozen=True)
class DataTest:
    """A data quality test. Failures are reported at ``warn`` severity and fail the job at ``error`` severity."""

    name: str
    failing_rows: DataFrame
    severity: Literal["warn", "error"] = "warn"


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values in ``column``, each with its ``row_count``."""
    counts_df = aggregate_by(df, column, row_count=F.count(column))
    return counts_df.filter(F.col("row_count") > 1)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(F.isnull(column))


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no matching ``parent_key`` in ``parent_df``."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias("parent_key"))
    return df.filter(F.isnotnull(column)).join(
        parent_keys_df, F.col(column) == F.col("parent_key"), "left_anti"
    )


def build_quality_report(tests: Iterable[DataTest]) -> DataFrame:
    """Return one row per test with its ``failures`` and ``test_status`` (``pass``, or its severity if it failed)."""
    return union_all(
        build_report_from_counts(
            test.failing_rows.select(F.count("*").alias(test.name)),
            {test.name: test.severity},
        )
        for test in tests
    )


def build_report_from_counts(
    failure_counts_df: DataFrame, severities: Mapping[str, str]
) -> DataFrame:
    """Build the same report as :func:`build_quality_report` from one row with a failure count column per test."""
    result_structs = (
        F.struct(
            *alias_columns(
                test_name=F.lit(name),
                severity=F.lit(severities[name]),
                failures=F.col(name),
            )
        )
        for name in failure_counts_df.columns
    )
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return failure_counts_df.select(F.inline(F.array(*result_structs))).withColumn(
        "test_status", status
    )


def enforce_test_results(report_df: DataFrame) -> None:
    """Log the failed tests in a report and raise :class:`DataTestError` if any has severity ``error``."""
    failed_tests = report_df.filter(F.col("test_status") != "pass").collect()
    for test in failed_tests:
        log.warning(
            "data test %s (%s): %d failures",
            test.test_name,
            test.severity,
            test.failures,
        )
    if errors := [
        test.test_name for test in failed_tests if test.test_status == "error"
    ]:
        raise DataTestError(f"failed data tests: {', '.join(errors)}")

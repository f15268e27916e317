"""Helpers for building test data and comparing results."""

from __future__ import annotations

import inspect
import math
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.operators.frames import create_local_dataframe
from ridelake.schemas import HV, SOURCE_MONTH, ZONE_LOOKUP, build_schema
from ridelake.session import override_conf

HV_ROW_SCHEMA = build_schema(SOURCE_MONTH, HV.schema)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(pickup: str | None = "2019-01-15 12:00", **overrides) -> dict:
    """Build a synthetic high-volume trip record with typical defaults and optional overrides."""
    pickup_time = at(pickup) if pickup else None
    row = {
        "source_month": "2019-01",
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B00001",
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time and pickup_time + timedelta(minutes=10),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.0,
        "trip_time": 600,
        "base_passenger_fare": 10.0,
    }
    return row | overrides


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = HV_ROW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_zone_lookup(spark: SparkSession) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(1, "North", "Harbour", "Boro Zone"), (2, "South", "Airfield", "Airports")],
        ZONE_LOOKUP,
    )


def write_file(
    path: Path, rows: list[dict] | pa.Table, schema: StructType = HV.schema
) -> str:
    """Write a single Parquet file that mimics an upstream source file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, schema), path
    )
    return str(path)


def write_error_page(path: Path) -> None:
    """Simulate a failed download by writing an HTML error page to a data file path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("<html><body>404 Not Found</body></html>")


def corrupt_parquet_pages(path: Path | str) -> None:
    """Corrupt the first pages of a Parquet file so that it opens but fails when its data is read."""
    with open(path, "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 400)


def failing_writes(spark: SparkSession):
    """Return a context manager in which Parquet writes fail in the final stage due to a missing codec."""
    return override_conf(spark, {"spark.sql.parquet.compression.codec": "lzo"})


def inject_executor_failure(df: DataFrame) -> DataFrame:
    """Rows whose computation fails on the executors, as in a job that is stopped half-way."""
    return df.repartition(2).where(
        "assert_true(spark_partition_id() < 0, 'stopped half-way') IS NULL"
    )


def list_data_files(directory: Path | str) -> set[str]:
    """List non-hidden Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would skip range checks that NaN fails.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
        return pa.table(connection.sql(sql))


def build_sql_test_cases(query_module: ModuleType, sql_module: ModuleType) -> list:
    """Build pytest parameters for every query that has a SQL constant of the same name."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if hasattr(sql_module, name.upper())
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

"""Test that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql, build_sql_test_cases

PACKAGES = ("plans", "models", "quality", "reports", "streaming", "networks")
CASES = [
    case
    for package in PACKAGES
    for case in build_sql_test_cases(
        import_module(f"ridelake.{package}.queries"),
        import_module(f"ridelake.{package}.duckdb_sql"),
    )
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)

"""Test that queries run on empty source tables and return only their fixed rows, if any."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelake.cli import discover_queries

FIXED_ROW_COUNTS = {
    "staging_test_report": 4,
    "backfill_missing_months": 7,
    "charges_rollup": 1,
    "approx_distinct_counts": 1,
}
FIXED_ROW_COUNTS |= {"gated_model_build": 15, "publish_data_dictionary": 53}
QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), directory / path.name)
    return str(directory)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"refresh_service_tables"}))
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).toArrow().num_rows == FIXED_ROW_COUNTS.get(
        name, 0
    )


def test_refresh_service_tables_fails_without_sample_month(spark, empty_dir):
    with pytest.raises(Exception, match="source_month=2019-01"):
        QUERIES["refresh_service_tables"](spark, empty_dir)

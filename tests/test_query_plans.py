"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from ridelake.cli import discover_queries
from ridelake.models.fact import trip_fact
from ridelake.models.staging import staged_trips
from ridelake.operators import sampling
from ridelake.operators.frames import create_local_dataframe
from ridelake.quality.files import detect_schema_drift
from ridelake.schemas import FILE_COLUMNS
from ridelake.session import override_conf
from ridelake.sources.dataset import Dataset
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

QUERIES = discover_queries()
ANALYSIS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("quality", "reports")
]


@pytest.fixture
def data(spark, awkward_dir):
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Dataset(spark, awkward_dir)


def test_trip_fact_avoids_shuffles_and_id_hashing(data):
    plan = get_physical_plan(trip_fact(staged_trips(data.hv), data.zones))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "md5" not in plan
    assert "PushedFilters: [IsNotNull(dispatching_base_num)]" in plan


def test_trip_fact_codegen_stays_below_jit_method_size_limit(spark, data, capsys):
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        trip_fact(staged_trips(data.hv), data.zones).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_lookup_above_size_threshold_is_not_broadcast(spark, data):
    expected = trip_fact(staged_trips(data.hv), data.zones).toArrow()
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        fact_df = trip_fact(staged_trips(data.hv), data.zones)
        assert "Broadcast" not in get_physical_plan(fact_df)
        assert_same_rows(fact_df, expected)


def test_report_prunes_unused_columns(spark, data):
    plan = get_physical_plan(QUERIES["company_monthly_share"](spark, data.folder))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "hvfhs_license_num",
        "dispatching_base_num",
        "pickup_datetime",
        "base_passenger_fare",
    ]


def test_schema_drift_report_reads_only_drifted_columns(spark, data):
    file_columns = [
        ("hv", month, column, "double")
        for month in ("2019-01", "2019-03")
        for column in ("tips", "tolls")
    ]
    report_df = detect_schema_drift(
        create_local_dataframe(spark, file_columns[:-1], FILE_COLUMNS), data.feeds()
    )
    read_schemas = set(
        re.findall("ReadSchema: struct<(.*)>", get_physical_plan(report_df))
    )
    assert read_schemas == {"source_month:string", "source_month:string,tolls:double"}
    assert collect_sorted_rows(report_df, "column_label", "drift") == [
        ("tolls", "missing")
    ]


def test_staging_test_report_scans_trips_once(spark, data):
    assert (
        get_physical_plan(QUERIES["staging_test_report"](spark, data.folder)).count(
            "hv_trips.parquet"
        )
        == 1
    )


def test_stratified_sample_shuffles_full_rows_only_for_candidates(spark, monkeypatch):
    shuffled_counts = []
    original_number_copies = sampling.number_copies

    def number_copies_spy(df):
        shuffled_counts.append(df.count() * ("payload" in df.columns))
        return original_number_copies(df)

    monkeypatch.setattr(sampling, "number_copies", number_copies_spy)
    df = spark.range(100_000).selectExpr(
        "id % 2 AS half", "string(id % 90000) AS payload"
    )
    assert sampling.stratified_sample(df, ["half"], one_in=100, seed=1).count() == 1000
    assert sum(shuffled_counts) < 2500


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data):
    plan = get_physical_plan(QUERIES["dedup_trips"](spark, data.folder))
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_analysis_queries_avoid_cross_joins_and_python_udfs(spark, data, name):
    plan = get_physical_plan(QUERIES[name](spark, data.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)

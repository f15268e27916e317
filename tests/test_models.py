"""Tests for publishing, validating and incrementally refreshing the warehouse models."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.models import build, incremental, revenue
from ridelake.models.descriptions import data_dictionary
from ridelake.models.fact import FACT_SCHEMA, trip_fact
from ridelake.models.staging import staged_trips
from ridelake.quality import gate, quarantine, runs
from ridelake.quality.checks import DataTestError
from ridelake.quality.staging import build_staging_tests
from ridelake.schemas import HV, SOURCE_MONTH, TEXT, TIME, YELLOW, build_schema
from ridelake.sources.dataset import Dataset
from ridelake.storage import partitioned
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    collect_sorted_rows,
    trip,
    make_zone_lookup,
    write_file,
)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def table(spark, tmp_path):
    return TripTable(spark, str(tmp_path / "trips"))


def test_staging_view_reflects_new_loads_without_rebuild(spark, warehouse, table):
    table.replace_month("2019-01", make_df(spark, [trip(None)]))
    assert build.publish_staging_view(warehouse, table.path).count() == 1
    table.replace_month("2019-02", make_df(spark, [trip("2019-02-01")] * 150))
    assert warehouse.table(build.STAGED_TRIPS).count() == 151


def test_zone_dimension_loads_from_quoted_csv(warehouse, tmp_path):
    seed_path = tmp_path / "zones.csv"
    seed_path.write_bytes(
        b'"LocationID","Borough","Zone","service_zone"\r\n1,"NA","Boro, Old","Boro Zone"\r\n'
    )
    dimension_df = build.publish_zone_dimension(warehouse, str(seed_path))
    assert dimension_df.dtypes[0] == ("locationid", "decimal(38,9)")
    assert collect_sorted_rows(dimension_df) == [(1, "NA", "Boro, Old", "Green Zone")]


def test_trial_build_limits_rows_without_changing_published_models(
    spark, warehouse, tmp_path
):
    trips = [trip(trip_time=seconds) for seconds in (5, 3, 4)] + [
        trip(None, pulocationid=99)
    ]
    path = write_file(tmp_path / "trips.parquet", trips)
    assert (
        build.build_models(
            warehouse, path, make_zone_lookup(spark)
        ).schema.simpleString()
        == FACT_SCHEMA.simpleString()
    )
    fact_df = build.build_models(
        warehouse, path, make_zone_lookup(spark).limit(1), trial=True, trial_rows=2
    )
    staged_df = warehouse.for_trials().table(build.STAGED_TRIPS)
    assert (
        collect_sorted_rows(fact_df, "trip_time")
        == collect_sorted_rows(staged_df, "trip_time")
        == [(3,), (4,)]
    )
    published_models = (build.STAGED_TRIPS, build.TRIP_FACT, build.ZONE_DIMENSION)
    assert [warehouse.table(name).count() for name in published_models] == [4, 4, 2]


def test_error_severity_failure_preserves_last_good_models_and_report_history(
    spark, warehouse, table
):
    zones = make_zone_lookup(spark)
    table.replace_month("2019-01", make_df(spark, [trip(pulocationid=99)]))
    build.build_tested_models(warehouse, table.path, zones)
    table.replace_month("2019-02", make_df(spark, [trip()]))
    with pytest.raises(DataTestError, match="relationship_pickup_zone"):
        build.build_tested_models(
            warehouse, table.path, zones, {"relationship_pickup_zone": "error"}
        )
    for build_fn in (build.build_tested_models, build.build_models):
        with pytest.raises(DataTestError, match="unique_zone_id"):
            build_fn(warehouse, table.path, zones.union(zones.limit(1)))
    with pytest.raises(ValueError, match="the tests are"):
        build.build_tested_models(warehouse, table.path, zones, {"mistyped": "error"})
    assert [
        warehouse.table(name).count()
        for name in (build.TRIP_FACT, build.ZONE_DIMENSION)
    ] == [1, 2]
    errors = warehouse.table(build.TEST_REPORTS).filter("test_status = 'error'")
    assert collect_sorted_rows(errors, "build_no", "test_name") == [
        (2, "relationship_pickup_zone"),
        (3, "unique_zone_id"),
    ]
    build.build_tested_models(
        warehouse, table.path, zones.union(zones), {"unique_zone_id": "warn"}
    )
    assert warehouse.table(build.TRIP_FACT).count() == 2


def test_data_dictionary_describes_all_columns_after_rebuild_and_reopen(
    spark, warehouse, table
):
    table.replace_month(
        "2019-01", make_df(spark, [trip(), trip(dispatching_base_num=None)])
    )
    build.build_models(warehouse, table.path, make_zone_lookup(spark))
    incremental.refresh_models(warehouse, table.path, make_zone_lookup(spark))
    warehouse.close()
    entries = data_dictionary(Warehouse(spark, warehouse.root)).collect()
    assert Counter(
        (entry.model_name, entry.model_kind, entry.row_count) for entry in entries
    ) == {
        ("staged_trips", "view", 1): 24,
        ("trip_fact", "table", 1): 25,
        ("zone_dimension", "table", 2): 4,
    }
    assert Counter(entry.value_kind for entry in entries) == {
        "decimal": 19,
        "integer": 8,
        "timestamp": 8,
        "string": 18,
    }
    assert (
        len({(entry.model_name, entry.column_description) for entry in entries}) == 53
    )
    assert all(
        entry.model_description and entry.column_description for entry in entries
    )


def test_staging_tests_expose_failing_rows(spark):
    trips = [
        trip(),
        trip(dolocationid=99),
        trip(dispatching_base_num="", pulocationid=None, trip_time=1),
    ]
    tests = build_staging_tests(
        staged_trips(make_df(spark, trips)), make_zone_lookup(spark)
    )
    failures_by_test = {test.name: test.failing_rows for test in tests}
    assert collect_sorted_rows(failures_by_test["unique_dispatching_base"]) == [(1, 2)]
    assert collect_sorted_rows(
        failures_by_test["not_null_dispatching_base"], "trip_time"
    ) == [(1,)]
    assert collect_sorted_rows(failures_by_test["relationship_pickup_zone"]) == []
    assert collect_sorted_rows(
        failures_by_test["relationship_dropoff_zone"], "dropoff_locationid"
    ) == [(99,)]


@pytest.mark.parametrize(
    ("dispatching", "originating", "reason"),
    [
        ("b00123", "B1", "bad_dispatching"),
        ("B1", " ", "bad_originating"),
        ("", None, "no_base"),
    ],
)
def test_strict_staging_raises_unless_invalid_rows_are_quarantined(
    spark, tmp_path, dispatching, originating, reason
):
    passing_rows = [trip(), trip(dispatching_base_num=None, originating_base_num="?")]
    trips = make_df(
        spark,
        [
            *passing_rows,
            trip(dispatching_base_num=dispatching, originating_base_num=originating),
        ],
    )
    assert staged_trips(make_df(spark, passing_rows), strict=True).count() == 1
    with pytest.raises(Exception, match=reason):
        staged_trips(trips, strict=True).count()
    result = quarantine.stage_strictly(
        trips, str(tmp_path / "staged"), str(tmp_path / "quarantine")
    )
    assert (result.clean.count(), collect_sorted_rows(result.quarantine, "reason")) == (
        1,
        [(reason,)],
    )
    assert result.quarantine.columns == [*trips.columns, "reason"]


@pytest.mark.parametrize("miles", [[1.0, 2.0, -1.0], [1.0], [-1.0], []])
def test_implausible_trips_are_quarantined_in_single_scan(spark, tmp_path, miles):
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda distance: rows_scanned.add(1) or distance, "double"
    ).asNondeterministic()
    trips = make_df(
        spark, [trip(trip_miles=distance) for distance in miles]
    ).withColumn("trip_miles", counting_udf("trip_miles"))
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "doubtful")
    quarantine.split_implausible(
        make_df(spark, [trip(trip_miles=7.0), trip(trip_miles=0.0)]),
        clean_path,
        quarantine_path,
    )
    quarantine.split_implausible(trips, clean_path, quarantine_path)
    assert (
        rows_scanned.value == len(miles)
        and spark.read.parquet(clean_path).columns == trips.columns
    )
    assert collect_sorted_rows(spark.read.parquet(clean_path), "trip_miles") == [
        (distance,) for distance in miles if distance > 0
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "verdict") == [
        ("bad_distance",) for distance in miles if distance < 0
    ]


def test_null_monthly_total_blocks_publishing(spark, warehouse, monkeypatch):
    feeds = {HV: make_df(spark, [trip()])}
    published_df = build.publish_zone_revenue(warehouse, feeds, make_zone_lookup(spark))
    null_total_df = published_df.withColumn(
        revenue.TOTAL_REVENUE, F.lit(None).cast("decimal(38,2)")
    )
    monkeypatch.setattr(build, "zone_revenue", lambda *_: null_total_df)
    with pytest.raises(DataTestError, match="not_null_monthly_total"):
        build.publish_zone_revenue(warehouse, feeds, make_zone_lookup(spark))
    assert collect_sorted_rows(
        warehouse.table(build.ZONE_REVENUE), revenue.TOTAL_REVENUE
    ) == [(10,)]


def test_rejected_month_does_not_affect_published_data_or_other_months(spark, tmp_path):
    def publish_totals(totals_by_month):
        rows = [
            {"source_month": month, "pulocationid": 1, "total_amount": total}
            for month, total in totals_by_month.items()
        ]
        batches = make_df(spark, rows, build_schema(SOURCE_MONTH, YELLOW.schema))
        gate.publish_validated_months(
            YELLOW, batches, make_zone_lookup(spark), str(tmp_path)
        )

    publish_totals({"2019-01": 5.0})
    publish_totals({"2019-01": float("nan"), "2019-02": 6.0})
    published_df, report = (
        spark.read.parquet(str(tmp_path / name)) for name in ("yellow", "test_report")
    )
    assert collect_sorted_rows(published_df, "source_month", "total_amount") == [
        ("2019-01", 5.0),
        ("2019-02", 6.0),
    ]
    assert collect_sorted_rows(report, "source_month", "batch_status") == [
        ("2019-01", "error"),
        ("2019-02", "pass"),
    ]


def test_freshness_check_accepts_custom_load_time_column(spark):
    load_times = {
        "new": "2019-01-01 11:00",
        "old": "2019-01-01 10:59:59",
        "early": "2019-01-01 12:00:01",
    }
    loads = make_df(
        spark,
        [{"feed": name, "seen": at(load_times[name])} for name in load_times],
        build_schema(feed=TEXT, seen=TIME),
    )
    report = runs.freshness(
        loads, "feed", "seen", at("2019-01-01 12:00"), timedelta(hours=1)
    )
    assert collect_sorted_rows(report, "feed", "test_status") == [
        ("early", "error"),
        ("new", "pass"),
        ("old", "error"),
    ]


def test_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, table, tmp_path
):
    target = str(tmp_path / "fact")
    zones = make_zone_lookup(spark)
    table.replace_month(
        "2019-01", make_df(spark, [trip("2019-01-05"), trip("2019-01-31"), trip(None)])
    )
    incremental.refresh_fact_dates(table.read(), zones, "2019-01", target)
    unaffected_files = {
        path for path in list_data_files(target) if "2019-01-05" in path
    }

    late_trips = [
        trip("2019-01-31"),
        trip(None),
        trip("2019-01-05", dispatching_base_num=None),
    ]
    table.replace_month("2019-02", make_df(spark, late_trips))
    assert set(
        incremental.refresh_fact_dates(table.read(), zones, "2019-02", target)
    ) == {date(2019, 1, 31), None}
    assert unaffected_files < list_data_files(target)

    summary = incremental.summarize_fact_refresh(spark, target).toArrow()
    incremental.refresh_fact_dates(table.read(), zones, "2019-01", target)
    assert_same_rows(incremental.summarize_fact_refresh(spark, target), summary)
    stored_df = spark.read.parquet(target).select(*FACT_SCHEMA.names)
    assert_same_rows(stored_df, trip_fact(staged_trips(table.read()), zones))


def test_refresh_writes_all_date_batches_without_shuffling_trips(
    spark, table, tmp_path, monkeypatch, capsys
):
    target = str(tmp_path / "fact")
    zones = make_zone_lookup(spark)
    original_overwriter = partitioned.partition_overwriter

    def explain_and_overwrite(df, *columns):
        df.explain()
        return original_overwriter(df, *columns)

    monkeypatch.setattr(partitioned, "partition_overwriter", explain_and_overwrite)
    monkeypatch.setattr(partitioned, "_BATCH_ROWS_PER_CORE", 1, raising=False)
    trips = [
        trip("2019-01-05"),
        trip("2019-01-31"),
        trip(None),
    ] * spark.sparkContext.defaultParallelism
    table.replace_month("2019-01", make_df(spark, trips))
    incremental.refresh_fact_dates(table.read(), zones, "2019-01", target)
    query_plans = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning" not in query_plans
        and query_plans.count("== Physical Plan ==") == 3
    )
    stored_df = spark.read.parquet(target).select(*FACT_SCHEMA.names)
    assert_same_rows(stored_df, trip_fact(staged_trips(table.read()), zones))


def test_correction_propagates_deleted_trips_to_fact_and_revenue(
    spark, table, tmp_path
):
    fact_path = str(tmp_path / "fact")
    revenue_path = str(tmp_path / "revenue")
    for revision, days in enumerate(
        [("2018-12-31", "2019-01-05", "2019-01-05"), ("2019-01-05",)]
    ):
        table.replace_month(
            "2019-01", make_df(spark, [trip(day) for day in days]), revision
        )
        incremental.refresh_fact_dates(
            table.read(), make_zone_lookup(spark), "2019-01", fact_path
        )
        revenue.merge_month_revenue(table.read(), "2019-01", revenue_path)
    assert collect_sorted_rows(spark.read.parquet(fact_path), "pickup_date") == [
        (date(2019, 1, 5),)
    ]
    assert collect_sorted_rows(revenue.read_running_revenue(spark, revenue_path)) == [
        ("2019-01", 1, 1, 10, "2019-01", "2019-01")
    ]


def test_revenue_merge_is_idempotent_with_out_of_order_and_interrupted_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    trips = Dataset(spark, awkward_dir).hv
    baseline_path = str(tmp_path / "a")
    interrupted_path = str(tmp_path / "b")
    for month in ("2018-11", "2019-01", "2019-03"):
        revenue.merge_month_revenue(trips, month, baseline_path)

    original_overwriter = partitioned.partition_overwriter

    def interrupt_after_partial_write(df, *columns):
        original_overwriter(df.filter("month_start < '2019-01-01'"), *columns).parquet(
            interrupted_path
        )
        raise KeyboardInterrupt

    revenue.merge_month_revenue(trips, "2019-03", interrupted_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            partitioned, "partition_overwriter", interrupt_after_partial_write
        )
        revenue.merge_month_revenue(trips, "2018-11", interrupted_path)
    for month in ("2018-11", "2019-01", "2019-03"):
        revenue.merge_month_revenue(trips, month, interrupted_path)
    assert_same_rows(
        revenue.read_running_revenue(spark, interrupted_path),
        revenue.read_running_revenue(spark, baseline_path),
    )

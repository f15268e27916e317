"""Tests for cumulative table loads: reruns, interruptions, backfills, corrections, file formats and repair."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from ridelake.models import build
from ridelake.plans import loading, month_tables
from ridelake.plans.repair import repair_table
from ridelake.schemas import HV, HV_REISSUES
from ridelake.session import override_conf
from ridelake.sources.parquet import conform
from ridelake.storage.formats import FileFormat
from ridelake.storage.partitioned import (
    append_by_date,
    read_date_partitioned,
    with_pickup_date,
)
from ridelake.storage.raw_area import RawArea
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    inject_executor_failure,
    failing_writes,
    make_df,
    collect_sorted_rows,
    trip,
    write_error_page,
    write_file,
)

JANUARY_31 = date(2019, 1, 31)
FEBRUARY_1 = date(2019, 2, 1)


@pytest.fixture
def raw(spark, tmp_path):
    """Return a raw area with January and February data, where February includes a January pickup."""
    raw_area = RawArea(spark, str(tmp_path / "raw"))
    february_trips = [
        trip(day, source_month="2019-02") for day in ("2019-01-31", "2019-02-01")
    ]
    raw_area.put(HV, make_df(spark, [trip("2019-01-31"), *february_trips]))
    return raw_area


@pytest.fixture
def table(spark, tmp_path):
    return TripTable(spark, str(tmp_path / "trips"))


def collect_table_rows(table):
    return collect_sorted_rows(table.read(), "source_month", "pickup_date", "revision")


def make_correction_df(spark, revision, *days):
    return make_df(
        spark,
        [trip(day, source_month="2019-02", revision=revision) for day in days],
        HV_REISSUES,
    )


def test_reload_preserves_same_date_rows_from_other_source_months(spark, raw, table):
    for month in ("2019-02", "2019-01", "2019-02"):
        loading.load_month(spark, month, raw.root, table.path)
    assert collect_table_rows(table) == [
        ("2019-01", JANUARY_31, 0),
        ("2019-02", JANUARY_31, 0),
        ("2019-02", FEBRUARY_1, 0),
    ]


def test_load_conforms_drifted_schema_to_target_schema(spark, raw, table):
    drifted_columns = {
        "PULocationID": [7.0, float("nan")],
        "airport_fee": pa.array([2, None], pa.int64()),
        "pickup_datetime": pa.array(
            [at("2019-03-10 02:30")] * 2, pa.timestamp("us", "UTC")
        ),
        "unknown": ["x", "y"],
    }
    write_file(
        Path(raw.month_folder(HV, "2019-03"), "file.parquet"), pa.table(drifted_columns)
    )
    loading.load_month(spark, "2019-03", raw.root, table.path)
    assert collect_sorted_rows(
        table.read(), "pulocationid", "airport_fee", "pickup_datetime", "tips"
    ) == [
        (None, None, at("2019-03-10 02:30"), None),
        (7, 2.0, at("2019-03-10 02:30"), None),
    ]


def test_missing_or_unreadable_month_raises_without_affecting_other_months(
    spark, raw, table
):
    with pytest.raises(FileNotFoundError):
        loading.load_month(spark, "2019-05", raw.root, table.path)
    write_error_page(Path(raw.month_folder(HV, "2019-02"), "extra.parquet"))
    with pytest.raises(Exception, match="FOOTER"):
        loading.load_month(spark, "2019-02", raw.root, table.path)
    loading.load_month(spark, "2019-01", raw.root, table.path)
    assert table.revisions() == {"2019-01": 0}


def test_replace_month_preserves_existing_data_on_read_failure(spark, raw, table):
    loading.load_month(spark, "2019-01", raw.root, table.path)
    with pytest.raises(Exception, match="stopped half-way"):
        table.replace_month(
            "2019-01", inject_executor_failure(make_df(spark, [trip()])), revision=1
        )
    assert collect_table_rows(table) == [("2019-01", JANUARY_31, 0)]


def test_backfill_reloads_incomplete_month_and_skips_loaded_months(spark, raw, table):
    loading.load_month(spark, "2019-01", raw.root, table.path)
    january_files = list_data_files(table.path)
    write_file(
        Path(table.path, "source_month=2019-02/pickup_date=2019-02-01/part-0.parquet"),
        [trip("2019-02-01")],
    )

    report = loading.backfill(spark, "2019-03", "2019-05", raw.root, table.path)
    assert collect_sorted_rows(report) == [
        ("2019-01", "kept", 1),
        ("2019-02", "loaded", 2),
        ("2019-03", "unavailable", 0),
    ]
    files_after_backfill = list_data_files(table.path)
    assert january_files < files_after_backfill

    rerun_report = loading.backfill(spark, "2019-03", "2019-04", raw.root, table.path)
    assert collect_sorted_rows(rerun_report, "outcome") == [("kept",), ("kept",)]
    assert list_data_files(table.path) == files_after_backfill


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_correction_drops_stale_date_partitions_only_in_corrected_month(
    spark, raw, table, session_mode
):
    loading.load_months(spark, raw.months(HV), raw.root, table.path)
    corrections = make_correction_df(spark, 1, "2019-02-09").union(
        make_correction_df(spark, 2, "2019-02-01", "2019-02-01")
    )
    with override_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        assert loading.apply_corrections(corrections, table.path) == {"2019-02": 2}
    assert collect_table_rows(table) == [
        ("2019-01", JANUARY_31, 0),
        *[("2019-02", FEBRUARY_1, 2)] * 2,
    ]


def test_same_or_older_revision_does_not_overwrite_correction(spark, raw, table):
    loading.apply_corrections(make_correction_df(spark, 2, "2019-02-01"), table.path)
    corrected_files = list_data_files(table.path)
    assert (
        loading.apply_corrections(
            make_correction_df(spark, 2, "2019-02-01"), table.path
        )
        == {}
    )
    assert (
        loading.apply_corrections(
            make_correction_df(spark, 1, "2019-02-09"), table.path
        )
        == {}
    )
    loading.load_month(spark, "2019-02", raw.root, table.path)
    assert list_data_files(table.path) == corrected_files


def test_appending_same_file_twice_duplicates_rows(spark, tmp_path):
    path = write_file(tmp_path / "file.parquet", [trip("2019-01-31"), trip(None)])
    target = str(tmp_path / "trips")
    for _ in range(2):
        loading.append_file(spark, path, target)
    assert (
        collect_sorted_rows(
            read_date_partitioned(spark, target, HV.schema), "pickup_date"
        )
        == [(None,)] * 2 + [(JANUARY_31,)] * 2
    )


def test_append_ignores_temporary_files_from_killed_job(spark, tmp_path):
    target = tmp_path / "trips"
    write_file(
        target
        / "_temporary/0/task_0_0000_m_000000/pickup_date=2019-01-15/part-0.parquet",
        [trip()],
    )
    loading.append_file(
        spark, write_file(tmp_path / "file.parquet", [trip()]), str(target)
    )
    assert read_date_partitioned(spark, str(target), HV.schema).count() == 1


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, table):
    trips = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS trip_time", "TIMESTAMP_NTZ '2019-01-15' AS pickup_datetime"
    )
    with override_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        table.replace_month("2019-01", conform(trips, HV.schema))
    assert len(list_data_files(table.path)) > 2 and table.read().count() == 40_000


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_replace_month_preserves_existing_data_on_write_failure(
    spark, raw, table, adaptive
):
    loading.load_month(spark, "2019-01", raw.root, table.path)
    with override_conf(spark, {"spark.sql.adaptive.enabled": adaptive}), failing_writes(
        spark
    ):
        with pytest.raises(Exception, match="LzoCodec"):
            table.replace_month("2019-01", make_df(spark, [trip()]), revision=1)
    assert collect_table_rows(table) == [("2019-01", JANUARY_31, 0)]
    assert not list(Path(table.path).glob("_staging*"))


def test_uncommitted_month_is_invisible_to_readers_and_views(spark, raw, table):
    warehouse = Warehouse.scratch(spark)
    loading.load_month(spark, "2019-01", raw.root, table.path)
    build.publish_staging_view(warehouse, table.path)
    write_file(
        Path(table.path, "source_month=2019-02/pickup_date=2019-02-01/part-0.parquet"),
        [trip("2019-02-01")],
    )
    assert table.read().count() == warehouse.table(build.TRIPS).count() == 1


def test_month_is_rewritten_only_when_raw_files_change(spark, raw, table):
    loading.load_month(spark, "2019-01", raw.root, table.path)
    files_before = list_data_files(table.path)
    loading.load_month(spark, "2019-01", raw.root, table.path)
    assert list_data_files(table.path) == files_before
    raw.put(HV, make_df(spark, [trip("2019-02-01")]))
    loading.load_month(spark, "2019-01", raw.root, table.path)
    assert collect_table_rows(table) == [("2019-01", FEBRUARY_1, 0)]


@pytest.mark.parametrize(
    ("storage", "ending"),
    [
        (FileFormat("orc"), "orc"),
        (FileFormat("json", {"compression": "gzip"}), "json.gz"),
        (FileFormat("csv"), "csv"),
    ],
    ids=["orc", "json", "csv"],
)
def test_all_loaders_round_trip_values_in_configured_format(
    spark, raw, table, tmp_path, storage, ending
):
    string_fields = {
        "originating_base_num": ' "é",\r\n🙂 ',
        "wav_match_flag": "",
        "hvfhs_license_num": None,
    }
    numeric_fields = {
        "tips": float("nan"),
        "tolls": float("-inf"),
        "bcf": 0.1 + 0.2,
        "trip_time": 2**63 - 1,
    }
    raw.put(
        HV,
        make_df(
            spark,
            [
                trip("2019-03-10 02:30:00.000001", **string_fields, **numeric_fields),
                trip(None),
            ],
        ),
    )
    warehouse = Warehouse.scratch(spark)
    append_path = str(tmp_path / "appended")
    loading.load_month(spark, "2019-01", raw.root, table.path, storage)
    loading.append_file(
        spark, raw.month_folder(HV, "2019-01"), append_path, storage=storage
    )
    month_tables.load_month_table(warehouse, "2019-01", raw.root, "january", storage)
    for stored_df in (
        table.read(),
        read_date_partitioned(spark, append_path, HV.schema),
        warehouse.table("january"),
    ):
        assert_same_rows(stored_df.select(*HV.columns), raw.read_month(HV, "2019-01"))
        assert all(file.endswith(ending) for file in stored_df.inputFiles())


def test_unknown_or_mismatched_format_leaves_target_unchanged(spark, raw, table):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        loading.load_month(
            spark, "2019-01", raw.root, table.path, FileFormat("papyrus")
        )
    assert not Path(table.path).exists()
    loading.load_month(spark, "2019-01", raw.root, table.path, FileFormat("orc"))
    with pytest.raises(ValueError, match="is stored as"):
        loading.load_month(spark, "2019-02", raw.root, table.path, FileFormat("json"))
    assert collect_table_rows(table) == [("2019-01", JANUARY_31, 0)]


def test_repair_rewrites_only_mismatched_partitions_even_when_row_counts_match(
    spark, raw, tmp_path
):
    target = str(tmp_path / "appended")
    raw.put(
        HV, make_df(spark, [trip(None, tips=float("nan"), source_month="2019-03")] * 2)
    )
    existing_rows = [
        trip("2019-01-31"),
        trip("2019-01-31", trip_time=1),
        trip("2019-02-01"),
        trip("2019-05-05"),
    ]
    append_by_date(
        with_pickup_date(
            make_df(
                spark, existing_rows + [trip(None, tips=float("nan"))] * 5, HV.schema
            )
        ),
        target,
    )
    unaffected_files = {
        path for path in list_data_files(target) if "2019-02-01" in path
    }
    assert collect_sorted_rows(repair_table(spark, raw.root, target)) == [
        (None, 5, 3, 0, True, 2),
        (JANUARY_31, 2, 1, 1, True, 2),
        (FEBRUARY_1, 1, 0, 0, False, 1),
        (date(2019, 5, 5), 1, 1, 0, True, 0),
    ]
    files_after_repair = list_data_files(target)
    assert_same_rows(
        read_date_partitioned(spark, target, HV.schema).select(*HV.columns),
        raw.read(HV).select(*HV.columns),
    )
    assert repair_table(spark, raw.root, target).filter("rewritten").isEmpty()
    assert unaffected_files < files_after_repair == list_data_files(target)
    with pytest.raises(FileNotFoundError, match="would empty"):
        repair_table(spark, str(tmp_path / "mistyped"), target)

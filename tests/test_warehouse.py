"""Tests for warehouse table replacement, monthly tables, external tables and scratch storage."""

import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from ridelake.plans import month_tables, service_tables
from ridelake.schemas import FHV, HV, YELLOW
from ridelake.session import override_conf
from ridelake.storage import scratch
from ridelake.storage.partitioned import overwrite_table
from ridelake.storage.raw_area import RawArea
from ridelake.storage.warehouse import TableExistsError, Warehouse
from tests.support import (
    list_data_files,
    inject_executor_failure,
    failing_writes,
    make_df,
    collect_sorted_rows,
    trip,
    write_file,
)


def open_warehouse(spark, root):
    """Open the warehouse in a unique database to simulate a new session without a metastore."""
    return Warehouse(spark, str(root), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def raw(spark, tmp_path):
    return RawArea(spark, str(tmp_path / "raw"))


def test_failed_build_preserves_published_table(spark, warehouse):
    for row_count in (1, 2, 3):
        warehouse.replace_table("numbers", spark.range(row_count))
        with pytest.raises(Exception, match="stopped half-way"):
            warehouse.replace_table("numbers", inject_executor_failure(spark.range(9)))
        assert (
            warehouse.table("numbers").count()
            == warehouse.table_by_splits("numbers").count()
            == row_count
        )
    assert warehouse.names() == ["numbers"]


def test_new_session_reads_latest_build(spark, warehouse):
    for row_count in (2, 3):
        warehouse.replace_table(
            "numbers", spark.range(row_count).selectExpr("id", "id % 2 AS half"), "half"
        )
    assert collect_sorted_rows(
        open_warehouse(spark, warehouse.root).sql("SELECT count(*) FROM numbers")
    ) == [(3,)]


def test_replace_table_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(4).write.saveAsTable(warehouse.full_name("theirs"))
    with pytest.raises(TableExistsError):
        warehouse.replace_table("theirs", spark.range(1))
    assert warehouse.table("theirs").count() == 4


def test_rejects_unsafe_table_names(spark, warehouse):
    with pytest.raises(ValueError, match="lower-case"):
        warehouse.replace_table("../x", spark.range(1))


def test_load_month_table_fails_if_table_exists(spark, warehouse, raw):
    raw.put(HV, make_df(spark, [trip()]))
    month_tables.load_month_table(warehouse, "2019-01", raw.root, "hv_2019_01")
    raw.put(HV, make_df(spark, [trip(), trip()]))
    for target_warehouse in (warehouse, open_warehouse(spark, warehouse.root)):
        with pytest.raises(TableExistsError):
            month_tables.load_month_table(
                target_warehouse, "2019-01", raw.root, "hv_2019_01"
            )
        assert target_warehouse.table("hv_2019_01").count() == 1


def test_count_trips_by_table_unions_by_name_and_includes_empty_tables(
    spark, warehouse
):
    assert collect_sorted_rows(month_tables.count_trips_by_table(warehouse, "t_")) == [
        ("all", 0)
    ]
    warehouse.create_table("t_1", spark.sql("SELECT 1 AS a, 2 AS b"))
    warehouse.create_table("t_2", spark.sql("SELECT 3 AS b"))
    warehouse.create_table("t_3", spark.sql("SELECT 4 AS a").limit(0))
    warehouse.create_table("tx4", spark.sql("SELECT 5 AS a"))
    counts_df = month_tables.count_trips_by_table(warehouse, "t_", "family")
    assert collect_sorted_rows(counts_df) == [("1", 1), ("2", 1), ("3", 0), ("all", 2)]
    assert collect_sorted_rows(spark.sql("SELECT table_suffix, a, b FROM family")) == [
        ("1", 1, 2),
        ("2", None, 3),
    ]


def test_external_table_uses_sample_file_schema_and_keeps_files_on_drop(
    spark, warehouse, raw
):
    write_file(
        Path(raw.month_folder(FHV, "2019-01"), "f.parquet"),
        pa.table({"a": [1], "b": [2]}),
    )
    write_file(
        Path(raw.month_folder(FHV, "2019-02"), "f.parquet"),
        pa.table({"c": [3], "b": [4]}),
    )
    external_df = service_tables.register_raw_files(warehouse, FHV, raw.root)
    assert collect_sorted_rows(external_df) == [
        (None, 4, "2019", "2019-02"),
        (1, 2, "2019", "2019-01"),
    ]
    warehouse.sql("DROP TABLE fhv_external")
    assert len(list_data_files(raw.root)) == 2


def test_service_table_rebuild_removes_stale_partitions(spark, warehouse, raw):
    for day in ("2019-01-05", "2019-01-06", "2019-01-07"):
        write_file(
            Path(raw.month_folder(FHV, "2019-01"), "f.parquet"), [trip(day)], FHV.schema
        )
        with override_conf(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            service_tables.rebuild_service_tables(warehouse, raw.root, [FHV])
        assert collect_sorted_rows(warehouse.sql("SHOW PARTITIONS fhv_trips")) == [
            (f"pickup_date={day}",)
        ]
    assert warehouse.table("fhv_trips").columns == [
        *FHV.kept_schema.names,
        "pickup_date",
    ]


def test_service_table_rebuild_handles_schema_drift_across_months(warehouse, raw):
    for month, data_type in {
        "2018-12": pa.int32(),
        "2019-01": pa.int64(),
        "2019-02": pa.float64(),
    }.items():
        columns = {"Passenger_Count": pa.array([2], data_type)} | (
            {} if month == "2019-01" else {"extra": [0.5]}
        )
        write_file(
            Path(raw.month_folder(YELLOW, month), "f.parquet"), pa.table(columns)
        )
    service_tables.rebuild_service_tables(warehouse, raw.root, [YELLOW])
    assert (
        collect_sorted_rows(warehouse.table("yellow_trips"), "passenger_count", "extra")
        == [(2, None)] * 3
    )


def test_rebuild_with_same_schema_keeps_table_registered(spark, warehouse, monkeypatch):
    warehouse.replace_table("numbers", spark.range(1))
    monkeypatch.setattr(warehouse, "_release", pytest.fail)
    warehouse.replace_table("numbers", spark.range(2))
    assert warehouse.table("numbers").count() == 2


def test_views_are_restored_to_new_database_in_dependency_order(spark, warehouse):
    warehouse.replace_table("c", spark.range(3))
    warehouse.replace_view("b", "SELECT id + 1 AS n FROM c", reads=["c"])
    warehouse.replace_view("a", "SELECT sum(n) AS total FROM b", reads=["b"])
    warehouse.close()
    assert warehouse.names() == []
    assert collect_sorted_rows(open_warehouse(spark, warehouse.root).table("a")) == [
        (6,)
    ]


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    target = str(tmp_path / "result")
    overwrite_table(make_df(spark, [trip()]), target)
    with failing_writes(spark), pytest.raises(Exception, match="LzoCodec"):
        overwrite_table(make_df(spark, [trip(), trip()]), target)
    assert spark.read.parquet(target).count() == 1


def test_previous_state_and_temporary_tables_are_cleaned_up(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with scratch.temporary_tables() as materialize_temp:
        initial_df = scratch.materialize(spark.range(2))
        temp_df = materialize_temp(spark.range(3))
        scratch_dirs = [get_table_dir(initial_df), get_table_dir(temp_df)]
        next_df = scratch.advance_state(initial_df, initial_df.union(temp_df))
    assert next_df.count() == 5 and not any(path.exists() for path in scratch_dirs)


def test_overwrite_table_does_not_replace_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(urlparse(shared_dir).path)


def test_scratch_folder_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )

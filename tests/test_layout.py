"""Tests for compaction, clustering and partition pruning."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ridelake.plans import layout
from ridelake.reports.demand import pickups_between
from ridelake.schemas import HV
from ridelake.session import override_conf
from ridelake.storage import filesystem
from ridelake.storage.partitioned import (
    append_by_date,
    read_date_partitioned,
    with_pickup_date,
)
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse
from tests.support import (
    at,
    list_data_files,
    make_df,
    collect_sorted_rows,
    trip,
    make_zone_lookup,
    write_error_page,
    write_file,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_SIZES = {
    "2019-01-01": [3, 9, 1, 8, 4],
    "2019-01-02": [10, 2],
    "2019-01-03": [11, 1],
    None: [1, 1],
}


@pytest.fixture
def table(tmp_path):
    for day, row_counts in FILE_SIZES.items():
        for file_index, row_count in enumerate(row_counts):
            path = (
                tmp_path
                / f"pickup_date={day or NULL_PARTITION}/part-{file_index}.parquet"
            )
            write_file(path, [trip(day, trip_time=i // 2) for i in range(row_count)])
    return str(tmp_path)


def stored(spark, table_path):
    return collect_sorted_rows(read_date_partitioned(spark, table_path, HV.schema))


@pytest.mark.parametrize("tasks_are_merged", ["true", "false"])
def test_compaction_minimizes_file_count_and_preserves_rows(
    spark, table, tasks_are_merged
):
    rows_before = stored(spark, table)
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": tasks_are_merged}
    ):
        assert set(layout.compact_table(spark, table, 10)) == {
            date(2019, 1, 1),
            date(2019, 1, 3),
            None,
        }
    files = list_data_files(table)
    files_per_date = Counter(
        path.split("/")[0].removeprefix("pickup_date=") for path in files
    )
    assert files_per_date == {
        "2019-01-01": 3,
        "2019-01-02": 2,
        "2019-01-03": 2,
        NULL_PARTITION: 1,
    }
    assert max(pq.read_metadata(Path(table, path)).num_rows for path in files) == 10
    assert "pickup_date=2019-01-02/part-0.parquet" in files
    assert stored(spark, table) == rows_before

    assert layout.compact_table(spark, table, 10) == []
    assert list_data_files(table) == files


def test_compaction_recovers_from_interrupted_partition_swap(spark, table, monkeypatch):
    rows_before = stored(spark, table)
    late_df = with_pickup_date(make_df(spark, [trip("2019-01-01")], HV.schema))

    original_move = filesystem.move

    def move_then_interrupt(*args):
        original_move(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move", move_then_interrupt)
        layout.compact_table(spark, table, 10)
    with pytest.raises(RuntimeError, match="was stopped"):
        append_by_date(late_df, table)

    layout.compact_table(spark, table, 10)
    assert stored(spark, table) == rows_before
    append_by_date(late_df, table)
    layout.compact_table(spark, table, 10)
    assert len(stored(spark, table)) == len(rows_before) + 1


def test_compaction_writes_trips_once(spark, table, monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: (written_dfs.append(args[0]._df), original_parquet(*args)),
    )
    layout.compact_table(spark, table, 10)
    assert sum("trip_time" in df.columns for df in written_dfs) == 1


def test_cumulative_table_is_compacted_per_month(spark, tmp_path):
    table = TripTable(spark, str(tmp_path))
    with override_conf(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        for month in ("2019-01", "2019-02"):
            table.replace_month(month, make_df(spark, [trip(), trip(), trip(None)]))
    state_before = collect_sorted_rows(table.read()), table.versions()
    assert layout.compact_table(spark, table.path) == [date(2019, 1, 15)]
    assert (
        len(list_data_files(table.path)) == 4
        and (collect_sorted_rows(table.read()), table.versions()) == state_before
    )


@pytest.mark.parametrize(
    "folders",
    [
        ["."],
        ["source_month=2019-01/pickup_date=2019-01-15"],
        ["pickup_date=2019-01-15/hour=12"],
        ["pickup_date=2019-01-15", "_spark_metadata"],
    ],
    ids=[
        "unpartitioned",
        "nested under months",
        "split further",
        "written by a stream",
    ],
)
def test_compaction_rejects_unsupported_table_layouts(spark, tmp_path, folders):
    for folder in folders:
        write_file(tmp_path / folder / "part-0.parquet", [trip()])
    with pytest.raises(ValueError, match="alone|stream"):
        layout.compact_table(spark, str(tmp_path))


def test_time_range_filter_prunes_date_partitions(spark, table):
    for path in list_data_files(table):
        if "2019-01-02" not in path:
            write_error_page(Path(table, path))
    trips = read_date_partitioned(spark, table, HV.schema)
    report = pickups_between(
        trips, make_zone_lookup(spark), at("2019-01-02 00:00"), at("2019-01-03 00:00")
    )
    assert collect_sorted_rows(report) == [(date(2019, 1, 2), "North", 12, 120)]


def test_base_lookup_prunes_buckets_before_and_after_reopening_warehouse(spark):
    trips = make_df(
        spark, [trip(dispatching_base_num=f"B{i % 20:05d}") for i in range(60)]
    )
    warehouse = Warehouse.scratch(spark)
    clustered_df = layout.cluster_trips(warehouse, trips)
    files = [Path(urlparse(file).path) for file in clustered_df.inputFiles()]
    other_bucket_files = [
        file
        for file in files
        if "B00007" not in pq.read_table(file)["dispatching_base_num"].to_pylist()
    ]
    assert len(other_bucket_files) > 10
    for file in other_bucket_files:
        write_error_page(file)
    assert clustered_df.filter("dispatching_base_num = 'B00007'").count() == 3
    warehouse.close()
    reopened_df = Warehouse(spark, warehouse.root).table(layout.TRIPS_BY_BASE)
    assert reopened_df.filter("dispatching_base_num = 'B00007'").count() == 3

"""Tests for landing published monthly files and loose files in the raw area."""

from datetime import date

import pyarrow as pa
import pytest

from ridelake.plans import landing
from ridelake.schemas import FHV, HV, YELLOW
from ridelake.sources.published import list_published_months
from ridelake.storage.raw_area import RawArea
from tests.support import (
    corrupt_parquet_pages,
    list_data_files,
    collect_sorted_rows,
    trip,
    write_error_page,
    write_file,
)


@pytest.fixture
def source(tmp_path):
    for month in ("2018-12", "2019-01"):
        write_file(
            tmp_path / f"from 2001-01/{month[:4]}/hv_{month}.parquet",
            [trip(), trip(), trip(None)],
        )
    return str(tmp_path / "from 2001-01/{year}/hv_{month}.parquet")


@pytest.fixture
def raw(spark, tmp_path):
    return RawArea(spark, str(tmp_path / "raw"))


def test_lists_months_matching_path_template(spark, source):
    assert list_published_months(spark, source) == ["2018-12", "2019-01"]


def test_scheduled_run_lands_lagged_month_in_its_year_partition(spark, source, raw):
    assert (
        landing.land_scheduled_month(spark, date(2019, 2, 17), source, raw.root)
        == "2018-12"
    )
    assert {path.rpartition("/")[0] for path in list_data_files(raw.root)} == {
        "hv/year_folder=2018/source_month=2018-12"
    }
    assert raw.read(HV).count() == 3


def test_relanding_overwrites_only_requested_month(spark, source, raw, tmp_path):
    landing.land_month_range(spark, HV, "2018-12", "2019-01", source, raw.root)
    december_files = list_data_files(raw.month_folder(HV, "2018-12"))
    write_file(tmp_path / "from 2001-01/2019/hv_2019-01.parquet", [trip(trip_time=7)])
    landing.land_month_range(spark, HV, "2019-01", "2019-01", source, raw.root)
    assert collect_sorted_rows(raw.read_month(HV, "2019-01"), "trip_time") == [(7,)]
    assert list_data_files(raw.month_folder(HV, "2018-12")) == december_files


def test_range_with_missing_file_lands_nothing(spark, source, raw):
    with pytest.raises(FileNotFoundError, match="2019-02"):
        landing.land_month_range(spark, HV, "2018-12", "2019-02", source, raw.root)
    assert raw.months(HV) == []


def test_range_with_corrupt_parquet_pages_lands_nothing(spark, source, raw, tmp_path):
    corrupt_parquet_pages(tmp_path / "from 2001-01/2019/hv_2019-01.parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.land_month_range(spark, HV, "2018-12", "2019-01", source, raw.root)
    assert raw.months(HV) == []


def test_relanding_reordered_rows_skips_rewrite_unless_landed_file_is_corrupt(
    spark, source, raw, tmp_path
):
    landing.land_months(spark, HV, ["2019-01"], source, raw.root)
    (landed_file,) = list_data_files(raw.root)
    write_file(
        tmp_path / "from 2001-01/2019/hv_2019-01.parquet", [trip(None), trip(), trip()]
    )
    landing.land_months(spark, HV, ["2019-01"], source, raw.root)
    assert list_data_files(raw.root) == {landed_file}
    corrupt_parquet_pages(f"{raw.root}/{landed_file}")
    landing.land_months(spark, HV, ["2019-01"], source, raw.root)
    assert len(collect_sorted_rows(raw.read(HV))) == 3


def test_month_missing_from_consolidated_table_raises(spark, awkward_dir, raw):
    with pytest.raises(FileNotFoundError):
        landing.land_months(
            spark, HV, ["2018-12"], f"{awkward_dir}/hv_trips.parquet", raw.root
        )


def test_unreadable_source_raises_and_preserves_landed_files(
    spark, source, raw, tmp_path
):
    landing.land_months(spark, HV, ["2019-01"], source, raw.root)
    files_before = list_data_files(raw.root)
    write_error_page(tmp_path / "from 2001-01/2019/hv_2019-01.parquet")
    with pytest.raises(Exception, match="FOOTER"):
        landing.land_month_range(spark, HV, "2018-12", "2019-01", source, raw.root)
    assert list_data_files(raw.root) == files_before


def test_landing_preserves_source_schema(spark, raw, tmp_path):
    write_file(
        tmp_path / "y_2019-01.parquet",
        pa.table({"VendorID": pa.array([1], pa.int32()), "novel": ["x"]}),
    )
    landing.land_months(
        spark, YELLOW, ["2019-01"], str(tmp_path / "y_{month}.parquet"), raw.root
    )
    assert (
        raw.stored_schema(YELLOW, "2019-01").simpleString()
        == "struct<VendorID:int,novel:string>"
    )


def test_loose_files_are_partitioned_by_month_in_filename(spark, source, raw, tmp_path):
    landing.land_months(spark, HV, ["2019-01"], source, raw.root)
    loose_dir = tmp_path / "loose"
    for name in (
        "FHV_OUT_2018-11",
        "FHV_OUT_2018-11_b",
        "FHV_OUT_2019-03",
        "output_2019-04",
    ):
        write_file(loose_dir / f"{name}.parquet", [trip("2019-01-15")], FHV.schema)
    files_before = list_data_files(loose_dir), list_data_files(raw.service_folder(HV))
    for _ in range(2):
        assert landing.sort_loose_files(
            spark, str(loose_dir), "FHV_OUT*.parquet", FHV, raw.root
        ) == ["2018-11", "2019-03"]
    assert collect_sorted_rows(raw.read(FHV), "source_month") == [
        ("2018-11",),
        ("2018-11",),
        ("2019-03",),
    ]
    assert (
        list_data_files(loose_dir),
        list_data_files(raw.service_folder(HV)),
    ) == files_before


def test_loose_file_without_month_in_filename_raises(spark, raw, tmp_path):
    write_file(tmp_path / "FHV_OUT_latest.parquet", [trip()], FHV.schema)
    with pytest.raises(ValueError, match="FHV_OUT_latest"):
        landing.sort_loose_files(
            spark, str(tmp_path), "FHV_OUT*.parquet", FHV, raw.root
        )

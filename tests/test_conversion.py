"""Test CSV conversion and schema drift handling. All malformed input is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelake.plans import conversion
from ridelake.schemas import GREEN
from ridelake.session import override_conf
from ridelake.storage import filesystem
from ridelake.storage.raw_area import RawArea
from ridelake.storage.scratch import scratch_folder
from tests.support import (
    at,
    list_data_files,
    collect_sorted_rows,
    write_error_page,
    write_file,
)


def write_csv(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return str(path)


def test_zone_conversion_preserves_text_and_reports_malformed_lines(
    spark, tmp_path, caplog
):
    valid_lines = ['1,"NA","The ""Boro"", Évrane ","N/A"', '2,"", x ,']
    malformed_lines = [
        "   ",
        '3,"short"',
        '4,"a","b","c","long"',
        '5,"a","b","cut of',
        'x,"a","b","c"',
    ]
    source = write_csv(
        tmp_path / "zones.csv",
        '"LocationID","Borough","Zone","service_zone"',
        *valid_lines,
        "",
        *malformed_lines,
    )
    zones = conversion.convert_zone_file(spark, source, str(tmp_path / "raw"))
    assert collect_sorted_rows(zones) == [
        (1, "NA", 'The "Boro", Évrane ', "N/A"),
        (2, None, " x ", None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "raw/zone_lookup_rejected"))
    ) == [(line,) for line in malformed_lines]
    assert "5 malformed lines" in caplog.text


@pytest.mark.parametrize(
    "convert", [conversion.convert_zone_file, conversion.csv_to_parquet]
)
def test_rejects_source_without_csv_extension(spark, tmp_path, convert):
    with pytest.raises(ValueError, match="not a .csv"):
        convert(
            spark,
            write_csv(tmp_path / "zones.csv.tmp", "a,b,c,d"),
            str(tmp_path / "out"),
        )


def test_infers_schema_for_unknown_csv(spark, tmp_path):
    source = write_csv(
        tmp_path / "any.csv",
        "N,Fare,Day,At,Note",
        '1,2.5,2019-01-02,2019-03-10 02:30:00,"a,b"',
    )
    converted = conversion.csv_to_parquet(spark, source, str(tmp_path / "out"))
    assert converted.columns == ["n", "fare", "day", "at", "note"]
    assert collect_sorted_rows(converted) == [
        (1, 2.5, date(2019, 1, 2), at("2019-03-10 02:30"), "a,b")
    ]


def test_hidden_files_are_read_in_splits_without_copying(spark, tmp_path):
    names = ["_b.csv", "_B.csv", ".c é#{1}.csv", "d.csv"]
    lines = [f"{n},2019-01-01 00:00:00" for n in range(200)]
    for name in names:
        write_csv(tmp_path / "csv" / name, "VendorID,tpep_pickup_datetime", *lines)
    write_csv(tmp_path / "csv/_empty.csv")
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        scan = conversion.convert_trip_files(
            spark, str(tmp_path / "csv"), str(tmp_path / "out")
        )
    actual = sorted(map(tuple, scan.rows.select("file_name", "vendorid").collect()))
    assert actual == [(name, n) for name in sorted(names) for n in range(200)]
    assert collect_sorted_rows(scan.rejected_files) == [
        ("_empty.csv", "no_tpep_pickup_datetime")
    ]
    scratch_root = scratch_folder(spark, "unused").rpartition("/")[0]
    assert filesystem.glob(spark, f"{scratch_root}/*/*_b.csv") == []


def test_rejected_trip_lines_and_files_are_recorded_with_reasons(spark, tmp_path):
    header = "VendorID,tpep_pickup_datetime"
    source_dir = tmp_path / "csv"
    write_csv(
        source_dir / "a.csv",
        header,
        "1,2019-01-01 00:00:00",
        "two,",
        "two,",
        "1",
        '1,"2019',
        "",
        header,
    )
    write_csv(source_dir / "_b [1]+%.csv", header, "2,2019-01-01 00:00:00")
    write_csv(source_dir / ".notes", "not a table")
    write_csv(source_dir / "a.csv.tmp", header, "1,2019-01-01 00:00:00")
    write_csv(source_dir / "empty.csv")
    write_error_page(source_dir / "page.csv")
    write_error_page(source_dir / "page.csv.gz")
    scan = conversion.convert_trip_files(spark, str(source_dir), str(tmp_path / "out"))
    assert collect_sorted_rows(scan.rows, "file_name", "vendorid", "extra") == [
        ("_b [1]+%.csv", 2, None),
        ("a.csv", 1, None),
    ]
    assert collect_sorted_rows(scan.rejected_lines) == [
        ("a.csv", "1", "field_count"),
        ("a.csv", '1,"2019', "field_count"),
        ("a.csv", header, "repeated_header"),
        ("a.csv", "two,", "bad_vendorid"),
        ("a.csv", "two,", "bad_vendorid"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/rejected_lines"))
    ) == collect_sorted_rows(scan.rejected_lines)
    assert collect_sorted_rows(scan.rejected_files) == [
        (".notes", "not_csv"),
        ("a.csv.tmp", "not_csv"),
        ("empty.csv", "no_tpep_pickup_datetime"),
        ("page.csv", "no_tpep_pickup_datetime"),
        ("page.csv.gz", "not_csv"),
    ]


def test_each_input_split_uses_its_source_file_header(spark, tmp_path):
    source_dir = tmp_path / "csv"
    write_csv(
        source_dir / "a.csv",
        "vendorid,tpep_pickup_datetime,extra",
        *(f"{n},,0.5" for n in range(500)),
    )
    write_csv(
        source_dir / "b.csv",
        "extra,tpep_pickup_datetime,vendorid",
        *(f"0.5,,{n}" for n in range(500, 1000)),
    )
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        scan = conversion.convert_trip_files(
            spark, str(source_dir), str(tmp_path / "out")
        )
    assert collect_sorted_rows(scan.rows, "vendorid", "extra") == [
        (n, 0.5) for n in range(1000)
    ]
    assert scan.rejected_lines.isEmpty()


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    text = 'a "b", ' * 20_000
    escaped = text.replace('"', '""')
    write_csv(
        tmp_path / "csv/a.csv",
        "tpep_pickup_datetime,store_and_fwd_flag",
        f',"{escaped}"',
    )
    scan = conversion.convert_trip_files(
        spark, str(tmp_path / "csv"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(scan.rows, "store_and_fwd_flag") == [(text,)]


def test_resolves_schema_drift_within_and_across_months(spark, tmp_path):
    raw = RawArea(spark, str(tmp_path / "raw"))
    target = tmp_path / "conformed"
    files = [
        ("2019-01", {"ehail_fee": pa.array([1.5])}),
        ("2019-02", {"Ehail_Fee": pa.array([2], pa.int32())}),
        ("2019-02", {"ehail_fee": pa.array([3], pa.int64())}),
        ("2019-03", {"ehail_fee": pa.nulls(1)}),
        ("2019-04", {"vendorid": pa.array([2.0])}),
    ]
    for i, (month, columns) in enumerate(files):
        write_file(
            Path(raw.month_folder(GREEN, month), f"{i}.parquet"), pa.table(columns)
        )
    conformed = conversion.conform_service(spark, GREEN, raw.root, str(target))
    assert [
        fee for _, fee in collect_sorted_rows(conformed, "source_month", "ehail_fee")
    ] == [1.5, 2.0, 3.0, None, None]
    assert (
        len(
            {
                pq.read_schema(target / path).remove_metadata()
                for path in list_data_files(target)
            }
        )
        == 1
    )

    write_error_page(Path(raw.month_folder(GREEN, "2019-03"), "9.parquet"))
    with pytest.raises(Exception, match="FOOTER"):
        conversion.conform_service(spark, GREEN, raw.root, str(target))

"""End-to-end tests from source files to models, covering interruptions, corrections and corrupt files."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ridelake.models import build, incremental, revenue
from ridelake.models.fact import FACT_SCHEMA, trip_fact
from ridelake.models.staging import staged_trips
from ridelake.plans import monthly_run, service_run
from ridelake.plans.landing import land_correction
from ridelake.plans.progress import RunInterrupted, interrupt_after
from ridelake.quality.checks import DataTestError
from ridelake.schemas import HV, OTHER_SERVICES
from ridelake.storage import filesystem, partitioned
from ridelake.storage.raw_area import RawArea
from ridelake.storage.trip_table import TripTable
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming.arrivals import IncrementalFileSource
from ridelake.streaming.tables import ingest
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    collect_sorted_rows,
    trip,
    make_zone_lookup,
    write_error_page,
    write_file,
)


class LakeHarness:
    """Test harness that loads source files into a raw area, cumulative trip table and warehouse."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.zones = make_zone_lookup(spark)
        self.warehouse = Warehouse.scratch(spark)
        self.raw = RawArea(spark, str(folder / "raw"))
        self.table = TripTable(spark, str(folder / "trips"))

    def run(self, **options):
        source = str(self.folder / "hv_{month}.parquet")
        return monthly_run.run_monthly(
            self.warehouse,
            source,
            self.zones,
            self.raw.root,
            self.table.path,
            **options,
        )

    def offer(self, month, revision, *pickup_dates, **options):
        file = write_file(
            self.folder / "offered.parquet",
            [trip(pickup_date) for pickup_date in pickup_dates],
        )
        run_args = self.zones, self.raw.root, self.table.path
        return monthly_run.run_file(
            self.warehouse, file, month, *run_args, revision, **options
        )

    def files(self):
        return [
            list_data_files(urlparse(root).path)
            for root in (self.raw.root, self.table.path, self.warehouse.root)
        ]

    def fact_files(self):
        folder = Path(urlparse(self.warehouse.location(build.TRIP_FACT)).path)
        return {folder / name for name in list_data_files(folder)}

    def assert_like_a_rebuild(self):
        fact_df = self.warehouse.table(build.TRIP_FACT)
        assert_same_rows(
            fact_df.select(*FACT_SCHEMA.names),
            trip_fact(staged_trips(self.table.read()), self.zones),
        )
        assert (
            self.warehouse.sql("SHOW PARTITIONS trip_fact").count()
            == fact_df[["pickup_date"]].distinct().count()
        )
        assert (
            monthly_run.compute_control_totals(self.warehouse).first().fare_total
            == 10 * fact_df.count()
        )


@pytest.fixture
def lake(spark, tmp_path):
    return LakeHarness(spark, tmp_path)


def test_monthly_run_resumes_after_failed_stage_and_applies_corrections(
    spark, lake, tmp_path
):
    write_file(tmp_path / "hv_2019-01.parquet", [trip()])
    write_error_page(tmp_path / "hv_2019-02.parquet")
    with pytest.raises(Exception, match="FOOTER"):
        lake.run()
    write_file(
        tmp_path / "hv_2019-02.parquet",
        [trip(pulocationid=99), trip(dispatching_base_num=None)],
    )
    with pytest.raises(DataTestError):
        lake.run(severities={"relationship_pickup_zone": "error"})
    assert not lake.warehouse.has(build.TRIP_FACT)

    assert lake.run().test_failures["relationship_pickup_zone"] == 1
    assert (
        lake.table.read().count(),
        lake.warehouse.table(build.TRIP_FACT).count(),
    ) == (3, 2)
    files_before = lake.files()
    assert (
        lake.run() == monthly_run.RunOutcome([], [], 0, {})
        and lake.files() == files_before
    )

    land_correction(
        spark,
        write_file(tmp_path / "reissue.parquet", [trip(trip_time=1)]),
        "2019-02",
        1,
        lake.raw.root,
    )
    assert lake.run().test_failures["relationship_pickup_zone"] == 0
    assert collect_sorted_rows(lake.warehouse.table(build.TRIP_FACT), "trip_time") == [
        (1,),
        (600,),
    ]


def test_resuming_after_landing_does_not_duplicate_streamed_rows(spark, lake, tmp_path):
    write_file(tmp_path / "hv_2019-01.parquet", [trip()])
    run_ingest = partial(
        ingest,
        IncrementalFileSource(spark, lake.raw.root, str(tmp_path / "progress")),
        str(tmp_path / "streamed"),
    )
    with pytest.raises(RunInterrupted):
        lake.run(on_progress=interrupt_after("landed"))
    assert (lake.raw.months(HV), lake.table.revisions()) == (["2019-01"], {})
    run_ingest()
    assert lake.run().loaded == ["2019-01"]
    run_ingest()
    assert spark.read.parquet(str(tmp_path / "streamed")).count() == 1


def test_run_file_refreshes_only_affected_dates_and_ignores_stale_revisions(lake):
    lake.offer("2019-01", 0, "2019-01-01", "2019-01-05", "2019-01-31")
    (unaffected_trip_file,) = Path(lake.table.path).glob(
        "*/pickup_date=2019-01-05/*.parquet"
    )
    original_bytes = unaffected_trip_file.read_bytes()
    unaffected_warehouse_files = {
        path for path in lake.files()[2] if "2019-01-05" in path
    }
    write_error_page(unaffected_trip_file)
    assert lake.offer("2019-02", 0, "2019-01-31", "2019-02-01", None).touched_dates == 3
    outcome = lake.offer("2019-02", 2, "2019-02-02")
    assert (outcome.corrected, outcome.touched_dates) == (["2019-02"], 4)
    unaffected_trip_file.write_bytes(original_bytes)
    lake.assert_like_a_rebuild()

    files_before = lake.files()
    assert lake.offer("2019-02", 1, "2019-02-09") == monthly_run.RunOutcome(
        [], [], 0, {}
    )
    assert lake.files() == files_before and unaffected_warehouse_files < files_before[2]


@pytest.mark.parametrize(
    ("module", "step"),
    [
        (build, "run_model_tests"),
        (incremental, "replace_dates"),
        (revenue, "merge_into"),
    ],
)
def test_interrupted_refresh_recovers_when_newer_revision_arrives_before_retry(
    lake, monkeypatch, module, step
):
    def interrupt(*_, **__):
        raise RunInterrupted

    lake.offer("2019-01", 0, "2019-01-01", "2019-01-02")
    with monkeypatch.context() as patch, pytest.raises(RunInterrupted):
        patch.setattr(module, step, interrupt)
        lake.offer("2019-01", 1, "2019-01-02", "2018-12-03")
    lake.offer("2019-01", 2, "2019-01-04")
    lake.assert_like_a_rebuild()


def test_late_rows_and_corrections_do_not_rewrite_other_months(spark, lake):
    lake.offer("2019-01", 0, "2019-01-30", "2019-01-31", "2019-01-31", None)
    january_files = lake.fact_files()
    for revision, pickup_dates in enumerate(
        [("2019-01-31", "2019-02-01", None), ("2019-01-30", "2019-01-30")]
    ):
        lake.offer("2019-02", revision, *pickup_dates)
        assert january_files < lake.fact_files()
        assert spark.read.parquet(
            *map(str, lake.fact_files() - january_files)
        ).count() == len(pickup_dates)
        lake.assert_like_a_rebuild()


def test_partition_is_fully_rebuilt_when_files_lack_month_prefix(lake):
    lake.offer("2019-01", 0, "2019-01-30", "2019-01-31", "2019-01-31")
    for file in lake.fact_files():
        file.rename(file.with_name(file.name.removeprefix("2019-01_")))
    lake.offer("2019-02", 0, "2019-01-31", "2019-02-01")
    lake.offer("2019-01", 1, "2019-01-31")
    lake.assert_like_a_rebuild()


def test_refresh_interrupted_between_file_moves_recovers_without_duplicates_or_data_loss(
    lake, monkeypatch
):
    lake.offer("2019-01", 0, "2019-01-31")
    january_files = lake.fact_files()
    original_move = filesystem.move

    def move_until_fact_changes(*args):
        if lake.fact_files() != january_files:
            raise RunInterrupted
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(RunInterrupted):
        patch.setattr(filesystem, "move", move_until_fact_changes)
        lake.offer("2019-02", 0, "2019-01-31", "2019-02-01")
    assert lake.offer("2019-02", 0, "2019-01-31", "2019-02-01").touched_dates == 2
    lake.assert_like_a_rebuild()


def test_zone_lookup_change_refreshes_all_partitions(lake):
    lake.offer("2019-01", 0, "2019-01-01")
    lake.zones = lake.zones.replace("Harbour", "Docks")
    lake.offer("2019-02", 0, "2019-02-01")
    assert (
        collect_sorted_rows(lake.warehouse.table(build.TRIP_FACT), "pickup_zone")
        == [("Docks",)] * 2
    )
    lake.assert_like_a_rebuild()


def test_corrupt_service_file_leaves_published_revenue_unchanged(lake, tmp_path):
    for service in OTHER_SERVICES:
        row = {
            service.pickup: at("2019-01-15"),
            "pulocationid": 1,
            "passenger_count": 2,
            "total_amount": 1.005,
        }
        write_file(
            tmp_path / f"{service.name}_2019-01.parquet", [row, row], service.schema
        )
    source = str(tmp_path / "{service}_{month}.parquet")
    run = partial(
        service_run.run_services, lake.warehouse, source, lake.zones, lake.raw.root
    )
    published_rows = collect_sorted_rows(run())
    assert [(*row[:5], str(row[5])) for row in published_rows] == [
        ("fhv", "2019-01", None, 2, 0, "0.00"),
        ("green", "2019-01", "Harbour", 2, 4, "2.02"),
        ("yellow", "2019-01", "Harbour", 2, 4, "2.02"),
    ]
    write_error_page(tmp_path / "green_2019-02.parquet")
    with pytest.raises(Exception, match="FOOTER"):
        run()
    assert (
        collect_sorted_rows(lake.warehouse.table(service_run.SERVICE_REVENUE))
        == published_rows
    )

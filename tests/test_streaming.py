"""Tests for streaming jobs, covering restarts, batch replays, and multi-part or out-of-order deliveries."""

import os
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ridelake.plans.landing import land_correction
from ridelake.schemas import HV
from ridelake.session import override_conf
from ridelake.storage.raw_area import RawArea
from ridelake.streaming import tables, totals
from ridelake.streaming.arrivals import IncrementalFileSource, ReplacedMonthError
from tests.support import (
    at,
    corrupt_parquet_pages,
    list_data_files,
    make_df,
    collect_sorted_rows,
    trip,
    make_zone_lookup,
    write_error_page,
    write_file,
)


class StreamingHarness:
    """Test harness with a raw area, target path and checkpoint for a single streaming job."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.raw = RawArea(spark, str(folder / "raw"))
        self.target = str(folder / "target")
        self.arrivals = IncrementalFileSource(
            spark, self.raw.root, str(folder / "checkpoint"), files_per_batch=1
        )

    def deliver(self, month, name, rows):
        return Path(
            write_file(Path(self.raw.month_folder(HV, month), f"{name}.parquet"), rows)
        )

    def correct(self, month, revision, rows):
        land_correction(
            self.spark,
            write_file(self.folder / "reissue.parquet", rows),
            month,
            revision,
            self.raw.root,
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the write and force a batch replay."""
        max(
            Path(self.arrivals.checkpoint, "commits").glob("[0-9]*"),
            key=lambda commit: int(commit.name),
        ).unlink()

    def stored(self, *columns):
        return collect_sorted_rows(self.spark.read.parquet(self.target), *columns)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_restart_reads_only_new_files_regardless_of_modification_time(rig):
    tables.ingest(rig.arrivals, rig.target)
    first_file = rig.deliver("2019-01", "a", [trip(), trip()])
    tables.ingest(rig.arrivals, rig.target)
    rig.forget_last_commit()
    tables.ingest(rig.arrivals, rig.target)

    write_error_page(first_file)
    os.utime(rig.deliver("2018-12", "b", [trip(None)]), (1e9, 1e9))
    for _ in range(2):
        tables.ingest(rig.arrivals, rig.target)
        assert rig.stored("source_month") == [("2018-12",), ("2019-01",), ("2019-01",)]


def test_ingest_coalesces_small_partitions_and_splits_skewed_partitions(spark, rig):
    for part in range(6):
        rig.deliver(
            "2019-01",
            part,
            [
                trip("2019-01-01"),
                *(trip("2019-01-15", trip_time=n) for n in range(4000)),
            ],
        )
    with override_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        tables.ingest(replace(rig.arrivals, files_per_batch=None), rig.target)
    file_counts = Counter(
        path.partition("/")[0] for path in list_data_files(rig.target)
    )
    assert (
        file_counts["pickup_date=2019-01-01"] == 1
        and file_counts["pickup_date=2019-01-15"] > 2
    )


def test_replayed_batch_does_not_duplicate_fact_rows(spark, rig):
    rig.deliver("2019-01", "a", [trip(), trip(dispatching_base_num=None)])
    tables.append_trip_fact(rig.arrivals, make_zone_lookup(spark), rig.target)
    rig.forget_last_commit()
    rig.deliver("2019-02", "b", [trip(pulocationid=99)])
    tables.append_trip_fact(rig.arrivals, make_zone_lookup(spark), rig.target)
    assert rig.stored("pickup_zone") == [(None,), ("Harbour",)]


def test_deduplicates_across_files_and_replayed_batches(rig):
    edge_case_trip = trip(None, dispatching_base_num=None, tips=float("nan"), tolls=0.0)
    rig.deliver("2019-01", "a", [trip(), trip(), edge_case_trip])
    tables.append_deduplicated_trips(rig.arrivals, rig.target)
    rig.forget_last_commit()
    rig.deliver(
        "2019-04", "b", [trip(), edge_case_trip | {"tolls": -0.0}, trip(trip_time=1)]
    )
    tables.append_deduplicated_trips(rig.arrivals, rig.target)
    assert rig.stored("dispatching_base_num", "trip_time") == [
        (None, 600),
        ("B00001", 1),
        ("B00001", 600),
    ]


def test_deduplication_reads_only_hashes_from_target_files_without_matches(spark, rig):
    rig.deliver("2019-01", "a", [trip(), trip("2019-01-16")])
    tables.append_deduplicated_trips(rig.arrivals, rig.target)
    (unmatched_file,) = Path(rig.target, "pickup_date=2019-01-15").glob("*.parquet")
    corrupt_parquet_pages(unmatched_file)
    rig.deliver("2019-02", "b", [trip(trip_time=1), trip("2019-01-16")])
    tables.append_deduplicated_trips(rig.arrivals, rig.target)
    assert spark.read.parquet(rig.target).count() == 3


@pytest.mark.parametrize(
    ("job", "needs_zones"),
    [
        (tables.ingest, False),
        (tables.append_trip_fact, True),
        (tables.append_deduplicated_trips, False),
        (totals.update_hourly_demand, False),
        (totals.update_revision_totals, False),
        (totals.update_test_status, True),
    ],
)
def test_relanded_month_is_not_double_counted(spark, rig, job, needs_zones):
    def land_and_process(*trips):
        rig.raw.put(HV, make_df(spark, list(trips)))
        job(rig.arrivals, *[make_zone_lookup(spark)] * needs_zones, rig.target)
        return rig.stored()

    initial_rows = land_and_process(trip(), trip(trip_time=1))
    assert land_and_process(trip(), trip(trip_time=1)) == initial_rows
    with pytest.raises(ReplacedMonthError, match="2019-01"):
        land_and_process(trip(trip_time=2))
    assert rig.stored() == initial_rows


@pytest.mark.parametrize(("wanted", "stores"), [(None, 8), (3, 3)])
def test_state_partitions_use_session_default_unless_overridden(rig, wanted, stores):
    rig.deliver("2019-01", "a", [trip()])
    totals.update_revision_totals(
        replace(rig.arrivals, state_partitions=wanted), rig.target
    )
    assert len(list(Path(rig.arrivals.checkpoint, "state/0").glob("[0-9]*"))) == stores


def test_late_rows_update_hourly_demand_after_far_future_pickup(rig):
    rig.deliver(
        "2019-01",
        "a",
        [trip("2019-01-15 12:10", pulocationid=None), trip("2088-01-24 00:00")],
    )
    totals.update_hourly_demand(rig.arrivals, rig.target)
    unaffected_files = {path for path in list_data_files(rig.target) if "2088" in path}
    rig.deliver("2019-04", "b", [trip("2019-01-15 12:59", pulocationid=None)])
    totals.update_hourly_demand(rig.arrivals, rig.target)
    rig.forget_last_commit()
    hourly_demand_df = totals.update_hourly_demand(rig.arrivals, rig.target)
    assert collect_sorted_rows(hourly_demand_df) == [
        (None, at("2019-01-15 12:00"), 2, 20),
        (1, at("2088-01-24 00:00"), 1, 10),
    ]
    assert unaffected_files < list_data_files(rig.target)
    with pytest.raises(Exception, match="another checkpoint"):
        totals.update_hourly_demand(
            replace(rig.arrivals, checkpoint=str(rig.folder / "other")), rig.target
        )


def test_totals_use_highest_revision_regardless_of_arrival_order(rig):
    def update_and_collect_totals():
        return collect_sorted_rows(
            totals.update_revision_totals(rig.arrivals, rig.target),
            "pickup_date",
            "trip_count",
        )

    assert update_and_collect_totals() == []
    rig.deliver("2019-01", "a", [trip("2019-01-01"), trip("2019-01-02")])
    rig.deliver("2019-02", "a", [trip("2019-01-02")])
    assert update_and_collect_totals() == [(date(2019, 1, 1), 1), (date(2019, 1, 2), 2)]

    rig.correct("2019-01", 2, [trip("2019-01-03")])
    corrected_totals = [(date(2019, 1, 2), 1), (date(2019, 1, 3), 1)]
    assert update_and_collect_totals() == corrected_totals

    rig.forget_last_commit()
    rig.correct("2019-01", 2, [trip("2019-01-03")])
    rig.correct("2019-01", 1, [trip("2019-01-09")])
    rig.deliver("2019-01", "rest", [trip("2019-01-01")])
    assert update_and_collect_totals() == corrected_totals


def test_warnings_accumulate_across_batches_without_failing_stream(spark, rig):
    rig.deliver("2019-01", "a", [trip(dispatching_base_num="?", pulocationid=99)])
    totals.update_test_status(rig.arrivals, make_zone_lookup(spark), rig.target)
    rig.forget_last_commit()
    rig.deliver("2019-01", "b", [trip(dispatching_base_num=None, dolocationid=99)])
    rig.deliver("2019-02", "a", [trip()])
    status_df = totals.update_test_status(
        rig.arrivals, make_zone_lookup(spark), rig.target
    )
    assert collect_sorted_rows(status_df) == [
        ("2019-01", 2, 1, 1, 1, 0, "warn"),
        ("2019-02", 1, 0, 0, 0, 0, "pass"),
    ]

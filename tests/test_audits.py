"""Test data quality audits and zone history using hand-written inputs and expected results."""

import random
from datetime import date

import numpy as np
import pytest

from ridelake.models import zone_history
from ridelake.operators.frames import create_local_dataframe
from ridelake.quality.amounts import match_reversals
from ridelake.quality.drift import compute_value_drift
from ridelake.quality.files import check_trip_durations
from ridelake.quality.lookup import diff_lookup_snapshot
from ridelake.schemas import HV, SOURCE_MONTH, YELLOW, ZONE_LOOKUP, build_schema
from ridelake.storage.warehouse import Warehouse
from tests.support import at, make_df, collect_sorted_rows, trip, make_zone_lookup

CLOCK_CASES = [
    ("2019-01-15 12:00", "2019-01-15 12:11", 600, "agree"),
    ("2019-01-15 12:00", "2019-01-15 13:10", 600, "disagree"),
    ("2019-03-10 01:55", "2019-03-10 03:05", 600, "clock_change"),
    ("2019-03-10 01:55", "2019-03-10 01:05", 600, "disagree"),
    ("2019-03-10 01:40", "2019-03-10 02:50", 600, "disagree"),
    ("2018-11-04 01:55", "2018-11-04 01:05", 600, "clock_change"),
    ("2018-11-04 01:55", "2018-11-04 03:05", 600, "disagree"),
    ("2019-03-31 01:55", "2019-03-31 03:05", 600, "disagree"),
    ("2019-01-15 12:00", "2019-01-15 12:10", 10**18, "disagree"),
    ("2019-01-15 12:00", "2019-01-15 12:10", None, "unknown"),
]


def test_one_hour_discrepancy_is_allowed_only_across_matching_dst_transition(spark):
    rows = [
        trip(
            start,
            dropoff_datetime=at(end),
            trip_time=seconds,
            source_month=f"2020-{month:02d}",
        )
        for month, (start, end, seconds, _) in enumerate(CLOCK_CASES, start=1)
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(check_trip_durations(make_df(spark, rows)))
    ] == [case[3] for case in CLOCK_CASES]
    paris_dst_df = check_trip_durations(make_df(spark, rows), "Europe/Paris").filter(
        "verdict = 'clock_change'"
    )
    assert collect_sorted_rows(paris_dst_df) == [
        ("2020-08", "clock_change", 1, 1, 3600)
    ]


def test_reversal_voids_one_matching_charge(spark):
    charges = [
        (1, 5.0),
        (1, 5.0),
        (1, -5.0),
        (2, -5.0),
        (1, 7.0),
        (1, -7.01),
        (1, None),
    ]
    rows = [
        {YELLOW.pickup: at("2019-01-15"), "vendorid": vendor, "total_amount": total}
        for vendor, total in charges
    ]
    report = match_reversals(
        {YELLOW: make_df(spark, rows, build_schema(SOURCE_MONTH, YELLOW.schema))}
    )
    assert collect_sorted_rows(report) == [("2019-01", "yellow", 7, 1, 2, 3, 5)]


def test_snapshot_diff_reports_changes_and_invalid_keys(spark):
    current_df = create_local_dataframe(
        spark,
        [(zone_id, "North", "Old", "Boro Zone") for zone_id in range(1, 7)],
        ZONE_LOOKUP,
    )
    rows = [
        (1, "North", "Old"),
        (1, "North", "Twin"),
        (2, "North", "New"),
        (3, "South", "Old"),
        (4, None, "New"),
    ]
    rows += [(5, "North", "Old"), (7, "East", "Fresh"), (None, "East", "Lost")]
    snapshot_df = create_local_dataframe(
        spark, [(*row, "Boro Zone") for row in rows], ZONE_LOOKUP
    )
    changes_df = diff_lookup_snapshot(
        current_df, snapshot_df, {HV: make_df(spark, [trip(), trip(dolocationid=1)])}
    )
    assert collect_sorted_rows(
        changes_df.drop("old_service_zone", "new_service_zone")
    ) == [
        (None, "no_id", None, "Lost", None, "East", 0),
        (1, "repeated", "Old", "Old", "North", "North", 3),
        (1, "repeated", "Old", "Twin", "North", "North", 3),
        (2, "renamed", "Old", "New", "North", "North", 1),
        (3, "regrouped", "Old", "Old", "North", "South", 0),
        (4, "renamed_and_regrouped", "Old", "New", "North", None, 0),
        (6, "removed", "Old", None, "North", None, 0),
        (7, "added", None, "Fresh", None, "East", 0),
    ]


def test_drift_is_exact_ks_statistic_between_consecutive_files(spark):
    rng = random.Random(0)
    before, after = (
        [rng.gauss(mean, 3) for _ in range(size)] for mean, size in ((0, 300), (2, 200))
    )
    rows = [trip(trip_miles=miles, tolls=0.0, tips=1.0) for miles in before]
    march_overrides = {
        "source_month": "2019-03",
        "tolls": -0.0,
        "tips": float("nan"),
        "bcf": 1.0,
    }
    rows += [
        trip(trip_miles=miles, trip_time=600 + (n < 20), **march_overrides)
        for n, miles in enumerate(after)
    ] * 2
    ks_statistic = max(
        abs(np.mean(np.array(before) <= x) - np.mean(np.array(after) <= x))
        for x in before + after
    )
    report = {
        row[1]: row[2:]
        for row in collect_sorted_rows(compute_value_drift(make_df(spark, rows)))
    }
    assert report["trip_miles"] == (
        "2019-01",
        400,
        300,
        pytest.approx(ks_statistic),
        "shifted",
    )
    assert report["trip_time"][3:] == (0.1, "stable") and report["tolls"][3:] == (
        0.0,
        "stable",
    )
    drift_results = [report[measure][3:] for measure in ("tips", "bcf", "sales_tax")]
    assert drift_results == [(None, "vanished"), (None, "appeared"), (None, "empty")]


def test_trips_join_to_zone_version_effective_at_pickup(spark, tmp_path):
    def apply_csv_snapshot(effective_date, *lines):
        (tmp_path / "zones.csv").write_text(
            "\n".join(["id,borough,zone,service_zone", *lines])
        )
        return zone_history.apply_snapshot(
            warehouse, str(tmp_path / "zones.csv"), effective_date
        )

    warehouse = Warehouse.scratch(spark)
    march = date(2019, 3, 1)
    may = date(2019, 5, 1)
    zone_history.initialize_history(warehouse, make_zone_lookup(spark))
    march_lines = (
        "1,North,Docks,Boro Zone",
        "2,a,b,c",
        "2,d,e,f",
        '3,"",New,',
        ",no,id,here",
        "4,short",
    )
    report = apply_csv_snapshot(march, *march_lines)
    assert (
        collect_sorted_rows(report.ignored_lines),
        collect_sorted_rows(report.repeated_ids),
    ) == ([(",no,id,here",), ("4,short",)], [(2, 2)])
    apply_csv_snapshot(may, "1,North,Typo,Boro Zone")
    apply_csv_snapshot(may, "1,North,Harbour,Boro Zone")
    with pytest.raises(ValueError, match="edition after"):
        apply_csv_snapshot(march, "1,North,Other,Boro Zone")

    trips = make_df(
        spark,
        [
            trip(day)
            for day in (
                "2019-02-28 23:59",
                "2019-03-01",
                "2019-03-01",
                "2088-01-01",
                None,
            )
        ],
    )
    versions = zone_history.count_trips_per_version(
        trips, apply_csv_snapshot(march, *march_lines).history
    )
    assert collect_sorted_rows(versions.drop("borough", "service_zone")) == [
        (1, None, march, "Harbour", 1),
        (1, march, may, "Docks", 2),
        (1, may, None, "Harbour", 1),
        (2, None, may, "Airfield", 0),
        (3, march, may, "New", 0),
    ]

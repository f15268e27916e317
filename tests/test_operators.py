"""Tests that compare generic operators with brute-force results on dense and duplicated data."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from ridelake.operators.duplicates import number_copies, deduplicate_by_key
from ridelake.operators.frames import create_local_dataframe
from ridelake.operators.intervals import compute_daily_peak_overlap, flag_near_matches
from ridelake.operators.percentiles import exact_percentiles
from ridelake.operators.sampling import stratified_sample
from ridelake.schemas import LONG, TEXT, TIME, build_schema
from tests.support import at, collect_sorted_rows

INTERVAL_SCHEMA = build_schema(key=TEXT, began=TIME, ended=TIME)
KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=LONG)


def test_deduplicate_by_key_keeps_one_intact_row_per_key(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 1), (None, 3, None)],
        build_schema(KEY_VALUE_SCHEMA, other=LONG),
    )
    for input_df in (df, df.repartition(3), df.sort("other")):
        assert collect_sorted_rows(deduplicate_by_key(input_df, ["key"])) == [
            (None, 3, None, 1),
            ("a", 1, 9, 3),
        ]
    assert ("a", 2, 1, 3) in collect_sorted_rows(
        deduplicate_by_key(df, ["key"], prefer=["other"])
    )


@pytest.mark.parametrize("copies", [4, 5, 12, 13])
def test_duplicates_are_numbered_consecutively_across_task_ranges(spark, copies):
    df = create_local_dataframe(
        spark, [("hot", None)] * copies + [(None, 1)], KEY_VALUE_SCHEMA
    )
    expected = [(None, 1, 0)] + [("hot", None, number) for number in range(copies)]
    assert collect_sorted_rows(number_copies(df, copies_per_task=4)) == expected


def test_exact_percentiles_use_nearest_rank(spark):
    df = create_local_dataframe(
        spark,
        [(None, value) for value in (5, 1, 1, 9, None)] + [("one", 7), ("none", None)],
        KEY_VALUE_SCHEMA,
    )
    result_df = exact_percentiles(df, ["key"], "value", p50=50, p51=51, p100=100)
    assert collect_sorted_rows(result_df) == [(None, 4, 1, 5, 9), ("one", 1, 7, 7, 7)]


def test_daily_peak_overlap_matches_brute_force(spark):
    rng = random.Random(2)
    intervals = []
    for _ in range(400):
        start = at("2019-03-09 22:00") + timedelta(minutes=5 * rng.randrange(600))
        intervals.append(
            (
                rng.choice("aab"),
                start,
                start + timedelta(minutes=rng.choice([-5, 0, 5, 20, 90, 4000])),
            )
        )
    valid_intervals = [interval for interval in intervals if interval[2] > interval[1]]
    daily_overlaps = {}
    for key, start, _ in valid_intervals:
        active_count = sum(
            other_key == key and other_start <= start < other_end
            for other_key, other_start, other_end in valid_intervals
        )
        daily_overlaps.setdefault((key, start.date()), []).append(
            (-active_count, start)
        )
    expected = sorted(
        (*group_key, len(overlaps), -min(overlaps)[0], min(overlaps)[1])
        for group_key, overlaps in daily_overlaps.items()
    )
    intervals_df = create_local_dataframe(
        spark,
        [*intervals, ("a", None, intervals[0][2]), ("a", intervals[0][1], None)],
        INTERVAL_SCHEMA,
    )
    assert (
        collect_sorted_rows(
            compute_daily_peak_overlap(intervals_df, "key", "began", "ended")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("tolerance", "reach"), [(0, 4), (1, 12), (10, 120), (60, 900)]
)
def test_near_matches_agree_with_pairwise_comparison(spark, tolerance, reach):
    rng = random.Random(tolerance)

    def generate_timestamp():
        offset = timedelta(
            seconds=rng.randint(-reach, reach), microseconds=rng.choice([0, 0, 0, 1])
        )
        return at("1970-01-01") + offset if rng.random() > 0.02 else None

    def is_near_match(row, other):
        gaps = (
            abs(left_ts - right_ts).total_seconds()
            for left_ts, right_ts in zip(row[1:], other[1:], strict=True)
        )
        return None not in row + other and row[0] == other[0] and max(gaps) <= tolerance

    left_rows, right_rows = (
        [
            (
                rng.choice(["a", "a", "b", None]),
                generate_timestamp(),
                generate_timestamp(),
            )
            for _ in range(n)
        ]
        for n in (900, 400)
    )
    left_rows += left_rows[:50]
    expected = {
        (*row, count, any(is_near_match(row, other) for other in right_rows))
        for row, count in Counter(left_rows).items()
    }
    assert 100 < sum(matched for *_, matched in expected) < 600
    input_dfs = (
        create_local_dataframe(spark, rows, INTERVAL_SCHEMA)
        for rows in (left_rows, right_rows)
    )
    actual = collect_sorted_rows(
        flag_near_matches(*input_dfs, "key", ("began", "ended"), tolerance)
    )
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_stratified_sample_has_exact_quotas_and_is_independent_of_partitioning(spark):
    df = create_local_dataframe(
        spark,
        [("big", n) for n in range(5001)] + [("small", 1), (None, 2), (None, None)],
        KEY_VALUE_SCHEMA,
    )
    sample = collect_sorted_rows(stratified_sample(df, ["key"], 100, seed=1))
    assert Counter((key, size) for key, _, size in sample) == {
        ("big", 5001): 51,
        ("small", 1): 1,
        (None, 2): 1,
    }
    assert (
        collect_sorted_rows(
            stratified_sample(df.repartition(7), ["key"], 100, seed=1, rows_per_block=8)
        )
        == sample
    )
    assert collect_sorted_rows(stratified_sample(df, ["key"], 100, seed=2)) != sample


def test_stratified_sample_is_unchanged_when_prefilter_leaves_stratum_below_quota(
    spark,
):
    df = create_local_dataframe(
        spark, [(str(n % 30), n) for n in range(3000)], KEY_VALUE_SCHEMA
    )
    no_margin_sample, wide_margin_sample = (
        collect_sorted_rows(stratified_sample(df, ["key"], 100, seed=1, margin=margin))
        for margin in (0, 8)
    )
    assert no_margin_sample == wide_margin_sample and len(wide_margin_sample) == 30


def test_duplicate_rows_are_sampled_individually(spark):
    df = create_local_dataframe(
        spark,
        [("all", 0)] * 3000 + [("all", n) for n in range(1, 6001)],
        KEY_VALUE_SCHEMA,
    )
    sample_counts = Counter(
        value
        for (value,) in collect_sorted_rows(
            stratified_sample(df, ["key"], 10, seed=1), "value"
        )
    )
    assert sample_counts.total() == 900
    assert 240 < sample_counts.pop(0) < 360
    assert set(sample_counts.values()) == {1}

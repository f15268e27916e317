"""Test that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from ridelake.functions.duckdb_sql import (
    ALL_ROWS,
    ALL_TRIPS,
    TRIPS_WITH_ZONES,
    PICKUP_MONTH,
    TRIPS,
)
from ridelake.reports import estimates, queries
from tests.support import list_data_files, make_df, collect_sorted_rows, run_sql, trip


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(source_month, 'all'), count(*), count(DISTINCT (dispatching_base_num, pickup_datetime)),
               count(DISTINCT (pulocationid, dolocationid)) FILTER (WHERE pulocationid + dolocationid IS NOT NULL)
        FROM {TRIPS} GROUP BY ROLLUP (source_month)"""
    actual = collect_sorted_rows(queries.approx_distinct_counts(spark, data_dir))
    for estimated, exact in zip(
        actual, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert all(
            abs(estimated[i] - exact[i]) <= max(2, 0.05 * exact[i]) for i in (2, 3)
        )


def test_monthly_sketches_are_stored_incrementally(spark, tmp_path):
    estimates.store_month_sketches(make_df(spark, [trip(), trip(None)]), str(tmp_path))
    january_files = list_data_files(tmp_path)
    february_rows = [
        trip(day, source_month="2019-02", dolocationid=None)
        for day in (None, "2019-02-02")
    ]
    estimates.store_month_sketches(make_df(spark, february_rows), str(tmp_path))
    assert january_files < list_data_files(tmp_path)
    actual = collect_sorted_rows(
        estimates.estimate_distinct_counts(spark, str(tmp_path))
    )
    assert actual == [("2019-01", 2, 2, 1), ("2019-02", 2, 2, 0), ("all", 4, 3, 1)]


def test_fare_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT service_type, {PICKUP_MONTH}, list_sort(list(fare_amount))
                FROM {ALL_TRIPS} WHERE isfinite(fare_amount) GROUP BY 1, 2"""
    actual = collect_sorted_rows(queries.approx_fare_quantiles(spark, data_dir))
    for row, (service, month, fares) in zip(
        actual, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        fare_count = len(fares)
        assert row[:3] == (service, month, fare_count)
        for quantile, fare in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            tolerance = 0.001 * fare_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * fare_count
                <= max_rank + tolerance
            )


def test_includes_all_frequent_routes_and_excludes_rare_routes(spark, data_dir):
    exact_sql = f"""SELECT pulocationid, dolocationid, count(*) FROM {ALL_ROWS}
                WHERE service_type <> 'fhv' AND pulocationid + dolocationid IS NOT NULL GROUP BY 1, 2"""
    routes = collect_sorted_rows(run_sql(exact_sql, data_dir))
    total = sum(trip_count for *_, trip_count in routes)
    required, allowed = (
        {(*route, total) for route in routes if route[2] >= min_support * total}
        for min_support in (1e-3, 8e-4)
    )
    assert (
        required
        and required
        <= set(collect_sorted_rows(queries.approx_frequent_routes(spark, data_dir)))
        <= allowed
    )


def test_stratified_sample_covers_all_strata_and_preserves_time_distribution(
    spark, data_dir
):
    sample = queries.stratified_trip_sample(spark, data_dir).toArrow()
    population_sql = f"SELECT *, count(*) OVER (PARTITION BY source_month, pickup_borough) AS stratum_trips FROM {TRIPS_WITH_ZONES}"
    sample_rows = collect_sorted_rows(sample)
    all_rows = collect_sorted_rows(
        run_sql(population_sql, data_dir), *sample.column_names
    )
    assert Counter(sample_rows) <= Counter(all_rows)
    assert Counter(row[:3] for row in sample_rows) == {
        row[:3]: math.ceil(row[2] / 100) for row in all_rows
    }

    sample_times, all_times = (
        sorted(row[4] for row in rows if row[4]) for rows in (sample_rows, all_rows)
    )
    cdf_diffs = (
        bisect_left(sample_times, t) / len(sample_rows)
        - bisect_left(all_times, t) / len(all_rows)
        for t in all_times
    )
    assert max(map(abs, cdf_diffs)) <= 2.5 / math.sqrt(len(sample_rows))

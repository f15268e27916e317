"""Tests for the ML models: exact solutions, holdout accuracy and data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.functions.duckdb_sql import TRIPS, listed
from ridelake.learning import (
    demand,
    fare_rates,
    oddities,
    queries,
    tips,
    trip_time,
    zone_types,
)
from ridelake.quality.quarantine import STATUS_OK, plausibility_status
from ridelake.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    trip,
    make_zone_lookup,
)


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def compute_roc_auc(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_fare_rates_match_least_squares_solution(spark, data_dir):
    valid_trips_sql = f"""
        SELECT hvfhs_license_num, list([1, trip_miles, trip_time / 60, base_passenger_fare]) FROM {TRIPS}
        WHERE hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') AND trip_time BETWEEN 1 AND 14400
          AND trip_miles > 0 AND trip_miles <= 100 AND base_passenger_fare > 0 AND base_passenger_fare <= 1000
        GROUP BY 1 HAVING count(*) >= 10"""
    actual_rows = collect_sorted_rows(queries.fare_rate_model(spark, data_dir))
    assert actual_rows
    for row, (license_num, trips) in zip(
        actual_rows,
        collect_sorted_rows(run_sql(valid_trips_sql, data_dir)),
        strict=True,
    ):
        values = np.array(trips)
        rates, (rss,), *_ = np.linalg.lstsq(values[:, :3], values[:, 3], rcond=None)
        assert row[:2] == (license_num, len(trips))
        assert row[2:] == pytest.approx([*rates, np.sqrt(rss / len(trips))], rel=1e-8)


def test_fare_rate_fit_requires_ten_trips_and_unique_solution(spark):
    samples_by_license = {
        "HV0002": [(n, 60 * n * n) for n in range(1, 11)],
        "HV0003": [(n, 60 * n * n) for n in range(1, 10)],
        "HV0004": [(0.1 * n, 100 + 60 * n) for n in range(1, 30)],
        "HV0005": [(0.1, 60 * n) for n in range(1, 30)],
    }
    trips = [
        trip(
            hvfhs_license_num=code,
            trip_miles=miles,
            trip_time=seconds,
            base_passenger_fare=3 + 2 * miles + seconds / 120,
        )
        for code in samples_by_license
        for miles, seconds in samples_by_license[code]
    ]
    ((license_num, *fit_result),) = collect_sorted_rows(
        fare_rates.fit_fare_rates(make_df(spark, trips))
    )
    assert (license_num, fit_result) == (
        "HV0002",
        pytest.approx([10, 3, 2, 0.5, 0], abs=1e-5),
    )


def test_duration_model_outperforms_constant_speed_baseline(large):
    result = trip_time.predict_durations(large.hv, large.zones)
    actual, predicted = np.array(
        collect_sorted_rows(result.predictions, "trip_time", "predicted_seconds")
    ).T
    report = result.report.first()
    assert (report.held_out_trips, report.model_mae) == (
        len(actual),
        pytest.approx(np.abs(actual - predicted).mean()),
    )
    assert report.model_mae < 0.55 * report.baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds(large):
    result = tips.predict_tips(large.hv, large.zones)
    scored_pdf = (
        result.predictions.select("tipped", "tip_probability").toArrow().to_pandas()
    )
    auc = compute_roc_auc(scored_pdf.tip_probability, scored_pdf.tipped)
    assert auc > 0.75
    assert abs(scored_pdf.tip_probability.mean() - scored_pdf.tipped.mean()) < 0.01
    assert result.report.first().auc == pytest.approx(auc, abs=1e-3)


def test_forecast_outperforms_zone_mean_baseline(large):
    result = demand.forecast_pickups(large.hv, large.zones)
    days, actual, forecast = zip(
        *collect_sorted_rows(result.predictions.drop("locationid")), strict=True
    )
    assert (min(days), max(days), len(days)) == (
        date(2019, 4, 17),
        date(2019, 4, 30),
        14 * large.zones.count(),
    )
    count_sql = f"""SELECT count(*) FROM {TRIPS}
                   WHERE pickup_datetime::DATE BETWEEN '2019-04-17' AND '2019-04-30' AND {listed("pulocationid")}"""
    assert collect_sorted_rows(run_sql(count_sql, large.folder)) == [(sum(actual),)]
    report = result.report.first()
    assert report.model_squared_error == pytest.approx(
        np.square(np.subtract(actual, forecast)).sum()
    )
    assert report.model_squared_error < 0.6 * report.baseline_squared_error


@pytest.mark.parametrize(
    "doubled",
    ["source_month >= '2019-03'", "source_month < '2019-03'"],
    ids=["up", "down"],
)
def test_forecast_adapts_to_level_shift(large, doubled):
    report = demand.forecast_pickups(
        large.hv.union(large.hv.where(doubled)), large.zones
    ).report.first()
    assert report.model_squared_error < 0.5 * report.baseline_squared_error


def test_forecast_is_robust_to_placeholder_date_spike(spark):
    days = [date(2019, 1, 1) + timedelta(days=offset) for offset in range(59)]
    regular_trips = [
        trip(str(day), source_month=str(day)[:7])
        for day in days
        for _ in range(10 + day.weekday())
    ]
    trips = make_df(spark, regular_trips + [trip("2019-01-01")] * 400)
    forecast = demand.forecast_pickups(trips, make_zone_lookup(spark)).predictions
    actual, predicted = zip(
        *collect_sorted_rows(forecast, "actual_trips", "forecast_trips"), strict=True
    )
    assert predicted == pytest.approx(actual)


@pytest.mark.parametrize(
    ("predict", "column", "tampered", "outcome", "bound"),
    [
        (
            trip_time.predict_durations,
            "trip_time",
            "trip_time * if(source_month = '2019-03', 2, 1)",
            "trip_time",
            1e6,
        ),
        (
            tips.predict_tips,
            "tips",
            "tips * if(source_month = '2019-03', -1, 1)",
            "tipped",
            1,
        ),
        (
            demand.forecast_pickups,
            "pickup_datetime",
            "least(pickup_datetime, TIMESTAMP_NTZ '2019-03-25')",
            "actual_trips",
            1e3,
        ),
    ],
    ids=["duration", "tips", "demand"],
)
def test_predictions_are_in_range_without_holdout_label_leakage(
    awkward, predict, column, tampered, outcome, bound
):
    original = predict(awkward.hv, awkward.zones).predictions.toArrow()
    perturbed = predict(
        awkward.hv.withColumn(column, F.expr(tampered)), awkward.zones
    ).predictions.toArrow()
    assert all(0 <= row[-1] <= bound for row in collect_sorted_rows(original))
    assert collect_sorted_rows(original, outcome) != collect_sorted_rows(
        perturbed, outcome
    )
    assert_same_rows(original.drop_columns(outcome), perturbed.drop_columns(outcome))


@pytest.mark.parametrize("earlier_trips", [0, 1, 2])
def test_models_predict_with_little_or_no_training_data(spark, earlier_trips):
    training_rows = [
        trip(tips=float(n), trip_time=500 + n) for n in range(earlier_trips)
    ]
    trips = make_df(
        spark,
        [
            *training_rows,
            trip(
                "2019-02-02 03:00", source_month="2019-02", tips=1.0, pulocationid=None
            ),
        ],
    )
    ((seconds,),) = collect_sorted_rows(
        trip_time.predict_durations(trips, make_zone_lookup(spark)).predictions,
        "predicted_seconds",
    )
    ((probability,),) = collect_sorted_rows(
        tips.predict_tips(trips, make_zone_lookup(spark)).predictions, "tip_probability"
    )
    assert 400 < seconds < 700 and 0 <= probability <= 1


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    zone_ids, trip_counts, labels, distances = zip(
        *collect_sorted_rows(queries.zone_profile_clusters(spark, data_dir)),
        strict=True,
    )
    hourly_sql = f"""SELECT pulocationid, hour(pickup_datetime), count(*) FROM {TRIPS}
                WHERE pickup_datetime IS NOT NULL AND {listed("pulocationid")} GROUP BY 1, 2"""
    zone_counts = np.zeros((len(zone_ids), 24))
    for zone_id, hour, count in collect_sorted_rows(run_sql(hourly_sql, data_dir)):
        zone_counts[zone_ids.index(zone_id), hour] = count
    unique_labels = sorted(set(labels))
    cluster_counts = np.array(
        [zone_counts[np.equal(labels, label)].sum(axis=0) for label in unique_labels]
    )
    profiles, centroids = (
        counts / counts.sum(axis=1, keepdims=True)
        for counts in (zone_counts, cluster_counts)
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(trip_counts) == list(zone_counts.sum(axis=1))
    assert len(unique_labels) == 4 and all(
        zone_ids[labels.index(label)] == label for label in unique_labels
    )
    assert distances == pytest.approx(
        [
            distance_matrix[i, unique_labels.index(label)]
            for i, label in enumerate(labels)
        ]
    )
    assert distances == pytest.approx(distance_matrix.min(axis=1))


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    trips = make_df(spark, [trip(pulocationid=zone_id) for zone_id in (1, 2, 2, 2)])
    assert collect_sorted_rows(
        zone_types.cluster_zones_by_hourly_profile(trips, make_zone_lookup(spark))
    ) == [(1, 1, 1, 0.0), (2, 3, 1, 0.0)]


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = random.Random(4)

    def make_trip(miles, **overrides):
        seconds = int(miles * rng.uniform(250, 350))
        fare = 3 + 2.5 * miles
        time_fields = {
            "trip_time": seconds,
            "dropoff_datetime": at("2019-01-15 12:00") + timedelta(seconds=seconds),
        }
        return (
            trip(
                trip_miles=miles,
                base_passenger_fare=fare,
                driver_pay=0.7 * fare,
                tips=0.0,
                **time_fields,
            )
            | overrides
        )

    anomalies_by_reason = {
        "pay": make_trip(3, driver_pay=400.0),
        "tip": make_trip(3, tips=float("nan")),
        "fare": make_trip(1.2, base_passenger_fare=25.0, driver_pay=17.5),
        "clocks": make_trip(3, dropoff_datetime=at("2019-01-18")),
        "date": make_trip(3, source_month="2021-01"),
    }
    anomaly_rows = [
        row | {"dispatching_base_num": reason}
        for reason, row in anomalies_by_reason.items()
    ]
    trips = make_df(
        spark, [make_trip(rng.uniform(1, 10)) for _ in range(3000)] + anomaly_rows
    )
    zones = make_zone_lookup(spark)
    scored_df = oddities.score_trips(
        trips, zones, oddities.fit_anomaly_model(trips, zones)
    )
    ranked_rows = collect_sorted_rows(
        scored_df, "unusual_score", "dispatching_base_num", "main_reason"
    )
    assert len(ranked_rows) == 3005 and ranked_rows[0][0] >= 0
    assert {row[1:] for row in ranked_rows[-5:]} == {
        (reason, reason) for reason in anomalies_by_reason
    }


def test_anomaly_model_detects_implausible_trips_in_holdout_month(large):
    model = oddities.fit_anomaly_model(
        large.hv.where("source_month < '2019-04'"), large.zones
    )
    scored_df = oddities.score_trips(
        large.hv.where("source_month = '2019-04'"), large.zones, model
    )
    scored_pdf = (
        scored_df.select(
            "unusual_score", (plausibility_status() != STATUS_OK).alias("impossible")
        )
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(scored_pdf.unusual_score, scored_pdf.impossible) > 0.9

"""Forecast daily pickups per zone."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import to_date, is_in_dates
from ridelake.learning.training import EvaluationResult
from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import filter_known_zones
from ridelake.operators.frames import (
    create_local_dataframe,
    alias_columns,
    sum_or_zero,
    aggregate_by,
)
from ridelake.storage.partitioned import PICKUP_DATE, with_pickup_date
from ridelake.storage.scratch import materialize

# Prior strength: a zone's own weekday pattern gets half the weight at this many expected trips on that weekday.
PRIOR_TRIPS = 20
# Half-life of the recency weights used to fit the citywide level.
HALF_LIFE_DAYS = 28
# Ridge penalty on the daily trend. It dominates with two weeks of history and has little effect with three months.
TREND_PENALTY = 1000

_WEEKDAY_PENALTY = 1e-9
_IRLS_ITERATIONS = 50
# Standard tuning constant for Cauchy weights, in units of the median absolute residual.
_CAUCHY_SCALE = 3.5


def forecast_pickups(
    raw: DataFrame, zones: DataFrame, horizon: int = 14
) -> EvaluationResult:
    """Forecast each zone's pickups for the last ``horizon`` days of the date range, training on earlier days.

    Each forecast is the expected citywide trip count for the date times the zone's share for that weekday.
    Low-volume zones are shrunk towards the citywide weekly seasonality. All training dates are used,
    but outliers such as outages and surges are downweighted. The report compares the model's squared error
    with a baseline that predicts each zone's daily mean.
    """
    if horizon < 1:
        raise ValueError("a forecast covers at least one date")
    dates = _get_date_range(raw)
    train_dates = dates[:-horizon]
    forecast_dates = dates[-horizon:]
    pickups = with_pickup_date(filter_dispatched_trips(raw)).withColumnRenamed(
        "pulocationid", "locationid"
    )
    counts = aggregate_by(pickups, "locationid", PICKUP_DATE, trips=F.count("*"))
    counts = materialize(filter_known_zones(counts, zones, "locationid"))

    forecast = _forecast(
        counts.filter(is_in_dates(PICKUP_DATE, train_dates)),
        zones,
        train_dates,
        forecast_dates,
    )
    eval_df = forecast.join(
        counts.withColumnRenamed("trips", "actual_trips"),
        ["locationid", PICKUP_DATE],
        "left",
    )
    eval_df = eval_df.fillna({"actual_trips": 0})
    report = aggregate_by(
        eval_df,
        actual_trips=sum_or_zero("actual_trips"),
        model_squared_error=F.sum(
            (F.col("forecast_trips") - F.col("actual_trips")) ** 2
        ),
        baseline_squared_error=F.sum(
            (F.col("mean_trips") - F.col("actual_trips")) ** 2
        ),
    )
    return EvaluationResult(
        eval_df.select("locationid", PICKUP_DATE, "actual_trips", "forecast_trips"),
        report,
    )


def _forecast(
    train_df: DataFrame,
    zones: DataFrame,
    train_dates: list[date],
    forecast_dates: list[date],
) -> DataFrame:
    """Compute ``forecast_trips`` and ``mean_trips`` per zone and forecast date from each zone's daily ``trips``."""
    city_totals = dict(
        aggregate_by(train_df, PICKUP_DATE, trips=F.sum("trips")).collect()
    )
    weights, city_forecast = _fit_city_trend(
        np.array([city_totals.get(day, 0) for day in train_dates]),
        train_dates,
        forecast_dates,
    )
    shares = create_local_dataframe(
        train_df.sparkSession,
        _compute_weekday_shares(
            {day: weights[day] * trips for day, trips in city_totals.items()},
            city_forecast,
        ),
        "pickup_date date, weekday int, weekday_share double, day_share double",
    )

    train_df = train_df.join(
        create_local_dataframe(
            train_df.sparkSession, weights.items(), "pickup_date date, weight double"
        ),
        PICKUP_DATE,
    )
    weighted_trips = F.sum(F.col("trips") * F.col("weight"))
    zone_totals = aggregate_by(
        train_df, "locationid", all_trips=F.sum("trips"), zone_trips=weighted_trips
    )
    weekday_totals = aggregate_by(
        train_df,
        "locationid",
        *alias_columns(weekday=F.weekday(PICKUP_DATE)),
        on_weekday=weighted_trips,
    )
    zone_date_grid = (
        zones.select(
            "locationid",
            F.explode(F.lit(forecast_dates).cast("array<date>")).alias(PICKUP_DATE),
        )
        .join(shares, PICKUP_DATE)
        .join(zone_totals, "locationid", "left")
        .join(weekday_totals, ["locationid", "weekday"], "left")
        .fillna(0, ["all_trips", "zone_trips", "on_weekday"])
    )
    zone_trips = F.col("zone_trips")
    zone_weekday_factor = (F.col("on_weekday") + PRIOR_TRIPS) / (
        zone_trips * F.col("weekday_share") + PRIOR_TRIPS
    )
    estimates = alias_columns(
        forecast_trips=zone_trips * F.col("day_share") * zone_weekday_factor,
        mean_trips=F.col("all_trips") / max(len(train_dates), 1),
    )
    return zone_date_grid.select("locationid", PICKUP_DATE, *estimates)


def _get_date_range(raw: DataFrame) -> list[date]:
    """Return all dates from the first day of the earliest source month to the last day of the latest."""
    months = raw.select("source_month").distinct()
    start, end = months.select(
        F.min(to_date("source_month")), F.last_day(F.max(to_date("source_month")))
    ).first()
    return (
        [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
        if start
        else []
    )


def _fit_city_trend(
    daily_totals: np.ndarray, train_dates: list[date], forecast_dates: list[date]
) -> tuple[dict[date, float], dict[date, float]]:
    """Return a robustness weight from 0 to 1 per training date, and the expected citywide trips per forecast date.

    Log daily totals are modelled as a level, a trend and weekday effects using recency-weighted ridge regression.
    Iteratively reweighted least squares (IRLS) with Cauchy weights downweights dates with large residuals,
    so an isolated spike has little influence while the fit adapts quickly to a sustained level shift.
    """
    if not train_dates:
        return {}, dict.fromkeys(forecast_dates, 0.0)

    def build_design_matrix(days: list[date]) -> np.ndarray:
        day_offsets = [(day - train_dates[-1]).days for day in days]
        return np.column_stack(
            [
                np.ones(len(days)),
                day_offsets,
                np.eye(7)[[day.weekday() for day in days]],
            ]
        )

    design_matrix = build_design_matrix(train_dates)
    log_totals = np.log1p(daily_totals)
    recency_weights = 0.5 ** (-design_matrix[:, 1] / HALF_LIFE_DAYS)
    penalty = np.diag([0, TREND_PENALTY, *[_WEEKDAY_PENALTY] * 7])
    residuals = log_totals - _weighted_median(log_totals, recency_weights)
    for _ in range(_IRLS_ITERATIONS):
        scale = max(
            _CAUCHY_SCALE * _weighted_median(np.abs(residuals), recency_weights), 1e-6
        )
        robust_weights = 1 / (1 + (residuals / scale) ** 2)
        weighted_transpose = design_matrix.T * recency_weights * robust_weights
        coefficients = np.linalg.solve(
            weighted_transpose @ design_matrix + penalty,
            weighted_transpose @ log_totals,
        )
        residuals = log_totals - design_matrix @ coefficients
    forecast = np.maximum(
        np.expm1(build_design_matrix(forecast_dates) @ coefficients), 0
    )
    return dict(zip(train_dates, robust_weights.tolist(), strict=True)), dict(
        zip(forecast_dates, forecast.tolist(), strict=True)
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, method="inverted_cdf", weights=weights)


def _compute_weekday_shares(
    history: dict[date, float], forecast: dict[date, float]
) -> list[tuple[date, int, float, float]]:
    """Return (date, weekday, weekday's share of historical trips, forecast / historical total) per forecast date."""
    total = sum(history.values()) or np.inf
    weekday_totals = [
        sum(trips for day, trips in history.items() if day.weekday() == weekday)
        for weekday in range(7)
    ]
    return [
        (day, day.weekday(), weekday_totals[day.weekday()] / total, trips / total)
        for day, trips in forecast.items()
    ]

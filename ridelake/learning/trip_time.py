"""Predict trip duration from features available at pickup."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.learning import training
from ridelake.models.staging import filter_dispatched_trips
from ridelake.operators.frames import aggregate_by

# Fallback of 12 mph, used only when there is no earlier month to train on.
DEFAULT_SECONDS_PER_MILE = 300.0

_CATEGORICAL_FEATURES = ("time_slot", "areas")
_NUMERIC_FEATURES = ("log_miles", "log_miles_plus_one")


def predict_durations(
    raw: DataFrame,
    zones: DataFrame,
    shortest_miles: float = 0.05,
    bands_per_e_fold: int = 4,
) -> training.EvaluationResult:
    """Train a trip duration model on earlier months and evaluate it on the latest month.

    Duration is modeled as a function of distance, scaled by one factor for the weekday or weekend hour and
    another for the pickup and dropoff areas. Log duration is therefore fitted by linear regression, using the
    means of each distance bucket. ``shortest_miles`` is the lower bound on distance in ``log_miles``. The report
    compares the model's mean absolute error with a baseline that assumes a constant city-wide speed.
    """
    trips = (
        filter_dispatched_trips(raw)
        .dropna(subset="pickup_datetime")
        .filter(training.VALID_TRIP_FILTER)
    )
    trips = training.with_areas(trips, zones).selectExpr(
        "*",
        "hour(pickup_datetime) + if(weekday(pickup_datetime) < 5, 0, 24) AS time_slot",
        f"ln(greatest(trip_miles, {shortest_miles:e}d)) AS log_miles",
        "log1p(trip_miles) AS log_miles_plus_one",
        f"floor(log_miles * {bands_per_e_fold:d}) AS distance_band",
        "ln(trip_time) AS log_seconds",
    )
    train_df, test_df = training.split_by_latest_month(trips, raw)
    train_agg = training.aggregate_training_data(
        train_df,
        (*_CATEGORICAL_FEATURES, "distance_band"),
        (*_NUMERIC_FEATURES, "log_seconds", "trip_miles", "trip_time"),
    )
    seconds_per_mile = train_agg.selectExpr(
        "sum(weight * trip_time) / sum(weight * trip_miles)"
    ).first()[0]
    baseline = F.col("trip_miles") * (seconds_per_mile or DEFAULT_SECONDS_PER_MILE)
    if seconds_per_mile is None:
        seconds = baseline
    else:
        estimator = LinearRegression(
            labelCol="log_seconds", weightCol="weight", solver="normal", regParam=1e-4
        )
        seconds = F.exp(
            training.fit_linear_score(
                estimator, train_agg, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES
            )
        )

    predictions = test_df.select(
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_miles",
        "trip_time",
        seconds.alias("predicted_seconds"),
    )
    report = aggregate_by(
        predictions,
        held_out_trips=F.count("*"),
        model_mae=F.avg(F.abs(F.col("predicted_seconds") - F.col("trip_time"))),
        baseline_mae=F.avg(F.abs(baseline - F.col("trip_time"))),
    )
    return training.EvaluationResult(predictions, report)

"""Queries that run the machine learning models on a dataset directory and log their holdout metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ridelake.learning import demand, fare_rates, oddities, tips, trip_time, zone_types
from ridelake.learning.training import EvaluationResult
from ridelake.sources.dataset import Dataset

log = logging.getLogger(__name__)


def fare_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's base charge, per-mile rate and per-minute rate."""
    return fare_rates.fit_fare_rates(Dataset(spark, data_dir).hv)


def trip_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the latest month with a model trained on earlier months."""
    dataset = Dataset(spark, data_dir)
    return _log_metrics_and_get_predictions(
        "trip duration", trip_time.predict_durations(dataset.hv, dataset.zones)
    )


def tip_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probabilities for the latest month's trips with a model trained on earlier months."""
    dataset = Dataset(spark, data_dir)
    return _log_metrics_and_get_predictions(
        "tip propensity", tips.predict_tips(dataset.hv, dataset.zones)
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the last two weeks."""
    dataset = Dataset(spark, data_dir)
    return _log_metrics_and_get_predictions(
        "zone demand", demand.forecast_pickups(dataset.hv, dataset.zones)
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profile."""
    dataset = Dataset(spark, data_dir)
    return zone_types.cluster_zones_by_hourly_profile(dataset.hv, dataset.zones)


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for anomalies in times, distance, charges and pay, and report the top contributing feature."""
    dataset = Dataset(spark, data_dir)
    return oddities.score_trips(
        dataset.hv, dataset.zones, oddities.fit_anomaly_model(dataset.hv, dataset.zones)
    )


def _log_metrics_and_get_predictions(
    model_name: str, result: EvaluationResult
) -> DataFrame:
    log.info(
        "held-out quality of the %s model: %s",
        model_name,
        result.report.first().asDict(),
    )
    return result.predictions

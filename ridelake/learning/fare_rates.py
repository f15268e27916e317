"""Estimate each company's fare rates from its trip fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.labels import COMPANIES
from ridelake.learning.training import VALID_TRIP_FILTER
from ridelake.models.staging import filter_dispatched_trips
from ridelake.operators.frames import aggregate_by

MAX_FARE = 1000


def fit_fare_rates(raw: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit ``fare = base_charge + per_mile * miles + per_minute * minutes`` per licence by least squares.

    A single aggregation computes the means and covariances for all companies, and the two normal equations
    are solved in closed form. Companies whose miles and minutes are constant or collinear have no unique
    solution and are excluded.
    """
    trips = (
        filter_dispatched_trips(raw)
        .filter(F.col("hvfhs_license_num").isin(*COMPANIES))
        .filter(VALID_TRIP_FILTER)
    )
    trips = trips.selectExpr(
        "hvfhs_license_num",
        "trip_miles AS miles",
        "trip_time / 60 AS minutes",
        "base_passenger_fare AS fare",
    ).filter(f"fare > 0 AND fare <= {MAX_FARE}")

    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_miles_fare = F.covar_pop("miles", "fare")
    cov_minutes_fare = F.covar_pop("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    per_mile = F.try_divide(
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes, determinant
    )
    per_minute = F.try_divide(
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes, determinant
    )
    residual_variance = (
        F.var_pop("fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    has_variance = (F.min("miles") < F.max("miles")) & (
        F.min("minutes") < F.max("minutes")
    )
    rates = aggregate_by(
        trips,
        "hvfhs_license_num",
        trip_count=F.count("*"),
        base_charge=F.avg("fare")
        - per_mile * F.avg("miles")
        - per_minute * F.avg("minutes"),
        per_mile=per_mile,
        per_minute=per_minute,
        rmse=F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
        is_unique=has_variance & (determinant > 1e-12 * var_miles * var_minutes),
    )
    return rates.filter(F.col("is_unique") & (F.col("trip_count") >= min_trips)).drop(
        "is_unique"
    )

"""Shared training utilities: train/test split by month, feature encoding and training data aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.models.zones import with_zone_attributes
from ridelake.operators.frames import aggregate_by
from ridelake.sources.dataset import list_source_months
from ridelake.storage.scratch import materialize

# Trips outside these bounds are recording errors and should be excluded from training.
VALID_TRIP_FILTER = (
    "trip_miles > 0 AND trip_miles <= 100 AND trip_time BETWEEN 1 AND 14400"
)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions on the test set and a single-row report of evaluation metrics."""

    predictions: DataFrame
    report: DataFrame


def split_by_latest_month(
    trips: DataFrame, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split trips into train and test sets, holding out the latest source month in ``raw``."""
    is_test = F.col("source_month") == max(list_source_months(raw), default="")
    return trips.filter(~is_test), trips.filter(is_test)


def with_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``areas``, a non-null categorical feature combining the pickup and dropoff service zones."""
    trips = with_zone_attributes(
        trips, zones, "pulocationid", pickup_area="service_zone"
    )
    trips = with_zone_attributes(
        trips, zones, "dolocationid", dropoff_area="service_zone"
    )
    return trips.withColumn(
        "areas",
        F.expr("coalesce(pickup_area, '?') || ' to ' || coalesce(dropoff_area, '?')"),
    )


def aggregate_training_data(
    trips: DataFrame, keys: Sequence[str], avg_cols: Sequence[str]
) -> DataFrame:
    """Group trips by low-cardinality ``keys``, returning the row count as ``weight`` and the means of ``avg_cols``.

    The number of groups does not grow with the number of trips. The result is materialized, so the trips
    are scanned only once even if fitting takes many passes.
    """
    return materialize(
        aggregate_by(
            trips,
            *keys,
            weight=F.count("*"),
            **{name: F.avg(name) for name in avg_cols},
        )
    )


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    cat_cols: Sequence[str],
    num_cols: Sequence[str],
) -> Column:
    """Fit ``estimator`` on numeric and one-hot encoded features and return its linear predictor as a column.

    Scoring with an arithmetic expression stays within codegen and avoids building a feature vector per trip.
    Categories not seen in training contribute zero to the score.
    """
    levels = df.select(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in cat_cols)
    ).first()
    positions = {
        name: F.array_position(F.lit(levels[name]), F.col(name)) for name in cat_cols
    }
    one_hots = (_one_hot(positions[name], len(levels[name])) for name in cat_cols)
    model = estimator.fit(
        df.withColumn(
            "features", array_to_vector(F.concat(F.array(*num_cols), *one_hots))
        )
    )

    coefficients = iter(model.coefficients.toArray().tolist())
    score = F.lit(model.intercept)
    for name in num_cols:
        score += next(coefficients) * F.col(name)
    for name in cat_cols:
        level_coefficients = [0.0, *islice(coefficients, len(levels[name]))]
        score += F.lit(level_coefficients)[positions[name]]
    return score


def _one_hot(position: Column, size: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(size)), lambda i: (i == position).cast("double")
    )

"""Compute an anomaly score for each trip.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) in which each feature is conditioned
on a context: fare on trip distance, driver pay on fare, and so on.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.models.staging import filter_dispatched_trips
from ridelake.models.zones import with_pickup_borough, with_zone_attributes
from ridelake.operators.frames import alias_columns, aggregate_by, with_unfused_columns
from ridelake.storage.scratch import materialize

MIN_MODE_TRIPS = 20
NEIGHBOUR_WEIGHT = 0.1
SURPRISAL_PER_BIN = 0.5

_NULL_BAND, _NON_FINITE_BAND = 9998, 9999


class AnomalyFeature(NamedTuple):
    """A numeric trip feature: its SQL expression, the context it is conditioned on, and its bin resolution."""

    value: str
    context: str = "0"
    bands_per_doubling: int = 1


_EXTRA_CHARGES = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")

ANOMALY_FEATURES = {
    "distance": AnomalyFeature(
        "trip_miles",
        "hash(coalesce(pickup_borough, ''), coalesce(dropoff_borough, ''))",
        2,
    ),
    "duration": AnomalyFeature("trip_time / 60", "distance_band", 2),
    "clocks": AnomalyFeature(
        "(bigint(dropoff_datetime - pickup_datetime) - trip_time) div 60"
    ),
    "wait": AnomalyFeature("bigint(pickup_datetime - request_datetime) / 60"),
    "date": AnomalyFeature(
        "datediff(date(source_month), trunc(date(pickup_datetime), 'month')) div 28"
    ),
    "fare": AnomalyFeature("base_passenger_fare", "distance_band", 2),
    "extras": AnomalyFeature(
        " + ".join(f"coalesce({charge}, 0)" for charge in _EXTRA_CHARGES), "fare_band"
    ),
    "tip": AnomalyFeature("tips", "fare_band"),
    "pay": AnomalyFeature("driver_pay", "fare_band", 2),
}


def fit_anomaly_model(
    raw: DataFrame, zones: DataFrame, min_mode_trips: int = MIN_MODE_TRIPS
) -> DataFrame:
    """Compute the surprisal (``surprise``, in nats) per feature, context and bin in a single pass over the trips.

    Surprisal measures how much rarer a bin is than its context's modal bin, and increases with its distance
    from that bin. Counts are smoothed across adjacent bins, so a trip just past a bin edge is not scored
    as rare. The modal bin's weight is floored at ``min_mode_trips``, so an outlier that is alone in its
    context is not scored as normal. Bins are logarithmic, so the model stays small regardless of trip count.
    """
    stack_args = ", ".join(
        f"'{name}', {name}_context, {name}_band" for name in ANOMALY_FEATURES
    )
    bins = _bin_features(raw, zones).selectExpr(
        f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (aspect, context, band)"
    )
    bins = aggregate_by(bins, "aspect", "context", "band", trips=F.count("*"))
    context_window = Window.partitionBy("aspect", "context")
    neighbourhood_trips = F.sum("trips").over(
        context_window.orderBy("band").rangeBetween(-1, 1)
    )
    bins = bins.withColumn(
        "weight", F.col("trips") + NEIGHBOUR_WEIGHT * neighbourhood_trips
    )
    modal_bin = F.max(F.struct("weight", "band")).over(context_window)
    log_ratio = F.log(
        F.greatest(modal_bin["weight"], F.lit(min_mode_trips)) / F.col("weight")
    )
    both_finite = F.greatest("band", modal_bin["band"]) < _NULL_BAND
    surprisal = log_ratio + SURPRISAL_PER_BIN * F.when(
        both_finite, F.abs(F.col("band") - modal_bin["band"])
    ).otherwise(0)
    return materialize(
        bins.select("aspect", "context", "band", surprisal.alias("surprise"))
    )


def score_trips(raw: DataFrame, zones: DataFrame, model: DataFrame) -> DataFrame:
    """Return each trip with its total surprisal as ``unusual_score`` and its top feature as ``main_reason``.

    Bins not seen in training are scored slightly above the model's maximum surprisal.
    """
    unseen_surprisal = (model.select(F.max("surprise")).first()[0] or 0.0) + 1
    trips = _bin_features(raw, zones)
    for name in ANOMALY_FEATURES:
        join_keys = [f"{name}_context", f"{name}_band"]
        bin_scores = model.filter(F.col("aspect") == name).select(
            "context", "band", "surprise"
        )
        trips = trips.join(
            bin_scores.toDF(*join_keys, f"{name}_surprise"), join_keys, "left"
        )
    surprisals = (
        F.coalesce(f"{name}_surprise", F.lit(unseen_surprisal))
        for name in ANOMALY_FEATURES
    )
    trips = trips.withColumn("surprises", F.array(*surprisals))
    score = F.aggregate("surprises", F.lit(0.0), lambda acc, x: acc + x)
    top_feature = F.lit(list(ANOMALY_FEATURES))[
        F.array_position("surprises", F.array_max("surprises")) - 1
    ]
    return trips.select(
        *raw.columns, *alias_columns(unusual_score=score, main_reason=top_feature)
    )


def _bin_features(raw: DataFrame, zones: DataFrame) -> DataFrame:
    trips = with_zone_attributes(
        with_pickup_borough(filter_dispatched_trips(raw), zones),
        zones,
        "dolocationid",
        dropoff_borough="borough",
    )
    features = ANOMALY_FEATURES.items()
    trips = trips.selectExpr(
        "*", *(f"double({feature.value}) AS {name}_value" for name, feature in features)
    )
    bin_exprs = (
        f"{_band(f'{name}_value', feature)} AS {name}_band"
        for name, feature in features
    )
    trips = with_unfused_columns(trips, bin_exprs)
    return trips.selectExpr(
        "*", *(f"{feature.context} AS {name}_context" for name, feature in features)
    )


def _band(value: str, feature: AnomalyFeature) -> str:
    """Return SQL that bins a value on a signed log scale. Null and non-finite values get separate sentinel bins."""
    return f"""
        CASE WHEN {value} IS NULL THEN {_NULL_BAND}
             WHEN abs({value}) >= double('infinity') THEN {_NON_FINITE_BAND}
             ELSE int(sign({value}) * ceil(log2(1 + abs({value})) * {feature.bands_per_doubling}))
        END"""

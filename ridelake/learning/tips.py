"""Predict the probability that a trip receives a tip."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import wait_seconds
from ridelake.functions.labels import company_name
from ridelake.functions.money import is_finite, is_positive, safe_divide
from ridelake.learning import training
from ridelake.models.staging import filter_dispatched_trips
from ridelake.operators.frames import aggregate_by

SCORE_BINS = 10_000
FARE_RANGE = (1.0, 1000.0)

_CATEGORICAL_FEATURES = ("company", "areas", "sharing", "wait_band")


def predict_tips(
    raw: DataFrame,
    zones: DataFrame,
    fare_range: tuple[float, float] = FARE_RANGE,
    score_steps: int = SCORE_BINS,
) -> training.EvaluationResult:
    """Train a tip probability model on earlier months and score the latest month's trips.

    The model is a logistic regression on fare, company, pickup and dropoff areas, whether the rider
    agreed to a shared ride, and wait time. Fares are clipped to ``fare_range`` so that outliers
    cannot skew the fit. The report contains the model's ROC AUC and calibration metrics.
    """
    trips = filter_dispatched_trips(raw).filter(
        is_finite("tips") & is_positive("base_passenger_fare")
    )
    log_fare = F.log(
        F.least(
            F.greatest("base_passenger_fare", F.lit(fare_range[0])),
            F.lit(fare_range[1]),
        )
    )
    trips = training.with_areas(trips, zones).withColumns(
        {
            "tipped": F.col("tips") > 0,
            "label": (F.col("tips") > 0).cast("double"),
            "company": F.coalesce(company_name("hvfhs_license_num"), F.lit("unknown")),
            "sharing": F.when(F.col("shared_request_flag") == "Y", "agreed").otherwise(
                "private"
            ),
            "wait_band": F.coalesce(
                F.width_bucket(wait_seconds(), F.lit(0), F.lit(720), 4), F.lit(0)
            ),
            "log_fare": log_fare,
            "fare_band": F.floor(log_fare * 4),
        }
    )
    train_df, test_df = training.split_by_latest_month(trips, raw)
    aggregated_df = training.aggregate_training_data(
        train_df, (*_CATEGORICAL_FEATURES, "fare_band", "label"), ["log_fare"]
    )
    positive_rate = aggregated_df.selectExpr(
        "sum(weight * label) / sum(weight)"
    ).first()[0]
    if positive_rate in (None, 0, 1):
        # Fitting a classifier requires examples of both classes, so fall back to a constant probability.
        probability = F.lit(0.5 if positive_rate is None else positive_rate)
    else:
        estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
        probability = 1 / (
            1
            + F.exp(
                -training.fit_linear_score(
                    estimator, aggregated_df, _CATEGORICAL_FEATURES, ["log_fare"]
                )
            )
        )

    predictions = test_df.withColumn("tip_probability", probability).select(
        "dispatching_base_num",
        "pickup_datetime",
        "pulocationid",
        "base_passenger_fare",
        "tipped",
        "tip_probability",
    )
    return training.EvaluationResult(
        predictions, evaluate_ranking(predictions, score_steps)
    )


def evaluate_ranking(
    predictions: DataFrame, score_steps: int = SCORE_BINS
) -> DataFrame:
    """Compute the ROC AUC, the mean predicted probability and the observed share of tipped trips.

    Scores are first aggregated into ``score_steps`` equal-width bins, which bounds the number of rows to sort.
    """
    score_histogram = aggregate_by(
        predictions,
        F.floor(F.col("tip_probability") * score_steps).alias("step"),
        tipped=F.count_if("tipped"),
        untipped=F.count_if(~F.col("tipped")),
        probability=F.sum("tip_probability"),
    )
    # Scan bins in ascending order. Each tipped trip outranks the untipped trips in lower bins; ties count as half.
    concordant_pairs = F.expr(
        """aggregate(
        sort_array(collect_list(struct(step, tipped, untipped))),
        struct(0d AS untipped, 0d AS pairs),
        (below, step) -> struct(
            below.untipped + step.untipped AS untipped,
            below.pairs + step.tipped * (below.untipped + step.untipped / 2) AS pairs)).pairs"""
    )
    tipped_count = F.sum("tipped")
    untipped_count = F.sum("untipped")
    return aggregate_by(
        score_histogram,
        held_out_trips=F.coalesce(tipped_count + untipped_count, F.lit(0)),
        auc=safe_divide(concordant_pairs, tipped_count.cast("double") * untipped_count),
        mean_probability=safe_divide(
            F.sum("probability"), tipped_count + untipped_count
        ),
        tipped_share=safe_divide(tipped_count, tipped_count + untipped_count),
    )

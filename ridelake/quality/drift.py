"""Detect distribution drift between consecutive monthly files to catch unannounced pricing or unit changes."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.money import is_finite
from ridelake.operators.distributions import compute_ks_distance
from ridelake.operators.frames import (
    create_local_dataframe,
    alias_columns,
    aggregate_by,
)
from ridelake.schemas import PASSENGER_CHARGES
from ridelake.sources.dataset import list_source_months
from ridelake.storage.scratch import materialize

MEASURES = ("trip_miles", "trip_time", *PASSENGER_CHARGES, "driver_pay")
DRIFT_THRESHOLD = 0.1

_GROUP_KEYS = ["source_month", "column_label"]


def compute_value_drift(
    raw_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute the drift in each measure's finite values between each monthly file and the previous one.

    ``drift_distance`` is the exact Kolmogorov-Smirnov distance. A measure is ``shifted`` above ``threshold`` and
    otherwise ``stable``, unless it has no finite values in the previous file (``appeared``), the current file
    (``vanished``) or both (``empty``). Trips are aggregated into histograms in a single pass.
    """
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in MEASURES)
    unpivoted_df = raw_df.selectExpr(
        "source_month AS file",
        f"stack({len(MEASURES)}, {stack_args}) AS (column_label, value)",
    )
    histograms_df = materialize(
        aggregate_by(
            unpivoted_df.filter(is_finite("value")),
            *unpivoted_df.columns,
            frequency=F.count("*"),
        )
    )
    sample_sizes = dict(
        aggregate_by(
            histograms_df, F.struct("file", "column_label"), size=F.sum("frequency")
        ).collect()
    )
    comparisons_df = create_local_dataframe(
        raw_df.sparkSession,
        [
            (
                month,
                measure,
                previous_month,
                sample_sizes.get((month, measure), 0),
                sample_sizes.get((previous_month, measure), 0),
            )
            for previous_month, month in pairwise(list_source_months(raw_df))
            for measure in MEASURES
        ],
        "source_month string, column_label string, previous_month string, left_size long, right_size long",
    )
    comparison_files_df = comparisons_df.withColumn(
        "file", F.explode(F.array("source_month", "previous_month"))
    )
    frequencies = {
        "left": F.expr("if(file = source_month, frequency, 0)"),
        "right": F.expr("frequency - left"),
    }
    distances_df = compute_ks_distance(
        histograms_df.join(comparison_files_df, ["file", "column_label"]).withColumns(
            frequencies
        ),
        _GROUP_KEYS,
    )

    is_current_empty = F.col("left_size") == 0
    is_previous_empty = F.col("right_size") == 0
    status = (
        F.when(is_current_empty & is_previous_empty, "empty")
        .when(is_previous_empty, "appeared")
        .when(is_current_empty, "vanished")
    )
    return comparisons_df.join(distances_df, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        "previous_month",
        *alias_columns(
            value_count=F.col("left_size"),
            previous_count=F.col("right_size"),
            drift_distance=F.col("distance"),
        ),
        status.when(F.col("distance") > threshold, "shifted")
        .otherwise("stable")
        .alias("verdict"),
    )

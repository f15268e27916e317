"""Exact Kolmogorov-Smirnov distance between two distributions, without sorting either in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.frames import aggregate_by

_BUCKETS_PER_LOG_UNIT = 64


def compute_ks_distance(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` per key: the maximum absolute difference of two empirical CDFs.

    Each row has a finite ``value``, its frequencies ``left`` and ``right``, and the sample sizes ``left_size`` and
    ``right_size``. The cumulative difference is summed in integer arithmetic within log-scale buckets distributed
    across the cluster, so the final sort handles only one row per bucket. The distance is null for an empty sample.
    """
    bucketed = histograms.withColumns(
        {
            "block": F.signum("value")
            * F.floor(F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT),
            "step": F.expr(
                "cast(left AS decimal(18)) * right_size - cast(right AS decimal(18)) * left_size"
            ),
        }
    )
    cumulative = bucketed.withColumn(
        "gap", F.sum("step").over(Window.partitionBy(*keys, "block").orderBy("value"))
    )
    buckets = aggregate_by(
        cumulative,
        *keys,
        "block",
        step=F.sum("step"),
        lowest=F.min("gap"),
        highest=F.max("gap"),
        scale=F.max(F.col("left_size").cast("double") * F.col("right_size")),
    )
    offset = F.sum("step").over(Window.partitionBy(*keys).orderBy("block")) - F.col(
        "step"
    )
    max_gaps = buckets.withColumn(
        "gap",
        F.greatest(F.abs(offset + F.col("lowest")), F.abs(offset + F.col("highest"))),
    )
    return aggregate_by(
        max_gaps,
        *keys,
        distance=F.try_divide(F.max("gap").cast("double"), F.max("scale")),
    )

"""Exact percentiles computed without collecting a group's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.frames import aggregate_by


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, /, **percentiles: int
) -> DataFrame:
    """Compute ``value_count`` and each named nearest-rank percentile of the non-null values per key.

    Percentile ``p`` is the value at the 1-based rank ``ceil(p * n / 100)``. Rows are first aggregated
    into a histogram partitioned by key and value, and only the histogram is sorted. For discrete
    values such as seconds or cents, its size depends on their range, not on the row count.
    """
    histogram = aggregate_by(
        df.filter(F.isnotnull(value_col)), *keys, value_col, frequency=F.count("*")
    )
    group_window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "rank_reached": F.sum("frequency").over(group_window.orderBy(value_col)),
            "group_size": F.sum("frequency").over(group_window),
        }
    )
    percentile_exprs = {
        name: F.expr(
            f"min({value_col}) FILTER (WHERE rank_reached * 100 >= {percentile:d} * group_size)"
        )
        for name, percentile in percentiles.items()
    }
    return aggregate_by(
        ranked, *keys, value_count=F.sum("frequency"), **percentile_exprs
    )

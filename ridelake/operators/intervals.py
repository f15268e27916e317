"""Time interval operators that use sweep-line algorithms instead of pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.frames import alias_columns, aggregate_by, union_all

TIME_BUCKET_MINUTES = 15


def compute_daily_peak_overlap(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute ``starts``, the ``peak`` overlap and ``peak_at`` per key and ``day`` on which intervals start.

    Intervals are half-open: ``[start, end)``. The overlap is a running sum of start and end events.
    It is first computed within short time buckets, so a skewed key is spread over many tasks.
    One row per bucket is then enough to carry open intervals forward, regardless of their duration.
    """
    events = intervals.filter(F.col(end_col) > F.col(start_col)).selectExpr(
        key, f"stack(2, {start_col}, 1, {end_col}, -1) AS (moment, change)"
    )
    deltas = aggregate_by(
        events,
        key,
        "moment",
        change=F.sum("change"),
        starts=F.count_if(F.col("change") > 0),
    )
    deltas = deltas.selectExpr(
        "*",
        "cast(moment AS date) AS day",
        f"(hour(moment) * 60 + minute(moment)) div {TIME_BUCKET_MINUTES} AS slice",
    )
    bucket_window = Window.partitionBy(key, "day", "slice").orderBy("moment")
    deltas = deltas.withColumn(
        "level", F.when(F.col("starts") > 0, F.sum("change").over(bucket_window))
    )
    buckets = aggregate_by(
        deltas, key, "day", "slice", change=F.sum("change"), **_peak_overlap_measures()
    )

    carryover = F.sum("change").over(
        Window.partitionBy(key).orderBy("day", "slice")
    ) - F.col("change")
    buckets = buckets.withColumn("level", F.col("level") + carryover).filter(
        F.col("starts") > 0
    )
    daily_peaks = aggregate_by(buckets, key, "day", **_peak_overlap_measures())
    return daily_peaks.withColumnsRenamed({"level": "peak", "moment": "peak_at"})


def flag_near_matches(
    df: DataFrame,
    reference_df: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    tolerance_seconds: int,
) -> DataFrame:
    """Flag rows that match a ``reference_df`` row on the key, with both timestamps within the tolerance.

    Returns the distinct rows of ``df`` with their number of ``copies`` and a boolean ``matched``. Null keys
    and timestamps never match.

    The two timestamps form a 2D grid whose square cells are the size of a row's tolerance box. Each box
    therefore covers a corner of each of four cells, which is a one-sided range on both axes. It is
    enough to sweep each cell along the first axis while tracking the running minimum and maximum of
    the second. No row pairs are generated, however dense a cell is.
    """
    if tolerance_seconds < 0:
        raise ValueError("the tolerance cannot be negative")
    tolerance_micros = tolerance_seconds * 1_000_000
    cell_width = 2 * tolerance_micros + 1
    cell_keys = (key, "cell_x", "cell_y")

    def cell_index_sql(position: str) -> str:
        return f"({position} - pmod({position}, {cell_width})) div {cell_width}"

    points = _with_epoch_micros(
        reference_df.select(key, *time_cols).dropna().distinct(), time_cols
    ).selectExpr(
        key,
        f"{cell_index_sql('x')} AS cell_x",
        f"{cell_index_sql('y')} AS cell_y",
        "x AS at",
        "y AS point_y",
    )
    distinct_rows = _with_epoch_micros(
        aggregate_by(df, *df.columns, copies=F.count("*")), time_cols
    )
    probes = distinct_rows.selectExpr(
        "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (dx, dy)"
    ).selectExpr(
        "*",
        f"{cell_index_sql(f'x - {tolerance_micros}')} + dx AS cell_x",
        f"{cell_index_sql(f'y - {tolerance_micros}')} + dy AS cell_y",
        f"if(dx = 0, x - {tolerance_micros}, x + {tolerance_micros}) AS at",
    )

    def has_point_in_range(sort_order: Column) -> Column:
        sweep_window = Window.partitionBy(*cell_keys).orderBy(sort_order)
        min_y = F.min("point_y").over(sweep_window)
        max_y = F.max("point_y").over(sweep_window)
        return (min_y <= F.col("y") + tolerance_micros) & (
            max_y >= F.col("y") - tolerance_micros
        )

    is_match = F.when(F.col("dx") == 0, has_point_in_range(F.desc("at"))).otherwise(
        has_point_in_range(F.asc("at"))
    )
    flagged = (
        union_all([probes, points])
        .withColumn("hit", is_match.eqNullSafe(True))
        .filter(F.isnotnull("copies"))
    )
    return aggregate_by(flagged, *df.columns, "copies", matched=F.bool_or("hit"))


def _peak_overlap_measures() -> dict[str, Column]:
    """Return aggregates for the number of starts, the peak overlap and the earliest time it occurs."""
    peak = F.min(
        F.when(
            F.isnotnull("level"),
            F.struct(*alias_columns(depth=-F.col("level")), "moment"),
        )
    )
    return {
        "starts": F.sum("starts"),
        "level": -peak["depth"],
        "moment": peak["moment"],
    }


def _with_epoch_micros(df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Add the two wall-clock timestamps as epoch microseconds in columns ``x`` and ``y``."""
    x, y = (
        f"({column} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
        for column in time_cols
    )
    return df.selectExpr("*", f"{x} AS x", f"{y} AS y")

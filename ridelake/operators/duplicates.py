"""Skew-tolerant operators for removing and numbering duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import aggregate_by

COPIES_PER_TASK = 100_000


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one complete row per key, with the key's row count in ``copies``.

    The retained row is the minimum by the ``prefer`` columns and then by all others, so the result does
    not depend on input order. Using an aggregate instead of a window reduces hot keys map-side,
    before the shuffle.
    """
    value_columns = [
        column
        for column in dict.fromkeys([*prefer, *rows.columns])
        if column not in keys
    ]
    groups = aggregate_by(
        rows, *keys, survivor=F.min(F.struct(*value_columns)), copies=F.count("*")
    )
    return groups.select(*keys, "survivor.*", "copies").select(*rows.columns, "copies")


def number_copies(rows: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add a zero-based ``copy_number`` to distinguish identical rows.

    Duplicates are aggregated before the shuffle and exploded again afterwards. Groups larger than
    ``copies_per_task`` are split into ranges that are distributed across the cluster.
    """
    groups = aggregate_by(rows, *rows.columns, copies=F.count("*"))
    first_ranges = groups.withColumn("range_start", F.lit(0).cast("long"))
    overflow_ranges = (
        groups.filter(F.col("copies") > copies_per_task)
        .selectExpr(
            "*",
            f"explode(sequence({copies_per_task}L, copies - 1, {copies_per_task}L)) AS range_start",
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism,
            *rows.columns,
            "range_start",
        )
    )
    copy_numbers = (
        f"sequence(range_start, least(range_start + {copies_per_task}, copies) - 1)"
    )
    return first_ranges.union(overflow_ranges).selectExpr(
        *rows.columns, f"explode({copy_numbers}) AS copy_number"
    )


def subtract_distinct(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``other``. Comparison is null-safe, and NaN equals NaN.

    Equivalent to ``subtract`` as a single aggregation: one shuffle instead of two, with map-side deduplication.
    """
    combined = rows.withColumn("seen", F.lit(False)).unionByName(
        other.withColumn("seen", F.lit(True))
    )
    return (
        aggregate_by(combined, *rows.columns, seen=F.bool_or("seen"))
        .filter(~F.col("seen"))
        .drop("seen")
    )

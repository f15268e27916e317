"""Small building blocks for combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def with_unfused_columns(rows: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add many complex columns, each given as ``<SQL> AS <name>``, in a separate codegen step.

    Whole-stage codegen would fuse them with adjacent operators into one method. The JVM does not JIT-compile
    methods over 8000 bytes, so they run several times slower. A single-row generator prevents the fusion.
    """
    return rows.selectExpr("*", f"inline(array(struct({', '.join(expressions)})))")


def aggregate_by(
    rows: DataFrame, /, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the aggregates, each named by its keyword."""
    return rows.groupBy(*keys).agg(*alias_columns(**measures))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if the group has no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on shared key columns using null-safe equality. The keys are taken from ``left``."""
    right_keys = {key: f"other_{key}" for key in keys}
    condition = F.expr(" AND ".join(f"{key} <=> {right_keys[key]}" for key in keys))
    return left.join(right.withColumnsRenamed(right_keys), condition).drop(
        *right_keys.values()
    )


def share_of_total(count_col: str, *keys: str) -> Column:
    """Return a count's share of its total over ``keys``. Intended for aggregated data with few rows per key."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def with_trailing_sum(
    daily_df: DataFrame, date_col: str, value_col: str, days: int, name: str
) -> DataFrame:
    """Add the sum of ``value_col`` over each row's date and the preceding ``days - 1`` calendar days.

    ``daily_df`` must have one row per date. Each row is exploded to the dates it contributes to, which
    avoids an unpartitioned window over the whole series.
    """
    exploded = daily_df.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    totals = aggregate_by(
        exploded,
        F.date_add(date_col, F.col("days_ahead")),
        own=F.max(F.when(F.col("days_ahead") == 0, F.struct(*daily_df.columns))),
        trailing=F.sum(value_col),
    )
    return totals.where(F.isnotnull("own")).select(
        "own.*", F.col("trailing").alias(name)
    )

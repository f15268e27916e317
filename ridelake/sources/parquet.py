"""Parquet readers that handle schema drift by conforming files to a fixed schema."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from ridelake.operators.frames import union_all
from ridelake.schemas import TIME, build_schema
from ridelake.storage import filesystem


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching column names case-insensitively.

    Missing columns become null and extra columns are dropped. Integer columns stored as floating
    point use NaN for missing values, so NaN is converted to null in those columns.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def build_cast_expr(target: StructField) -> str:
        source = source_fields.get(target.name.lower())
        expr = f"`{source.name}`" if source else "NULL"
        if (
            source
            and isinstance(source.dataType, FractionalType)
            and isinstance(target.dataType, IntegralType)
        ):
            expr = f"nanvl({expr}, NULL)"
        return f"cast({expr} AS {target.dataType.simpleString()}) AS `{target.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def read_conformed(
    spark: SparkSession, path: str, schema: StructType, base: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder and conform it to ``schema``, regardless of the stored types.

    Passing ``schema`` to the reader would fail on type mismatches, such as reading a 64-bit integer as a double,
    so files are read with their own schemas and then cast. Folders between ``base`` and ``path`` become
    partition columns. A missing path or an unreadable file raises immediately.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    try:
        return conform(read_with_merged_schema(spark, path, base=base), schema)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    entries = filesystem.list_visible_entries(spark, path)
    return union_all(
        read_conformed(spark, entry.path, schema, base or path) for entry in entries
    )


def read_with_merged_schema(
    spark: SparkSession, *paths: str, base: str | None = None
) -> DataFrame:
    """Read Parquet files with compatible types, merging their schemas to include all columns.

    Schema merging reads every footer on the executors. Some writers label wall-clock times as UTC instants;
    these are read as written, without conversion to the session time zone.
    """
    reader = spark.read.options(
        mergeSchema=True, **({"basePath": base} if base else {})
    )
    df = reader.parquet(*paths)
    dtypes = {field.name: field.dataType for field in df.schema}
    if TimestampType() not in dtypes.values():
        return df
    ntz_schema = build_schema(
        **{
            name: TIME if dtype == TimestampType() else dtype
            for name, dtype in dtypes.items()
        }
    )
    return reader.schema(ntz_schema).parquet(*paths)

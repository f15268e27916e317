"""Load and query per-month tables, an alternative to the cumulative table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_dataframe, aggregate_by, union_all
from ridelake.periods import data_month
from ridelake.schemas import HV, TEXT, build_schema
from ridelake.storage.formats import PARQUET, FileFormat
from ridelake.storage.raw_area import RawArea
from ridelake.storage.warehouse import Warehouse

MONTH_TABLE_PREFIX = "hv_trips_"
MONTH_TABLE_LAG = 3
ALL_TABLES = "all"
UNION_VIEW = "all_month_tables"


def table_suffix(month: str) -> str:
    """Format a month as a table name suffix. Table names cannot contain hyphens."""
    return month.replace("-", "_")


def load_month_table(
    warehouse: Warehouse,
    month: str,
    raw_root: str,
    table: str,
    storage: FileFormat | None = None,
) -> None:
    """Load one month of raw data into a new table. If the table exists, raise and leave it unchanged."""
    warehouse.create_table(
        table,
        RawArea(warehouse.spark, raw_root).read_month(HV, month),
        storage or PARQUET,
    )


def load_scheduled_month_table(
    warehouse: Warehouse,
    logical_date: date,
    raw_root: str,
    prefix: str = MONTH_TABLE_PREFIX,
    lag: int = MONTH_TABLE_LAG,
    storage: FileFormat | None = None,
) -> str:
    """Load the month scheduled for a logical date into its own table and return the table name."""
    month = data_month(logical_date, lag)
    table = prefix + table_suffix(month)
    load_month_table(warehouse, month, raw_root, table, storage)
    return table


def union_tables_by_prefix(
    warehouse: Warehouse, prefix: str, view: str = UNION_VIEW
) -> DataFrame:
    """Union all tables whose name starts with ``prefix`` and register the result as temp view ``view``.

    Columns are matched by name. Each row is tagged with its ``table_suffix``; filtering on that column
    prunes the other tables from the scan.
    """
    table_dfs = [
        warehouse.table(name).withColumn(
            "table_suffix", F.lit(name.removeprefix(prefix))
        )
        for name in warehouse.names(prefix)
    ]
    union_df = union_all(
        table_dfs
        or [
            create_local_dataframe(
                warehouse.spark, [], build_schema(HV.schema, table_suffix=TEXT)
            )
        ]
    )
    union_df.createOrReplaceTempView(view)
    return warehouse.spark.table(view)


def count_trips_by_table(
    warehouse: Warehouse, prefix: str = MONTH_TABLE_PREFIX, view: str = UNION_VIEW
) -> DataFrame:
    """Count trips in each table whose name starts with ``prefix``, and add a grand total row."""
    counts_df = aggregate_by(
        union_tables_by_prefix(warehouse, prefix, view),
        "table_suffix",
        trip_count=F.count("*"),
    )
    with_total_df = counts_df.withColumn(
        "table_suffix", F.explode(F.array("table_suffix", F.lit(ALL_TABLES)))
    )
    suffixes = [name.removeprefix(prefix) for name in warehouse.names(prefix)] + [
        ALL_TABLES
    ]
    zero_counts_df = create_local_dataframe(
        warehouse.spark, [(suffix, 0) for suffix in suffixes], with_total_df.schema
    )
    return aggregate_by(
        with_total_df.union(zero_counts_df),
        "table_suffix",
        trip_count=F.sum("trip_count"),
    )

"""Control totals for reconciling job output with the published source data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ridelake.functions.money import MONEY, finite, sum_cents
from ridelake.operators.frames import (
    alias_columns,
    sum_or_zero,
    aggregate_by,
    union_all,
)
from ridelake.schemas import DOUBLE, LONG, Service
from ridelake.storage.partitioned import PICKUP_DATE
from ridelake.storage.raw_area import RawArea
from ridelake.storage.trip_table import TripTable


def summarize_raw_months(raw_area: RawArea, services: Sequence[Service]) -> DataFrame:
    """Return the row count, non-null value count and pickup time range for each landed month."""
    return union_all(
        aggregate_by(
            raw_area.read(service),
            *alias_columns(service_type=F.lit(service.name)),
            "source_month",
            "year_folder",
            row_count=F.count("*"),
            filled_values=_count_non_null_values(service.columns),
            first_pickup=F.min(service.pickup),
            last_pickup=F.max(service.pickup),
        )
        for service in services
    )


def aggregate_trip_totals(
    trips: DataFrame, /, *keys: str, **measures: Column
) -> DataFrame:
    """Return the row count, any extra ``measures`` and total reported seconds of high-volume trips per key."""
    return aggregate_by(
        trips,
        *keys,
        row_count=F.count("*"),
        **measures,
        trip_seconds=sum_or_zero("trip_time"),
    )


def summarize_revisions(table: TripTable) -> DataFrame:
    """Return the cumulative table's current revision, row count and fare total per source month and pickup date."""
    keys = ("source_month", PICKUP_DATE, "revision")
    return aggregate_by(
        table.read(),
        *keys,
        row_count=F.count("*"),
        fare_total=sum_cents("base_passenger_fare"),
    )


def summarize_month_tables(month_tables: DataFrame) -> DataFrame:
    """Count the rows and distinct dispatching bases in each monthly table."""
    base_count = F.count_distinct("dispatching_base_num")
    return aggregate_by(
        month_tables, "table_suffix", row_count=F.count("*"), base_count=base_count
    )


def summarize_partition_files(df: DataFrame) -> DataFrame:
    """Return the row count, total trip seconds and file count per date of a high-volume table read by path."""
    file_totals = aggregate_trip_totals(
        df.select("*", "_metadata.file_path"), PICKUP_DATE, "file_path"
    )
    return aggregate_by(
        file_totals,
        PICKUP_DATE,
        row_count=F.sum("row_count"),
        trip_seconds=F.sum("trip_seconds"),
        file_count=F.count("*"),
    )


def summarize_service_tables(tables: Mapping[Service, DataFrame]) -> DataFrame:
    """Return column, row and non-null value counts and the latest drop-off per service and pickup date."""

    def summarize_table(service: Service, df: DataFrame) -> DataFrame:
        data_cols = [column for column in df.columns if column != PICKUP_DATE]
        return aggregate_by(
            df,
            *alias_columns(service_type=F.lit(service.name)),
            PICKUP_DATE,
            column_count=F.lit(len(data_cols)),
            row_count=F.count("*"),
            filled_values=_count_non_null_values(data_cols),
            last_dropoff=F.max(service.dropoff),
        )

    return union_all(summarize_table(service, df) for service, df in tables.items())


def summarize_numeric_columns(tables: Mapping[Service, DataFrame]) -> DataFrame:
    """Return the type, finite value count and sum of each numeric column per service and source month."""

    def summarize_table(service: Service, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                *alias_columns(
                    column_label=F.lit(field.name),
                    column_type=F.lit(field.dataType.simpleString()),
                    row_count=F.count("*"),
                    filled_count=F.count(finite(field.name)),
                    value_sum=_exact_sum(field),
                )
            )
            for field in df.schema
            if field.dataType in (LONG, DOUBLE)
        ]
        monthly_stats = aggregate_by(df, "source_month", totals=F.array(*column_stats))
        return monthly_stats.select(
            *alias_columns(service_type=F.lit(service.name)),
            "source_month",
            F.inline("totals"),
        )

    return union_all(summarize_table(service, df) for service, df in tables.items())


def _count_non_null_values(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"count({column})" for column in columns))


def _exact_sum(field: StructField) -> Column:
    return (
        sum_cents(field.name)
        if field.dataType == DOUBLE
        else sum_or_zero(F.col(field.name).cast(MONEY))
    )
